"""SentencePiece-style encoding with seeded merge dropout, and exact decoding.

A byte-pair model joins neighbouring symbols, best-ranked pair first. Here each
candidate merge taken from the agenda is skipped with a set probability,
decided by a hash of the text's key and the place in it, so that every occurrence
of a word is cut by its own draw and all decode to the same text. The same key
always gives the same segmentation.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.hashing import mix
from reclift.llm.tables import slices

#: Merges never cross a line break or the space before a word, nor, where no
#: piece holds both, the end of a run of letters that a punctuation mark follows.
UNIT = re.compile(r"\n| *[^ \n]+| +")
FINER_UNIT = re.compile(r"\n| *(?:[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!?])|[^ \n]+)| +")
CROSSING = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ][.,;:!?]")
MODEL_FILE = "piece_bpe_32k.model"
CACHED_UNITS = 300_000
LONGEST_SIDE_BY_SIDE = 48
#: Occurrences among these from which on it pays to remember a unit.
OFTEN = 6
#: Occurrences of units whose draws are made at once.
DRAWN_AT_ONCE = 200_000
_NEVER = 1 << 40
_MASK = (1 << 64) - 1
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9)


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceCodec:
    """Encoder and decoder over the pieces of a byte-pair SentencePiece model.

    ``dropout`` is the share of candidate merges skipped.
    """

    def __init__(self, model: bytes, dropout: float = 0.1, seed: int = 0):
        import sentencepiece
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = processor.get_piece_size()
        self.pieces: dict[str, int] = {}
        rank: dict[str, int] = {}
        self.content = [b""] * count
        self.byte_ids = [0] * 256
        for i in range(count):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.content[i] = bytes([value])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                plain = piece.replace("▁", " ")
                self.pieces[plain] = i
                rank[plain] = int(-processor.get_score(i))
                self.content[i] = plain.encode()
        #: (left piece, right piece) as one number -> rank and id of the joined piece
        self.merges = {(self.pieces[p[:cut]] << 32) + self.pieces[p[cut:]]: (rank[p], i)
                       for p, i in self.pieces.items() for cut in range(1, len(p))
                       if p[:cut] in self.pieces and p[cut:] in self.pieces}
        self.merge_keys = np.array(sorted(self.merges), np.int64)
        found = [self.merges[k] for k in self.merge_keys.tolist()]
        self.merge_ranks = np.array([r for r, _ in found], np.int64)
        self.merge_pieces = np.array([i for _, i in found], np.int64)
        self.unit = UNIT if any(map(CROSSING.search, self.pieces)) else FINER_UNIT
        self.skip_below = int(dropout * 2 ** 32)
        self.seed = seed
        #: unit -> its piece ids if no merge is skipped, and starts and ends of the merges tried for that
        self.known: dict[str, tuple[bytes, list[int], list[int]]] = {}

    def segment(self, unit: str, draw: int = 0, tried: list[tuple[int, int]] | None = None) -> list[int]:
        """Piece ids of one unit: agenda of merges, best rank and then leftmost first.

        Used for units too long to be merged side by side in :meth:`segment_all`,
        which gives the same result. With a list for the merges ``tried``, none is skipped.
        """
        symbols = [self.char_id(c) for c in unit]
        n = len(symbols)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            found = self.merges.get((symbols[left] << 32) + symbols[right])
            if found and tried is not None:
                tried.append((left, ends[right]))
            if found and (tried is not None or not self.skips(draw, left, ends[right])):
                heapq.heappush(agenda, (found[0], left, right, ends[right], found[1]))

        for i in range(n - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, end, piece = heapq.heappop(agenda)
            if symbols[left] < 0 or symbols[right] < 0 or ends[left] != right or ends[right] != end:
                continue
            symbols[left], symbols[right] = piece, -1
            ends[left] = end
            if end < n:
                before[end] = left
                offer(left, end)
            if before[left] >= 0:
                offer(before[left], left)
        return self.finish([s for s in symbols if s >= 0])

    def segment_all(self, units: list[str], draws: int | np.ndarray = 0) -> list[bytes]:
        """Piece ids of many short units as int32 bytes, all merged side by side.

        ``draws`` decides which merges are skipped, for all units or for each.

        Every round takes the best candidate off each unit's agenda. ``starts``,
        ``ids`` and ``rank`` describe the symbols left; a symbol's rank is that
        of its merge with the next one.
        """
        if not units:
            return []
        text = "".join(units)
        sizes = np.array([len(u) for u in units])
        keys = np.broadcast_to(np.asarray(draws, np.uint64), len(units))
        unit = np.repeat(np.arange(len(units)), sizes)
        origin = np.cumsum(sizes) - sizes
        starts = np.arange(len(text)) - origin[unit]
        chars, codes = np.unique(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32),
                                 return_inverse=True)
        ids = np.array([self.char_id(chr(c)) for c in chars], np.int64)[codes]
        sizes_of = sizes[unit]

        def candidates(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Rank and piece of merging each symbol ``at`` with the next one."""
            follows = np.minimum(at + 1, len(ids) - 1)
            key = (ids[at] << 32) + ids[follows]
            place = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
            ends = np.where(follows + 1 < len(ids), starts[np.minimum(follows + 1, len(ids) - 1)], 0)
            last = (follows + 1 >= len(ids)) | (unit[np.minimum(follows + 1, len(ids) - 1)] != unit[at])
            ends = np.where(last, sizes_of[at], ends)
            good = (self.merge_keys[place] == key) & (unit[follows] == unit[at]) & (follows > at)
            good &= ~self.skips(keys[unit[at]], starts[at].astype(np.uint64), ends.astype(np.uint64))
            return np.where(good, self.merge_ranks[place], _NEVER), self.merge_pieces[place]

        rank, piece = candidates(np.arange(len(ids)))
        done_unit, done_start, done_ids = [], [], []
        while len(ids):
            first = np.flatnonzero(np.diff(unit, prepend=-1))
            best = np.minimum.reduceat((rank << 20) + starts, first)
            counts = np.diff(np.append(first, len(ids)))
            active = best < (_NEVER << 20)
            stays = np.repeat(active, counts)
            if not active.all():
                over = ~stays
                done_unit.append(unit[over]), done_start.append(starts[over]), done_ids.append(ids[over])
            merged = ((rank << 20) + starts == np.repeat(best, counts)) & stays
            at = np.flatnonzero(merged)
            ids[at] = piece[at]
            stays[at + 1 if len(at) else at] = False
            shift = np.cumsum(stays) - 1
            ids, unit, starts, sizes_of, rank, piece = (x[stays] for x in (ids, unit, starts, sizes_of, rank, piece))
            at = shift[at]
            changed = np.concatenate([at, at[at > 0] - 1])
            if len(changed):
                rank[changed], piece[changed] = candidates(changed)
        unit, starts, ids = (np.concatenate(x) for x in (done_unit, done_start, done_ids))
        order = np.lexsort((starts, unit))
        unit, ids = unit[order], ids[order].astype(np.int32)
        cuts = np.searchsorted(unit, np.arange(len(units) + 1)) * 4
        plain, whole = ids.tobytes(), ids < len(self.content)
        rare = set(unit[~whole].tolist())
        out = [plain[i:j] for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        for i in rare:
            out[i] = np.array(self.finish(np.frombuffer(out[i], np.int32).tolist()), np.int32).tobytes()
        return out

    def char_id(self, char: str) -> int:
        """Piece id of a character; one without a piece gets a number beyond all pieces."""
        found = self.pieces.get(char)
        return len(self.content) + ord(char) if found is None else found

    def finish(self, ids: list[int]) -> list[int]:
        """Spell characters without a piece in bytes."""
        out: list[int] = []
        for i in ids:
            if i < len(self.content):
                out.append(i)
            else:
                out.extend(self.byte_ids[b] for b in chr(i - len(self.content)).encode("utf-8", "surrogatepass"))
        return out

    def plain(self, unit: str) -> tuple[bytes, list[int], list[int]]:
        """What ``known`` holds of a unit."""
        found = self.known.get(unit)
        if found is None:
            tried: list[tuple[int, int]] = []
            ids = np.array(self.segment(unit, tried=tried), np.int32).tobytes()
            found = self.known[unit] = (ids, [i for i, _ in tried], [j for _, j in tried])
        return found

    def skips(self, key, start, end):
        """Whether the merge that would span start to end is dropped; numbers or uint64 arrays."""
        if isinstance(key, np.ndarray):
            if not self.skip_below:
                return np.zeros(len(key), bool)
            mixed = key + start * np.uint64(_MIX[0]) + end * np.uint64(_MIX[1])
            return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(_MIX[2])) >> np.uint64(32) < self.skip_below
        mixed = key + start * _MIX[0] + end * _MIX[1] & _MASK
        return ((mixed ^ mixed >> 29) * _MIX[2] & _MASK) >> 32 < self.skip_below

    def encode_all(self, texts: list[str | None], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each text; its key (such as a hash of its id) varies the segmentation.

        Remembered is how frequent units are cut where the draw skips nothing that matters.
        """
        if len(self.known) > CACHED_UNITS:
            self.known.clear()
        split = [self.unit.findall(" " + text) if text else [] for text in texts]
        sizes = np.array([len(units) for units in split], np.int64)
        units = [u for own in split for u in own]
        position = np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        base = mix(np.array([k & _MASK for k in keys], np.uint64) + np.uint64(self.seed * _MIX[0] & _MASK))
        draws = mix(np.repeat(base, sizes) + position.astype(np.uint64))
        parts: list[bytes] = []
        for start in range(0, len(units), DRAWN_AT_ONCE):
            parts += self._cut(units[start:start + DRAWN_AT_ONCE], draws[start:start + DRAWN_AT_ONCE])
        ends = np.cumsum(sizes).tolist()
        return [np.frombuffer(b"".join(parts[i:j]), np.int32) for i, j in zip([0, *ends], ends)]

    def _cut(self, units: list[str], draws: np.ndarray) -> list[bytes]:
        """Piece ids of each unit under its own draw."""
        place: dict[str, int] = {}
        own = np.array([place.setdefault(u, len(place)) for u in units])
        often = (np.bincount(own, minlength=len(place)) >= OFTEN).tolist()
        plain = [self.plain(u) if (many or u in self.known) and len(u) <= LONGEST_SIDE_BY_SIDE else (b"", [], [])
                 for u, many in zip(place, often)]
        out = [plain[i][0] for i in own.tolist()]
        differs = np.array([not ids for ids, _, _ in plain], bool)[own]
        if self.skip_below:
            sizes = np.array([len(starts) for _, starts, _ in plain], np.int64)
            starts = np.array([i for _, starts, _ in plain for i in starts], np.uint64)
            ends = np.array([j for _, _, ends in plain for j in ends], np.uint64)
            count = sizes[own]
            row = np.repeat(np.arange(len(units)), count)
            at = np.arange(len(row)) + np.repeat((np.cumsum(sizes) - sizes)[own] - np.cumsum(count) + count, count)
            differs[row[self.skips(draws[row], starts[at], ends[at])]] = True
        short = []
        for i in np.flatnonzero(differs).tolist():
            if len(units[i]) <= LONGEST_SIDE_BY_SIDE:
                short.append(i)
            else:
                out[i] = np.array(self.segment(units[i], int(draws[i])), np.int32).tobytes()
        for i, ids in zip(short, self.segment_all([units[i] for i in short], draws[short])):
            out[i] = ids
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` stand for."""
        content = self.content
        return b"".join([content[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


def encode_documents(docs: DataFrame, model_path: str, *, dropout: float = 0.1,
                     seed: int = 0) -> DataFrame:
    """One row (doc_id, token_ids, n_tokens) per row of ``docs`` (doc_id, text).

    Null and empty texts have no tokens. Repeated rows are encoded each, the
    same way; equal texts under different ids may be cut differently. Other
    columns are neither read nor returned.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model, dropout, seed)
        for batch in slices(batches, "text", 1 << 20):
            keys = batch.column(2).to_pylist()
            rows = codec.encode_all(batch.column(1).to_pylist(), keys)
            sizes = np.array([len(r) for r in rows], np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(sizes)],
                                             names=["doc_id", "token_ids", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64(F.col("doc_id").cast("string")).alias("key"))
    return keyed.mapInArrow(run, f"doc_id {kind}, token_ids array<int>, n_tokens int")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts behind ``encoded`` (doc_id, token_ids), as rows (doc_id, text).

    A row without tokens, or with null instead of a list, decodes to an empty text.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model, 0.0)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [codec.decode(ids or ()) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())],
                                                 names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def with_decoded_digest(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids, n_tokens) with text_sha256, the SHA-256 of the text its tokens decode to."""
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model, 0.0)
        for batch in batches:
            digests = [hashlib.sha256(codec.decode(ids.values.to_numpy().tolist() if ids.is_valid else ())
                                      .encode("utf-8", "surrogatepass")).hexdigest() for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())],
                                             names=["doc_id", "token_ids", "n_tokens", "text_sha256"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids", "n_tokens").mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, n_tokens int, text_sha256 string")
