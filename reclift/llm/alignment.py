"""How the tokens of two tokenizers correspond, counted over a whole corpus.

A byte-level and a piece tokenizer cut the same bytes differently. Where both cut
at the same place, the text falls into groups; tokens of one side that share bytes
with tokens of the other are linked. The corpus-wide count of each linked pair of
ids tells which tokens correspond best, for example to carry embeddings over from
one vocabulary to another.

The distinct pairs are numbered by a minimal perfect hash, which needs a few bits
for each. Tasks add up their links in dense vectors under these numbers, and a tree
of sums joins the vectors. A second pass aligns the documents again and looks up
their links; the pair kept beside each count shows whether a number is meant.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.hashing import mix
from reclift.llm.tables import slices, stored

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer has a token across a single space between other characters.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Distinct stretches between cuts that a task remembers, and text bytes read at once.
REMEMBERED = 200_000
SLICE_BYTES = 4 << 20
#: Counts in one row of a dense vector, and vectors that one task adds up.
CHUNK, FAN_IN = 1 << 16, 16
_B_BITS = 32
_STATS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def default_models() -> tuple[str, str]:
    """Both tokenizers' files in the folder that TOKENIZER_DIR names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_MODEL, PIECE_MODEL))


def _byte_ranks(model: bytes) -> dict[bytes, int]:
    """Bytes of every token. Byte-level vocabularies write unprintable bytes as characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(model)
    special = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(value[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class Aligner:
    """Aligns texts, and remembers how frequent stretches of text are aligned.

    With ``counts``, the links of every text are looked up there.
    """

    def __init__(self, byte_model: bytes, piece_model: bytes, counts: PairCounts | None = None):
        import sentencepiece
        import tiktoken
        ranks = _byte_ranks(byte_model)
        self._bytes = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self._content = [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode()
                         for i in range(self._pieces.get_piece_size()) for p in [self._pieces.id_to_piece(i)]]
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        self._sizes = sizes, np.array([len(c) for c in self._content], np.int64)
        #: Ids of both sides as text, followed by each separator of groups.
        self._names = [f"{i}{mark}" for side in self._sizes for mark in ",|;\n" for i in range(len(side))]
        self._counts = counts
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.stats = np.empty((0, len(_STATS)), np.int64)
        self.pairs: list[np.ndarray] = []
        self.owners: list[np.ndarray] = []

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the stretches of all texts, one after another, and how many each text has.

        A text without tokens has none: a null or empty one, or one that the pieces do not give back.
        """
        split = [CUT.split(text) if text else [] for text in texts]
        fresh = [s for s in dict.fromkeys(chain.from_iterable(split)) if s not in self.known]
        if fresh:
            self._learn(fresh)
        sizes = np.array([len(own) for own in split], np.int64)
        codes = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        if (codes < 0).any():
            text = np.repeat(np.arange(len(texts)), sizes)
            lost = np.bincount(text[codes < 0], minlength=len(texts)) > 0
            codes, sizes = codes[~lost[text]], np.where(lost, 0, sizes)
        return codes, sizes

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches; each stands after a space, which the pieces add by themselves."""
        pieces, good = self._pieces.encode(stretches, num_threads=1), []
        for stretch, own in zip(stretches, pieces):
            if b"".join([self._content[i] for i in own]) == b" " + stretch.encode():
                self.known[stretch] = len(self.groups) + len(good)
                good.append((stretch, own))
            else:
                self.known[stretch] = -1
        if not good:
            return
        sides = [self._bytes.encode_ordinary(" " + stretch) for stretch, _ in good], [own for _, own in good]
        count = np.array([[len(own) for own in side] for side in sides], np.int64)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, int(n.sum())) for side, n in zip(sides, count))
        owner_a, owner_b = (np.repeat(np.arange(len(good)), n) for n in count)
        ends_a, ends_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)

        first = np.searchsorted(ends_b, ends_a - self._sizes[0][a], "right")
        linked = np.searchsorted(ends_b, ends_a) - first + 1
        at = np.arange(linked.sum()) - np.repeat(np.cumsum(linked) - linked, linked)
        pairs = (np.repeat(a, linked) << _B_BITS) + b[np.repeat(first, linked) + at]
        owner = np.repeat(owner_a, linked)

        stats = np.zeros((len(good), len(_STATS)), np.int64)
        stats[:, 0], stats[:, 1], stats[:, 3] = *count, np.bincount(owner, minlength=len(good))
        stats[:, 2] = np.bincount(owner_a[np.searchsorted(ends_a, common)], minlength=len(good))
        if self._counts is None:
            self.pairs.append(pairs), self.owners.append(owner + len(self.groups))
            self.groups += [""] * len(good)
        else:
            found, best = self._counts.look_up(pairs)
            np.add.at(stats[:, 4], owner, best)
            np.add.at(stats[:, 5], owner, found)
            self.groups += self._written(a, b, group_a, group_b, owner_a, owner_b)
        self.stats = np.concatenate([self.stats, stats])

    def _written(self, a, b, group_a, group_b, owner_a, owner_b) -> list[str]:
        """Groups of each stretch as ``a1,a2|b1;a3|b2,b3``."""
        side = np.repeat([0, 1], [len(a), len(b)])
        place = np.concatenate([group_a, group_b]) * 2 + side
        order = np.argsort(place, kind="stable")
        place, ids, owner = place[order], np.concatenate([a, b])[order], np.concatenate([owner_a, owner_b])[order]
        step = place[1:] // 2 - place[:-1] // 2
        mark = np.where(owner[1:] != owner[:-1], 3, np.where(step > 0, 2, place[1:] - place[:-1]))
        names = ids + np.append(mark, 3) * np.where(place % 2, len(self._sizes[1]), len(self._sizes[0]))
        names += (place % 2) * 4 * len(self._sizes[0])
        return "".join([self._names[i] for i in names.tolist()]).split("\n")[:-1]

    def pair_counts(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs, and how often each is linked if the stretches occur ``times`` each."""
        if not self.pairs:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        pairs, place = np.unique(np.concatenate(self.pairs), return_inverse=True)
        counts = np.bincount(place, times[np.concatenate(self.owners)], len(pairs)).astype(np.int64)
        return pairs[counts > 0], counts[counts > 0]


class PerfectHash:
    """Numbers 0 to n - 1 for n distinct longs, in a few bits each.

    On every level the keys that are alone in their slot are settled and the
    others go on to the next. A key's number is the count of settled slots before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels     # bits as uint64 words
        counts = [np.bitwise_count(words).astype(np.int64) for words in levels]
        before = np.cumsum([0, *[int(c.sum()) for c in counts]])
        self.size = int(before[-1])
        self._before = [start + np.cumsum(c) - c for start, c in zip(before.tolist(), counts)]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(words * 64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = max(1, math.ceil(len(keys) * 2 / 64))
            slots = cls._slots(keys, len(levels), words)
            alone = np.bincount(slots.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[slots]]
        return cls(levels)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; for other longs any number, or -1."""
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self._before)):
            slots = self._slots(keys[open_], level, len(words))
            word, bit = words[slots >> np.uint64(6)], slots & np.uint64(63)
            settled = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[settled]] = (before[slots >> np.uint64(6)] + lower)[settled]
            open_ = open_[~settled]
        return found


class PairCounts:
    """Counts of pairs by their number, with the pairs to verify them."""

    def __init__(self, hash_: PerfectHash, pairs: np.ndarray, counts: np.ndarray):
        self.hash, self.pairs, self.counts = hash_, pairs, counts
        b = pairs & (1 << _B_BITS) - 1
        highest = np.zeros(int(b.max()) + 1 if len(b) else 1, np.int64)
        np.maximum.at(highest, b, counts)
        self.best = counts == highest[b]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair, and whether it is the highest of its second id; 0 and false if unknown."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        number = self.hash.number(pairs)
        known = (number >= 0) & (self.pairs[number] == pairs)
        return np.where(known, self.counts[number], 0), known & self.best[number]


def _task_counts(docs: DataFrame, models: tuple) -> DataFrame:
    """(pair, n) of every task: how often the pair is linked in its documents."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, times = Aligner(*(m.value for m in models)), np.zeros(0)

        def summed() -> pa.RecordBatch:
            pairs, counts = aligner.pair_counts(times)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

        for batch in slices(batches, "text", SLICE_BYTES):
            codes, _ = aligner.align(batch["text"].to_pylist())
            seen = np.bincount(codes, minlength=len(aligner.groups)).astype(float)
            seen[:len(times)] += times
            times = seen
            if len(aligner.known) > REMEMBERED:
                yield summed()
                aligner.forget()
                times = np.zeros(0)
        yield summed()

    return docs.select("text").mapInArrow(count, "pair long, n long")


def _summed_counts(counts: DataFrame, hash_: PerfectHash, pairs: np.ndarray) -> np.ndarray:
    """Corpus-wide count of every pair by its number: dense vectors of the tasks, added up in a tree."""
    spark, kind = counts.sparkSession, "lane long, chunk long, counts binary"
    shared = spark.sparkContext.broadcast((hash_.levels, pairs))

    def rows(lane: int, total: np.ndarray, chunks: Iterable[int]) -> pa.RecordBatch:
        chunks = list(chunks)
        return pa.RecordBatch.from_arrays([
            pa.array([lane] * len(chunks), pa.int64()), pa.array(chunks, pa.int64()),
            pa.array([total[c * CHUNK:(c + 1) * CHUNK].tobytes() for c in chunks], pa.binary())], ["lane", "chunk", "counts"])

    def vector(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, known = shared.value
        numbers, total = PerfectHash(levels), np.zeros(len(known), np.int64)
        for batch in batches:
            own, n = (batch[c].to_numpy() for c in ("pair", "n"))
            number = numbers.number(own)
            meant = (number >= 0) & (known[number] == own)
            np.add.at(total, number[meant], n[meant])
        used = [c for c in range(math.ceil(len(total) / CHUNK)) if total[c * CHUNK:(c + 1) * CHUNK].any()]
        yield rows(TaskContext.get().partitionId(), total, used)

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table["counts"])
        return pa.table({"lane": [key[0].as_py()], "chunk": [key[1].as_py()], "counts": [total.tobytes()]})

    vectors = stored(counts.mapInArrow(vector, kind), "pair-counts")
    lanes = (vectors.agg(F.max("lane")).first()[0] or 0) + 1
    while lanes > 1:
        lanes = math.ceil(lanes / FAN_IN)
        vectors = stored(vectors.withColumn("lane", F.expr(f"lane div {FAN_IN}")).groupBy("lane", "chunk")
                         .applyInArrow(add, kind), "pair-counts")
    total = np.zeros(len(pairs), np.int64)
    for row in vectors.toLocalIterator():
        own = np.frombuffer(row["counts"], np.int64)
        total[row["chunk"] * CHUNK:row["chunk"] * CHUNK + len(own)] = own
    return total


def _looked_up(docs: DataFrame, models: tuple, counts: PairCounts, key: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*(m.value for m in models), shared.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            codes, sizes = aligner.align(batch["text"].to_pylist())
            ends = np.cumsum(sizes)
            sums = np.concatenate([np.zeros((1, len(_STATS)), np.int64), np.cumsum(aligner.stats[codes], axis=0)])
            stats = sums[ends] - sums[ends - sizes]
            own = codes.tolist()
            groups = [";".join([aligner.groups[c] for c in own[i:j]]) for i, j in zip((ends - sizes).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch[key], *map(pa.array, stats.T.copy()), pa.array(groups, pa.string())],
                                             [key, *_STATS, "groups"])
            if len(aligner.known) > REMEMBERED:
                aligner.forget()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        look_up, f"{key} {kind}, {', '.join(f'{name} long' for name in _STATS)}, groups string")


def align_documents(docs: DataFrame, byte_model: str, piece_model: str, *, pairs_at_once: int = 4_000_000) -> DataFrame:
    """How the tokens of two tokenizers correspond in each row of ``docs`` (doc_id, text).

    ``byte_model`` (A) encodes a space and the text, ``piece_model`` (B) the text, to
    which it adds the space. Returns doc_id, n_a and n_b tokens, n_groups, n_links,
    n_best (links whose pair is the most frequent of its B id, ties included),
    count_sum (corpus-wide counts of the linked pairs, added up) and groups, the
    token ids as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that B does
    not give back unchanged, have no tokens: zeros and empty groups. Repeated rows
    count each. An empty table gives no rows. Other columns are neither read nor returned.

    A task holds the counts of about ``pairs_at_once`` pairs. Where the corpus has more,
    they are shared out by B id, and the documents are aligned once for each share.
    """
    spark, models = docs.sparkSession, []
    for path in (byte_model, piece_model):
        with open(path, "rb") as file:
            models.append(spark.sparkContext.broadcast(file.read()))
    counts = stored(_task_counts(docs, tuple(models)), "task-pairs")
    distinct = stored(counts.select("pair").distinct(), "pairs")
    shares = max(1, math.ceil(distinct.count() / pairs_at_once))
    share = F.pmod(F.xxhash64(F.col("pair").bitwiseAND(F.lit((1 << _B_BITS) - 1))), F.lit(shares))
    key = "doc_id"
    if shares > 1:
        key = "row"
        docs = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "rows")
    parts = []
    for i in range(shares):
        pairs = distinct.where(share == i).toPandas()["pair"].to_numpy(np.int64)
        numbers = PerfectHash.of(pairs)
        pairs = pairs[np.argsort(numbers.number(pairs))]
        total = _summed_counts(counts.where(share == i), numbers, pairs)
        parts.append(_looked_up(docs, tuple(models), PairCounts(numbers, pairs, total), key))
    if shares == 1:
        return parts[0]
    sums = parts[0].select("row", "n_best", "count_sum")
    for part in parts[1:]:
        sums = sums.unionByName(part.select("row", "n_best", "count_sum"))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (docs.select("doc_id", "row").join(parts[0].drop("n_best", "count_sum"), "row").join(sums, "row")
            .select("doc_id", *_STATS, "groups"))
