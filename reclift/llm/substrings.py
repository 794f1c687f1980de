"""Removal of long passages that repeat across documents, by sorted ranks of sampled suffixes.

A byte is removed when it lies in a string of ``length`` bytes that also starts
in a document with a smaller id. Spark sorts pairs of position and rank, where
ranks are hashes of a suffix's beginning: first of a short one, then, for what is
still undecided, of longer ones, until all ``length`` bytes are compared.

Sorting every position would move the text many times over. The first round
therefore ranks only anchors: of each window of ``length`` bytes, the start of
the run of ``SEED`` bytes whose hash is smallest. Equal windows have the same
anchor, so no repeat is missed. The windows of one anchor lie side by side and
form a phrase; phrases that are equal as a whole are settled at once. Phrases
that share their anchor with different ones are cut, at fixed distances from the
anchor, into pieces of up to ``PIECE`` windows, whose common bytes are much longer
than the anchor. Most of them occur nowhere else. Only windows of pieces that still
have different partners are ranked one by one, by the ranks of their two halves.

What an earlier document of the same slice of text already has is settled before
the sort, so a passage that very many documents share sends few rows to its rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.hashing import SpanHasher, mix
from reclift.llm.tables import slices, stored

SEED = 20
PIECE = 8
CHUNK = 1 << 21


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (null: empty)."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)


def phrases(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: (anchor hash, phrase hash, text number, first window, windows, lead).

    ``lead`` is how far the anchor lies behind the start of the first window.
    """
    spread = length - SEED + 1
    ends = starts[1:]
    for low in range(0, len(data), CHUNK):
        part = data[low:low + CHUNK + length - 1]
        count = len(part) - length + 1
        if count <= 0:
            continue
        hasher = SpanHasher(part)
        at = np.arange(len(part) - SEED + 1)
        seeds = hasher.spans(at, at + SEED)
        order = (seeds >> np.uint64(25) << np.uint64(24)) | at.astype(np.uint64)
        width = 1
        while width * 2 <= spread:
            order = np.minimum(order[:-width], order[width:])
            width *= 2
        if width < spread:
            order = np.minimum(order[:len(order) - (spread - width)], order[spread - width:])
        anchor = (order[:count] & np.uint64((1 << 24) - 1)).astype(np.int64)
        text = np.searchsorted(ends, np.arange(low, low + count), side="right")
        inside = np.arange(low, low + count) + length <= ends[text]
        change = np.ones(count + 1, bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        cuts = np.flatnonzero(change)
        first, last = cuts[:-1], cuts[1:]
        good = inside[first]
        first, last = first[good], last[good]
        yield (seeds[anchor[first]], hasher.spans(first, last + length - 1), text[first],
               first + low - starts[text[first]], last - first, anchor[first] - first)


def pieces(data: np.ndarray, at: np.ndarray, n: np.ndarray, lead: np.ndarray,
           length: int) -> tuple[np.ndarray, ...]:
    """Cut runs of windows, which start ``at`` bytes of ``data``, at fixed distances from their anchors.

    Returns (hash of the bytes that all windows of such a piece share, hash of the
    piece, number of its run, first window within the run, windows, lead).
    """
    top = lead // PIECE
    count = top - (lead - n + 1) // PIECE + 1
    run = np.repeat(np.arange(len(at)), count)
    near = (top[run] - np.arange(len(run)) + np.repeat(np.cumsum(count) - count, count)) * PIECE
    high = np.minimum(lead[run], near + PIECE - 1)
    size = high - np.maximum(lead[run] - n[run] + 1, near) + 1
    anchor, first = at[run] + lead[run], lead[run] - high
    hasher = SpanHasher(data)
    return (hasher.spans(anchor - near, anchor - near - PIECE + 1 + length),
            hasher.spans(at[run] + first, at[run] + first + size - 1 + length), run, first, size, high)


def _ranked(a: np.ndarray, b: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray,
            lead: np.ndarray) -> pa.RecordBatch:
    """Rows to sort by rank (a, b), in text order; those with an earlier document in this slice get lead -1.

    Such known rows are joined where they touch, and get keys that spread them over the tasks.
    """
    order = np.lexsort((doc, b, a))
    fresh = np.ones(len(a), bool)
    fresh[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    holder = order[np.maximum.accumulate(np.where(fresh, np.arange(len(a)), 0))]
    known = np.empty(len(a), bool)
    known[order] = doc[order] != doc[holder]
    at = np.flatnonzero(known)
    if len(at):
        apart = np.ones(len(at), bool)
        apart[1:] = (doc[at][1:] != doc[at][:-1]) | (start[at][1:] != start[at][:-1] + n[at][:-1])
        total = np.add.reduceat(n[at], np.flatnonzero(apart))
        at = at[apart]
        spread = mix(np.arange(len(at)).astype(np.uint64) + b[0])
        rest = ~known
        a, b = np.concatenate([a[rest], spread]), np.concatenate([b[rest], spread])
        doc, start = np.concatenate([doc[rest], doc[at]]), np.concatenate([start[rest], start[at]])
        n, lead = np.concatenate([n[rest], total]), np.concatenate([lead[rest], np.full(len(at), -1)])
    return pa.RecordBatch.from_arrays(
        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(doc), pa.array(start.astype(np.int32)),
         pa.array(n.astype(np.int32)), pa.array(lead.astype(np.int32))],
        names=["a", "b", "doc_id", "start", "n", "lead"])


def _first_holders(batches: Iterable[pa.RecordBatch], settle: bool) -> Iterator[pa.RecordBatch]:
    """Go through rows (a, b, doc, start, n, lead) sorted by a, b, doc and keep what repeats.

    A row that is known or whose (a, b) has an earlier document comes out with lead -1: it is
    covered. With ``settle``, rows of the first document come out with their lead if a has other b's.
    Of what lies before a batch only the last a and its undecided rows are kept.
    """
    a0 = b0 = doc0 = None
    several, waiting = False, []

    def rows(which, covered):
        columns = [doc[which], start[which], n[which], lead[which]]
        if covered:
            columns[3] = np.full(len(columns[0]), -1, np.int32)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "n", "lead"])

    for batch in batches:
        a, b, doc, start, n, lead = (batch.column(i).to_numpy() for i in range(6))
        known = lead < 0
        if known.any():
            yield rows(known, True)
            a, b, doc, start, n, lead = (c[~known] for c in (a, b, doc, start, n, lead))
        if not len(a):
            continue
        new_a = np.concatenate([[a0 is None or a[0] != a0], a[1:] != a[:-1]])
        new_b = new_a | np.concatenate([[b0 is None or b[0] != b0], b[1:] != b[:-1]])
        holder = doc[np.maximum.accumulate(np.where(new_b, np.arange(len(a)), 0))].copy()
        run = np.cumsum(new_b)
        if not new_b[0]:
            holder[run == 0] = doc0
        covered = doc != holder
        if covered.any():
            yield rows(covered, True)
        if settle:
            group = np.cumsum(new_a)
            b_count = np.bincount(group, new_b)
            if not new_a[0]:
                b_count[0] += 2 if several else 1
            many = b_count[group] > 1
            if not new_a[0] and many[0]:
                yield from waiting
                waiting = []
            elif new_a.any():
                waiting = []
            edge = many & ~covered
            if edge.any():
                yield rows(edge, False)
            last = (group == group[-1]) & ~covered
            several = bool(many[-1])
            if not several and last.any():
                waiting.append(rows(last, False))
        a0, b0, doc0 = a[-1], b[-1], holder[-1]


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Windows that start in an earlier document: (doc_id, start, n), n windows from byte start.

    ``docs`` needs doc_id and text; rows without an id are left out. Rows that
    repeat an id count as one document.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    row = f"a long, b long, doc_id {kind}, start int, n int, lead int"
    found = f"doc_id {kind}, start int, n int, lead int"

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CHUNK):
            ids = batch.column(0).to_numpy()
            data, starts = joined(batch.column(1))
            for a, b, text, start, n, lead in phrases(data, starts, length):
                if len(a):
                    yield _ranked(a, b, ids[text], start, n, lead)

    def undecided(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """(ids, bytes, where texts start, text of each run, its first window, windows, lead) by slice."""
        for batch in slices(batches, "text", CHUNK):
            data, starts = joined(batch.column(1))
            runs = batch.column(2)
            owner = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy())
            first, n, lead = (c.to_numpy().astype(np.int64) for c in runs.flatten().flatten())
            keep = first + n - 1 + length <= np.diff(starts)[owner]
            if keep.any():
                yield batch.column(0).to_numpy(), data, starts, owner[keep], first[keep], n[keep], lead[keep]

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, starts, owner, first, n, lead in undecided(batches):
            a, b, run, skip, size, lead = pieces(data, starts[owner] + first, n, lead, length)
            yield _ranked(a, b, ids[owner[run]], first[run] + skip, size, lead)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = length // 2
        for ids, data, starts, owner, first, n, _ in undecided(batches):
            text = np.repeat(owner, n)
            start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
            hasher, at = SpanHasher(data), starts[text] + start
            yield _ranked(hasher.spans(at, at + half), hasher.spans(at + half, at + length), ids[text], start,
                          np.ones(len(at), np.int64), np.zeros(len(at), np.int64))

    def with_runs(settled: DataFrame) -> DataFrame:
        """Texts with their undecided runs."""
        runs = (settled.where("lead >= 0").groupBy(F.col("doc_id").alias("run_id"))
                .agg(F.sort_array(F.collect_list(F.struct("start", "n", "lead"))).alias("runs")))
        return texts.join(runs, F.col("doc_id") == F.col("run_id")).select("doc_id", "text", "runs")

    def settled(ranked: DataFrame, name: str) -> DataFrame:
        return stored(ranked.repartition("a").sortWithinPartitions("a", "b", "doc_id")
                      .mapInArrow(lambda batches: _first_holders(batches, True), found), name)

    whole = settled(texts.mapInArrow(anchors, row), "repeated-phrases")
    cut = settled(with_runs(whole).mapInArrow(parts, row), "repeated-pieces")
    single = stored(with_runs(cut).mapInArrow(windows, row)
                    .repartition("a", "b").sortWithinPartitions("a", "b", "doc_id")
                    .mapInArrow(lambda batches: _first_holders(batches, False), found), "repeated-windows")
    return whole.unionByName(cut).where("lead < 0").unionByName(single).select("doc_id", "start", "n")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove passages that repeat from earlier documents.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_bytes,
    n_removed, n_spans (runs removed), kept_sha256 and ``spans``, the removed
    runs as byte offsets (start, end). Null texts count as empty; texts shorter than
    ``length`` lose nothing. Strings are judged on the input. Rows without an id lose nothing.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    covers = (repeated_passages(docs, length).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "n")).alias("covers"))
              .withColumnRenamed("doc_id", "covered_id"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CHUNK):
            out = []
            for i, text in enumerate(batch.column(1).to_pylist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                spans = np.empty((0, 2), np.int64)
                found = batch.column(2)[i].values
                if found is not None and len(found):
                    start, n = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in found.flatten())
                    end = np.minimum(start + n - 1 + length, len(raw))
                    depth = np.bincount(start, minlength=len(raw) + 1) - np.bincount(end, minlength=len(raw) + 1)
                    hit = np.concatenate([[0], (np.cumsum(depth) > 0).astype(np.int8)])
                    edge = np.flatnonzero(np.diff(hit))
                    spans = edge.reshape(-1, 2)
                digest, at = hashlib.sha256(), 0
                for low, high in spans.tolist():
                    digest.update(raw[at:low])
                    at = high
                digest.update(raw[at:])
                out.append((len(raw), int((spans[:, 1] - spans[:, 0]).sum()), len(spans), digest.hexdigest(),
                            [{"start": a, "end": b} for a, b in spans.tolist()]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(),
                     pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    return (docs.select("doc_id", "text").join(covers, F.col("doc_id") == F.col("covered_id"), "left")
            .select("doc_id", "text", "covers")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                             "spans array<struct<start: long, end: long>>"))
