"""Exact search for the best items of each query, by inner product or by distance.

A coarse product in single precision tells which items can still be among a query's
``k`` best; only these are scored in double precision and sorted. Items lie in order
of their norm, so a query is often done early: an inner product is at most the product
of both norms, and a distance at least their difference.

A small catalogue, whose size is checked first, travels to the queries. A larger one is
dealt out with them: every task gets a share of the queries, and items up to
``PART_BYTES`` that it holds while the queries pass by.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reclift.session import shuffle_partitions

#: Items packed in one table for every task: half a million vectors of 32 dimensions in single precision.
MOST_BYTES = 64 << 20
#: Item vectors that a task holds where the catalogue is dealt out, and items in one packed row.
PART_BYTES, SLAB_ITEMS = 256 << 20, 4096
QUERIES_AT_ONCE = 256
#: Items scored before the first look at which queries are done; the step then doubles.
FIRST_STEP, LAST_STEP = 256, 4096
FOUND = "qid long, rank int, iid long, score double"


class NormOrderedItems:
    """Items ready to be searched: by inner product longest first, or with ``near`` by distance, most central first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, near: bool = False):
        self.near = near
        self.centre = vectors.mean(axis=0, dtype=float) if near else np.zeros(vectors.shape[1])
        norms = np.linalg.norm(vectors - self.centre if near else vectors, axis=1).astype(float)
        order = np.lexsort((ids, norms if near else -norms))
        self.ids, self.vectors, self.norms = ids[order], np.ascontiguousarray(vectors[order]), norms[order]
        self.coarse = self.vectors.astype(np.float32, copy=False)
        if near:
            # the item with the greatest q . x - |x|^2 / 2 is the nearest one
            self.coarse = np.column_stack([self.vectors - self.centre, -self.norms ** 2 / 2]).astype(np.float32)
        self.by_id = np.argsort(self.ids, kind="stable")

    def _places(self, excluded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Query and place of each excluded item, by place."""
        owner, wanted = np.repeat(np.arange(len(excluded)), [len(e) for e in excluded]), np.concatenate(excluded)
        first, last = (np.searchsorted(self.ids, wanted, side, sorter=self.by_id) for side in ("left", "right"))
        n = last - first
        place = self.by_id[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]
        order = np.argsort(place, kind="stable")
        return np.repeat(owner, n)[order], place[order]

    def _scores(self, queries: np.ndarray, row: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Inner product, or distance with a minus sign, of each pair of query and item."""
        if self.near:
            apart = queries[row] - self.vectors[place]
            return -np.sqrt(np.einsum("nd,nd->n", apart, apart))
        return np.einsum("nd,nd->n", queries[row], self.vectors[place].astype(float, copy=False))

    def top(self, queries: np.ndarray, k: int, excluded: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, int]:
        """Places and scores of the best ``k`` items of each query, and how many products that took.

        Equal scores go by ascending id. ``excluded`` has the ids that each query must
        not get; missing items have the score minus infinity.
        """
        count, at, step, products = len(queries), 0, max(FIRST_STEP, 2 * k), 0
        best, place, least = np.full((count, k), -np.inf), np.zeros((count, k), np.int64), np.full(count, -np.inf)
        out_row, out_place = self._places(excluded) if excluded else (np.empty(0, np.int64),) * 2
        lifted = np.column_stack([queries - self.centre, np.ones(count)]) if self.near else queries
        coarse, open_ = lifted.astype(np.float32), np.arange(count)
        norms, usual = np.linalg.norm(queries - self.centre, axis=1), self.norms[len(self.norms) // 2]
        # what rounding to single precision can change in a product, for items of norm 1
        blur = (lifted.shape[1] + 4) * 2.0 ** -23 * np.linalg.norm(lifted, axis=1)
        waiting, n_waiting = [], 0
        while at < len(self.ids) and len(open_):
            stop = min(at + step, len(self.ids))
            if self.near:
                # items far from all others have coarser products, so they stay among themselves
                stop = min(stop, int(np.searchsorted(self.norms, 2 * max(usual, self.norms[at]), "right")))
            longest = self.norms[stop - 1 if self.near else at]
            scores = coarse[open_] @ self.coarse[at:stop].T
            products += scores.size
            slack = blur[open_] * (math.hypot(longest, longest ** 2 / 2) if self.near else longest) + 1e-30
            own = slice(*np.searchsorted(out_place, [at, stop]))
            if own.start < own.stop:
                line = np.full(count, -1)
                line[open_] = np.arange(len(open_))
                line, column = line[out_row[own]], out_place[own] - at
                scores[line[line >= 0], column[line >= 0]] = -np.inf
            bound = least[open_]
            if self.near:
                bound = np.where(np.isinf(bound), bound, (norms[open_] ** 2 - bound ** 2) / 2)
            if at == 0 and stop > k:
                bound = np.partition(scores, stop - k, axis=1)[:, stop - k].astype(float) - slack
            bound = np.nextafter((bound - slack).astype(np.float32), np.float32(-np.inf))
            hit = np.flatnonzero(scores >= np.maximum(bound, np.finfo(np.float32).min)[:, None])
            row, found = open_[hit // scores.shape[1]], hit % scores.shape[1] + at
            exact = self._scores(queries, row, found)
            good = exact >= least[row]
            waiting.append((row[good], found[good], exact[good]))
            n_waiting += len(waiting[-1][0])
            at, step = stop, min(step * 2, LAST_STEP)
            if at < 2 * LAST_STEP or n_waiting > len(open_) * k / 2 or at == len(self.ids):
                self._merge(best, place, least, *map(np.concatenate, zip(*waiting)))
                waiting, n_waiting = [], 0
            if at < len(self.ids):
                # rounding must not end a search early
                ahead = norms * (1 + 1e-9) - self.norms[at] * (1 - 1e-9) if self.near else norms * (1 + 1e-9) * self.norms[at]
                open_ = open_[(ahead + 1e-12 >= least)[open_]]
        if n_waiting:
            self._merge(best, place, least, *map(np.concatenate, zip(*waiting)))
        order = np.lexsort((self.ids[place], -best), axis=1)
        return np.take_along_axis(place, order, 1), np.take_along_axis(best, order, 1), products

    def _merge(self, best: np.ndarray, place: np.ndarray, least: np.ndarray, row: np.ndarray, found: np.ndarray,
               scores: np.ndarray) -> None:
        """Put newly ``found`` places among the best ones of each query, whose ``least`` scores rise."""
        if not len(row):
            return
        k, order = best.shape[1], np.argsort(row, kind="stable")
        row, found, scores = row[order], found[order], scores[order]
        first = np.flatnonzero(np.diff(row, prepend=-1))
        rows, sizes = row[first], np.diff(first, append=len(row))
        line, column = np.repeat(np.arange(len(rows)), sizes), np.arange(len(row)) - np.repeat(first, sizes) + k
        every, places = np.full((len(rows), k + sizes.max()), -np.inf), np.zeros((len(rows), k + sizes.max()), np.int64)
        every[:, :k], places[:, :k] = best[rows], place[rows]
        every[line, column], places[line, column] = scores, found
        chosen = np.argpartition(-every, k - 1, axis=1)[:, :k]
        lowest = np.take_along_axis(every, chosen, 1).min(axis=1)
        for tied in np.flatnonzero(((every >= lowest[:, None]).sum(axis=1) > k) & np.isfinite(lowest)):
            chosen[tied] = np.lexsort((self.ids[places[tied]], -every[tied]))[:k]
        best[rows], place[rows] = np.take_along_axis(every, chosen, 1), np.take_along_axis(places, chosen, 1)
        least[rows] = lowest


def _matrix(vectors: pa.ListArray, rows: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(rows, -1)


def _usable(items: DataFrame) -> DataFrame:
    """Items that can be found, with vectors in the precision in which they are stored."""
    kind = "array<float>" if items.schema["features"].dataType.simpleString() == "array<float>" else "array<double>"
    return items.where("id is not null and features is not null").select("id", F.col("features").cast(kind).alias("features"))


def packed_items(items: DataFrame, near: bool = False) -> NormOrderedItems | None:
    """The items (id, features), or None if they take more than ``MOST_BYTES``."""
    items = _usable(items)
    size = items.agg(F.sum(F.size("features") + 1)).first()[0] or 0
    width = 4 if items.schema["features"].dataType.simpleString() == "array<float>" else 8
    if not 0 < size * width <= MOST_BYTES:
        return None
    table = items.toArrow()
    return NormOrderedItems(table["id"].to_numpy(), _matrix(table["features"].combine_chunks(), len(table)), near)


def _found(items: NormOrderedItems, batch: pa.RecordBatch, k: int, without_self: bool) -> Iterator[pa.RecordBatch]:
    """The best ``k`` items of each query in ``batch`` (qid, features[, excl])."""
    for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
        part = batch.slice(start, QUERIES_AT_ONCE)
        qids, excluded = part["qid"].to_numpy(), None
        if without_self:
            excluded = list(qids[:, None])
        elif "excl" in batch.schema.names:
            sizes = part["excl"].value_lengths().fill_null(0).to_numpy()
            excluded = np.split(part["excl"].flatten().to_numpy(), np.cumsum(sizes)[:-1])
        place, scores, _ = items.top(_matrix(part["features"], len(part)), min(k, len(items.ids)), excluded)
        row, rank = np.nonzero(scores > -np.inf)
        scores = scores[row, rank]
        yield pa.RecordBatch.from_arrays(
            [pa.array(qids[row]), pa.array((rank + 1).astype(np.int32)), pa.array(items.ids[place[row, rank]]),
             pa.array(np.abs(scores) if items.near else scores)], ["qid", "rank", "iid", "score"])


def search_packed(queries: DataFrame, items: NormOrderedItems, k: int, without_self: bool = False) -> DataFrame:
    """Exact top ``k`` items of each query (qid, features[, excl]): ``qid, rank, iid, score``."""
    spark = queries.sparkSession
    shared = spark.sparkContext.broadcast(items)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _found(shared.value, batch, k, without_self)

    return queries.repartition(shuffle_partitions(spark)).mapInArrow(search, FOUND)


def search_dealt(queries: DataFrame, items: DataFrame, k: int, near: bool = False, without_self: bool = False,
                 part_items: int | None = None) -> DataFrame:
    """As :func:`search_packed`, for items (id, features) of any number.

    Tasks hold ``part_items`` of them, by default as many as ``PART_BYTES`` allow. If
    that is not all, the best ``k`` of each part are merged.
    """
    items, shares = _usable(items), shuffle_partitions(queries.sparkSession)
    size = items.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("dim")).first()
    parts = max(1, math.ceil(size["n"] / (part_items or max(1, PART_BYTES // (8 * (size["dim"] or 1))))))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLAB_ITEMS):
                slab = batch.slice(start, SLAB_ITEMS)
                for part in slab["part"].unique().to_pylist():
                    own = slab.filter(pa.array(slab["part"].to_numpy() == part))
                    vectors = own["features"].flatten().cast(pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own["id"]),
                         pa.ListArray.from_arrays(pa.array([0, len(vectors)], pa.int32()), vectors)], ["part", "ids", "features"])

    slabs = (items.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
             .mapInArrow(pack, "part int, ids array<long>, features array<double>")
             .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))))
    asked = (queries.where("qid is not null").withColumn("share", F.pmod(F.xxhash64("qid"), F.lit(shares)).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    excluding = "excl" in queries.columns
    single = items.schema["features"].dataType.simpleString() == "array<float>"

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, vectors, held = None, [], [], None
        for batch in batches:
            cells = batch["cell"].to_numpy()
            asks = batch["qid"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(cells, prepend=-1) != 0) | (np.diff(asks.astype(int), prepend=0) != 0))
            cuts = np.union1d(cuts, [0])
            for start, end in zip(cuts, np.append(cuts[1:], len(cells))):
                rows = batch.slice(start, end - start)
                if cells[start] != cell:
                    cell, ids, vectors, held = cells[start], [], [], None
                if not asks[start]:
                    ids.append(rows["ids"].flatten().to_numpy().copy())
                    vectors.append(_matrix(rows["features"], len(ids[-1])).astype(np.float32 if single else float))
                elif ids or held:
                    if held is None:
                        held = NormOrderedItems(np.concatenate(ids), np.concatenate(vectors), near)
                        ids, vectors = [], []
                    yield from _found(held, rows, k, without_self)

    columns = ["cell", "qid", "ids", "features", *(["excl"] if excluding else [])]
    cell = (F.col("share") * parts + F.col("part")).cast("int").alias("cell")
    found = (slabs.select(cell, "ids", "features").unionByName(asked.select(cell, *[c for c in columns if c in asked.columns]),
                                                               allowMissingColumns=True)
             .select(*columns).repartitionById(shares * parts, "cell").sortWithinPartitions("cell", F.col("qid").asc_nulls_first())
             .mapInArrow(search, FOUND))
    if parts == 1:
        return found
    best = Window.partitionBy("qid").orderBy(F.col("score").asc() if near else F.col("score").desc(), "iid")
    return found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
