"""Near-duplicate vectors by lattice hashing.

Each table rotates the unit vectors at random, keeps groups of eight
coordinates, and decodes every group to the nearest point of the E8 lattice.
The points name a cell. A vector is filed in its own cell and in the neighbour
it comes closest to; vectors that share a cell are compared by cosine in double
precision, and only pairs that reach the threshold are linked.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.components import components
from reclift.llm.hashing import mix
from reclift.llm.tables import stored

GROUPS = 4
SCALE = 0.5
#: Most vectors of a cell that are compared in one go; larger cells are cut into blocks.
BLOCK = 2000
SMALL = 64


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    near = np.rint(x)
    error = x - near
    worst = np.abs(error).argmax(-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1.0, -1.0)
    other = near.copy()
    np.put_along_axis(other, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return np.where((near.sum(-1) % 2 != 0)[..., None], other, near)


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest E8 point, the nearest of the other coset, and how much farther that is."""
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    a, b = ((x - whole) ** 2).sum(-1), ((x - half) ** 2).sum(-1)
    first = (a <= b)[..., None]
    return np.where(first, whole, half), np.where(first, half, whole), np.abs(a - b)


@functools.cache
def _rotations(width: int, tables: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """A random rotation and a random shift of the lattice for each table."""
    random = np.random.default_rng((seed, width))
    return [(np.linalg.qr(random.normal(size=(width, width)))[0][:, :8 * GROUPS],
             random.uniform(0, 2, (1, GROUPS, 8))) for _ in range(tables)]


def cells(units: np.ndarray, tables: int, seed: int) -> np.ndarray:
    """Cells of unit vectors: one row each, and per table its own and a neighbouring cell."""
    n, size = units.shape
    width = max(size, 8 * GROUPS)
    padded = np.zeros((n, width))
    padded[:, :size] = units
    out = np.empty((n, tables, 2), np.uint64)
    for table, (turn, shift) in enumerate(_rotations(width, tables, seed)):
        own, other, gap = nearest_e8((padded @ turn / SCALE).reshape(n, GROUPS, 8) + shift)
        close = own.copy()
        rows, group = np.arange(n), gap.argmin(1)
        close[rows, group] = other[rows, group]
        for k, points in enumerate((own, close)):
            code = np.full(n, table * 100_003 + size, np.uint64)
            for column in (points * 2).astype(np.int64).reshape(n, -1).T:
                code = mix(code * np.uint64(31) + column.astype(np.uint64))
            out[:, table, k] = code
    return out


def _units(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors scaled to length 1; None for those that cannot be compared."""
    out = []
    for value in column:
        vector = None
        if value.is_valid and len(value.values) and not value.values.null_count:
            vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
            largest = np.abs(vector).max()
            vector = None if not np.isfinite(largest) or largest == 0 else vector / largest
            vector = None if vector is None else vector / np.sqrt((vector ** 2).sum())
        out.append(vector)
    return out


def _forest(linked: np.ndarray) -> np.ndarray:
    """Pairs that span the components of a symmetric matrix of links."""
    left, pairs = np.ones(len(linked), bool), []
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start] = False
        front = [start]
        while front:
            i = front.pop()
            new = np.flatnonzero(linked[i] & left)
            left[new] = False
            pairs += [(i, j) for j in new.tolist()]
            front += new.tolist()
    return np.array(pairs, np.int64).reshape(-1, 2)


def near_vectors(vectors: DataFrame, *, cosine: float = 0.9, tables: int = 14, seed: int = 3) -> DataFrame:
    """Link vectors of (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns one row per row of ``vectors``: vec_id, n_links (other vectors
    linked directly), component_id (smallest id reachable) and kept. Vectors that
    are null, empty, zero or hold a null or non-finite component are linked with
    nothing, nor are vectors of different lengths. Ids are expected to be unique;
    rows that repeat one share their links. Other columns are neither read nor returned.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                units = _units(part.column(1))
                for size in {len(u) for u in units if u is not None}:
                    rows = np.array([i for i, u in enumerate(units) if u is not None and len(u) == size])
                    matrix = np.stack([units[i] for i in rows])
                    keys = cells(matrix, tables, seed).reshape(len(rows), -1)
                    packed = pa.array([u.tobytes() for u in matrix], pa.binary())
                    own = np.repeat(np.arange(len(rows)), keys.shape[1])
                    flat = keys.reshape(-1)
                    fresh = np.unique(np.column_stack([own.astype(np.uint64), flat]), axis=0)
                    own = fresh[:, 0].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(fresh[:, 1].view(np.int64).copy()), part.column(0).take(pa.array(rows[own])),
                         packed.take(pa.array(own))], names=["cell", "vec_id", "unit"])

    filed = vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(
        file, f"cell long, vec_id {kind}, unit binary")
    large = (filed.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
             .select(F.col("cell").alias("large"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    placed = (filed.join(large, F.col("cell") == F.col("large"), "left")
              .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      "block", "vec_id", "unit"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            keys = np.column_stack([table.column(k).to_numpy() for k in range(3)])
            last = int(np.flatnonzero((keys == keys[-1]).all(1))[0])
            if last:
                yield from _compare_cells(table.slice(0, last), keys[:last], cosine, tables, seed)
            held = [table.slice(last)]
        if held:
            table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            keys = np.column_stack([table.column(k).to_numpy() for k in range(3)])
            yield from _compare_cells(table, keys, cosine, tables, seed)

    found = stored(placed.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j").mapInArrow(
        compare, f"a {kind}, b {kind}, n long"), "vector-links")
    counts = found.where("n > 0").groupBy(F.col("a").alias("linked_id")).agg(F.sum("n").alias("n_links"))
    groups = components(found.where("n = 0").select("a", "b"))
    return (vectors.select("vec_id").join(counts, F.col("vec_id") == F.col("linked_id"), "left")
            .join(groups, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"),
                    (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept")))


def _with_links(rows: pa.RecordBatch, cuts: np.ndarray, sizes: np.ndarray, cosine: float) -> np.ndarray:
    """Which cells of at most SMALL vectors hold a pair to link; all are compared side by side."""
    found = np.zeros(len(sizes), bool)
    cell = np.repeat(np.arange(len(sizes)), sizes)
    near = np.flatnonzero((sizes[cell] > 1) & (sizes[cell] <= SMALL))
    lengths = pc.binary_length(rows.column(5)).to_numpy()
    for length in np.unique(lengths[near]):
        at = near[lengths[near] == length]
        units = np.frombuffer(b"".join(rows.column(5).take(pa.array(at)).to_pylist()), np.float64).reshape(len(at), -1)
        own = cell[at]
        for step in range(1, SMALL):
            i = np.flatnonzero(own[step:] == own[:-step])
            if not len(i):
                break
            close = np.einsum("ij,ij->i", units[i], units[i + step]) >= cosine - 1e-9
            found[own[i[close]]] = True
    return found


def _compare_cells(rows: pa.RecordBatch, keys: np.ndarray, cosine: float, tables: int,
                   seed: int) -> Iterator[pa.RecordBatch]:
    """Compare the members of each cell.

    Yields (a, b, 0) for pairs that span the links found and (a, a, n) for
    how many links of a are counted here: a pair that meets in several cells
    is counted only in the one with the smallest key.
    """
    cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1), [True]]))
    ids, blocks, packed = rows.column(4), rows.column(3).to_numpy(), rows.column(5)
    left, right, counted = [], [], np.zeros(len(rows), np.int64)
    sizes = np.diff(cuts)
    worth = _with_links(rows, cuts, sizes, cosine) | (sizes > SMALL)
    for low, high in zip(cuts[:-1][worth].tolist(), cuts[1:][worth].tolist()):
        units = np.frombuffer(b"".join(packed.slice(low, high - low).to_pylist()), np.float64).reshape(high - low, -1)
        linked = units @ units.T >= cosine
        np.fill_diagonal(linked, False)
        cell, i, j = keys[low]
        if i != j:
            block = blocks[low:high]
            linked &= block[:, None] != block[None, :]
        if not linked.any():
            continue
        pairs = _forest(linked)
        left.append(pairs[:, 0] + low), right.append(pairs[:, 1] + low)
        some = np.flatnonzero(linked.any(1))
        codes = cells(units[some], tables, seed)
        inner = linked[np.ix_(some, some)]
        first = np.full(inner.shape, np.iinfo(np.uint64).max, np.uint64)
        for table in range(tables):
            for x in range(2):
                for y in range(2):
                    same = codes[:, table, x][:, None] == codes[:, table, y][None, :]
                    first = np.where(same, np.minimum(first, codes[:, table, x][:, None]), first)
        counted[some + low] += (inner & (first == np.int64(cell).astype(np.uint64))).sum(1)
    if left:
        a, b, some = np.concatenate(left), np.concatenate(right), np.flatnonzero(counted)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([ids.take(pa.array(a)), ids.take(pa.array(some))]),
             pa.concat_arrays([ids.take(pa.array(b)), ids.take(pa.array(some))]),
             pa.array(np.concatenate([np.zeros(len(a), np.int64), counted[some]]))], names=["a", "b", "n"])
