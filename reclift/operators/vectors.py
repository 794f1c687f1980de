"""Vector search over latent factors: exact top-k by inner product or distance.

Without parts, the whole catalogue is searched by :mod:`reclift.operators.inner_product`.
Inside the parts of a bucketed search every query is scored against every item, but
the pairs are never materialised as rows. Queries are hashed into query blocks
and items into item blocks; each (query block, item block) pair is one
cogroup whose two sides become dense matrices in an Arrow-fed pandas task.
The task multiplies them in chunks, keeps only each query's best ``k`` (ties
by ascending item id) and emits at most ``k`` rows per query. With several
item blocks, the per-block winners (at most ``blocks * k`` per query) are
merged by a window. Block sizes bound every task's memory whatever the table
sizes; a query never has to wait on a hot key because blocks are hashed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reclift.operators.inner_product import packed_items, search_dealt, search_packed

QUERY_BLOCK = 2048
#: Bytes of item vectors in a block.
ITEM_BLOCK_BYTES = 16 << 20
_CHUNK_CELLS = 4_000_000

RESULT_SCHEMA = "part long, qid long, iid long, score double, rank int"


def _select_top(primary: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, column indices of the ``k`` smallest values in order (ties by
    lower index) and a mask of which of them are finite (not excluded)."""
    n_rows, n_cols = primary.shape
    kk = min(k, n_cols)
    if n_cols <= 4096:
        idx = np.argsort(primary, axis=1, kind="stable")[:, :kk]
    else:
        part = np.argpartition(primary, kk - 1, axis=1)[:, :kk]
        vals = np.take_along_axis(primary, part, 1)
        idx = np.take_along_axis(part, np.lexsort((part, vals), axis=1), 1)
        thr = vals.max(axis=1)
        for r in np.flatnonzero((primary <= thr[:, None]).sum(axis=1) > kk):
            idx[r] = np.argsort(primary[r], kind="stable")[:kk]
    valid = np.isfinite(np.take_along_axis(primary, idx, 1))
    return idx, valid


def _block_scorer(k: int, metric: str, exclude_self: bool, has_exclude: bool):
    def score_block(q: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0 or len(items) == 0:
            return pd.DataFrame({"part": pd.Series([], dtype="int64"),
                                 "qid": pd.Series([], dtype="int64"),
                                 "iid": pd.Series([], dtype="int64"),
                                 "score": pd.Series([], dtype="float64"),
                                 "rank": pd.Series([], dtype="int32")})
        part = int(q["part"].iloc[0])
        items = items.sort_values("iid", kind="stable")
        iid = items["iid"].to_numpy(np.int64)
        imat = np.stack(items["features"].to_numpy()).astype(np.float64)
        qid = q["qid"].to_numpy(np.int64)
        qmat = np.stack(q["features"].to_numpy()).astype(np.float64)
        excl = q["excl"].to_numpy() if has_exclude else None
        pos_of = {int(v): i for i, v in enumerate(iid)} if (has_exclude or exclude_self) else None
        width = len(iid) * (imat.shape[1] if metric != "dot" else 1)
        step = max(1, _CHUNK_CELLS // max(1, width))
        out_q, out_i, out_s, out_r = [], [], [], []
        for lo in range(0, len(qid), step):
            hi = min(len(qid), lo + step)
            if metric == "dot":
                scores = qmat[lo:hi] @ imat.T
                primary = -scores
            else:
                diff = qmat[lo:hi, None, :] - imat[None, :, :]
                scores = np.sqrt(np.einsum("qid,qid->qi", diff, diff))
                primary = scores.copy()
            if exclude_self or has_exclude:
                for r in range(hi - lo):
                    drop = []
                    if exclude_self:
                        p = pos_of.get(int(qid[lo + r]))
                        if p is not None:
                            drop.append(p)
                    if has_exclude and excl[lo + r] is not None:
                        drop.extend(pos_of[int(m)] for m in excl[lo + r] if int(m) in pos_of)
                    if drop:
                        primary[r, drop] = np.inf
            idx, valid = _select_top(primary, k)
            counts = valid.sum(axis=1)
            out_q.append(np.repeat(qid[lo:hi], counts))
            out_i.append(iid[idx][valid])
            out_s.append(np.take_along_axis(scores, idx, 1)[valid])
            out_r.append(np.cumsum(valid, axis=1)[valid].astype(np.int32))
        n_out = int(sum(len(a) for a in out_q))
        return pd.DataFrame({"part": np.full(n_out, part, np.int64),
                             "qid": np.concatenate(out_q), "iid": np.concatenate(out_i),
                             "score": np.concatenate(out_s), "rank": np.concatenate(out_r)})
    return score_block


def _with_excluded(queries: DataFrame, exclude: DataFrame | None) -> DataFrame:
    q = queries.where("features is not null").select(
        F.col("id").alias("qid"), F.col("features").cast("array<double>").alias("features"))
    if exclude is None:
        return q
    return q.join(exclude.groupBy("qid").agg(F.collect_list("iid").alias("excl")), "qid", "left")


def top_k_by_score(queries: DataFrame, items: DataFrame, k: int = 100, metric: str = "dot",
                   exclude: DataFrame | None = None, exclude_self: bool = False,
                   query_block: int = QUERY_BLOCK, item_block: int | None = None,
                   part: str | None = None) -> DataFrame:
    """Exact top ``k`` items per query.

    ``queries`` and ``items`` carry ``id, features``. ``metric='dot'`` ranks by
    inner product descending, ``'euclidean'`` by distance ascending; ties go
    to the smaller item id. ``exclude`` holds ``(qid, iid)`` pairs removed
    before the cut (so a query still gets up to ``k`` items);
    ``exclude_self`` removes the item whose id equals the query id. Returns
    ``qid, rank, iid, score`` (``score`` is the distance for euclidean).

    With ``part``, both sides carry that integer column and a query is scored
    only against items of the same part (for bucketed candidate search); the
    result then keeps ``part`` and ranks within each (part, query).

    ``item_block`` is the number of items that a task holds at once, by default
    as many as memory allows.
    """
    if part is None:
        if exclude is not None and exclude_self:
            exclude = exclude.select("qid", "iid").union(queries.select("id", "id"))
        near, asked = metric == "euclidean", _with_excluded(queries, exclude)
        exclude_self = exclude_self and exclude is None
        packed = packed_items(items, near) if item_block is None else None
        if packed is not None:
            return search_packed(asked, packed, k, exclude_self)
        return search_dealt(asked, items, k, near, exclude_self, item_block)
    if item_block is None:
        dim = items.agg(F.max(F.size("features"))).first()[0] or 1
        item_block = max(1, ITEM_BLOCK_BYTES // (8 * dim))
    # blocks are formed inside each part, so size them by the largest part
    n_q = queries.groupBy(part).count().agg(F.max("count")).first()[0] or 0
    n_i = items.groupBy(part).count().agg(F.max("count")).first()[0] or 0
    q_blocks = max(1, math.ceil(n_q / query_block))
    i_blocks = max(1, math.ceil(n_i / item_block))
    part_col = F.col(part).cast("long")
    q = queries.select(part_col.alias("part"), F.col("id").alias("qid"),
                       F.col("features").cast("array<double>").alias("features"),
                       F.pmod(F.xxhash64("id"), F.lit(q_blocks)).cast("int").alias("ublock"))
    q = q.withColumn("iblock", F.explode(F.sequence(F.lit(0), F.lit(i_blocks - 1))))
    it = items.select(part_col.alias("part"), F.col("id").alias("iid"),
                      F.col("features").cast("array<double>").alias("features"),
                      F.pmod(F.xxhash64("id"), F.lit(i_blocks)).cast("int").alias("iblock"))
    it = it.withColumn("ublock", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    has_exclude = exclude is not None
    if has_exclude:
        ex = (exclude.select("qid", "iid")
              .withColumn("iblock", F.pmod(F.xxhash64("iid"), F.lit(i_blocks)).cast("int"))
              .groupBy("qid", "iblock").agg(F.collect_list("iid").alias("excl")))
        q = q.join(ex, ["qid", "iblock"], "left")
        q = q.select("part", "qid", "features", "ublock", "iblock", "excl")
    else:
        q = q.select("part", "qid", "features", "ublock", "iblock")
    it = it.select("part", "iid", "features", "ublock", "iblock")
    fn = _block_scorer(k, metric, exclude_self, has_exclude)
    keys = ["part", "ublock", "iblock"]
    scored = (q.groupBy(*keys).cogroup(it.groupBy(*keys)).applyInPandas(fn, RESULT_SCHEMA))
    if i_blocks > 1:
        primary = F.col("score").desc() if metric == "dot" else F.col("score").asc()
        w = Window.partitionBy("part", "qid").orderBy(primary, F.col("iid").asc())
        scored = (scored.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k))
    cols = ["qid", "rank", "iid", "score"]
    return scored.select("part", *cols)


def explode_factors(factors: DataFrame, side: str) -> DataFrame:
    """One row per vector element: ``side, id, position, dim, value``."""
    return factors.select(F.lit(side).alias("side"), "id",
                          F.posexplode("features").alias("position", "_v"),
                          F.size("features").alias("dim")).select(
        "side", "id", F.col("position").cast("int").alias("position"),
        F.col("dim").cast("int").alias("dim"), F.col("_v").cast("double").alias("value"))


def vector_columns(factors: DataFrame, dim: int | None = None, prefix: str = "f") -> DataFrame:
    """Spread ``features`` over columns ``f0 .. f{d-1}`` (d found if not given)."""
    if dim is None:
        dim = factors.agg(F.max(F.size("features"))).first()[0] or 0
    return factors.select("id", *[F.get(F.col("features"), i).cast("double").alias(f"{prefix}{i}")
                                  for i in range(dim)])


def pack_columns(wide: DataFrame, dim: int, prefix: str = "f") -> DataFrame:
    """The inverse of :func:`vector_columns`: columns back into ``features``."""
    return wide.select("id", F.array(*[F.col(f"{prefix}{i}") for i in range(dim)]).alias("features"))
