"""Approximate inner-product search with signed random projections.

Inner product is not a metric, so vectors are first lifted one dimension
(Neyshabur and Srebro, 2015): with ``M`` the largest item norm, an item ``x``
becomes ``[x, sqrt(M^2 - |x|^2)]`` (norm ``M``) and a query ``q`` becomes
``[q, 0]``; the angle between them then orders items by ``q . x``. Each of
``n_tables`` hash tables keeps ``n_bits`` sign bits of random projections, and
a query scores exactly only the items that share its bucket in some table.

The index is a table ``(table_id, bucket, movie_id)`` with its parameters
(planes and ``M``). :mod:`reclift.operators.clusters` prunes better on short
dense vectors and adapts to a wanted recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reclift.operators.vectors import top_k_by_score


@dataclass
class HashIndex:
    planes: np.ndarray        # (n_tables, n_bits, dim + 1)
    max_norm: float
    buckets: DataFrame        # table_id, bucket, movie_id

    @property
    def n_tables(self) -> int:
        return self.planes.shape[0]

    @property
    def n_bits(self) -> int:
        return self.planes.shape[1]


def default_bits(n_items: int, k: int) -> int:
    """Bits per table so that a bucket holds about ``2k`` items."""
    return max(0, int(math.floor(math.log2(max(n_items, 1) / (2.0 * k)))))


def _bucket_udf(planes: np.ndarray, max_norm: float, is_query: bool):
    weights = (1 << np.arange(planes.shape[1])).astype(np.int64)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def buckets(features: pd.Series) -> pd.Series:
        x = np.stack(features.to_numpy()).astype(np.float64)
        if is_query:
            extra = np.zeros(len(x))
        else:
            extra = np.sqrt(np.maximum(max_norm * max_norm - (x * x).sum(axis=1), 0.0))
        aug = np.hstack([x, extra[:, None]])
        signs = np.einsum("tbd,nd->ntb", planes, aug) > 0
        codes = (signs.astype(np.int64) * weights).sum(axis=2)
        return pd.Series(list(codes))
    return buckets


def build_hash_index(items: DataFrame, n_tables: int = 16, n_bits: int | None = None,
                     seed: int = 17, k: int = 100) -> HashIndex:
    """Hash item factors (``id, features``) into ``n_tables`` bucket tables."""
    stats = items.agg(F.max(F.size("features")).alias("d"), F.count(F.lit(1)).alias("n"),
                      F.max(F.aggregate(F.col("features").cast("array<double>"), F.lit(0.0),
                                        lambda a, v: a + v * v)).alias("m2")).first()
    dim, n_items, max_norm = stats["d"], stats["n"], math.sqrt(stats["m2"] or 0.0)
    bits = default_bits(n_items, k) if n_bits is None else n_bits
    planes = np.random.default_rng(seed).normal(size=(n_tables, bits, dim + 1))
    codes = _bucket_udf(planes, max_norm, is_query=False)
    table = (items.select(F.col("id").alias("movie_id"), codes("features").alias("_codes"))
             .select("movie_id", F.posexplode("_codes").alias("table_id", "bucket"))
             .select(F.col("table_id").cast("int").alias("table_id"), "bucket", "movie_id"))
    return HashIndex(planes, max_norm, table)


def query_buckets(queries: DataFrame, index: HashIndex) -> DataFrame:
    """``id, features, table_id, bucket`` for each query and table."""
    codes = _bucket_udf(index.planes, index.max_norm, is_query=True)
    return (queries.select("id", "features", codes("features").alias("_codes"))
            .select("id", "features", F.posexplode("_codes").alias("table_id", "bucket")))


def hash_search(queries: DataFrame, items: DataFrame, index: HashIndex, k: int = 100) -> DataFrame:
    """Top ``k`` by inner product among the items that share a bucket: ``qid, rank, iid, score``.

    Each (table, bucket) is a partition of the blocked scorer, so only a
    bucket's items meet its queries; per-table winners (at most ``tables * k``
    per query) are merged per query. Scores are exact; a query may get fewer
    than ``k`` items, or none, when its buckets hold fewer.
    """
    qcodes = _bucket_udf(index.planes, index.max_norm, is_query=True)
    width = 1 << max(index.n_bits, 0)
    q = (queries.select("id", "features", F.posexplode(qcodes("features")).alias("table_id", "bucket"))
         .select("id", "features", (F.col("table_id").cast("long") * width + F.col("bucket")).alias("part")))
    it = (index.buckets.join(items.select(F.col("id").alias("movie_id"), "features"), "movie_id")
          .select(F.col("movie_id").alias("id"), "features",
                  (F.col("table_id").cast("long") * width + F.col("bucket")).alias("part")))
    per_table = top_k_by_score(q, it, k, "dot", part="part")
    best = per_table.groupBy("qid", "iid").agg(F.max("score").alias("score"))
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("iid").asc())
    return (best.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("qid", "rank", "iid", "score"))


def bucket_sizes(index: HashIndex) -> DataFrame:
    return index.buckets.groupBy("table_id", "bucket").agg(F.count(F.lit(1)).alias("n_items"))


def save_hash_index(index: HashIndex, path: str) -> None:
    """Keep an index with its parameters: ``path/buckets`` (Parquet) and
    ``path/params`` (one JSON row with the planes and the norm bound)."""
    spark = index.buckets.sparkSession
    index.buckets.write.parquet(f"{path}/buckets")
    params = [(index.planes.shape[0], index.planes.shape[1], index.planes.shape[2],
               index.planes.ravel().tolist(), float(index.max_norm))]
    (spark.createDataFrame(params, "n_tables int, n_bits int, width int, planes array<double>, "
                                   "max_norm double")
     .coalesce(1).write.json(f"{path}/params"))


def load_hash_index(spark, path: str) -> HashIndex:
    row = spark.read.schema("n_tables int, n_bits int, width int, planes array<double>, "
                            "max_norm double").json(f"{path}/params").first()
    planes = np.array(row["planes"], dtype=float).reshape(row["n_tables"], row["n_bits"], row["width"])
    buckets = spark.read.schema("table_id int, bucket long, movie_id long").parquet(f"{path}/buckets")
    return HashIndex(planes, row["max_norm"], buckets)
