"""Shared inputs of the jobs: current ratings and their temporal split.

Every job takes a SparkSession and a data folder holding one
``<table>.parquet`` per input table. The SQL fragments here are the same
definitions written for DuckDB, used to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.operators.ratings import current_ratings
from reclift.operators.split import label_temporal_split
from reclift.session import fresh_dir
from reclift.sources.sinks import write_splits
from reclift.sources.tables import read_table, table_path

SPLIT_TABLE_SCHEMA = "user_id long, movie_id long, rating double, ts long, split string"
_SPLITS: dict[tuple, str] = {}


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings: the latest valid rating of each (user, movie)."""
    return current_ratings(read_table(spark, data_dir, "ratings"))


def input_version(spark: SparkSession, path: str) -> tuple:
    """Number, size and hash of path, size and time of a table's files, which change when any is rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime"))       # the content is not read
    found = files.agg(F.count(F.lit(1)), F.sum("length"),
                      F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return tuple(found)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings labelled train / val / test by the temporal split.

    Many jobs read the split several times (training rows, truth sets, scalar
    terms), so it is written once as a table partitioned by ``split`` in the
    session's shared work folder and read back; readers of one split prune
    the others. The table is reused while the ratings input is unchanged.
    """
    src = table_path(data_dir, "ratings")
    key = (id(spark.sparkContext), src, input_version(spark, src))
    path = _SPLITS.get(key)
    if path is None:
        path = fresh_dir(spark, "temporal-split")
        write_splits(label_temporal_split(current(spark, data_dir)), path)
        _SPLITS[key] = path
    return spark.read.schema(SPLIT_TABLE_SCHEMA).parquet(path)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).where(F.col("split") == "train")


# Current ratings: valid rows only, latest ts then greatest rating per pair.
CURRENT_RATINGS_CTE = """
valid AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
    AND rating * 2 = floor(rating * 2)
    AND ts IS NOT NULL AND ts >= 0 AND ts < 10000000000
),
cur AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY ts DESC, rating DESC) AS rn
    FROM valid) WHERE rn = 1
)"""

# Temporal split over cur: newest floor(3n/10) of each user held out; first
# floor(U/2) users by id are validation users.
TEMPORAL_SPLIT_CTE = CURRENT_RATINGS_CTE + """,
placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, movie_id) - 1 AS pos,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM cur
),
users AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS upos, count(*) OVER () AS nu
  FROM (SELECT DISTINCT user_id FROM cur)
),
labelled AS (
  SELECT p.user_id, p.movie_id, p.rating, p.ts,
         CASE WHEN p.pos < floor(p.n * 3 / 10)
              THEN CASE WHEN u.upos < floor(u.nu / 2) THEN 'val' ELSE 'test' END
              ELSE 'train' END AS split
  FROM placed p JOIN users u USING (user_id)
)"""
