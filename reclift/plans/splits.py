"""Jobs that clean the ratings and split them for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.operators import split as S
from reclift.operators.ordering import dense_index
from reclift.operators.ratings import current_ratings, quarantined_ratings
from reclift.operators.ratings import ingest_counts as ingest_counts_of
from reclift.plans.common import CURRENT_RATINGS_CTE, TEMPORAL_SPLIT_CTE, current, labelled
from reclift.sources.sinks import write_splits, write_table
from reclift.sources.tables import RATINGS_SCHEMA, read_parquet_typed, read_table


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings with ``rated_at``, the clean ratings table."""
    return current(spark, data_dir)


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating rows that fail validation, with the first rule broken."""
    return quarantined_ratings(read_table(spark, data_dir, "ratings"))


def run_ingest_ratings(spark: SparkSession, ratings_path: str, out_dir: str,
                       mode: str = "errorifexists") -> dict:
    """Batch ingest: read raw ratings under the declared schema, write the
    current ratings to ``out_dir/current`` and rejected rows to
    ``out_dir/quarantine``, and return the bookkeeping counts."""
    raw = read_parquet_typed(spark, ratings_path, RATINGS_SCHEMA)
    write_table(current_ratings(raw), f"{out_dir}/current", mode=mode)
    write_table(quarantined_ratings(raw), f"{out_dir}/quarantine", mode=mode)
    return ingest_counts_of(raw).first().asDict()


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings labelled train / val / test (newest 30% held out)."""
    return labelled(spark, data_dir)


def run_temporal_split(spark: SparkSession, ratings_path: str, out_dir: str,
                       fmt: str = "parquet", mode: str = "errorifexists") -> dict[str, int]:
    """Split job: read raw ratings, write the splits partitioned by ``split``,
    and return rows per split (read back from the written table)."""
    raw = read_parquet_typed(spark, ratings_path, RATINGS_SCHEMA)
    write_splits(S.label_temporal_split(current_ratings(raw)), out_dir, fmt=fmt, mode=mode)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema(
            "user_id long, movie_id long, rating double, ts long, split string")
    written = reader.load(out_dir)
    return {r["split"]: r["n_rows"] for r in S.split_sizes(written).collect()}


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.split_sizes(labelled(spark, data_dir))


def heldout_truth_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.truth_sets(labelled(spark, data_dir))


def random_holdout_split(spark: SparkSession, data_dir: str, test_weight: float = 0.2,
                         seed: int = 42) -> DataFrame:
    return S.label_random_split(current(spark, data_dir), test_weight, seed)


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based positions of the user ids and movie ids of the current ratings."""
    cur = current(spark, data_dir)
    users = dense_index(cur, "user_id").select(F.lit("user").alias("side"),
                                               F.col("user_id").alias("id"), "pos")
    movies = dense_index(cur, "movie_id").select(F.lit("movie").alias("side"),
                                                 F.col("movie_id").alias("id"), "pos")
    return users.unionByName(movies)


def cold_start_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cold_start_items(labelled(spark, data_dir))


def user_items_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's movies from highest to lowest rating (ties by movie id)."""
    per = (current(spark, data_dir).groupBy("user_id")
           .agg(F.array_sort(F.collect_list(F.struct((-F.col("rating")).alias("neg"),
                                                      F.col("movie_id").alias("m"),
                                                      F.col("rating").alias("r")))).alias("_l")))
    return per.select("user_id", F.col("_l.m").alias("items"), F.col("_l.r").alias("ratings"))


def query_user_cohort(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` smallest user ids with saved factors, with their vectors."""
    uf = read_table(spark, data_dir, "user_factors")
    return (uf.orderBy("id").limit(n)
            .select(F.col("id").alias("user_id"), "features"))


INGEST_RATINGS_SQL = "WITH " + CURRENT_RATINGS_CTE + """
SELECT user_id, movie_id, rating, ts, to_timestamp(ts) AS rated_at FROM cur"""

QUARANTINE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts,
  CASE WHEN rating IS NULL THEN 'rating_null'
       WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_range'
       WHEN rating * 2 <> floor(rating * 2) THEN 'rating_step'
       WHEN ts IS NULL THEN 'ts_null'
       WHEN ts < 0 OR ts >= 10000000000 THEN 'ts_range' END AS reason
FROM ratings
WHERE rating IS NULL OR rating < 0.5 OR rating > 5.0 OR rating * 2 <> floor(rating * 2)
   OR ts IS NULL OR ts < 0 OR ts >= 10000000000"""

TEMPORAL_SPLIT_SQL = "WITH " + TEMPORAL_SPLIT_CTE + "\nSELECT * FROM labelled"

SPLIT_SIZES_SQL = "WITH " + TEMPORAL_SPLIT_CTE + """
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM labelled GROUP BY split"""

HELDOUT_TRUTH_SETS_SQL = "WITH " + TEMPORAL_SPLIT_CTE + """
SELECT split, user_id, list_sort(list(DISTINCT movie_id)) AS truth,
       count(DISTINCT movie_id)::INTEGER AS n_truth
FROM labelled WHERE split IN ('val', 'test') GROUP BY split, user_id"""

DENSE_ID_INDEX_SQL = "WITH " + CURRENT_RATINGS_CTE + """
SELECT 'user' AS side, user_id AS id, (row_number() OVER (ORDER BY user_id) - 1)::INTEGER AS pos
FROM (SELECT DISTINCT user_id FROM cur)
UNION ALL
SELECT 'movie', movie_id, (row_number() OVER (ORDER BY movie_id) - 1)::INTEGER
FROM (SELECT DISTINCT movie_id FROM cur)"""

COLD_START_ITEMS_SQL = "WITH " + TEMPORAL_SPLIT_CTE + """
SELECT split, movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM labelled
WHERE split IN ('val', 'test')
  AND movie_id NOT IN (SELECT movie_id FROM labelled WHERE split = 'train')
GROUP BY split, movie_id"""

USER_ITEMS_BY_RATING_SQL = "WITH " + CURRENT_RATINGS_CTE + """
SELECT user_id, list(movie_id ORDER BY rating DESC, movie_id) AS items,
       list(rating ORDER BY rating DESC, movie_id) AS ratings
FROM cur GROUP BY user_id"""

QUERY_USER_COHORT_SQL = """
SELECT id AS user_id, features FROM user_factors ORDER BY id LIMIT 100"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bookkeeping of the ratings table: rows read, invalid, exact
    repeats, superseded re-ratings and current ratings kept."""
    return ingest_counts_of(read_table(spark, data_dir, "ratings"))


INGEST_COUNTS_SQL = """
WITH valid AS (
  SELECT * FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    AND ts IS NOT NULL AND ts >= 0 AND ts < 10000000000),
per_row AS (SELECT user_id, movie_id, rating, ts, count(*) AS copies FROM valid GROUP BY ALL),
per_pair AS (SELECT user_id, movie_id, sum(copies) AS rws, count(*) AS versions FROM per_row GROUP BY ALL)
SELECT (SELECT count(*) FROM ratings) AS n_read,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM valid) AS n_invalid,
       coalesce((SELECT sum(rws - versions) FROM per_pair), 0)::BIGINT AS n_repeated,
       coalesce((SELECT sum(versions - 1) FROM per_pair), 0)::BIGINT AS n_superseded,
       (SELECT count(*) FROM per_pair) AS n_kept"""
