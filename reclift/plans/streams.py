"""Streaming jobs run to completion over a data folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reclift.session import fresh_dir
from reclift.sources.tables import table_path
from reclift.streaming import ratings as R
from reclift.streaming import tags as TG


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings table through the upsert and return the final table."""
    run = fresh_dir(spark, "ratings-stream")
    _finish(R.run_ratings_upsert(spark, table_path(data_dir, "ratings"), f"{run}/current",
                                 f"{run}/quarantine", f"{run}/checkpoints"))
    return R.read_current_table(spark, f"{run}/current")


def stream_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "popularity-stream")
    _finish(R.run_movie_popularity(spark, table_path(data_dir, "ratings"), f"{run}/deltas",
                                   f"{run}/checkpoints"))
    return R.read_movie_popularity(spark, f"{run}/deltas")


def stream_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "tags-stream")
    _finish(TG.run_tag_counts(spark, table_path(data_dir, "tags"), f"{run}/counts",
                              f"{run}/checkpoints"))
    return TG.read_tag_counts(spark, f"{run}/counts")


STREAM_MOVIE_POPULARITY_SQL = """
WITH valid AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
    AND rating * 2 = floor(rating * 2)
    AND ts IS NOT NULL AND ts >= 0 AND ts < 10000000000),
cur AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM valid) WHERE rn = 1)
SELECT movie_id, count(*) AS n_ratings, sum(rating) AS rating_sum, sum(rating) / count(*) AS mean_rating
FROM cur GROUP BY movie_id"""

STREAM_TAG_COUNTS_SQL = r"""
WITH t AS (
  SELECT user_id, movie_id,
         trim(regexp_replace(lower(nfc_normalize(tag)), '\s+', ' ', 'g')) AS tag_norm
  FROM tags WHERE tag IS NOT NULL)
SELECT tag_norm, count(DISTINCT (user_id, movie_id)) AS n_pairs, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies
FROM t WHERE tag_norm <> '' GROUP BY tag_norm"""
