"""Validation and de-duplication of raw rating events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.functions.columns import (event_time, quarantine_reason, rating_is_valid,
                                       version_key, version_rating, version_ts)

RATING_COLS = ["user_id", "movie_id", "rating", "ts"]


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Raw rows that break a validation rule, each with the first rule broken.

    Repeated raw rows appear as often as they occur; columns are copied as read.
    """
    return (raw.select(*RATING_COLS, quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def current_ratings(raw: DataFrame) -> DataFrame:
    """The current rating of every (user, movie): the valid row with the
    greatest ``ts``, ties broken by the greater rating.

    One grouped ``max`` of a long version key (``ts`` and the half-star
    rating packed together), so it is a partial hash aggregate: repeats and
    re-ratings collapse map-side before the shuffle, and reading the input
    twice gives the same output.
    """
    latest = (raw.where(rating_is_valid())
              .groupBy("user_id", "movie_id")
              .agg(F.max(version_key()).alias("_key")))
    ts = version_ts(F.col("_key"))
    return latest.select("user_id", "movie_id", version_rating(F.col("_key")).alias("rating"),
                         ts.alias("ts"), event_time(ts).alias("rated_at"))


def ingest_counts(raw: DataFrame) -> DataFrame:
    """One row of ingest bookkeeping: rows read, invalid, exact repeats among
    valid rows, superseded re-ratings, and current ratings kept."""
    valid = raw.where(rating_is_valid())
    per_row = valid.groupBy(*RATING_COLS).agg(F.count(F.lit(1)).alias("copies"))
    per_pair = (per_row.groupBy("user_id", "movie_id")
                .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions")))
    read = raw.agg(F.count(F.lit(1)).alias("n_read"),
                   F.count_if(~rating_is_valid()).alias("n_invalid"))
    kept = per_pair.agg(F.count(F.lit(1)).alias("n_kept"),
                        F.sum(F.col("rows") - F.col("versions")).alias("n_repeated"),
                        F.sum(F.col("versions") - 1).alias("n_superseded"))
    return read.select(
        "n_read", "n_invalid",
        F.coalesce(kept.select("n_repeated").scalar(), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce(kept.select("n_superseded").scalar(), F.lit(0)).cast("long").alias("n_superseded"),
        F.coalesce(kept.select("n_kept").scalar(), F.lit(0)).cast("long").alias("n_kept"))
