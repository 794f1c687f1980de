"""Streaming ingest of rating events.

``run_ratings_upsert`` merges every micro-batch into a table of each user's current
rating per movie (see :mod:`reclift.streaming.merged`), so a late row with an older
``ts`` never wins and a newer one always does. ``run_movie_popularity`` keeps such a
table too, and compares each batch with it: a pair's first rating adds one row to its
movie's totals, a newer one only the difference. Both survive a restart: a batch that
is run again finds the same earlier state and overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.functions.columns import (event_time, quarantine_reason, rating_is_valid,
                                       version_key, version_rating, version_ts)
from reclift.sources.tables import RATINGS_SCHEMA
from reclift.streaming.merged import MergedRatings
from reclift.streaming.sources import file_stream


def rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)


def run_ratings_upsert(spark: SparkSession, source: str, table_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the upsert and quarantine streams; returns both queries."""
    events = rating_stream(spark, source, max_files_per_trigger)
    table = MergedRatings(table_dir)
    upsert = events.where(rating_is_valid()).writeStream.foreachBatch(
        lambda batch, batch_id: table.merge(latest_per_pair(batch), batch_id))
    rejected = (events.select("user_id", "movie_id", "rating", "ts", quarantine_reason().alias("reason"))
                .where(F.col("reason").isNotNull()))
    quarantine = rejected.writeStream.format("parquet").option("path", quarantine_dir)
    queries = []
    for name, w in (("upsert", upsert), ("quarantine", quarantine)):
        w = w.option("checkpointLocation", f"{checkpoint_dir}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """``user_id, movie_id, version``: the newest rating of each pair, packed as one number."""
    return rows.groupBy("user_id", "movie_id").agg(F.max(version_key()).alias("version"))


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The upserted table: one row per user and movie."""
    version = F.col("version")
    return MergedRatings(table_dir).read(spark).select(
        "user_id", "movie_id", version_rating(version).alias("rating"), version_ts(version).alias("ts"),
        event_time(version_ts(version)).alias("rated_at"))


DELTA_SCHEMA = "movie_id long, d_rows long, d_sum double"


def run_movie_popularity(spark: SparkSession, source: str, delta_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that adds up counts and sums of current ratings per movie."""
    table = MergedRatings(f"{delta_dir}/pairs")

    def add_up(batch: DataFrame, batch_id: int) -> None:
        new = latest_per_pair(batch).persist()
        before = table.before(batch.sparkSession, batch_id).withColumnRenamed("version", "old")
        changed = new.join(before, ["user_id", "movie_id"], "left").where("old is null or version > old")
        gained = version_rating(F.col("version")) - F.coalesce(version_rating(F.col("old")), F.lit(0.0))
        (changed.groupBy("movie_id").agg(F.count_if(F.col("old").isNull()).alias("d_rows"), F.sum(gained).alias("d_sum"))
         .write.mode("overwrite").parquet(f"{delta_dir}/totals/batch={batch_id}"))
        table.merge(new, batch_id)
        new.unpersist()

    w = (rating_stream(spark, source, max_files_per_trigger).where(rating_is_valid()).writeStream.foreachBatch(add_up)
         .option("checkpointLocation", f"{checkpoint_dir}/popularity"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_movie_popularity(spark: SparkSession, delta_dir: str) -> DataFrame:
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(f"{delta_dir}/totals")
    return (deltas.groupBy("movie_id").agg(F.sum("d_rows").alias("n_ratings"),
                                           F.sum("d_sum").alias("rating_sum"))
            .where(F.col("n_ratings") > 0)
            .select("movie_id", "n_ratings", "rating_sum",
                    (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating")))
