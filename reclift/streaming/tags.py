"""Streaming tag counts.

Normalised tags are de-duplicated by the state store three ways at once -
per (tag, user, movie), per (tag, user) and per (tag, movie) - and only first
sightings flow on, so each batch's counts per tag are exact increments of
``n_pairs``, ``n_users`` and ``n_movies``. Increments are written per batch
(replays overwrite their folder) and summed when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.functions.columns import normalize_tag
from reclift.sources.tables import TAGS_SCHEMA
from reclift.streaming.sources import batch_folder_writer, file_stream

COUNT_SCHEMA = "tag_norm string, kind string, n long"


def run_tag_counts(spark: SparkSession, source: str, count_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    tags = file_stream(spark, source, TAGS_SCHEMA, max_files_per_trigger)
    normed = (tags.where(F.col("tag").isNotNull())
              .select("user_id", "movie_id", normalize_tag("tag").alias("tag_norm"))
              .where(F.col("tag_norm") != ""))
    keyed = normed.select(
        "tag_norm",
        F.explode(F.array(
            F.struct(F.lit("pair").alias("kind"), F.col("user_id").alias("k1"), F.col("movie_id").alias("k2")),
            F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("k1"), F.lit(-1).cast("long").alias("k2")),
            F.struct(F.lit("movie").alias("kind"), F.lit(-1).cast("long").alias("k1"), F.col("movie_id").alias("k2"))
        )).alias("key")).select("tag_norm", "key.kind", "key.k1", "key.k2")
    firsts = keyed.dropDuplicates(["tag_norm", "kind", "k1", "k2"])

    def per_tag(batch: DataFrame) -> DataFrame:
        return batch.groupBy("tag_norm", "kind").agg(F.count(F.lit(1)).alias("n"))

    w = (firsts.writeStream.outputMode("append")
         .foreachBatch(batch_folder_writer(count_dir, per_tag))
         .option("checkpointLocation", f"{checkpoint_dir}/tags"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_tag_counts(spark: SparkSession, count_dir: str) -> DataFrame:
    counts = spark.read.schema(COUNT_SCHEMA).parquet(count_dir)
    return (counts.groupBy("tag_norm")
            .agg(F.sum(F.when(F.col("kind") == "pair", F.col("n")).otherwise(0)).alias("n_pairs"),
                 F.sum(F.when(F.col("kind") == "user", F.col("n")).otherwise(0)).alias("n_users"),
                 F.sum(F.when(F.col("kind") == "movie", F.col("n")).otherwise(0)).alias("n_movies")))
