"""Declared schemas and readers for the input tables.

Every table is read under a declared schema, never an inferred one, so a
column whose stored type drifts fails loudly instead of changing the results.
A data folder holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# imdb ids carry leading zeros, so they stay text.
LINKS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])

GENOME_SCORES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag_id", T.LongType()),
    T.StructField("relevance", T.DoubleType()),
])

GENOME_TAGS_SCHEMA = T.StructType([
    T.StructField("tag_id", T.LongType()),
    T.StructField("tag", T.StringType()),
])

FACTORS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "links": LINKS_SCHEMA,
    "tags": TAGS_SCHEMA,
    "genome_scores": GENOME_SCORES_SCHEMA,
    "genome_tags": GENOME_TAGS_SCHEMA,
    "item_factors": FACTORS_SCHEMA,
    "user_factors": FACTORS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of a data folder under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_parquet_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files or folders (all part files) under a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   header: bool = True) -> DataFrame:
    """Read headed, double-quote quoted UTF-8 CSV under a declared schema.

    Columns bind by position. ``escape='"'`` makes doubled quotes inside a
    quoted field read as one quote, the CSV convention of the catalogue files.
    """
    return (spark.read.schema(schema)
            .option("header", header)
            .option("quote", '"')
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV and infer column types (exploration only)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("escape", '"').csv(path))


def read_factors(spark: SparkSession, path: str) -> DataFrame:
    """Latent factors ``id, features`` from a folder of Parquet part files."""
    return read_parquet_typed(spark, path, FACTORS_SCHEMA)


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Expose a data folder's tables to SQL as temporary views named after them."""
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
