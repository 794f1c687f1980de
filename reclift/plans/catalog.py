"""Ingest jobs for the catalogue, links, tags, tag genome and saved factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.functions.columns import genre_list, normalize_tag, release_year
from reclift.operators.genome import genome_check
from reclift.operators.vectors import explode_factors as explode_vectors
from reclift.sources.sinks import write_table
from reclift.sources.tables import (GENOME_SCORES_SCHEMA, GENOME_TAGS_SCHEMA, LINKS_SCHEMA,
                                    MOVIES_SCHEMA, TAGS_SCHEMA, read_factors,
                                    read_parquet_typed, read_table)


def decode_movies(movies: DataFrame) -> DataFrame:
    """Title as given, release year from the title's end, genres as an array."""
    return movies.select("movie_id", "title", release_year("title").alias("year"),
                         genre_list("genres").alias("genre_list"))


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_movies(read_table(spark, data_dir, "movies"))


def flag_links(links: DataFrame) -> DataFrame:
    """Links with ``tmdb_shared``: whether the non-null tmdb id is on several rows."""
    shared = (links.where(F.col("tmdb_id").isNotNull()).groupBy("tmdb_id")
              .agg((F.count(F.lit(1)) > 1).alias("tmdb_shared")))
    return (links.join(shared, "tmdb_id", "left")
            .select("movie_id", "imdb_id", "tmdb_id", "tmdb_shared"))


def ingest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_links(read_table(spark, data_dir, "links"))


def normalise_tags(tags: DataFrame) -> DataFrame:
    """One row per (user, movie, normalised tag): first time applied and the
    number of raw rows merged, repeats included. Blank tags are dropped."""
    normed = (tags.where(F.col("tag").isNotNull())
              .select("user_id", "movie_id", "ts", normalize_tag("tag").alias("tag_norm"))
              .where(F.col("tag_norm") != ""))
    return (normed.groupBy("user_id", "movie_id", "tag_norm")
            .agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n_rows")))


def ingest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_tags(read_table(spark, data_dir, "tags"))


def name_genome(scores: DataFrame, tags: DataFrame) -> DataFrame:
    """Genome scores with tag names; the dictionary is a few hundred rows and
    is broadcast (one name per id is kept, the smallest)."""
    names = tags.groupBy("tag_id").agg(F.min("tag").alias("tag"))
    return (scores.join(F.broadcast(names), "tag_id", "left")
            .select("movie_id", "tag_id", "tag", "relevance"))


def ingest_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_genome(read_table(spark, data_dir, "genome_scores"),
                       read_table(spark, data_dir, "genome_tags"))


def explode_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both factor tables, one row per vector element, sides kept apart."""
    return (explode_vectors(read_table(spark, data_dir, "user_factors"), "user")
            .unionByName(explode_vectors(read_table(spark, data_dir, "item_factors"), "item")))


def run_catalog_ingest(spark: SparkSession, raw_dir: str, out_dir: str,
                       mode: str = "errorifexists") -> DataFrame:
    """Ingest job: read movies, links, tags and the genome under declared
    schemas, write the decoded tables under ``out_dir``, and return the
    genome movies that fail the one-score-per-tag check."""
    src = raw_dir.rstrip("/")
    movies = read_parquet_typed(spark, f"{src}/movies.parquet", MOVIES_SCHEMA)
    links = read_parquet_typed(spark, f"{src}/links.parquet", LINKS_SCHEMA)
    tags = read_parquet_typed(spark, f"{src}/tags.parquet", TAGS_SCHEMA)
    scores = read_parquet_typed(spark, f"{src}/genome_scores.parquet", GENOME_SCORES_SCHEMA)
    gtags = read_parquet_typed(spark, f"{src}/genome_tags.parquet", GENOME_TAGS_SCHEMA)
    write_table(decode_movies(movies), f"{out_dir}/movies", mode=mode)
    write_table(flag_links(links), f"{out_dir}/links", mode=mode)
    write_table(normalise_tags(tags), f"{out_dir}/tags", mode=mode)
    write_table(name_genome(scores, gtags), f"{out_dir}/genome", mode=mode)
    return genome_check(scores, gtags)


def read_model_factors(spark: SparkSession, model_dir: str) -> DataFrame:
    """Both sides of a saved model folder, each read from its own sub-folder."""
    return (explode_vectors(read_factors(spark, f"{model_dir}/userFactors"), "user")
            .unionByName(explode_vectors(read_factors(spark, f"{model_dir}/itemFactors"), "item")))


INGEST_MOVIES_SQL = r"""
SELECT movie_id, title,
  CASE WHEN regexp_matches(trim(title), '\(([0-9]{4})([-–][0-9]{4})?\)$')
       THEN regexp_extract(trim(title), '\(([0-9]{4})([-–][0-9]{4})?\)$', 1)::INTEGER END AS year,
  CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[]
       ELSE list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') END
    AS genre_list
FROM movies"""

INGEST_LINKS_SQL = """
SELECT l.movie_id, l.imdb_id, l.tmdb_id,
  CASE WHEN l.tmdb_id IS NULL THEN NULL ELSE s.c > 1 END AS tmdb_shared
FROM links l LEFT JOIN (SELECT tmdb_id, count(*) AS c FROM links WHERE tmdb_id IS NOT NULL
                        GROUP BY tmdb_id) s USING (tmdb_id)"""

INGEST_GENOME_SQL = """
SELECT s.movie_id, s.tag_id, t.tag, s.relevance
FROM genome_scores s LEFT JOIN (SELECT tag_id, min(tag) AS tag FROM genome_tags GROUP BY tag_id) t
USING (tag_id)"""

EXPLODE_FACTORS_SQL = """
SELECT 'user' AS side, id, unnest(range(len(features)))::INTEGER AS position,
       len(features)::INTEGER AS dim, unnest(features)::DOUBLE AS value
FROM user_factors
UNION ALL
SELECT 'item', id, unnest(range(len(features)))::INTEGER, len(features)::INTEGER,
       unnest(features)::DOUBLE
FROM item_factors"""

INGEST_TAGS_SQL = r"""
WITH t AS (
  SELECT user_id, movie_id, ts,
         trim(regexp_replace(lower(nfc_normalize(tag)), '\s+', ' ', 'g')) AS tag_norm
  FROM tags WHERE tag IS NOT NULL)
SELECT user_id, movie_id, tag_norm, min(ts) AS ts, count(*) AS n_rows
FROM t WHERE tag_norm <> '' GROUP BY user_id, movie_id, tag_norm"""


def genome_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genome movies without exactly one in-range score per genome tag."""
    return genome_check(read_table(spark, data_dir, "genome_scores"),
                        read_table(spark, data_dir, "genome_tags"))


GENOME_CHECK_FAILURES_SQL = """
WITH t AS (SELECT DISTINCT tag_id FROM genome_tags),
per AS (
  SELECT s.movie_id, count(*) AS n_rows,
         count(DISTINCT CASE WHEN s.tag_id IN (SELECT tag_id FROM t) THEN s.tag_id END) AS n_tags,
         count(*) FILTER (WHERE s.relevance IS NULL OR s.relevance < 0 OR s.relevance > 1
                          OR isnan(s.relevance)) AS n_out_of_range
  FROM genome_scores s GROUP BY s.movie_id)
SELECT movie_id, n_rows, n_tags, n_out_of_range, (SELECT count(*) FROM t) AS expected FROM per
WHERE n_rows <> (SELECT count(*) FROM t) OR n_tags <> (SELECT count(*) FROM t) OR n_out_of_range > 0"""
