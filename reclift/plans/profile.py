"""Profiling jobs over the raw input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reclift.operators import profile as PR
from reclift.sources.tables import SCHEMAS, read_table

NUMERIC_COLUMNS = [("ratings", "rating"), ("ratings", "ts"), ("tags", "ts"),
                   ("genome_scores", "relevance"), ("links", "tmdb_id")]
TEXT_COLUMNS = [("movies", "title"), ("movies", "genres"), ("tags", "tag"),
                ("links", "imdb_id"), ("genome_tags", "tag")]
DISTINCT_COLUMNS = [("ratings", "user_id"), ("ratings", "movie_id"), ("tags", "user_id"),
                    ("tags", "movie_id"), ("tags", "tag"), ("genome_scores", "movie_id")]
PREVIEW_ORDER = {"ratings": ["user_id", "movie_id", "ts"], "movies": ["movie_id"],
                 "links": ["movie_id"], "tags": ["user_id", "movie_id", "ts", "tag"],
                 "genome_scores": ["movie_id", "tag_id"], "genome_tags": ["tag_id"],
                 "user_factors": ["id"], "item_factors": ["id"]}


def _sources(spark, data_dir, cols):
    return [(t, read_table(spark, data_dir, t), c) for t, c in cols]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.describe_numeric(PR.long_values(_sources(spark, data_dir, NUMERIC_COLUMNS), "double"),
                               PR.column_keys(spark, NUMERIC_COLUMNS))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.describe_text(PR.long_values(_sources(spark, data_dir, TEXT_COLUMNS), "string"),
                            PR.column_keys(spark, TEXT_COLUMNS))


def title_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = read_table(spark, data_dir, "movies")
    return (movies.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count(F.lit(1)).alias("n")))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [PR.null_counts(t, read_table(spark, data_dir, t)) for t in SCHEMAS]
    return reduce(DataFrame.unionByName, parts)


def movies_missing_tmdb(spark: SparkSession, data_dir: str) -> DataFrame:
    links = read_table(spark, data_dir, "links").where(F.col("tmdb_id").isNull())
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return links.join(movies, "movie_id", "left").select("movie_id", "imdb_id", "title")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    values = PR.long_values(_sources(spark, data_dir, DISTINCT_COLUMNS), "string")
    return PR.distinct_counts(values, PR.column_keys(spark, DISTINCT_COLUMNS))


def inspect_datasets(spark: SparkSession, data_dir: str, preview_rows: int = 5,
                     top_values: int = 5) -> DataFrame:
    """One inspection report of every input table as long rows
    ``section, table_name, column_name, item, value`` (values as text):
    row counts, previews, numeric and text summaries, the most frequent
    values of each text column, and missing values."""
    def rows(section, df, table, column, item, value):
        return df.select(F.lit(section).alias("section"), table.alias("table_name"),
                         column.alias("column_name"), item.cast("string").alias("item"),
                         value.cast("string").alias("value"))

    parts = []
    for name in SCHEMAS:
        df = read_table(spark, data_dir, name)
        prev = PR.preview(df, preview_rows, PREVIEW_ORDER[name])
        parts.append(rows("preview", prev, F.lit(name), F.lit(None).cast("string"),
                          F.lit("row"), F.col("row")))
    nulls = null_counts(spark, data_dir)
    counts = nulls.select("table_name", "n_rows").distinct()
    parts.append(rows("rows", counts, F.col("table_name"), F.lit(None).cast("string"),
                      F.lit("n_rows"), F.col("n_rows")))
    parts.append(rows("missing", nulls, F.col("table_name"), F.col("column_name"),
                      F.lit("n_null"), F.col("n_null")))
    num = describe_numeric(spark, data_dir)
    for stat in ["n", "mean", "std", "min", "q25", "q50", "q75", "max"]:
        parts.append(rows("numeric", num, F.col("table_name"), F.col("column_name"),
                          F.lit(stat), F.col(stat)))
    txt = describe_text(spark, data_dir)
    for stat in ["n", "n_distinct", "top", "freq"]:
        parts.append(rows("text", txt, F.col("table_name"), F.col("column_name"),
                          F.lit(stat), F.col(stat)))
    vc = PR.value_counts(PR.long_values(_sources(spark, data_dir, TEXT_COLUMNS), "string"))
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("n").desc(), F.col("value"))
    top = vc.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_values)
    parts.append(rows("top_values", top, F.col("table_name"), F.col("column_name"),
                      F.col("value"), F.col("n")))
    return reduce(DataFrame.unionByName, parts)


DESCRIBE_NUMERIC_SQL = """
WITH v AS (
  SELECT 'ratings' AS table_name, 'rating' AS column_name, rating::DOUBLE AS value FROM ratings
  UNION ALL SELECT 'ratings', 'ts', ts::DOUBLE FROM ratings
  UNION ALL SELECT 'tags', 'ts', ts::DOUBLE FROM tags
  UNION ALL SELECT 'genome_scores', 'relevance', relevance FROM genome_scores
  UNION ALL SELECT 'links', 'tmdb_id', tmdb_id::DOUBLE FROM links),
c AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value)),
m AS (SELECT table_name, column_name, count(*) AS n,
             (sum(value::DECIMAL(38, 8)) / count(*))::DOUBLE AS mean FROM c GROUP BY ALL),
keys AS (SELECT * FROM (VALUES ('ratings', 'rating'), ('ratings', 'ts'), ('tags', 'ts'),
          ('genome_scores', 'relevance'), ('links', 'tmdb_id')) k(table_name, column_name)),
s AS (
  SELECT table_name, column_name, m.n, m.mean,
         CASE WHEN m.n >= 2 THEN sqrt(sum((value - m.mean) * (value - m.mean)) / (m.n - 1)) END AS std,
         min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
         quantile_cont(value, 0.75) AS q75, max(value) AS max
  FROM c JOIN m USING (table_name, column_name) GROUP BY table_name, column_name, m.n, m.mean)
SELECT table_name, column_name, coalesce(s.n, 0) AS n, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max
FROM keys LEFT JOIN s USING (table_name, column_name)"""

DESCRIBE_TEXT_SQL = """
WITH v AS (
  SELECT 'movies' AS table_name, 'title' AS column_name, title AS value FROM movies
  UNION ALL SELECT 'movies', 'genres', genres FROM movies
  UNION ALL SELECT 'tags', 'tag', tag FROM tags
  UNION ALL SELECT 'links', 'imdb_id', imdb_id FROM links
  UNION ALL SELECT 'genome_tags', 'tag', tag FROM genome_tags),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL
      GROUP BY ALL),
keys AS (SELECT * FROM (VALUES ('movies', 'title'), ('movies', 'genres'), ('tags', 'tag'),
          ('links', 'imdb_id'), ('genome_tags', 'tag')) k(table_name, column_name)),
s AS (SELECT table_name, column_name, sum(n)::BIGINT AS n, count(*) AS n_distinct,
             arg_min(value, (-n, encode(value))) AS top, max(n) AS freq
      FROM c GROUP BY table_name, column_name)
SELECT table_name, column_name, coalesce(s.n, 0)::BIGINT AS n, coalesce(s.n_distinct, 0) AS n_distinct,
       s.top, s.freq
FROM keys LEFT JOIN s USING (table_name, column_name)"""

TITLE_VALUE_COUNTS_SQL = """
SELECT title, count(*) AS n FROM movies WHERE title IS NOT NULL GROUP BY title"""

MOVIES_MISSING_TMDB_SQL = """
SELECT l.movie_id, l.imdb_id, m.title FROM links l LEFT JOIN movies m USING (movie_id)
WHERE l.tmdb_id IS NULL"""

DISTINCT_COUNTS_SQL = """
SELECT 'ratings' AS table_name, 'user_id' AS column_name, count(DISTINCT user_id) AS n_distinct FROM ratings
UNION ALL SELECT 'ratings', 'movie_id', count(DISTINCT movie_id) FROM ratings
UNION ALL SELECT 'tags', 'user_id', count(DISTINCT user_id) FROM tags
UNION ALL SELECT 'tags', 'movie_id', count(DISTINCT movie_id) FROM tags
UNION ALL SELECT 'tags', 'tag', count(DISTINCT tag) FROM tags
UNION ALL SELECT 'genome_scores', 'movie_id', count(DISTINCT movie_id) FROM genome_scores"""


def _null_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            cond = f"{f.name} IS NULL"
            if f.dataType.typeName() in ("double", "float"):
                cond += f" OR isnan({f.name})"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"count(*) AS n_rows, count(*) FILTER (WHERE {cond}) AS n_null FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_SQL = _null_sql()
