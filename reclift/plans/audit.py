"""Checks of a dataset release against its documentation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.functions.columns import GENRES, NO_GENRES, release_year
from reclift.session import fresh_dir
from reclift.sources.tables import read_table

#: Rule -> the table whose rows it checks.
RULES = {
    "ratings_movie": "ratings", "tags_movie": "tags", "links_movie": "links", "genome_movie": "genome_scores",
    "genome_tag": "genome_scores", "tags_user": "tags", "movies_link": "movies", "movies_active": "movies",
    "movies_year": "movies", "movies_genres": "movies",
}
FAILURES_SCHEMA = "source_table string, row string, rule string"


def without_partner(rows: DataFrame, column: str, *others: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is in none of ``others``, each of which has that column."""
    known = reduce(DataFrame.unionByName, [o.select(F.col(column).alias("known")).distinct() for o in others])
    return rows.join(known, F.col(column) == F.col("known"), "left_anti")


def has_only_known_genres(genres: Column) -> Column:
    """Whether genres are missing by declaration, or each part is one of the catalogue's, letter by letter."""
    return (genres == NO_GENRES) | F.forall(F.split(genres, r"\|"), lambda g: g.isin(*GENRES))


def failing_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that break each rule, repeated rows each time."""
    ratings, tags, movies, links, genome = (tables[t] for t in ("ratings", "tags", "movies", "links", "genome_scores"))
    return {
        "ratings_movie": without_partner(ratings, "movie_id", movies),
        "tags_movie": without_partner(tags, "movie_id", movies),
        "links_movie": without_partner(links, "movie_id", movies),
        "genome_movie": without_partner(genome, "movie_id", movies),
        "genome_tag": without_partner(genome, "tag_id", tables["genome_tags"]),
        "tags_user": without_partner(tags, "user_id", ratings),
        "movies_link": without_partner(movies, "movie_id", links),
        "movies_active": without_partner(movies, "movie_id", ratings, tags),
        "movies_year": movies.where(release_year("title").isNull()),
        "movies_genres": movies.where(~F.coalesce(has_only_known_genres(F.col("genres")), F.lit(False))),
    }


def audit_release(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows checked and failed for each rule of the dataset's documentation.

    Every failing row is written to the new folder ``out_dir`` (by default in the
    shared work folder), as JSON with its table, in one subfolder for each rule.
    """
    path = out_dir or fresh_dir(spark, "audit")
    tables = {name: read_table(spark, data_dir, name) for name in {*RULES.values(), "genome_tags"}}
    failures = [rows.select(F.lit(RULES[rule]).alias("source_table"), F.to_json(F.struct(*rows.columns)).alias("row"),
                            F.lit(rule).alias("rule")) for rule, rows in failing_rows(tables).items()]
    reduce(DataFrame.unionByName, failures).write.partitionBy("rule").parquet(path)
    failed = (spark.read.schema(FAILURES_SCHEMA).parquet(path).groupBy(F.col("rule").alias("broken"))
              .agg(F.count(F.lit(1)).alias("n_failed")))
    sizes = reduce(DataFrame.unionByName, [tables[t].agg(F.lit(t).alias("source_table"), F.count(F.lit(1)).alias("n_checked"))
                                           for t in sorted(set(RULES.values()))])
    rules = spark.createDataFrame(list(RULES.items()), "rule string, source_table string")
    return (rules.join(sizes, "source_table").join(failed, F.col("rule") == F.col("broken"), "left")
            .select("rule", "n_checked", F.coalesce("n_failed", F.lit(0)).alias("n_failed")))


_MISSING = "(SELECT count(*) FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{key} = t.{key}))"


def _missing(rule: str, table: str, other: str, key: str = "movie_id") -> str:
    return (f"SELECT '{rule}' AS rule, (SELECT count(*) FROM {table}) AS n_checked, "
            f"{_MISSING.format(table=table, other=other, key=key)} AS n_failed")


AUDIT_RELEASE_SQL = "\nUNION ALL ".join([
    _missing("ratings_movie", "ratings", "movies"), _missing("tags_movie", "tags", "movies"),
    _missing("links_movie", "links", "movies"), _missing("genome_movie", "genome_scores", "movies"),
    _missing("genome_tag", "genome_scores", "genome_tags", "tag_id"), _missing("tags_user", "tags", "ratings", "user_id"),
    _missing("movies_link", "movies", "links"),
    _missing("movies_active", "movies", "(SELECT movie_id FROM ratings UNION SELECT movie_id FROM tags)"),
    r"""SELECT 'movies_year', count(*), count(*) FILTER (NOT regexp_matches(
          regexp_replace(title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '\([0-9]{4}([-–][0-9]{4})?\)$')) FROM movies""",
    f"""SELECT 'movies_genres', count(*), count(*) FILTER (genres <> '{NO_GENRES}' AND len(list_filter(
          string_split(genres, '|'), lambda g: g NOT IN ({', '.join("'" + g.replace("'", "''") + "'" for g in GENRES)}))) > 0)
        FROM movies"""])
