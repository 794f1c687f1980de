"""Who the saved factors serve badly, and which genres groups of users prefer."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclift.functions.columns import genre_list, squared_distance
from reclift.operators.ordering import ordered_positions
from reclift.plans.common import TEMPORAL_SPLIT_CTE, current, labelled
from reclift.plans.factor_models import predict_from_factors
from reclift.session import fresh_dir, stored
from reclift.sources.tables import read_table


def with_genres(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """``rows`` (movie_id, ...) once per distinct genre of the movie; null without one."""
    genres = movies.select("movie_id", F.array_distinct(genre_list("genres")).alias("genres"))
    return rows.join(genres, "movie_id", "left").withColumn("genre", F.explode_outer("genres")).drop("genres")


def split_off_worst(scored: DataFrame, share: int = 10) -> DataFrame:
    """``user_id, user_group``: the ``1 / share`` of users with the greatest error, rounded up, are ``worst``.

    ``scored`` has user_id and error. Users of equal error go by ascending id.
    """
    per_user = scored.groupBy("user_id").agg(F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))
    placed = ordered_positions(per_user, [], [F.col("rmse").desc(), F.col("user_id")], total_col="n")
    worst = F.col("pos") < F.ceil(F.col("n") / share)
    return placed.select("user_id", F.when(worst, "worst").otherwise("rest").alias("user_group"))


def genre_errors(scored: DataFrame, history: DataFrame, movies: DataFrame) -> DataFrame:
    """What the worst-predicted tenth of users watch, and how far predictions are off, by genre.

    ``scored`` has user_id, movie_id and error, ``history`` user_id and movie_id.
    """
    groups = stored(split_off_worst(scored), "user-groups")
    past = history.join(groups, "user_id").select("user_group", "movie_id")
    sizes = past.groupBy("user_group").agg(F.count(F.lit(1)).alias("n_history"))
    watched = with_genres(past, movies).groupBy("user_group", "genre").agg(F.count(F.lit(1)).alias("n_train"))
    missed = (with_genres(scored.join(groups, "user_id").select("user_group", "movie_id", "error"), movies)
              .groupBy("user_group", "genre").agg(F.count(F.lit(1)).alias("n_scored"), F.avg("error").alias("mean_error"),
                                                  F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse")))
    both = watched.withColumnsRenamed({"user_group": "g", "genre": "name"}).join(
        missed, F.col("user_group").eqNullSafe(F.col("g")) & F.col("genre").eqNullSafe(F.col("name")), "full")
    n_train = F.coalesce("n_train", F.lit(0))
    # a row that only has scored ratings has no genre of its own on the left, and the other way round
    return (both.select(F.coalesce("g", "user_group").alias("user_group"), F.coalesce("name", "genre").alias("genre"),
                        n_train.alias("n_train"), F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "mean_error", "rmse")
            .join(sizes, "user_group", "left")
            .select("user_group", "genre", "n_train",
                    F.when(F.col("n_history") > 0, F.col("n_train") / F.col("n_history")).alias("train_share"),
                    "n_scored", "mean_error", "rmse"))


def genre_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users whom the saved factors predict worst against all others: genres watched and errors made."""
    scored = stored(predict_from_factors(spark, data_dir).select(
        "user_id", "movie_id", (F.col("prediction") - F.col("rating")).alias("error")), "prediction-errors")
    history = labelled(spark, data_dir).where("split = 'train'")
    return genre_errors(scored, history, read_table(spark, data_dir, "movies"))


def cluster_users(users: DataFrame, k: int = 10, seed: int = 17) -> DataFrame:
    """``user_id, cluster, distance`` of users (id, features), the squared distance to their cluster's mean."""
    points = users.where("features is not null").select("id", "features", array_to_vector(
        F.col("features").cast("array<double>")).alias("point"))
    if points.isEmpty():
        return users.sparkSession.createDataFrame([], "user_id long, cluster int, distance double")
    model = KMeans(k=k, seed=seed, featuresCol="point", predictionCol="cluster").fit(points)
    assigned = stored(model.transform(points).select(F.col("id").alias("user_id"), "cluster", "features"), "assigned-users")
    centres = (assigned.select("cluster", F.posexplode("features").alias("position", "value"))
               .groupBy("cluster", "position").agg(F.avg(F.col("value").cast("double")).alias("mean"))
               .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("position", "mean"))).alias("means"))
               .select("cluster", F.col("means.mean").alias("centre")))
    return assigned.join(F.broadcast(centres), "cluster").select(
        "user_id", "cluster", squared_distance("features", "centre").alias("distance"))


def cluster_genres(clusters: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Genres that each cluster of users (user_id, cluster, distance) rates, against all of them."""
    users = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_users"), F.avg("distance").alias("spread"))
    rows = ratings.join(clusters.select("user_id", "cluster"), "user_id").select("cluster", "movie_id", "rating")
    # few rows from here on: clusters times movies, then clusters times genres
    per_movie = stored(rows.groupBy("cluster", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum")),
                       "cluster-movies")
    sizes = per_movie.groupBy("cluster").agg(F.sum("n").alias("n_cluster"))
    total = per_movie.agg(F.sum("n")).scalar()
    genres = stored(with_genres(per_movie, movies).groupBy("cluster", "genre").agg(
        F.sum("n").alias("n_ratings"), F.sum("sum").alias("sum")), "cluster-genres")
    every = genres.groupBy(F.col("genre").alias("name")).agg(F.sum("n_ratings").alias("n_genre"))
    share = F.col("n_ratings") / F.col("n_cluster")
    rated = genres.join(sizes, "cluster").join(every, F.col("genre").eqNullSafe(F.col("name"))).select(
        "cluster", "genre", "n_ratings", (F.col("sum") / F.col("n_ratings")).alias("mean_rating"), share.alias("share"),
        (share / (F.col("n_genre") / total)).alias("lift"))
    return users.join(rated, "cluster", "left").select(
        "cluster", "n_users", "spread", "genre", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating",
        "share", "lift")


def user_cluster_trends(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 17, out_dir: str | None = None) -> DataFrame:
    """Clusters of users by their saved factors, and the genres each watches more and rates higher than all.

    Writes every user's cluster to the new folder ``out_dir``, by default in the shared work folder.
    """
    path = out_dir or fresh_dir(spark, "user-clusters")
    cluster_users(read_table(spark, data_dir, "user_factors"), k, seed).write.parquet(path)
    return cluster_genres(spark.read.parquet(path), current(spark, data_dir), read_table(spark, data_dir, "movies"))


# Distinct trimmed genres of each movie, and one null for a movie without any.
_GENRES_CTE = """
parts AS (SELECT movie_id, trim(unnest(string_split(genres, '|'))) AS genre FROM movies
          WHERE genres <> '(no genres listed)'),
named AS (SELECT DISTINCT movie_id, genre FROM parts WHERE genre <> '')"""

GENRE_ERROR_PROFILE_SQL = "WITH " + TEMPORAL_SPLIT_CTE + "," + _GENRES_CTE + """,
scored AS (
  SELECT l.user_id, l.movie_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) - l.rating AS error
  FROM labelled l JOIN user_factors u ON u.id = l.user_id JOIN item_factors i ON i.id = l.movie_id
  WHERE l.split IN ('val', 'test')),
groups AS (
  SELECT user_id, CASE WHEN row_number() OVER (ORDER BY sqrt(avg(error * error)) DESC, user_id)
                            <= ceil(count(*) OVER () / 10) THEN 'worst' ELSE 'rest' END AS user_group
  FROM scored GROUP BY user_id),
past AS (SELECT g.user_group, n.genre, count(*) AS n FROM labelled l JOIN groups g USING (user_id)
         LEFT JOIN named n USING (movie_id) WHERE l.split = 'train' GROUP BY ALL),
sizes AS (SELECT g.user_group, count(*) AS n FROM labelled l JOIN groups g USING (user_id)
          WHERE l.split = 'train' GROUP BY ALL),
missed AS (SELECT g.user_group, n.genre, count(*) AS n, avg(error) AS mean_error, sqrt(avg(error * error)) AS rmse
           FROM scored s JOIN groups g USING (user_id) LEFT JOIN named n USING (movie_id) GROUP BY ALL),
keys AS (SELECT user_group, genre FROM past UNION SELECT user_group, genre FROM missed)
SELECT k.user_group, k.genre, coalesce(p.n, 0) AS n_train, coalesce(p.n, 0) / z.n AS train_share,
       coalesce(m.n, 0) AS n_scored, m.mean_error, m.rmse
FROM keys k LEFT JOIN sizes z USING (user_group)
LEFT JOIN past p ON p.user_group = k.user_group AND p.genre IS NOT DISTINCT FROM k.genre
LEFT JOIN missed m ON m.user_group = k.user_group AND m.genre IS NOT DISTINCT FROM k.genre"""
