"""Summaries of users and movie factors; the small tables are made up."""

import collections

import numpy as np
import pytest
from reclift.plans import user_analysis as UA
from reclift.plans.common import current
from tests.oracle import assert_same


def test_genre_errors_match_sql(spark, sf001):
    assert_same(UA.genre_error_profile(spark, sf001), sf001, UA.GENRE_ERROR_PROFILE_SQL)


def test_genre_errors_by_hand(spark):
    # eleven users: two are the worst tenth, rounded up; users 1 and 2 tie for the second place
    scored = spark.createDataFrame([(0, 1, 3.0), (1, 1, -2.0), (2, 2, 2.0)] + [(u, 3, 0.5) for u in range(3, 11)],
                                   "user_id long, movie_id long, error double")
    history = spark.createDataFrame([(0, 2), (0, 9), (1, 1), (2, 1), (50, 1)], "user_id long, movie_id long")
    movies = spark.createDataFrame([(1, "War|Drama|War"), (2, "(no genres listed)"), (3, "Drama")], "movie_id long, genres string")
    rows = {(r.user_group, r.genre): tuple(r)[2:] for r in UA.genre_errors(scored, history, movies).collect()}
    assert rows == {("worst", "War"): (1, 1 / 3, 2, 0.5, 6.5 ** 0.5), ("worst", "Drama"): (1, 1 / 3, 2, 0.5, 6.5 ** 0.5),
                    ("worst", None): (2, 2 / 3, 0, None, None), ("rest", "War"): (1, 1.0, 0, None, None),
                    ("rest", "Drama"): (1, 1.0, 8, 0.5, 0.5), ("rest", None): (0, 0.0, 1, 2.0, 2.0)}


def test_cluster_trends_keep_their_laws(spark, sf001, tmp_path):
    found = UA.user_cluster_trends(spark, sf001, out_dir=f"{tmp_path}/clusters").toPandas()
    users = spark.read.parquet(f"{sf001}/user_factors.parquet").toPandas()
    written = spark.read.parquet(f"{tmp_path}/clusters").toPandas()
    vectors = np.stack(users["features"].to_numpy()).astype(float)
    per_cluster = found.drop_duplicates("cluster")
    assert sorted(written.user_id) == sorted(users.id) and per_cluster.n_users.sum() == len(users)
    everyone = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).mean()
    assert (per_cluster.spread * per_cluster.n_users).sum() / len(users) <= 0.9 * everyone
    ratings = current(spark, sf001).toPandas()
    ratings = ratings[ratings.user_id.isin(users.id)].merge(written, on="user_id")
    genres = {r.movie_id: set(r.genres.split("|")) - {"(no genres listed)"} or {None}
              for r in spark.read.parquet(f"{sf001}/movies.parquet").collect()}
    counts = collections.Counter((c, g) for c, m in zip(ratings.cluster, ratings.movie_id) for g in genres.get(m, {None}))
    rated = found[found.n_ratings > 0]
    assert {(c, g if isinstance(g, str) else None): n for c, g, n in zip(rated.cluster, rated.genre, rated.n_ratings)} == counts
    size, total = ratings.groupby("cluster").size(), len(ratings)
    for row in rated.sample(20, random_state=1).itertuples():
        genre = row.genre if isinstance(row.genre, str) else None
        overall = sum(n for (_, g), n in counts.items() if g == genre) / total
        assert row.share == pytest.approx(row.n_ratings / size[row.cluster]) and row.lift == pytest.approx(row.share / overall)


def test_cluster_without_ratings_has_one_row(spark):
    clusters = spark.createDataFrame([(1, 0, 1.0), (2, 1, 3.0)], "user_id long, cluster int, distance double")
    ratings = spark.createDataFrame([(1, 5, 4.0), (9, 5, 1.0)], "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([], "movie_id long, genres string")
    rows = sorted(tuple(r) for r in UA.cluster_genres(clusters, ratings, movies).collect())
    assert rows == [(0, 1, 1.0, None, 1, 4.0, 1.0, 1.0), (1, 1, 3.0, None, 0, None, None, None)]
