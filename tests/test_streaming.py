import tempfile

from pyspark.sql import functions as F

from reclift.plans import streams as PS
from reclift.plans.splits import ingest_ratings
from reclift.streaming import ratings as R
from reclift.streaming.merged import MergedRatings, runs_of
from tests.oracle import assert_same


def _same(a, b, cols):
    a, b = a.select(cols), b.select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_equals_batch_ingest(spark, odd_dir):
    _same(PS.stream_ratings_upsert(spark, odd_dir), ingest_ratings(spark, odd_dir),
          ["user_id", "movie_id", "rating", "ts", "rated_at"])


def test_popularity_and_tags_match_duckdb(spark, sf0001, odd_dir):
    assert_same(PS.stream_movie_popularity(spark, sf0001), sf0001, PS.STREAM_MOVIE_POPULARITY_SQL)
    assert_same(PS.stream_tag_counts(spark, odd_dir), odd_dir, PS.STREAM_TAG_COUNTS_SQL)


def test_restart_with_late_files_neither_loses_nor_doubles(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/ratings.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    # newest rows first, so older re-ratings arrive late in the second run
    cut = raw.approxQuantile("ts", [0.5], 0.0)[0]
    halves = raw.withColumn("_late", F.coalesce(F.col("ts") < cut, F.lit(True)))
    halves.where(~F.col("_late")).drop("_late").write.parquet(f"{src}/part=1")
    for q in R.run_ratings_upsert(spark, src, f"{work}/t", f"{work}/q", f"{work}/c",
                                  max_files_per_trigger=1):
        q.awaitTermination()
    pop = R.run_movie_popularity(spark, src, f"{work}/d", f"{work}/c2", max_files_per_trigger=1)
    pop.awaitTermination()
    halves.where(F.col("_late")).drop("_late").write.parquet(f"{src}/part=2")
    for q in R.run_ratings_upsert(spark, src, f"{work}/t", f"{work}/q", f"{work}/c",
                                  max_files_per_trigger=1):
        q.awaitTermination()
    R.run_movie_popularity(spark, src, f"{work}/d", f"{work}/c2", max_files_per_trigger=1).awaitTermination()
    _same(R.read_current_table(spark, f"{work}/t"), ingest_ratings(spark, sf0001),
          ["user_id", "movie_id", "rating", "ts"])
    got = R.read_movie_popularity(spark, f"{work}/d")
    assert_same(got, sf0001, PS.STREAM_MOVIE_POPULARITY_SQL)
    assert spark.read.parquet(f"{work}/q").count() == \
        raw.where("rating is null or ts is null or rating < 0.5 or rating > 5 or rating * 2 <> floor(rating * 2) "
                  "or ts < 0 or ts >= 10000000000").count()


def test_batches_are_merged_and_may_run_again(spark, tmp_path):
    assert runs_of(0) == [] and runs_of(7) == [(6, 6), (4, 5), (0, 3)] and runs_of(8) == [(0, 7)]
    table, want = MergedRatings(str(tmp_path)), {}
    for batch in range(6):
        rows = [(user, movie, (user * 7 + movie * 3 + batch * 5) % 11) for user in range(3) for movie in range(batch, batch + 2)]
        df = spark.createDataFrame(rows, "user_id long, movie_id long, version long")
        assert {(u, m): v for u, m, v in table.before(spark, batch).collect()} == want
        for _ in range(2 if batch in (2, 3) else 1):                             # as after a failure
            table.merge(df, batch)
        for user, movie, version in rows:
            want[user, movie] = max(version, want.get((user, movie), version))
    assert {(u, m): v for u, m, v in table.read(spark).collect()} == want
    assert table.n_batches(spark) == 6 and len(table.runs(spark)) == 2
