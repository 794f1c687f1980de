import os

import pytest
from pyspark.sql import functions as F

from reclift.functions.columns import genre_list, release_year
from reclift.operators.ratings import current_ratings, quarantined_ratings
from reclift.operators.split import label_random_split, label_temporal_split
from reclift.plans.common import input_version
from reclift.sources.tables import read_csv_typed

RAW = "user_id long, movie_id long, rating double, ts long"


def test_temporal_split_hand_case(spark):
    rows = [(1, i, 3.0, i) for i in range(1, 11)]          # holds out 8, 9, 10 -> val
    rows += [(2, i, 3.0, i) for i in range(1, 4)]          # nothing held out, still a val place
    rows += [(5, i, 3.0, 7) for i in range(1, 5)]          # all tied: movie 1 held out -> test
    rows += [(8, i, 3.0, i) for i in range(1, 8)]          # 6, 7 -> test
    rows += [(9, 1, 3.0, 1)]
    df = spark.createDataFrame(rows, RAW)
    lab = {(r["user_id"], r["movie_id"]): r["split"] for r in label_temporal_split(df).collect()}
    assert sorted(k for k, v in lab.items() if v == "val") == [(1, 8), (1, 9), (1, 10)]
    assert sorted(k for k, v in lab.items() if v == "test") == [(5, 1), (8, 6), (8, 7)]
    assert sum(v == "train" for v in lab.values()) == 19


def test_current_ratings_rules(spark):
    rows = [(1, 1, 4.0, 10), (1, 1, 4.0, 10),            # exact repeat counts once
            (1, 1, 2.0, 20),                              # newer re-rating wins
            (1, 1, 5.0, 30_000_000_000),                  # milliseconds: invalid, never wins
            (1, 2, 3.0, 5), (1, 2, 3.5, 5),               # same ts: greater rating wins
            (1, 3, 3.71, 5), (1, 3, None, 9), (1, 3, 6.0, 1), (2, 4, 1.0, None)]
    df = spark.createDataFrame(rows, RAW)
    got = {(r["user_id"], r["movie_id"]): (r["rating"], r["ts"]) for r in current_ratings(df).collect()}
    assert got == {(1, 1): (2.0, 20), (1, 2): (3.5, 5)}
    reasons = sorted(r["reason"] for r in quarantined_ratings(df).collect())
    assert reasons == ["rating_null", "rating_range", "rating_step", "ts_null", "ts_range"]
    twice = current_ratings(df.unionAll(df)).collect()
    assert sorted(twice) == sorted(current_ratings(df).collect())


def test_csv_doubled_quotes_and_title_decoding(spark, tmp_path):
    path = tmp_path / "movies.csv"
    path.write_text('movieId,title,genres\n1,"Say ""Hi"", Ann (1999)",Drama\n'
                    '2,"Pale Bridge, The (2004–2007) ",Drama| Crime |\n'
                    '3,Untitled (Alt (1980) title),(no genres listed)\n', encoding="utf-8")
    df = read_csv_typed(spark, str(path), "movie_id long, title string, genres string")
    rows = {r["movie_id"]: r for r in df.select("movie_id", "title", release_year().alias("year"),
                                                genre_list().alias("g")).collect()}
    assert rows[1]["title"] == 'Say "Hi", Ann (1999)' and rows[1]["year"] == 1999
    assert rows[2]["year"] == 2004 and rows[2]["g"] == ["Drama", "Crime"]
    assert rows[3]["year"] is None and rows[3]["g"] == []


def test_random_split_is_stable_and_balanced(spark):
    base = spark.range(0, 200_000).select((F.col("id") % 997).alias("user_id"),
                                          (F.col("id") / 997).cast("long").alias("movie_id"),
                                          F.lit(3.0).alias("rating"), F.lit(1).cast("long").alias("ts"))
    a = label_random_split(base, 0.2, seed=5)
    b = label_random_split(base.repartition(13).orderBy(F.rand()), 0.2, seed=5)
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.01
    other = label_random_split(base, 0.2, seed=6)
    assert other.exceptAll(a).count() > 0


def test_profiles_keep_all_null_columns(spark):
    from reclift.operators import profile as PR
    df = spark.createDataFrame([(1, None, None), (2, None, None)], "id long, x double, t string")
    num = PR.describe_numeric(PR.long_values([("t1", df, "x")], "double"),
                              PR.column_keys(spark, [("t1", "x")])).first()
    assert num["n"] == 0 and num["mean"] is None and num["q50"] is None
    txt = PR.describe_text(PR.long_values([("t1", df, "t")], "string"),
                           PR.column_keys(spark, [("t1", "t")])).first()
    assert (txt["n"], txt["n_distinct"], txt["top"], txt["freq"]) == (0, 0, None, None)
    vals = spark.createDataFrame([("t1", "c", "b"), ("t1", "c", "a"), ("t1", "c", "b"),
                                  ("t1", "c", "a"), ("t1", "c", "c"), ("t1", "c", None)],
                                 "table_name string, column_name string, value string")
    row = PR.describe_text(vals, PR.column_keys(spark, [("t1", "c")])).first()
    assert (row["n"], row["n_distinct"], row["top"], row["freq"]) == (5, 3, "a", 2)


def test_csv_export_refuses_existing_folder(spark, tmp_path):
    from reclift.sources.sinks import write_csv_rows
    df = spark.createDataFrame([(1, 1, 10, 0.5)], "user_id long, rank int, movie_id long, score double")
    path = str(tmp_path / "recs")
    write_csv_rows(df, path)
    with pytest.raises(Exception):
        write_csv_rows(df, path)
    write_csv_rows(df, path, overwrite=True)
    back = read_csv_typed(spark, path, "user_id long, rank int, movie_id long, score double")
    assert [tuple(r) for r in back.collect()] == [(1, 1, 10, 0.5)]


def test_rewritten_subfolder_is_noticed(spark, tmp_path):
    table, part = tmp_path / "ratings.parquet", tmp_path / "ratings.parquet" / "year=2001"
    part.mkdir(parents=True)
    (part / "a").write_bytes(b"old")
    before = input_version(spark, str(table))
    assert input_version(spark, str(table)) == before
    (part / "a").write_bytes(b"new")                                             # same size and number of files
    os.utime(part / "a", (1e9, 1e9))
    assert input_version(spark, str(table)) != before
