import time
from pathlib import Path

from pyspark.sql import functions as F

from reclift.functions.columns import hit_flags
from reclift.operators.profile import null_rows
from reclift.operators.vectors import pack_columns, vector_columns
from reclift.session import stored
from reclift.sources.tables import read_csv_inferred, register_views


def test_register_views_and_null_rows(spark, odd_dir):
    names = register_views(spark, odd_dir, ["links", "ratings"])
    assert names == ["links", "ratings"]
    n_sql = spark.sql("SELECT count(*) FROM links WHERE tmdb_id IS NULL").first()[0]
    assert null_rows(spark.table("links"), "tmdb_id").count() == n_sql
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 1.0)], "id long, v double")
    assert sorted(r["id"] for r in null_rows(df, "v").collect()) == [1, 2]


def test_vector_columns_round_trip(spark, sf001):
    items = spark.read.parquet(f"{sf001}/item_factors.parquet")
    wide = vector_columns(items)
    assert len(wide.columns) == 17
    back = pack_columns(wide, 16)
    a = items.select("id", F.col("features").cast("array<double>").alias("features"))
    assert back.exceptAll(a).count() == 0 and a.exceptAll(back).count() == 0


def test_hit_flags_follow_the_list(spark):
    df = spark.createDataFrame([([3, 1, 3, 9], [1, 3]), ([5], []), ([], [1])], "predicted array<int>, truth array<int>")
    assert [r[0] for r in df.select(hit_flags("predicted", "truth")).collect()] == [[True, True, True, False], [False], []]


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "movies.csv").write_text('movie_id,title,score\n1,"A ""quoted"" title, The",2.5\n2,Plain,\n')
    found = read_csv_inferred(spark, str(tmp_path / "movies.csv"))
    assert [kind for _, kind in found.dtypes] == ["int", "string", "double"]
    assert [tuple(r) for r in found.orderBy("movie_id").collect()] == [(1, 'A "quoted" title, The', 2.5), (2, "Plain", None)]


def test_stored_tables_leave_no_shuffle_files(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)

    def shuffled():
        return {p for p in Path(spark.conf.get("spark.local.dir")).rglob("shuffle_*.data")}

    old = shuffled()
    table = stored(spark.range(20_000).repartition(4, "id"), "numbers")
    deadline = time.time() + 20
    while shuffled() - old and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - old
    assert table.count() == 20_000 and spark.conf.get(name) == before
