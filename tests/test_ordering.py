import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reclift.operators.ordering import dense_index, exact_quantiles, ordered_positions


def _brute(rows, key, order_key):
    groups = {}
    for r in rows:
        groups.setdefault(r[key], []).append(r)
    out = {}
    for g, rs in groups.items():
        rs = sorted(rs, key=order_key)
        for i, r in enumerate(rs):
            out[r["id"]] = (i, len(rs))
    return out


def test_positions_match_brute_force_with_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(5000):
        # group 1 holds about a third of the rows; ts ties are common
        g = 1 if rnd.random() < 0.35 else rnd.randint(2, 60)
        rows.append({"id": i, "g": g, "ts": rnd.randint(0, 50)})
    df = spark.createDataFrame(rows, "id long, g long, ts long")
    got = ordered_positions(df, ["g"], [F.col("ts").desc(), F.col("id").asc()],
                            num_partitions=13)
    res = {r["id"]: (r["pos"], r["group_total"]) for r in got.collect()}
    want = _brute(rows, "g", lambda r: (-r["ts"], r["id"]))
    assert res == want


def test_positions_global_and_weights(spark):
    df = spark.createDataFrame([(v, w) for v, w in [(5, 2), (1, 1), (3, 4), (9, 1)]], "v long, w long")
    got = {r["v"]: (r["pos"], r["group_total"]) for r in
           ordered_positions(df, [], [F.col("v").asc()], weight="w", num_partitions=3).collect()}
    assert got == {1: (0, 8), 3: (1, 8), 5: (5, 8), 9: (7, 8)}


def test_positions_match_window_on_ratings(spark, sf001):
    r = (spark.read.parquet(f"{sf001}/ratings.parquet").where("ts is not null")
         .groupBy("user_id", "movie_id").agg(F.max("ts").alias("ts")))
    order = [F.col("ts").desc(), F.col("movie_id").asc()]
    got = ordered_positions(r, ["user_id"], order, num_partitions=7)
    w = Window.partitionBy("user_id").orderBy(*order)
    want = r.withColumn("pos", F.row_number().over(w) - 1).withColumn(
        "group_total", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    cols = ["user_id", "movie_id", "pos", "group_total"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_dense_index_is_gapless(spark):
    df = spark.createDataFrame([(x,) for x in [10, 3, 3, 99, 7, None]], "id long")
    got = sorted((r["id"], r["pos"]) for r in dense_index(df, "id", num_partitions=4).collect())
    assert got == [(3, 0), (7, 1), (10, 2), (99, 3)]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("a", None),
                                ("b", 7.0), ("b", float("nan"))], "g string, v double")
    got = {r["g"]: (r["q25"], r["q50"], r["q75"]) for r in
           exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert got == {"a": (1.75, 2.5, 3.25), "b": (7.0, 7.0, 7.0)}
