import numpy as np
import pytest
from reclift.operators import search as S
from reclift.operators.vectors import top_k_by_score
from reclift.plans.factor_models import exact_inner_product_top_k


def _vectors(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows],
                                 "id long, features array<float>")


def test_inner_product_order_is_not_cosine(spark):
    q = _vectors(spark, [(1, (1, 0))])
    items = _vectors(spark, [(1, (1, 0)), (2, (3, 4)), (3, (1, 5)), (4, (-1, 0))])
    got = [r["iid"] for r in top_k_by_score(q, items, 4).orderBy("rank").collect()]
    assert got == [2, 1, 3, 4]


def test_blocked_scoring_matches_numpy(spark):
    rng = np.random.default_rng(5)
    qs = [(i, rng.normal(size=4).round(2)) for i in range(57)]
    it = [(100 + i, rng.normal(size=4).round(1)) for i in range(83)]
    # duplicated vectors force score ties, broken by the smaller id
    it.append((999, it[0][1]))
    got = top_k_by_score(_vectors(spark, qs), _vectors(spark, it), 7,
                         query_block=10, item_block=16).collect()
    res = {}
    for r in got:
        res.setdefault(r["qid"], []).append((r["rank"], r["iid"]))
    imat = np.array([v for _, v in it], dtype=np.float32).astype(float)
    ids = np.array([i for i, _ in it])
    for qid, v in qs:
        s = imat @ np.asarray(v, dtype=np.float32).astype(float)
        order = sorted(range(len(ids)), key=lambda j: (-s[j], ids[j]))[:7]
        assert [i for _, i in sorted(res[qid])] == list(ids[order])


def test_exclusion_happens_before_the_cut(spark):
    q = _vectors(spark, [(1, (1, 0))])
    items = _vectors(spark, [(i, (10 - i, 0)) for i in range(1, 6)])
    ex = spark.createDataFrame([(1, 1), (1, 2)], "qid long, iid long")
    got = [r["iid"] for r in top_k_by_score(q, items, 3, exclude=ex).orderBy("rank").collect()]
    assert got == [3, 4, 5]


def test_zero_bits_reproduces_exact_search(spark, sf001):
    items = spark.read.parquet(f"{sf001}/item_factors.parquet")
    users = spark.read.parquet(f"{sf001}/user_factors.parquet").orderBy("id").limit(50)
    idx = S.build_hash_index(items, n_tables=2, n_bits=0)
    approx = S.hash_search(users, items, idx, 20)
    exact = top_k_by_score(users, items, 20)
    cols = ["qid", "rank", "iid"]
    assert approx.select(cols).exceptAll(exact.select(cols)).count() == 0
    assert exact.select(cols).exceptAll(approx.select(cols)).count() == 0


def test_more_tables_never_lower_recall(spark, sf001):
    items = spark.read.parquet(f"{sf001}/item_factors.parquet")
    users = spark.read.parquet(f"{sf001}/user_factors.parquet").orderBy("id").limit(60)
    exact = top_k_by_score(users, items, 100).select("qid", "iid")
    recalls = []
    for tables in (4, 8, 16):
        idx = S.build_hash_index(items, n_tables=tables, n_bits=3, seed=1)
        hits = S.hash_search(users, items, idx, 100).join(exact, ["qid", "iid"]).count()
        recalls.append(hits)
    assert recalls == sorted(recalls)


def test_saved_index_round_trip(spark, sf001, tmp_path):
    items = spark.read.parquet(f"{sf001}/item_factors.parquet")
    users = spark.read.parquet(f"{sf001}/user_factors.parquet").orderBy("id").limit(30)
    idx = S.build_hash_index(items, n_tables=4, n_bits=2, seed=8)
    S.save_hash_index(idx, str(tmp_path / "index"))
    back = S.load_hash_index(spark, str(tmp_path / "index"))
    assert np.array_equal(back.planes, idx.planes) and back.max_norm == idx.max_norm
    assert back.buckets.exceptAll(idx.buckets).count() == 0
    a = S.hash_search(users, items, idx, 20).collect()
    b = S.hash_search(users, items, back, 20).collect()
    assert sorted(a) == sorted(b)
