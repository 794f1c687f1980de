"""Exact search with norm pruning against brute force, on vectors that the tests make up."""

import numpy as np
import pytest

from reclift.operators import inner_product
from reclift.operators.vectors import top_k_by_score


def brute_force(queries, ids, items, k, excluded):
    out = []
    for query, own in zip(queries, excluded):
        scores = np.where(np.isin(ids, own), -np.inf, items @ query)
        order = np.lexsort((ids, -scores))[:k]
        out.append([(int(ids[i]), scores[i]) for i in order if scores[i] > -np.inf])
    return out


@pytest.mark.parametrize("k", [1, 20, 2500])
def test_same_rows_with_fewer_products(k):
    rng = np.random.default_rng(3)
    # small whole numbers: many exact ties; a few items are much longer than the rest
    items = rng.integers(-3, 4, (2000, 4)) * np.where(np.arange(2000) % 40 == 0, 8, 1)[:, None].astype(float)
    ids, queries = rng.permutation(5000)[:2000], rng.integers(-3, 4, (50, 4)).astype(float)
    excluded = [ids[rng.integers(0, 2000, n)] for n in rng.integers(0, 30, 50)]
    found = inner_product.NormOrderedItems(ids, items)
    place, scores, products = found.top(queries, min(k, 2000), excluded)
    got = [[(int(found.ids[p]), s) for p, s in zip(*row) if s > -np.inf] for row in zip(place, scores)]
    assert got == brute_force(queries, ids, items, k, excluded)
    if k == 20:
        assert products < 0.5 * 50 * 2000


def test_both_ways_agree(spark, monkeypatch):
    rng = np.random.default_rng(9)
    schema = "id long, features array<float>"
    items = spark.createDataFrame([(i, v) for i, v in enumerate(rng.integers(-4, 5, (300, 3)).astype(float).tolist())], schema)
    queries = spark.createDataFrame([(i, v) for i, v in enumerate(rng.integers(-4, 5, (40, 3)).astype(float).tolist())], schema)
    exclude = spark.createDataFrame([(i, j) for i in range(0, 40, 2) for j in range(i, 300, 7)], "qid long, iid long")
    for pairs in (None, exclude):
        packed = sorted(map(tuple, top_k_by_score(queries, items, 25, exclude=pairs).collect()))
        blocks = sorted(map(tuple, top_k_by_score(queries, items, 25, exclude=pairs, item_block=64).collect()))
        monkeypatch.setattr(inner_product, "MOST_BYTES", 100)
        too_large = sorted(map(tuple, top_k_by_score(queries, items, 25, exclude=pairs).collect()))
        monkeypatch.undo()
        assert packed == blocks == too_large and len(packed) == 40 * 25


@pytest.mark.parametrize("far", [0, 1000])
def test_nearest_items_with_few_kept_for_sorting(far, monkeypatch):
    rng = np.random.default_rng(5)
    # made-up whole numbers, so that many distances are equal; one item lies far from all others
    items = rng.integers(-6, 7, (6000, 4)).astype(float) + far
    items[17] *= 50
    ids, queries = rng.permutation(9000)[:6000], items[:40]
    excluded = [ids[i:i + 1] for i in range(40)]
    found, scored = inner_product.NormOrderedItems(ids, items, near=True), []
    whole = found._scores
    monkeypatch.setattr(found, "_scores", lambda q, row, place: scored.append(len(row)) or whole(q, row, place))
    place, scores, _ = found.top(queries, 30, excluded)
    for i, query in enumerate(queries):
        apart = np.where(ids == ids[i], np.inf, np.sqrt(((items - query) ** 2).sum(axis=1)))
        order = np.lexsort((ids, apart))[:30]
        assert found.ids[place[i]].tolist() == ids[order].tolist()
        np.testing.assert_allclose(-scores[i], apart[order])
    assert sum(scored) < 0.2 * 40 * 6000


def test_nearest_items_both_ways(spark):
    rng = np.random.default_rng(8)
    rows = [(i, v) for i, v in enumerate(rng.integers(-4, 5, (400, 3)).astype(float).tolist())]
    items = spark.createDataFrame(rows, "id long, features array<float>")
    packed, dealt = (sorted(map(tuple, top_k_by_score(items, items, 12, "euclidean", exclude_self=True, item_block=n).collect()))
                     for n in (None, 150))
    assert packed == dealt and len(packed) == 400 * 12 and all(q != i for q, _, i, _ in packed)


def test_layout_is_the_same_whether_coordinates_travel_or_not(spark, monkeypatch):
    from reclift.operators import layout as L
    weights = spark.createDataFrame([(i, (i * 7 + 3) % 40 + 40, 0.5) for i in range(40)], "id_a long, id_b long, weight double")
    start = spark.createDataFrame([(i, float(i % 9), float(i % 7)) for i in range(80)], "id long, x double, y double")
    travelling = L.layout(weights, start, epochs=2).orderBy("id").toPandas()
    monkeypatch.setattr(L, "SHARED_ITEMS", 10)
    np.testing.assert_allclose(travelling, L.layout(weights, start, epochs=2).orderBy("id").toPandas(), atol=1e-6)
    assert len(travelling) == 80
