"""Operators on documents against brute force, with odd rows that the tests make up."""

import collections
import hashlib
import itertools
import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reclift.llm import exact, mixing, near, substrings, suffix_tree, toxicity
from reclift.llm.tables import without

SCHEMA = "doc_id long, text string, source string, keep_id long, size long, shard string"
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(vocabulary, size=n)) for n in rng.integers(3, 120, 30)]
    texts += [texts[0].upper(), texts[0], texts[1] + " extra", "x " + texts[2], None, None, "", "one", "ONE", " \n",
              texts[3][:200] + texts[4][:200], "a" * 5000, "b" + "a" * 300, texts[5].replace(" ", "\t\n")]
    sources = ["s1", "s2", None, "", "S1"]
    return [(i * 3, t, sources[i % 5], 1, 2, "c") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_match_grouping(docs, rows, weak):
    key = (lambda text: F.length(text).cast("long") % 2) if weak else exact.text_key
    found = {r.doc_id: r for r in exact.exact_copies(docs, bucket_rows=4, key=key).collect()}
    groups = collections.defaultdict(list)
    for doc, text, *_ in rows:
        groups[(text or "").translate(LOWER)].append(doc)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for doc in ids:
            row = found[doc]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), doc == max(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_directory_splits_only_overfull_buckets():
    table = exact.directory({0: 10, 1: 10, 4000: 5}, 12)
    assert table[0] != table[1] and table[4000] == table[4095]
    assert len(set(exact.directory({7: 1000}, 12))) == exact.MAX_DEPTH + 1


def test_dropping_copies_keeps_columns_and_rows_without_id(spark, docs, rows):
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({(t or "").translate(LOWER) for _, t, *_ in rows})
    odd = spark.createDataFrame([(None, "x"), (1, "x"), (2, "x")], "doc_id long, text string")
    assert without(odd, odd.select("doc_id").where("doc_id = 1")).count() == 2


def test_similar_groups_match_all_pairs(docs, rows):
    for width, percent in ((3, 90), (5, 80)):
        sets = {}
        for doc, text, *_ in rows:
            w = words(text)
            sets[doc] = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
        root = {d: d for d in sets}
        for _ in sets:
            for a, b in itertools.combinations(sets, 2):
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        found = near.similar_groups(docs, width=width, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), root[d]) for d, s in sets.items()}


def test_tree_finds_every_component_across_blocks():
    rng = np.random.default_rng(3)
    base = [np.unique(rng.integers(0, 1 << 60, 80, dtype=np.uint64)) for _ in range(20)]
    sets = [np.unique(np.delete(b, rng.integers(0, 70, 3))) for b in base for _ in range(5)]
    order = rng.permutation(100)
    for left, right in ((np.arange(100), None), (order[:50], order[50:])):
        root = list(range(100))
        for _ in range(5):
            for a, b in near.tree_links(sets, left, right, 80):
                root[a] = root[b] = min(root[a], root[b])
                assert a // 5 == b // 5
        if right is None:
            assert len(set(root)) == 20


def test_pieces_tell_shared_anchors_from_shared_windows():
    rng = np.random.default_rng(5)
    letters = rng.integers(97, 123, (8, 200), dtype=np.uint8)
    letters[:, 100:120] = letters[0, 100:120]
    letters[1, 90:150] = letters[0, 90:150]
    seen = []
    for data in letters:
        at, n, lead = np.array([70]), np.array([31]), np.array([30])
        shared, whole, run, first, size, left = substrings.pieces(data, at, n, lead, 50)
        assert size.sum() == 31 and (first == np.cumsum(size) - size).all() and (left == 30 - first).all()
        seen.append(dict(zip(first.tolist(), zip(shared.tolist(), whole.tolist()))))
    # Only the first two rows share windows: those that start at 90 to 100.
    assert {f for f in seen[0] if seen[0][f][0] == seen[1][f][0]} == {f for f in seen[0] if f >= 15}
    assert all(seen[0][f][0] != other[f][0] for other in seen[2:] for f in other)


def test_repeats_match_brute_force(docs, rows):
    found = {r.doc_id: r for r in substrings.remove_repeats(docs, 50).collect()}
    seen = set()
    for doc, text, *_ in sorted(rows):
        raw = (text or "").encode()
        gone, own = bytearray(len(raw)), [raw[p:p + 50] for p in range(len(raw) - 49)]
        for p, string in enumerate(own):
            if string in seen:
                gone[p:p + 50] = b"\1" * 50
        seen.update(own)
        row = found[doc]
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (
            len(raw), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_mix_reaches_targets_and_repeats(docs, rows):
    documents, draws = mixing.plan_mix(docs)
    got = {r.doc_id: r for r in documents.collect()}
    size = {d: len(words(t)) for d, t, *_ in rows}
    assert {d: r.size for d, r in got.items()} == size
    sources = collections.defaultdict(list)
    for doc, _, source, *_ in rows:
        sources[source].append(doc)
    names = sorted(s for s in sources if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total = {s: sum(size[d] for d in sources[s]) for s in names}
    target, free, left = {}, set(names), 1.5 * sum(total.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * total[s]}
        for s in over or free:
            target[s] = 2 * total[s] if over else level * weight[s]
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    for s in names:
        taken = sum(got[d].copies * got[d].size for d in sources[s])
        assert got[sources[s][0]].target == pytest.approx(target[s])
        assert abs(taken - target[s]) <= 0.05 * target[s] + 5
    assert max(r.copies for r in got.values()) <= 2
    again, _ = mixing.plan_mix(docs)
    assert {r.doc_id: r.copies for r in again.collect()} == {d: r.copies for d, r in got.items()}
    assert mixing.mix_documents(docs).columns == docs.columns
    assert draws.count() == sum(r.copies for r in got.values())


def test_language_scores_match_word_counts_and_beat_chance(docs, rows):
    training = docs.where("doc_id % 2 = 0")
    counts = collections.Counter(w for d, t, *_ in rows if d % 2 == 0 for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in suffix_tree.score_texts(docs, training).collect():
        tokens = [*words(next(t for d, t, *_ in rows if d == row.doc_id)), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row.base_score == pytest.approx(base)
        assert row.score < 0


def test_rare_contexts_stay_known_in_a_large_corpus(spark):
    # Made-up texts: twelve of them hold the only words with q, in 30 MB of others.
    common = spark.range(3000).selectExpr("id AS doc_id", "repeat(concat('some plain words ', id % 7, ' '), 530) AS text")
    rare = spark.range(3000, 3012).selectExpr("id AS doc_id", "'qzxvkj' AS text")
    asked = spark.createDataFrame([(1, "qzxvkj"), (2, "qxzkvj")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in suffix_tree.score_texts(asked, common.union(rare)).collect()}
    assert found[1] > -8 > -15 > found[2]


def test_runs_of_texts_take_little_memory():
    rng = np.random.default_rng(6)
    vocabulary = np.array([f"word{i}" for i in range(500)])
    texts = pa.array([" ".join(rng.choice(vocabulary, 2000)) for _ in range(500)] + [None, "", "A b"])
    tracemalloc.start()
    found = suffix_tree.runs_of_texts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    data, text = suffix_tree.read_bytes(texts)
    assert (found == np.unique(suffix_tree.runs(data, text))).all()
    assert peak < 16 * len(data)


def test_next_bytes_of_a_state_sum_to_one():
    data = np.frombuffer(b"the cat the dog the end \n" * 400, np.uint8)
    found, n = np.unique(suffix_tree.runs(data, np.arange(len(data)) // 25), return_counts=True)
    keys, counts, depths, totals = [], [], [], {}
    for depth in range(suffix_tree.DEPTH + 1):
        k, place = np.unique(found & np.uint64((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        keys.append(k), counts.append(np.bincount(place, n)), depths.append(np.full(len(k), depth))
        c, place = np.unique(k >> np.uint64(8), return_inverse=True)
        totals[depth] = (c, np.bincount(place, counts[-1]))
    tree = suffix_tree.grow_tree(np.concatenate(keys), np.concatenate(counts), np.concatenate(depths), totals)
    context = int.from_bytes(b"\nthe c"[::-1], "little") << 8
    chances = 10 ** tree.score(np.array([context | b for b in range(256)], np.uint64))
    assert 0.98 < chances.sum() <= 1.0001


def test_toxicity_separates_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    rng = np.random.default_rng(4)
    plain = [f"{a}{b}" for a in ("lo", "mi", "ta", "re", "su") for b in ("na", "ve", "do", "ki", "pa")]
    data = []
    for i in range(600):
        text = list(rng.choice(plain, 40))
        if i % 5 == 0:
            text[7] = text[20] = ("gruzzwit", "blaxhorg")[i // 5 % 2]
        data.append((i, " ".join(text), int(i % 5 == 0)))
    data += [(600, None, None), (601, "", 0), (602, "z" * 100_000, None)]
    table = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600))
    assert max(scores[i] for i in (600, 601, 602)) < 0.5
    assert toxicity.drop_toxic(table, model).count() == len(data) - 120


def test_empty_tables(empty, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert exact.exact_copies(empty).count() == 0
    assert near.similar_groups(empty).count() == 0
    assert substrings.remove_repeats(empty).count() == 0
    assert mixing.mix_documents(empty).count() == 0
    assert suffix_tree.score_texts(empty, empty).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0
