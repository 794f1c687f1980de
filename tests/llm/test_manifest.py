"""The Merkle manifest against a tree built by plain recursion, with rows that the tests make up."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from reclift.llm.manifest import build_manifest
from reclift.llm.tables import lower_ascii

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, pos long, tree string, digest string"
LOWER = {i: i + 32 for i in range(65, 91)}


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, place):
    """Top of the tree over ``nodes``, and the siblings of the one at ``place``."""
    siblings = []
    while len(nodes) > 1:
        start = place // 16 * 16
        siblings += [n for i, n in enumerate(nodes[start:start + 16], start) if i != place]
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        place //= 16
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {name: [leaf(r, r[1]) for r in own] for name, own in groups.items()}
    subroots = [climb(leaves[name], 0)[0] for name in names]
    out = []
    for place, name in enumerate(names):
        root, upper = climb(subroots, place)
        for i, row in enumerate(groups[name]):
            subroot, lower = climb(leaves[name], i)
            folded = root
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                new = leaf(row, row[1] and row[1].translate(LOWER))
                top = climb([*leaves[name][:i], new, *leaves[name][i + 1:]], i)[0]
                folded = climb([*subroots[:place], top, *subroots[place + 1:]], place)[0]
            out.append((row[0], leaves[name][i], subroot, root, sha(*lower, *upper), folded))
    return out


def found(docs):
    rows = build_manifest(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                          {"text": lower_ascii(F.col("text"))})
    return [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root)
            for r in rows.collect()]


def key(row):
    return tuple(map(str, row))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1}, {"a": 600, "b": 16, "": 3, None: 256, "é": 257, "B": 33}])
def test_manifest_matches_recursion(spark, sizes):
    rows, doc = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            doc += 3
            text = [None, "", "Some Text é", "lower only", "X" * 3000][doc % 5]
            rows.append((doc, text, None if doc % 7 == 0 else "en", source, None if doc % 11 == 0 else doc, 5, "x", "y"))
    rows += rows[:2] + [(None, "No Id", "en", "a", 1, 5, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(found(docs), key=key) == sorted(expected(rows), key=key)


def test_many_groups_have_a_tree_of_their_own(spark):
    rows = [(i, "Text", "en", f"s{i % 300}", i, 0, "", "") for i in range(600)]
    assert sorted(found(spark.createDataFrame(rows, SCHEMA)), key=key) == sorted(expected(rows), key=key)


def test_empty_table_gives_no_rows(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
