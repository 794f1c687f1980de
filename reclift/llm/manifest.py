"""Merkle manifest of a dataset: digests that prove which row was changed.

Every row is a leaf. The leaves of a group (such as a source) form a tree whose
nodes have up to 16 children, and the tops of all groups form one more tree, so
one root vouches for the whole dataset. Trees are built in aligned blocks of 256
nodes: a block is small enough for one task, and its top is one node of the
block above. A group that holds most of the rows is many blocks.

The tree is persistent. Replacing a leaf makes a new version that shares every
untouched node and copies only the leaf's ancestors: those in its own block
first, then those in the blocks above, up to a new root.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reclift.llm.tables import stored
from reclift.operators.ordering import ordered_positions

FANOUT = 16
#: Levels in a block, and the nodes at the bottom of a full one.
HEIGHT = 2
BLOCK = FANOUT ** HEIGHT

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, pos long, total long, digest string"
#: Of each level above a node: its place in its run of siblings, and the run.
PATH = "places array<int>, runs array<array<string>>"
TOPS = "subroot string, root string"

Path = list[tuple[int, list[str]]]


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of values in order: ``-`` if null, else the UTF-8 length, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def node_digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def block_levels(nodes: list[str], total: int) -> list[list[str]]:
    """Levels of a block, bottom first. A tree of ``total`` nodes ends where one node is left."""
    levels = [nodes]
    while len(levels) <= HEIGHT and (total > BLOCK or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([node_digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def copied_ancestors(leaf: str, path: Path) -> list[str]:
    """The nodes that a version with ``leaf`` in its place has of its own, the new root last."""
    copies = []
    for place, run in path:
        leaf = node_digest([*run[:place], leaf, *run[place + 1:]])
        copies.append(leaf)
    return copies


def _sorted_block(table: pa.Table) -> pa.Table:
    return table.sort_by("pos")


def _paths(block: pa.Table, above: pa.Table) -> Iterator[Path]:
    """The path of each node of a sorted block, up through the blocks above it."""
    nodes = block["digest"].to_pylist()
    levels = block_levels(nodes, block["total"][0].as_py())[:-1]
    higher = list(zip(above["places"][0].as_py(), above["runs"][0].as_py()))
    for i in range(len(nodes)):
        path = []
        for level in levels:
            i, place = divmod(i, FANOUT)
            path.append((place, level[i * FANOUT:(i + 1) * FANOUT]))
        yield path + higher


def _block_tops(nodes: DataFrame) -> DataFrame:
    """The top of every block, as a node of the next stage."""
    def top(key: tuple, table: pa.Table) -> pa.Table:
        table = _sorted_block(table)
        total = table["total"][0].as_py()
        digest = block_levels(table["digest"].to_pylist(), total)[-1][0]
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()],
                         "total": [math.ceil(total / BLOCK)], "digest": [digest]})

    return (nodes.select("tree", F.expr(f"pos div {BLOCK}").alias("block"), "pos", "total", "digest")
            .groupBy("tree", "block").applyInArrow(top, NODE))


def _stages(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the block tops above them, until every tree has a single node."""
    stages = [nodes]
    while not stages[-1].where("total > 1").isEmpty():
        stages.append(stored(_block_tops(stages[-1]), "manifest-nodes"))
    return stages


def _descend(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the first stage's nodes, from those of the last stage's."""
    def extend(block: pa.Table, top: pa.Table) -> pa.Table:
        block = _sorted_block(block)
        paths = list(_paths(block, top))
        return pa.table({"tree": block["tree"], "pos": block["pos"],
                         "places": pa.array([[place for place, _ in p] for p in paths], pa.list_(pa.int32())),
                         "runs": pa.array([[run for _, run in p] for p in paths], pa.list_(pa.list_(pa.string()))),
                         "subroot": pa.repeat(top["subroot"][0], len(paths)),
                         "root": pa.repeat(top["root"][0], len(paths))})

    for nodes in reversed(stages[:-1]):
        above = _by_block(nodes, above).applyInArrow(extend, f"tree string, pos long, {PATH}, {TOPS}")
    return above


def _by_block(nodes: DataFrame, above: DataFrame):
    """Each block of ``nodes`` together with the one row of ``above`` that its top has."""
    blocks = nodes.withColumn("block", F.expr(f"pos div {BLOCK}"))
    return blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "pos"))


def build_manifest(docs: DataFrame, changed: Column | None = None, changes: dict[str, Column] | None = None, *,
                   group: str = "source", key: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Digests and proofs of every row, and what a change of that row alone would make of the tree.

    Leaves are digests of ``fields``, in the order of ``key`` within each ``group``
    (a null group comes first and is one of its own). Rows for which ``changed``
    holds get a version of the tree in which their fields have the values that
    ``changes`` gives. Returns for each row: the key, leaf, new_leaf (null where
    nothing is changed), subroot (top of its group), root (of all groups),
    proof_sha256 (digest of all siblings on the way up, joined left to right), copied
    (the ancestors recomputed from the new leaf, else the old) and folded_root, the last of them.
    A group of one row is its own subroot. Repeated rows and keys are leaves of their
    own, ties of a key in the order of their digests; a null key comes first. An
    empty table gives no rows. Columns other than ``fields``, group and key are not read.
    """
    new_leaf = F.lit(None).cast("string") if changed is None else F.when(
        changed, leaf_digest([(changes or {}).get(f, F.col(f)) for f in fields]))
    leaves = docs.select(
        F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string"))).alias("tree"),
        F.col(key).alias("key"), leaf_digest([F.col(f) for f in fields]).alias("digest"), new_leaf.alias("new_leaf"))
    leaves = ordered_positions(leaves, ["tree"], [F.col("key").asc_nulls_first(), F.col("digest")], total_col="total")

    groups = _stages(stored(_block_tops(leaves), "manifest-nodes"))
    subroots = stored(ordered_positions(groups[-1].select(F.col("tree").alias("name"), "digest"), [],
                                        [F.col("name")], total_col="total"), "manifest-subroots")
    forest = _stages(subroots.select(F.lit("").alias("tree"), "pos", "total", "digest"))
    end = F.array().cast
    tops = forest[-1].select("tree", "pos", end("array<int>").alias("places"), end("array<array<string>>").alias("runs"),
                             F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    above = _descend(forest, tops).drop("tree", "subroot").join(subroots.select("pos", "name", "digest"), "pos").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "places", "runs",
        F.col("digest").alias("subroot"), "root")
    above = _descend(groups, above)

    def seal(block: pa.Table, top: pa.Table) -> pa.Table:
        block = _sorted_block(block)
        proofs, copied, folded, subroot, root = [], [], [], top["subroot"][0], top["root"][0]
        for leaf, new, path in zip(block["digest"].to_pylist(), block["new_leaf"].to_pylist(), _paths(block, top)):
            proofs.append(node_digest([n for place, run in path for n in (*run[:place], *run[place + 1:])]))
            copied.append(copied_ancestors(new or leaf, path))
            folded.append(copied[-1][-1] if path else new or leaf)
        return pa.table({"key": block["key"], "leaf": block["digest"], "new_leaf": block["new_leaf"],
                         "subroot": pa.repeat(subroot, len(block)), "root": pa.repeat(root, len(block)),
                         "proof_sha256": proofs, "copied": pa.array(copied, pa.list_(pa.string())),
                         "folded_root": folded})

    kind = leaves.schema["key"].dataType.simpleString()
    return _by_block(leaves, above).applyInArrow(
        seal, f"key {kind}, leaf string, new_leaf string, {TOPS}, proof_sha256 string, copied array<string>, "
              "folded_root string"
    ).withColumnRenamed("key", key)
