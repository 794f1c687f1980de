"""Mixing sources to target weights.

Every source gets a target number of words from its weight. Documents fall
into permuted blocks by a hash; a mix takes whole passes over a source plus the
exact share of one more pass. The blocks are dealt to output shards down a
splitting tree: at every node a random half of the blocks goes left, which
draws the left child's block quota of each source from the multivariate
hypergeometric distribution. Each shard is then shuffled locally.

Everything runs as DataFrame operations; only per-source and per-block sums
are gathered, never documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reclift.llm.tables import WORD, free_name, stored

BLOCKS = 64
CELLS = 4096


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, size in words, and the place of each document in the permutation."""
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(draw, F.lit(BLOCKS)).cast("int").alias("block"),
        F.pmod(F.shiftright(draw, 8), F.lit(CELLS)).cast("int").alias("cell"), draw.alias("draw"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words of each source: source, source_size, target.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words. No target exceeds ``most`` times its source;
    what is cut off is shared again by weight. That has a closed form: sources
    ordered by limit per weight are capped up to the first whose limit exceeds
    its share of what the capped ones leave.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sums.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
            .withColumn("level", level)
            .withColumn("capped", F.col("limit") <= F.col("level") * F.col("weight"))
            .withColumn("rest_level", F.max(F.when(~F.col("capped"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("capped"), F.col("limit"))
                    .otherwise(F.col("rest_level") * F.col("weight")).alias("target")))


def plan_mix(docs: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
             most: int = 2, shard_levels: int = 4, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, source, text) to source weights.

    Returns (documents, draws). ``documents`` has a row per input row: doc_id,
    size, source_size, target, copies. ``draws`` has a row per copy taken:
    drawn_id, copy, shard, place (random order within the shard). Null texts
    have size 0 and null is a source of its own. A document is taken whole, up
    to ``most`` times. Rows that repeat a doc_id are drawn together. The same
    input and seed give the same mix.
    """
    sized = stored(sized_documents(docs, seed), "mix-sizes")
    targets = source_targets(sized, weights, total_share, most).select(
        F.col("source").alias("of"), "source_size", "target")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = targets.withColumn("passes", passes.cast("int")).withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size"))
    limits = _partial_pass(sized, wanted)
    documents = stored(
        sized.join(limits, sized["source"].eqNullSafe(limits["of"]))
        .select("doc_id", "size", "source_size", "target", "source", "block", "draw",
                (F.col("passes") + ((F.col("rest") >= 0) & (F.col("passes") < most) & _in_partial_pass()).cast("int")).alias("copies")), "mix-documents")
    copied = documents.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    blocks = _deal(copied.groupBy("source", "block", "copy").agg(F.count("*").alias("n")), shard_levels, seed)
    draws = (copied.join(blocks, copied["source"].eqNullSafe(blocks["from"])
                         & (copied["block"] == blocks["b"]) & (copied["copy"] == blocks["c"]))
             .select(F.col("doc_id").alias("drawn_id"), "copy", "shard",
                     F.xxhash64(F.lit(seed + 1), "draw", "copy").alias("place")))
    return documents.select("doc_id", "size", "source_size", "target", "copies"), draws


def _partial_pass(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the limits of one more, partial pass over each source.

    Permuted blocks are taken while they fit in the rest of the target. The
    first block that does not fit is opened into cells, and its first cell that
    does not fit into documents (cut_block, cut_cell, cut_draw). The gap left,
    less than one document, is narrowed by the largest document beyond the cut
    that fits into it, twice (fill_0, fill_1).
    """
    for part, opened in (("block", []), ("cell", ["block"]), ("draw", ["block", "cell"])):
        inside = sized.where("size > 0")
        if opened:
            cuts = wanted.select(F.col("of").alias("cut_of"), *[f"cut_{c}" for c in opened])
            match = inside["source"].eqNullSafe(cuts["cut_of"])
            for c in opened:
                match &= inside[c] == cuts[f"cut_{c}"]
            inside = inside.join(cuts, match)
        upto = (inside.groupBy("source", part).agg(F.sum("size").alias("words"))
                .withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy(part))))
        room = wanted.select(F.col("of").alias("room_of"), "rest")
        found = (upto.join(room, upto["source"].eqNullSafe(room["room_of"])).groupBy("source").agg(
            F.min(F.when(F.col("upto") > F.col("rest"), F.col(part))).alias(f"cut_{part}"),
            F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))).alias("full")))
        wanted = _narrowed(wanted, found, "full")
    for step in range(2):
        left = sized.join(wanted, sized["source"].eqNullSafe(wanted["of"])).where(
            ~_in_partial_pass(step) & (F.col("size") > 0) & (F.col("size") <= F.col("rest")))
        best = left.groupBy("source").agg(F.max(F.struct("size", "draw")).alias("best")).select(
            "source", F.col("best.draw").alias(f"fill_{step}"), F.col("best.size").alias("full"))
        wanted = _narrowed(wanted, best, "full")
    return wanted


def _narrowed(wanted: DataFrame, found: DataFrame, taken: str) -> DataFrame:
    """Join what was found for each source and take its words off the rest."""
    found = found.withColumnRenamed("source", "found_of")
    return stored(wanted.join(found, F.col("of").eqNullSafe(F.col("found_of")), "left")
                  .withColumn("rest", F.col("rest") - F.coalesce(taken, F.lit(0)))
                  .drop("found_of", taken), "mix-limits")


def _in_partial_pass(fills: int = 2) -> Column:
    """Whether a document is in its source's partial pass: before the cut, or a filler."""
    inside = F.col("cut_block").isNull() | (F.col("block") < F.col("cut_block"))
    in_block = F.col("cut_cell").isNull() | (F.col("cell") < F.col("cut_cell"))
    in_cell = F.col("cut_draw").isNull() | (F.col("draw") < F.col("cut_draw"))
    inside |= (F.col("block") == F.col("cut_block")) & (in_block | (F.col("cell") == F.col("cut_cell")) & in_cell)
    for step in range(fills):
        inside |= F.coalesce(F.col("draw") == F.col(f"fill_{step}"), F.lit(False))
    return F.coalesce(inside, F.lit(False))


def _deal(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal blocks to 2 ** levels shards down a splitting tree of random halves."""
    blocks = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(seed + level), "source", "block", "copy"), "source", "block", "copy")
        right = F.row_number().over(order) * 2 > F.count("*").over(node)
        blocks = blocks.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    return blocks.select(F.col("source").alias("from"), F.col("block").alias("b"), F.col("copy").alias("c"), "shard")


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed rows of ``docs``, each as often as drawn, dealt to shards and shuffled.

    All columns are returned unchanged. Rows without an id are never drawn.
    """
    _, draws = plan_mix(docs, **settings)
    names = [free_name(docs, c) for c in draws.columns]
    draws = draws.toDF(*names)
    return (docs.join(draws, docs["doc_id"] == draws[names[0]])
            .repartition(names[2]).sortWithinPartitions(names[2], names[3]).select(*[docs[c] for c in docs.columns]))
