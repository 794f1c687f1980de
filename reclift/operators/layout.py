"""Force-directed neighbour layout of items in 2-D or 3-D.

Each epoch is a handful of joins and one group-by: edges pull their two ends
together (weighted), and a few hashed negative samples per item push it away
from random other items, so an epoch is linear in edges plus items. The
coordinates (one row per item) are written as a table in a fresh folder under
the session's shared work folder after every epoch, which cuts the lineage
with a single job per epoch and survives lost executors. Edges lie sorted by
their source, so that each task adds up most forces by itself. Up to
``SHARED_ITEMS`` coordinates travel to the edges, which then stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.operators.ordering import dense_index
from reclift.session import ensure_checkpoint_dir, fresh_dir, shuffle_partitions

_AXES = ["x", "y", "z"]
#: Items whose coordinates take about 100 MB as the small side of a join.
SHARED_ITEMS = 2_000_000


def layout(weights: DataFrame, init: DataFrame, dims: int = 2, epochs: int = 30,
           negatives: int = 5, seed: int = 7, learning_rate: float = 1.0,
           repulsion: float = 1.0) -> DataFrame:
    """Coordinates ``id, x, y[, z]`` starting from ``init`` (same columns).

    ``weights`` holds symmetric ``id_a, id_b, weight`` edges. Attraction along
    an edge follows ``-2 w / (1 + d^2)`` and repulsion from a sampled item
    ``2 r / ((0.001 + d^2)(1 + d^2))``, the low-dimensional kernel of fuzzy
    neighbour layouts; steps are clipped and decay linearly with the epoch.
    """
    spark = init.sparkSession
    ensure_checkpoint_dir(spark)
    axes = _AXES[:dims]
    run_dir = fresh_dir(spark, "layout")

    def materialise(df: DataFrame, name: str) -> DataFrame:
        path = f"{run_dir}/{name}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # Edges and the id index are used by every epoch: materialise them once.
    ends = F.array(F.struct(F.col("id_a").alias("src"), F.col("id_b").alias("dst")),
                   F.struct(F.col("id_b").alias("src"), F.col("id_a").alias("dst")))
    edges = materialise(weights.select(F.explode(ends).alias("e"), "weight").select("e.src", "e.dst", "weight")
                        .repartition(shuffle_partitions(spark), "src").sortWithinPartitions("src"), "edges")
    index = materialise(dense_index(init, "id", pos_col="pos"), "index")
    n_items = index.count()
    coords = materialise(init.select("id", *axes), "epoch-0")

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_items <= SHARED_ITEMS else df

    def with_ends(pairs: DataFrame, other: str) -> DataFrame:
        a = coords.select(F.col("id").alias("src"), *[F.col(c).alias(f"s_{c}") for c in axes])
        b = coords.select(F.col("id").alias(other), *[F.col(c).alias(f"o_{c}") for c in axes])
        return pairs.join(small(a), "src").join(small(b), other)

    for epoch in range(epochs):
        alpha = learning_rate * (1.0 - epoch / epochs)
        att = with_ends(edges, "dst")
        d2 = sum((F.col(f"o_{c}") - F.col(f"s_{c}")) ** 2 for c in axes)
        att = att.select("src", *[(F.lit(2.0) * F.col("weight") / (1 + d2) * (F.col(f"o_{c}") - F.col(f"s_{c}")))
                                  .alias(f"f_{c}") for c in axes])
        draws = (coords.select(F.col("id").alias("src"))
                 .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(negatives - 1))))
                 .withColumn("pos", F.pmod(F.xxhash64(F.lit(seed), F.lit(epoch), "src", "j"), F.lit(n_items))
                             .cast("int")))
        neg = draws.join(small(index.withColumnRenamed("id", "neg")), "pos").where(F.col("neg") != F.col("src"))
        neg = with_ends(neg.select("src", "neg"), "neg")
        d2n = sum((F.col(f"s_{c}") - F.col(f"o_{c}")) ** 2 for c in axes)
        rep = neg.select("src", *[(F.lit(2.0 * repulsion) / ((0.001 + d2n) * (1 + d2n))
                                   * (F.col(f"s_{c}") - F.col(f"o_{c}"))).alias(f"f_{c}") for c in axes])
        force = (att.unionByName(rep).groupBy("src")
                 .agg(*[F.sum(f"f_{c}").alias(f"f_{c}") for c in axes]))
        step = coords.join(force.withColumnRenamed("src", "id"), "id", "left")
        coords = step.select("id", *[(F.col(c) + F.lit(alpha) * F.greatest(F.lit(-4.0), F.least(
            F.lit(4.0), F.coalesce(F.col(f"f_{c}"), F.lit(0.0))))).alias(c) for c in axes])
        # Each epoch reads the previous coordinates three times; writing them
        # out keeps the plan from growing with the epochs.
        coords = materialise(coords, f"epoch-{epoch + 1}")
    return coords
