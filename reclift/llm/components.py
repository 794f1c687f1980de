"""Connected components of large graphs by alternating star operations.

Links are re-hung again and again: first every larger neighbour of a node onto
the smallest node around, then every node and its smaller neighbours onto the
smallest of them. The graph becomes a set of stars whose centres are the
smallest ids. Each step is a partial aggregation and a join, so a node with
very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclift.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Component of each linked node: (id, component_id), the smallest reachable id.

    ``links`` has two id columns, in any direction and with repeats; links from a
    node to itself and links with a null end count for nothing.
    """
    a, b = links.columns
    stars = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _hang(both, larger=True)
        stars = stored(_hang(stars, larger=False), "links")
        now = _state(stars)
        if now == state:
            break
        state = now
    centre = stars.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(centre)


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("w"), F.least("m", "u").alias("m"))
    joined = links.join(least, F.col("u") == F.col("w"))
    if larger:
        hung = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        hung = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select(F.col("w").alias("u"), F.col("m").alias("v")))
    return hung.where("u <> v").select("u", "v").distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
