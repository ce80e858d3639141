"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``' two columns but the smallest of
    each component, which names it.

    Alternating star operations halve the distance to the smallest node in each
    round, so a chain needs as many rounds as its length has bits.  All work is
    joins and partially aggregated groups; only a checksum reaches the driver.
    Nulls and self-links are ignored.
    """
    a, b = edges.columns
    edges = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    edges, last = saved(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if state == last or not state[0]:
            return edges.toDF("node", "component")
        last = state
        edges = saved(_small_star(_large_star(edges)), "links")
