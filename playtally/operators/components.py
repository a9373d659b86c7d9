"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes. The first hangs every larger
neighbour of a node on the smallest node around it, the second does the same
with the smaller neighbours. Trees shrink to stars in a number of rounds that
grows with the logarithm of the longest chain, and the number of links never
grows. All steps are map-side combined minima and joins, so a node with very
many links is aggregated before the shuffle and split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("_least"))
    return (both.join(smallest, "high").where("low > high")
            .select(F.col("low").alias("high"), F.col("_least").alias("low")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("_least"))
    moved = links.join(smallest, "high").where("low > _least").select(
        F.col("low").alias("high"), F.col("_least").alias("low"))
    return smallest.withColumnRenamed("_least", "low").unionByName(moved).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node in the undirected links ``a - b``.

    ``component`` is the smallest node that can be reached, itself included.
    Links of a node with itself keep the node; links with a null end are ignored."""
    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    current = stored(pairs, "links")
    alone = current.where("high = low").select("high")
    current, before = current.where("high > low"), None
    while True:
        now = current.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))"),
                          F.expr("bit_xor(xxhash64(low, high))")).first()
        if now == before:
            break
        before = now
        current = stored(_hang_smaller(_hang_larger(current)), "links")
    stars = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = current.select("low").union(alone).distinct().select(
        F.col("low").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(roots.join(stars.select("node"), "node", "left_anti"))
