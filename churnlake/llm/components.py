"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.tables import stored


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """One star step.  Every node finds the smallest node among itself and its neighbours and
    links its larger neighbours (or itself and its smaller ones) to that node.  Joining the
    minimum back, instead of gathering neighbours, keeps nodes with many links divisible."""
    if smaller_only:
        sides = links
    else:
        sides = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = sides.join(lowest, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest.select("a", F.col("m").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids) except the
    smallest of each component, which names it.

    Alternates large-star and small-star steps until nothing moves; the number of rounds grows
    with the logarithm of the longest chain.  Each round is written to the shared folder.
    """
    a, b = links.columns
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    current, last = stored(current, "links"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = state
        current = stored(_to_smallest(_to_smallest(current, False), True), "links")
