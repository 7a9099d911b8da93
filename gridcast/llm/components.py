"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.stored import stored


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); component is its smallest node.

    Alternates two steps until no link changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Both steps need one aggregation and one
    join, so no task holds all neighbours of a node, and the number of rounds grows with the
    logarithm of a component's size. Each round is stored, which keeps plans short and lets
    lost tasks start from it.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    mark = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        low = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(low, "u")
        edges = stored(inward.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                       .union(low.select("u", F.col("m").alias("v"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        mark = now
    raise RuntimeError(f"links still changed after {max_rounds} rounds")
