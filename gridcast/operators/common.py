"""Generic helpers: by-name union and distributed ordinal positions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.sources.tables import stored


def union_batches(dfs) -> DataFrame:
    """Union-all by column name; a column missing from a batch is null there."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("no batches to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_global_position(df: DataFrame, order_cols, name: str = "pos") -> DataFrame:
    """Add the 0-based position (bigint) of each row in ascending ``order_cols`` order.

    The rows are sorted across partitions and stored with their place, once, so every
    later read, repeated tasks included, sees the same order. Each partition is counted,
    and a running total over the (few) counts gives every partition its offset. No step
    gathers the rows in one task. Rows equal in ``order_cols`` get distinct positions in
    any order.
    """
    placed = stored(df.orderBy(*order_cols).withColumn("_place", F.monotonically_increasing_id()), "positions")
    part = F.shiftright("_place", 33)  # the upper bits of a place number its partition
    counts = placed.groupBy(part.alias("_part")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (
        placed.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + F.col("_place"))
        .drop("_part", "_place", "_offset")
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is taken here (one small job), so the broadcast rests on a
    checked size; a larger table is returned unmarked and joins by shuffle.
    Use only for dimension-like tables that are cheap to compute twice.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
