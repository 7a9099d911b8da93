"""Routing a weather export into calendar periods.

Periods are non-overlapping half-open ranges ``[start_ts, end_ts)`` with a text
label. Rows in no range keep a null period and are reported, not lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import parse_naive_timestamp
from gridcast.operators.common import broadcast_if_small

# Period-month rows up to which the period table is broadcast.
PERIOD_BROADCAST_ROWS = 100_000


def detect_time_column(columns) -> str:
    """'timestamp' if present, else the first column whose name contains 'time' (any case)."""
    columns = list(columns)
    if "timestamp" in columns:
        return "timestamp"
    for c in columns:
        if "time" in c.lower():
            return c
    raise ValueError(f"none of these columns is named timestamp or has time in its name: {', '.join(columns)}")


def parse_export_timestamps(export: DataFrame) -> DataFrame:
    """Rename the detected time column to ``timestamp`` and parse it (null when unreadable)."""
    src = detect_time_column(export.columns)
    timed = export.schema[src].dataType.typeName().startswith("timestamp")
    parsed = F.col(src).cast("timestamp_ntz") if timed else parse_naive_timestamp(F.col(src).cast("string"))
    cols = [
        parsed.alias("timestamp") if c == src else F.col(c)
        for c in export.columns
    ]
    return export.select(*cols)


def drop_untimed(parsed: DataFrame) -> DataFrame:
    """Rows whose timestamp read; other nulls never drop a row."""
    return parsed.where(F.col("timestamp").isNotNull())


def add_routing_calendar(df: DataFrame) -> DataFrame:
    """Calendar year and month of ``timestamp``."""
    return df.withColumn("year", F.year("timestamp")).withColumn("month", F.month("timestamp"))


def _month_key(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def period_months(periods: DataFrame) -> DataFrame:
    """Each period once per calendar month it touches: the equi-key of the range join."""
    last = F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")
    return periods.select(
        F.col("label").cast("string").alias("_label"),
        F.col("start_ts").alias("_start"),
        F.col("end_ts").alias("_end"),
        F.explode(F.sequence(_month_key(F.col("start_ts")), _month_key(last))).alias("_mkey"),
    ).where(F.col("_start") < F.col("_end"))


def assign_period(df: DataFrame, periods: DataFrame, ts_col: str = "timestamp",
                  out_col: str = "period") -> DataFrame:
    """Label each row with the period holding its timestamp, or null.

    A range join made hashable: periods are exploded to the months they touch
    (a few rows per calendar month), rows join on their month and the exact
    bounds, so each row meets only the periods of its own month. Row count is
    preserved because ranges don't overlap. The period-month table is broadcast
    after a size check, so rows are never shuffled onto a handful of month keys.
    """
    pm = period_months(periods)
    keyed = df.withColumn("_mkey", _month_key(F.col(ts_col)))
    cond = (
        (keyed["_mkey"] == pm["_mkey"])
        & (F.col(ts_col) >= pm["_start"])
        & (F.col(ts_col) < pm["_end"])
    )
    joined = keyed.join(broadcast_if_small(pm, PERIOD_BROADCAST_ROWS), cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], F.col("_label").alias(out_col))


def period_summary(routed: DataFrame, period_col: str = "period") -> DataFrame:
    """Rows per period that received any, plus a null-period row for unrouted rows."""
    return routed.groupBy(period_col).agg(F.count(F.lit(1)).alias("rows"))


def unrouted_rows(routed: DataFrame, period_col: str = "period") -> DataFrame:
    """Readable rows that fall in no period."""
    return routed.where(F.col(period_col).isNull()).drop(period_col)
