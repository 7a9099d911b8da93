"""The period split: a large weather export routed into calendar-period folders.

The export may have any columns; its time column is the one named
``timestamp``, else the first whose name contains 'time'. Rows whose time
doesn't read are dropped; every other row gets the period whose range holds
it, or none. Each period with rows is written to its own CSV folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import periods as PR
from gridcast.plans import sqltext as sql
from gridcast.sources import sinks
from gridcast.sources.tables import new_output_dir, read_table

COUNTED_PERIODS = 1000


@dataclass
class SplitRun:
    """A split's routed rows (all readable rows, period null when unrouted) and summary."""

    routed: DataFrame
    summary: DataFrame


def route(export: DataFrame, periods: DataFrame) -> DataFrame:
    """Readable export rows with their period; timestamp first, other columns unchanged."""
    rows = PR.drop_untimed(PR.parse_export_timestamps(export))
    ordered = rows.select("timestamp", *[c for c in rows.columns if c != "timestamp"])
    return PR.assign_period(ordered, periods)


def split_periods(export: DataFrame, out_path: str, periods: DataFrame,
                  overwrite: bool = False) -> SplitRun:
    """Route the export and write one CSV folder per period that receives rows.

    With ``overwrite=False`` stored periods that get no rows stay as they are;
    with ``overwrite=True`` they are removed. A period that receives rows is
    replaced either way, so a rerun after a stop leaves the same periods. The
    summary counts rows per period and unrouted rows (period null); it is also
    added to the reports beside ``out_path``. Rows are counted while they are written, so
    the export is read once, unless there are more than ``COUNTED_PERIODS`` periods.
    """
    routed = route(export, periods)
    labels = [r["label"] for r in periods.select(F.col("label").cast("string")).distinct().limit(COUNTED_PERIODS + 1).collect()]
    if len(labels) > COUNTED_PERIODS:
        sinks.write_periods(routed, out_path, overwrite=overwrite)
        summary = PR.period_summary(routed)
    else:
        counts = sinks.write_periods(routed, out_path, overwrite=overwrite, labels=[*labels, None])
        summary = export.sparkSession.createDataFrame([(p, n) for p, n in counts.items() if n], "period string, rows bigint")
    sinks.add_report(summary, out_path)
    return SplitRun(routed, summary)


def stored_periods(spark: SparkSession, out_path: str, routed: DataFrame) -> DataFrame:
    """Read the written periods back with the routed rows' types; period as text."""
    data = routed.drop("period").schema
    return sinks.read_periods(spark, out_path, data).select(*routed.columns)


def zone_first(rows: DataFrame) -> DataFrame:
    """The same rows with ``zone`` before the other columns."""
    return rows.select("zone", *[c for c in rows.columns if c != "zone"])


# ---------------------------------------------------------- jobs over tables

def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_extract")


def _periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "split_periods")


def scan_weather_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored export, every row and column as stored."""
    return _export(spark, tables_dir)


def detect_time_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name of the export column that becomes the timestamp."""
    name = PR.detect_time_column(_export(spark, tables_dir).columns)
    return spark.createDataFrame([(name,)], "source_column string")


def parse_export_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows with the time column renamed timestamp and parsed."""
    return PR.parse_export_timestamps(_export(spark, tables_dir))


def drop_untimed_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose time reads."""
    return PR.drop_untimed(PR.parse_export_timestamps(_export(spark, tables_dir)))


def add_routing_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable export rows with calendar year and month."""
    rows = PR.drop_untimed(PR.parse_export_timestamps(_export(spark, tables_dir)))
    return PR.add_routing_calendar(rows)


def assign_weather_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable export rows labelled with their period, or null."""
    rows = PR.drop_untimed(PR.parse_export_timestamps(_export(spark, tables_dir)))
    return PR.assign_period(rows, _periods(spark, tables_dir))


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable rows per period, plus the unrouted count."""
    return PR.period_summary(route(_export(spark, tables_dir), _periods(spark, tables_dir)))


def unrouted_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable export rows in no period."""
    rows = PR.drop_untimed(PR.parse_export_timestamps(_export(spark, tables_dir)))
    return PR.unrouted_rows(PR.assign_period(rows, _periods(spark, tables_dir)))


def _split(spark: SparkSession, tables_dir: str, overwrite: bool) -> DataFrame:
    out = new_output_dir(spark, "weather_periods")
    run = split_periods(_export(spark, tables_dir), out, _periods(spark, tables_dir), overwrite)
    return stored_periods(spark, out, run.routed)


def split_weather_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the export into period folders, keeping stored periods without rows."""
    return _split(spark, tables_dir, overwrite=False)


def split_weather_periods_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the export into period folders after clearing all stored periods."""
    return _split(spark, tables_dir, overwrite=True)


def write_period_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split's period folders read back, zone first and period as text."""
    return zone_first(_split(spark, tables_dir, overwrite=False))


# ------------------------------------------------ DuckDB statements of results

_R = f"WITH {sql.EXPORT_ROUTED}"
_COLS = "timestamp, zone, temp, dwpt, rhum, prcp, wspd, pres, coco, update_time, note"

SCAN_WEATHER_EXPORT_SQL = "SELECT * FROM weather_extract"
DETECT_TIME_COLUMN_SQL = "SELECT 'obs_time' AS source_column"
PARSE_EXPORT_TIMESTAMPS_SQL = f"{_R}\nSELECT * FROM parsed"
DROP_UNTIMED_EXPORT_ROWS_SQL = f"{_R}\nSELECT * FROM readable"
ADD_ROUTING_CALENDAR_SQL = f"""{_R}
SELECT *, CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month FROM readable"""
ASSIGN_WEATHER_PERIOD_SQL = f"{_R}\nSELECT * FROM routed"
PERIOD_SUMMARY_SQL = f"{_R}\nSELECT period, count(*) AS rows FROM routed GROUP BY period"
UNROUTED_WEATHER_ROWS_SQL = f"{_R}\nSELECT * EXCLUDE (period) FROM routed WHERE period IS NULL"
SPLIT_WEATHER_PERIODS_SQL = f"{_R}\nSELECT {_COLS}, period FROM routed WHERE period IS NOT NULL"
SPLIT_WEATHER_PERIODS_REPLACE_SQL = SPLIT_WEATHER_PERIODS_SQL
WRITE_PERIOD_FILES_SQL = f"SELECT zone, * EXCLUDE (zone) FROM ({SPLIT_WEATHER_PERIODS_SQL})"
STREAM_PERIOD_SPLIT_SQL = WRITE_PERIOD_FILES_SQL
