"""Append zone weather to the year/month table as observations land.

Observations are read as a stream; zones and stations are static tables, so
the zone-to-station matches are computed once and joined to each micro-batch.
Late observations are simply appended to their month: there is no
aggregation, so no watermark is needed and nothing is dropped. The file sink's
log makes the output exactly-once across restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import weather as W
from gridcast.plans.weather import MAX_KM, with_year_month
from gridcast.sources import sinks
from gridcast.sources.tables import new_output_dir, read_table
from gridcast.sources.zones import parse_zone_coords, zone_entries
from gridcast.streaming.common import file_stream, run_available


def start_zone_weather_stream(obs: DataFrame, matches: DataFrame, table_path: str, checkpoint: str,
                              lo: dt.datetime, hi: dt.datetime, available_now: bool = True):
    """Start the query appending matched zone weather in ``[lo, hi)`` to the table."""
    rows = with_year_month(W.zone_weather(W.filter_window(obs, lo, hi), matches))
    rows = rows.select(*[F.col(c).cast("string").alias(c) if c == "timestamp" else F.col(c) for c in rows.columns])
    writer = (
        rows.writeStream.format("csv")
        .options(**sinks.CSV_OPTIONS)
        .partitionBy("year", "month")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path)


def stream_zone_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored observations into the year/month table for 2016-2025."""
    entries = zone_entries(read_table(spark, tables_dir, "load_areas"))
    sites = read_table(spark, tables_dir, "weather_sites")
    matches = W.match_sites(parse_zone_coords(entries), sites, MAX_KM)
    obs = file_stream(spark, f"{tables_dir.rstrip('/')}/weather_obs*.parquet")
    base = new_output_dir(spark, "weather_stream")
    q = start_zone_weather_stream(
        obs, matches, f"{base}/table", f"{base}/checkpoint", dt.datetime(2016, 1, 1), dt.datetime(2026, 1, 1)
    )
    run_available(q)
    return sinks.read_months(spark, f"{base}/table")
