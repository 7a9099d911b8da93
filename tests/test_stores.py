"""Stored tables survive stops, damage and unusual values."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from gridcast.functions.text import parse_decimal
from gridcast.functions.timeparse import parse_naive_timestamp
from gridcast.operators import forecast as FC
from gridcast.operators.weather import match_sites
from gridcast.plans import weather as wx
from gridcast.plans.forecast import zones_for
from gridcast.sources import sinks
from gridcast.sources.zones import coord_issue
from gridcast.streaming.weather import stream_zone_weather
from tests import fixtures

HOUR = dt.datetime(2020, 1, 5, 3)


def _weather_inputs(spark, hours):
    entries = spark.createDataFrame([("AAAAA", "[40.0, -75.0]")], "zone string, coords_json string")
    sites = spark.createDataFrame([(1, 40.0, -75.0)], "site_id long, lat double, lon double")
    obs = spark.createDataFrame([(1, h, 1.0) for h in hours], "site_id long, obs_time timestamp_ntz, temp double")
    measures = [c for c in sinks.WEATHER_SCHEMA.names if c not in ("zone", "timestamp", "temp")]
    return entries, sites, obs.select("*", *[F.lit(None).cast("double").alias(c) for c in measures])


def test_every_month_rebuild_picks_up_new_observations(spark, tmp):
    table, span = f"{tmp}/months", {"first": (2020, 1), "last": (2020, 2), "months_per_job": 1}
    assert wx.rebuild_months(*_weather_inputs(spark, [HOUR]), table, **span).count() == 1
    later = [HOUR, HOUR + dt.timedelta(hours=1), HOUR + dt.timedelta(days=35)]
    assert wx.rebuild_months(*_weather_inputs(spark, later), table, **span).count() == 3


def test_a_stopped_month_rebuild_goes_on_where_it_was(spark, tmp, monkeypatch):
    table, span = f"{tmp}/months", {"first": (2020, 1), "last": (2020, 3), "months_per_job": 1}
    write, written = sinks.write_month, []

    def stop_at_second(weather, path):
        written.append(path)
        if len(written) == 2:
            raise RuntimeError("stopped")
        write(weather, path)

    monkeypatch.setattr(sinks, "write_month", stop_at_second)
    inputs = _weather_inputs(spark, [HOUR + dt.timedelta(days=d) for d in (0, 30, 60)])
    with pytest.raises(RuntimeError, match="stopped"):
        wx.rebuild_months(*inputs, table, **span)
    assert wx.rebuild_months(*inputs, table, **span).count() == 3
    assert len(written) == 4  # one before the stop, the stopped one, and the two left


def test_months_with_different_measures_read_back_by_name(spark, tmp):
    row = "zone string, timestamp timestamp_ntz, year int, month int, "
    sinks.write_month(spark.createDataFrame([("A", HOUR, 2020, 1, 5.0)], row + "dwpt double"), f"{tmp}/m")
    sinks.write_month(spark.createDataFrame([("A", HOUR, 2020, 2, 50.0)], row + "rhum double"), f"{tmp}/m")
    rows = sinks.read_months(spark, f"{tmp}/m").orderBy("month").collect()
    assert [(r.dwpt, r.rhum) for r in rows] == [(5.0, None), (None, 50.0)]


def test_period_text_comes_back_unchanged(spark, tmp):
    notes = [" padded ", "two\nlines", "", None, 'a "quoted", one', "tab\t"]
    rows = spark.createDataFrame([(HOUR, n, "2020") for n in notes], "timestamp timestamp_ntz, note string, period string")
    sinks.write_periods(rows, f"{tmp}/p")
    got = sinks.read_periods(spark, f"{tmp}/p", rows.drop("period").schema).collect()
    assert sorted(map(repr, (r.note for r in got))) == sorted(map(repr, notes)) and {r.timestamp for r in got} == {HOUR}


def test_a_missing_hour_fails_whatever_is_read(spark):
    profile = spark.createDataFrame([("A", d, 5, 1.0) for d in range(7)], "zone string, day_of_week int, hour int, load_mean double")
    asked = spark.createDataFrame([("A", dt.date(2020, 1, 5))], "zone string, date date")
    predicted = FC.forecast(asked, profile)
    for read in (FC.tier_counts(predicted), predicted.select("zone"), predicted):
        with pytest.raises(Exception, match="no profile value at any level for hour"):
            read.collect()


def test_an_absurd_coordinate_affects_only_its_zone(spark):
    zones = spark.createDataFrame([("A", 40.0, -75.0), ("B", 4e9, -7.5e9)], "zone string, lat double, lon double")
    sites = spark.createDataFrame([(1, 40.0, -75.0), (2, 1e300, 0.0)], "site_id long, lat double, lon double")
    assert [(r.zone, r.site_id) for r in match_sites(zones, sites).collect()] == [("A", 1)]


def test_text_that_only_looks_right_is_unreadable(spark):
    frame = spark.createDataFrame([(t,) for t in ["11/3/2025 1:00:00 PM\n", "2025-11-03 01:00:00.5", "2025-11-03 01:00:00\n"]], "t string")
    assert [r[0] for r in frame.select(parse_naive_timestamp("t")).collect()] == [None] * 3
    frame = spark.createDataFrame([(t,) for t in ["100\r", "100\n", "1e400", "-1e400"]], "t string")
    assert [r[0] for r in frame.select(parse_decimal("t")).collect()] == [None] * 4
    frame = spark.createDataFrame([(t,) for t in ["['41.25', '-80']", "[41.25,-80.1] junk", '["41.25", -80.1]']], "t string")
    assert [r[0] for r in frame.select(coord_issue("t")).collect()] == ["not_array", "not_array", None]


def test_reports_stand_beside_what_was_stored(spark, tmp):
    for hours in ([HOUR], [HOUR, HOUR]):
        wx.refresh_month(*_weather_inputs(spark, hours), 2020, 1, f"{tmp}/m")
    reports = spark.read.parquet(sinks.report_path(f"{tmp}/m")).orderBy("reported_at").collect()
    assert [(r.zone, r.rows, r.status, r.month) for r in reports] == [("AAAAA", 1, "ok", 1), ("AAAAA", 2, "ok", 1)]
    assert sinks.read_months(spark, f"{tmp}/m").count() == 2


def test_zones_may_be_given_as_text(spark):
    profile = spark.createDataFrame([("A", 0, 0, 1.0)], "zone string, day_of_week int, hour int, load_mean double")
    assert [r.zone for r in zones_for(profile, " BC, ,AECO").orderBy("zone_pos").collect()] == ["BC", "AECO"]
    assert [r.zone for r in zones_for(profile, "").collect()] == ["A"]


def weather_tables(spark, folder: str, zone: str) -> str:
    """Made-up stored tables: one zone beside one station, some of whose reports hold a fraction of a second."""
    at = dt.datetime(2025, 11, 1, 1)
    load = spark.createDataFrame([("f.csv", 1, "2025-11-01 00:00:00", zone, "5")],
                                 "source_file string, line_no long, datetime_beginning_ept string, load_area string, mw string")
    obs = fixtures.observations(spark).limit(0).unionByName(spark.createDataFrame(
        [("site_a", at, 1.0), ("site_a", at.replace(microsecond=500_000), 2.0), ("site_a", at.replace(month=10), 3.0)],
        "site_id string, obs_time timestamp_ntz, temp double"), allowMissingColumns=True)
    for m in ("dwpt", "prcp", "wspd", "pres", "coco"):
        obs = obs.withColumn(m, F.lit(None).cast("double"))
    tables = {"load_readings": load, "weather_obs": obs, "weather_sites": fixtures.sites(spark), "split_periods": fixtures.default_periods(spark),
              "load_areas": spark.createDataFrame([(zone, "[40.0, -75.0]")], "area_code string, coords_json string")}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_observations_between_seconds_reach_their_period(spark, tmp):
    rows = wx.backfill_and_split(spark, weather_tables(spark, tmp, "Z1")).collect()
    assert sorted((r.temp, r.timestamp.microsecond, r.period) for r in rows) == [(1.0, 0, "2025_nov"), (2.0, 500_000, "2025_nov")]


def test_streamed_months_keep_quotes_and_edge_spaces(spark, tmp):
    folder = weather_tables(spark, tmp, ' "Q", \\1 ')
    streamed = sorted(stream_zone_weather(spark, folder).collect(), key=lambda r: r.temp)
    assert [r.zone for r in streamed] == [' "Q", \\1 '] * 3
    assert streamed == sorted(wx.rebuild_weather_months(spark, folder).collect(), key=lambda r: r.temp)


def files_of(path: str, partition: str) -> int:
    return len(list(pathlib.Path(path).glob(f"{partition}/*.csv")))


def test_few_files_per_month_and_period_but_several_tasks_for_a_large_one(spark, tmp):
    minutes = F.timestamp_add("MINUTE", F.col("id").cast("int"), F.lit("2025-10-30 00:00:00").cast("timestamp_ntz"))
    rows = spark.range(0, 40_000, 1, 20).select(minutes.alias("timestamp"), F.lit("Z1").alias("zone"), F.rand(1).alias("temp"))
    rows = wx.with_year_month(rows)
    sinks.write_month(rows, f"{tmp}/months")
    assert [files_of(f"{tmp}/months", f"year=2025/month={m}") for m in (10, 11)] == [1, 1]
    counts = sinks.write_periods(rows.withColumn("period", F.when(F.col("month") != 10, "late")), f"{tmp}/periods", labels=["late", "none", None])
    assert (files_of(f"{tmp}/periods", "period=late"), counts) == (1, {"late": 40_000 - 2880, "none": 0, None: 2880})
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        sinks.write_month(rows, f"{tmp}/months")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert files_of(f"{tmp}/months", "year=2025/month=10") == 1 < files_of(f"{tmp}/months", "year=2025/month=11")
    assert sinks.read_months(spark, f"{tmp}/months").count() == 40_000


def test_each_forecast_day_is_written_together(spark, tmp):
    days = spark.range(0, 4000, 1, 8).selectExpr("date_add(date'2025-11-01', cast(id % 3 as int)) as date", "'A' as zone", "timestamp_ntz'2025-11-01 00:00:00' as timestamp", "id as pred_load_mw")
    sinks.write_forecast(days, f"{tmp}/forecast")
    assert [len(list(d.glob("*.csv"))) for d in pathlib.Path(f"{tmp}/forecast").glob("date=*")] == [1, 1, 1]
    assert sinks.read_forecast(spark, f"{tmp}/forecast").count() == 4000
