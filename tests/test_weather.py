import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators import weather as W
from gridcast.plans.weather import backfill_weather, refresh_month
from gridcast.sources import sinks
from gridcast.sources.zones import parse_zone_coords, read_zone_file, zone_coord_issues
from tests import fixtures


@pytest.fixture
def entries(spark, tmp):
    return read_zone_file(spark, fixtures.zone_file(tmp))


def test_zone_file_entries_are_parsed_one_by_one(entries):
    usable = {r.zone: (r.lat, r.lon) for r in parse_zone_coords(entries).collect()}
    assert usable == {"Z1": (40.0, -75.0), "Z2": (40.0, -75.0), "Z3": (41.5, -80.25), "FAR": (10.0, 10.0)}
    issues = {r.zone: r.issue for r in zone_coord_issues(entries).collect()}
    assert issues == {"BAD": "too_short", "WORSE": "not_array"}


def test_nearest_site_within_limit(spark, entries):
    m = {r.zone: (r.site_id, round(r.distance_km, 1))
         for r in W.match_sites(parse_zone_coords(entries), fixtures.sites(spark), 50).collect()}
    assert m == {"Z1": ("site_a", 11.1), "Z2": ("site_a", 11.1), "Z3": ("site_b", 20.8)}


def test_match_ties_go_to_lowest_site_and_cells_wrap_longitude(spark):
    zones = spark.createDataFrame([("E", 0.0, 179.99), ("N", 89.99, 0.0)], "zone string, lat double, lon double")
    sites = spark.createDataFrame(
        [(7, 0.0, -179.99), (3, 0.0, -179.99), (9, 89.99, 180.0)], "site_id long, lat double, lon double"
    )
    m = {r.zone: r.site_id for r in W.match_sites(zones, sites, 10).collect()}
    assert m == {"E": 3, "N": 9}


def test_month_refresh_rows_and_coverage(spark, entries, tmp):
    table = f"{tmp}/months"
    run = refresh_month(entries, fixtures.sites(spark), fixtures.observations(spark), 2025, 11, table)
    rows = sorted((r.zone, r.temp, r.rhum) for r in run.weather.collect())
    assert rows == [("Z1", 2.0, None), ("Z1", 3.0, 70.0), ("Z2", 2.0, None), ("Z2", 3.0, 70.0)]
    assert "snow" not in run.weather.columns
    status = {r.zone: (r.rows, r.status) for r in run.coverage.collect()}
    assert status == {"Z1": (2, "ok"), "Z2": (2, "ok"), "Z3": (0, "no_data"), "FAR": (0, "no_data"),
                      "BAD": (0, "invalid_coords"), "WORSE": (0, "invalid_coords")}


def test_refresh_replaces_only_its_month(spark, entries, tmp):
    table = f"{tmp}/months"
    obs = fixtures.observations(spark)
    refresh_month(entries, fixtures.sites(spark), obs, 2025, 10, table)
    refresh_month(entries, fixtures.sites(spark), obs, 2025, 11, table)
    refresh_month(entries, fixtures.sites(spark), obs, 2025, 11, table)
    got = sinks.read_months(spark, table).groupBy("year", "month").count().collect()
    # October: Z1 and Z2 from site_a on the 31st, Z3 from site_b on the 15th.
    assert sorted((r.year, r.month, r["count"]) for r in got) == [(2025, 10, 3), (2025, 11, 4)]
    # A month with no rows fails and leaves the table as it was.
    with pytest.raises(RuntimeError, match="no weather"):
        refresh_month(entries, fixtures.sites(spark), obs, 2020, 1, table)
    assert sinks.read_months(spark, table).count() == 7


def test_invalid_month(spark, entries, tmp):
    with pytest.raises(ValueError, match="month"):
        refresh_month(entries, fixtures.sites(spark), fixtures.observations(spark), 2025, 13, f"{tmp}/m")


def test_backfill_with_both_bounds_skips_load(spark, entries, tmp):
    out = f"{tmp}/extract"
    run = backfill_weather(None, entries, fixtures.sites(spark), fixtures.observations(spark), out,
                           start=dt.date(2025, 10, 31), end=dt.date(2025, 11, 30))
    rows = [(r.zone, r.timestamp) for r in run.weather.collect()]
    assert len(rows) == 6
    assert rows == sorted(rows)
    # Written twice, the extract holds its rows once.
    backfill_weather(None, entries, fixtures.sites(spark), fixtures.observations(spark), out,
                     start=dt.date(2025, 10, 31), end=dt.date(2025, 11, 30))
    assert sinks.read_weather(spark, out).count() == 6


def test_window_filter_reaches_the_scan(spark, tmp):
    fixtures.observations(spark).write.parquet(f"{tmp}/obs")
    obs = spark.read.parquet(f"{tmp}/obs")
    plan = W.filter_month(obs, 2025, 11)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(obs_time" in plan


def test_gap_report_counts_distinct_hours_per_month(spark):
    # Weather rows are made up for the test; two rows fall in one hour.
    rows = [
        ("Z1", dt.datetime(2025, 10, 31, 23, 0)),
        ("Z1", dt.datetime(2025, 10, 31, 23, 40)),
        ("Z1", dt.datetime(2025, 11, 30, 23, 0)),
        ("Z2", dt.datetime(2025, 12, 1, 0, 0)),
    ]
    weather = spark.createDataFrame(rows, "zone string, timestamp timestamp_ntz")
    zones = spark.createDataFrame([("Z1",), ("Z2",)], "zone string")
    got = sorted(tuple(r) for r in W.weather_gaps(weather, zones, dt.date(2025, 10, 5), dt.date(2025, 12, 1)).collect())
    assert got == [
        ("Z1", 2025, 10, 744, 1, 743), ("Z1", 2025, 11, 720, 1, 719), ("Z1", 2025, 12, 744, 0, 744),
        ("Z2", 2025, 10, 744, 0, 744), ("Z2", 2025, 11, 720, 0, 720), ("Z2", 2025, 12, 744, 1, 743),
    ]
