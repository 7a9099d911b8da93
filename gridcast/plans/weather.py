"""Zone weather jobs: the load-span backfill, the monthly refresh and the
year/month table they maintain.

Stations and their observations are stored tables: ``weather_sites`` (site_id,
lat, lon, ...) and ``weather_obs`` (site_id, obs_time, measures, loaded_at).
Zone coordinates come from the ``load_areas`` table or a JSON file.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridcast.operators import load as L
from gridcast.operators import periods as PR
from gridcast.operators import weather as W
from gridcast.plans import sqltext as sql
from gridcast.plans.load import raw_load
from gridcast.plans.periods import split_periods
from gridcast.schemas import WEATHER_SCHEMA
from gridcast.sources import sinks
from gridcast.sources.tables import new_output_dir, read_table, stored
from gridcast.sources.zones import parse_zone_coords, zone_coord_issues as coord_issues, zone_entries

MAX_KM = 50.0


@dataclass
class WeatherRun:
    """What a weather job stored: the rows (read back) and the per-zone coverage.

    The coverage is also added to the reports beside the stored rows.
    """

    weather: DataFrame
    coverage: DataFrame


def extract(entries: DataFrame, sites: DataFrame, obs: DataFrame, lo: dt.datetime, hi: dt.datetime,
            max_km: float = MAX_KM) -> DataFrame:
    """Zone weather rows for ``[lo, hi)``: timestamp, zone and the measures present."""
    usable = parse_zone_coords(entries)
    matches = W.match_sites(usable, sites, max_km)
    return W.zone_weather(W.filter_window(obs, lo, hi), matches)


def coverage(entries: DataFrame, sites: DataFrame, obs: DataFrame, lo: dt.datetime, hi: dt.datetime,
             max_km: float = MAX_KM) -> DataFrame:
    """Per zone entry, the rows that ``extract`` has for it and its status, stored.

    Only stations and times are read for it. Fails when no zone has any weather.
    """
    usable = parse_zone_coords(entries)
    counts = W.rows_per_zone(W.filter_window(obs, lo, hi), W.match_sites(usable, sites, max_km))
    report = stored(W.zone_coverage(entries, usable, counts), "weather_coverage")
    W.require_some_weather(report)
    return report


def backfill_weather(raw: DataFrame | None, entries: DataFrame, sites: DataFrame, obs: DataFrame,
                     out_path: str, start: dt.date | None = None, end: dt.date | None = None,
                     max_km: float = MAX_KM) -> WeatherRun:
    """Zone weather over whole days of the load span, stored as one sorted CSV folder.

    ``start`` and ``end`` override the span's bounds; when both are given the
    load lines are not read. Fails without writing when no zone has data.
    """
    if start is None or end is None:
        span_start, span_end = L.collect_span(raw)
        start = start or span_start
        end = end or span_end
    lo, hi = W.day_window(start, end)
    report = coverage(entries, sites, obs, lo, hi, max_km)
    weather = extract(entries, sites, obs, lo, hi, max_km)
    sinks.write_weather(weather, out_path)
    sinks.add_report(report, out_path)
    return WeatherRun(sinks.read_weather(spark_of(entries), out_path, _schema_of(weather)), report)


def refresh_month(entries: DataFrame, sites: DataFrame, obs: DataFrame, year: int, month: int,
                  table_path: str, max_km: float = MAX_KM) -> WeatherRun:
    """Rebuild one calendar month of zone weather in the year/month table.

    Only that month's partition is replaced. Fails before writing when the
    month has no rows; an invalid month number is an error.
    """
    lo, hi = W.month_window(year, month)
    report = coverage(entries, sites, obs, lo, hi, max_km)
    sinks.write_month(with_year_month(extract(entries, sites, obs, lo, hi, max_km)), table_path)
    sinks.add_report(report.withColumns({"year": F.lit(year), "month": F.lit(month)}), table_path)
    rows = sinks.read_months(spark_of(entries), table_path)
    return WeatherRun(rows.where((F.col("year") == year) & (F.col("month") == month)), report)


def with_year_month(weather: DataFrame) -> DataFrame:
    return weather.withColumn("year", F.year("timestamp")).withColumn("month", F.month("timestamp"))


def _months(first: tuple[int, int], last: tuple[int, int]):
    y, m = first
    while (y, m) <= last:
        yield y, m
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def rebuild_months(entries: DataFrame, sites: DataFrame, obs: DataFrame, table_path: str,
                   first: tuple[int, int] = (2016, 1), last: tuple[int, int] = (2025, 12),
                   months_per_job: int = 60, max_km: float = MAX_KM) -> DataFrame:
    """Refresh every month from ``first`` through ``last`` into the year/month table.

    Months are written in jobs of ``months_per_job`` consecutive months, each a
    dynamic partition overwrite of the months that have rows; months without
    rows write nothing. Finished months are recorded in a small manifest inside
    the table folder, under the number of the run, and so is the end of a run. A
    restart after a stop redoes only unfinished months; after a complete run, the
    next one refreshes every month again.
    """
    spark = spark_of(entries)
    manifest = f"{table_path}/_done_months"
    columns = "run int, year int, month int"  # year and month are null at the end of a run
    try:
        noted = spark.read.schema(columns).parquet(manifest).where("run is not null")
        run = (noted.where("year is null").agg(F.max("run")).first()[0] or 0) + 1
        done = {(r["year"], r["month"]) for r in noted.where(F.col("run") == run).collect()}
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        run, done = 1, set()
    todo = [ym for ym in _months(first, last) if ym not in done]
    usable = parse_zone_coords(entries)
    matches = W.match_sites(usable, sites, max_km).cache()
    for i in range(0, len(todo), months_per_job):
        chunk = todo[i:i + months_per_job]
        lo = W.month_window(*chunk[0])[0]
        hi = W.month_window(*chunk[-1])[1]
        keys = [y * 100 + m for y, m in chunk]
        window = W.filter_window(obs, lo, hi).where(
            (F.year("obs_time") * 100 + F.month("obs_time")).isin(keys)
        )
        weather = with_year_month(W.zone_weather(window, matches))
        sinks.write_month(weather, table_path)
        spark.createDataFrame([(run, *ym) for ym in chunk], columns).write.mode("append").parquet(manifest)
    spark.createDataFrame([(run, None, None)], columns).write.mode("append").parquet(manifest)
    matches.unpersist()
    return sinks.read_months(spark, table_path)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _schema_of(weather: DataFrame):
    from pyspark.sql import types as T

    return T.StructType([f for f in WEATHER_SCHEMA.fields if f.name in weather.columns])


# ---------------------------------------------------------- jobs over tables

def _inputs(spark: SparkSession, tables_dir: str):
    entries = zone_entries(read_table(spark, tables_dir, "load_areas"))
    sites = read_table(spark, tables_dir, "weather_sites")
    obs = read_table(spark, tables_dir, "weather_obs")
    return entries, sites, obs


def read_zone_coords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone entries with usable coordinates as zone, lat, lon."""
    entries, _, _ = _inputs(spark, tables_dir)
    return parse_zone_coords(entries)


def zone_coord_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone entries that can't be used, with the reason."""
    entries, _, _ = _inputs(spark, tables_dir)
    return coord_issues(entries).select("zone", "coords_json", "issue")


def match_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest station within 50 km per zone."""
    entries, sites, _ = _inputs(spark, tables_dir)
    return W.match_sites(parse_zone_coords(entries), sites, MAX_KM).select("zone", "site_id", "distance_km")


def filter_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations from 2025-11-03 through 2025-11-09, whole days."""
    _, _, obs = _inputs(spark, tables_dir)
    return W.filter_days(obs, dt.date(2025, 11, 3), dt.date(2025, 11, 9))


def filter_weather_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of November 2025."""
    _, _, obs = _inputs(spark, tables_dir)
    return W.filter_month(obs, 2025, 11)


def project_zone_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation of each matched zone's site, shaped as zone weather."""
    entries, sites, obs = _inputs(spark, tables_dir)
    matches = W.match_sites(parse_zone_coords(entries), sites, MAX_KM)
    return W.zone_weather(obs, matches)


def zone_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone weather for 2025-11-03 up to 2025-11-10."""
    entries, sites, obs = _inputs(spark, tables_dir)
    return extract(entries, sites, obs, dt.datetime(2025, 11, 3), dt.datetime(2025, 11, 10))


def point_weather_interpolated(spark: SparkSession, tables_dir: str, method: str = "nearest") -> DataFrame:
    """Hourly weather at each zone's own point over all observations, blended
    from up to four stations within 35 km, temperatures moved to the point's
    altitude. Zones sharing a point each get their own series."""
    entries, sites, obs = _inputs(spark, tables_dir)
    picks = W.point_sites(parse_zone_coords(entries), sites)
    return W.point_weather(obs, picks, method=method)


def weather_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched zone and month of the observation span, the hours that have
    weather and the hours that don't."""
    entries, sites, obs = _inputs(spark, tables_dir)
    span = obs.agg(F.min("obs_time").alias("lo"), F.max("obs_time").alias("hi")).first()
    if span["lo"] is None:
        raise ValueError("no weather observations")
    matches = W.match_sites(parse_zone_coords(entries), sites, MAX_KM)
    return W.weather_gaps(W.zone_weather(obs, matches), matches, span["lo"].date(), span["hi"].date())


def _backfill(spark: SparkSession, tables_dir: str, start=None, end=None) -> WeatherRun:
    entries, sites, obs = _inputs(spark, tables_dir)
    raw = None if (start and end) else raw_load(spark, tables_dir)
    return backfill_weather(raw, entries, sites, obs, new_output_dir(spark, "weather_extract"), start, end)


def backfill_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone weather over the load span, stored sorted; returns the stored rows."""
    return _backfill(spark, tables_dir).weather


def backfill_weather_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone weather from 2025-01-01 through the end of the load span."""
    return _backfill(spark, tables_dir, start=dt.date(2025, 1, 1)).weather


def sort_zone_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load-span extract in stored order: zone, then timestamp."""
    return _backfill(spark, tables_dir).weather.orderBy("zone", "timestamp")


def write_weather_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load-span extract written twice to one place, read back once."""
    entries, sites, obs = _inputs(spark, tables_dir)
    raw = raw_load(spark, tables_dir)
    out = new_output_dir(spark, "weather_extract")
    backfill_weather(raw, entries, sites, obs, out)
    return backfill_weather(raw, entries, sites, obs, out).weather


def zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and status per zone for the load-span extract, without making it.

    Fails when no zone has any weather, as the extract does.
    """
    entries, sites, obs = _inputs(spark, tables_dir)
    lo, hi = W.day_window(*L.collect_span(raw_load(spark, tables_dir)))
    return coverage(entries, sites, obs, lo, hi)


def zones_without_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones that got no weather for the load span, with the reason."""
    return zone_coverage(spark, tables_dir).where(F.col("status") != "ok").select("zone", "status")


def refresh_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh November 2025 in a year/month table; returns the stored month."""
    entries, sites, obs = _inputs(spark, tables_dir)
    return refresh_month(entries, sites, obs, 2025, 11, new_output_dir(spark, "weather_months")).weather


def write_weather_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh October 2025, November 2025, then November again; read the table back."""
    entries, sites, obs = _inputs(spark, tables_dir)
    table = new_output_dir(spark, "weather_months")
    for year, month in ((2025, 10), (2025, 11), (2025, 11)):
        refresh_month(entries, sites, obs, year, month, table)
    return sinks.read_months(spark, table)


def rebuild_weather_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month of 2016-2025 rebuilt into the year/month table."""
    entries, sites, obs = _inputs(spark, tables_dir)
    return rebuild_months(entries, sites, obs, new_output_dir(spark, "weather_months"))


def derive_periods_from_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The period split derived from the year/month weather table."""
    entries, sites, obs = _inputs(spark, tables_dir)
    table = rebuild_months(entries, sites, obs, new_output_dir(spark, "weather_months"))
    periods = read_table(spark, tables_dir, "split_periods")
    routed = PR.assign_period(table.drop("year", "month"), periods)
    return routed.where(F.col("period").isNotNull())


def backfill_and_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the load-span extract, then split the stored extract into periods."""
    entries, sites, obs = _inputs(spark, tables_dir)
    extract_dir = new_output_dir(spark, "weather_extract")
    extracted = backfill_weather(raw_load(spark, tables_dir), entries, sites, obs, extract_dir).weather
    periods_dir = new_output_dir(spark, "weather_periods")
    split_periods(extracted, periods_dir, read_table(spark, tables_dir, "split_periods"))
    return sinks.read_periods(spark, periods_dir, WEATHER_SCHEMA).select(*WEATHER_SCHEMA.names, "period")



# ------------------------------------------------ DuckDB statements of results

READ_ZONE_COORDS_SQL = f"WITH {sql.ZONES}\nSELECT zone, lat, lon FROM zones"
ZONE_COORD_ISSUES_SQL = f"WITH {sql.ZONES}\nSELECT zone, coords_json, issue FROM checked WHERE issue IS NOT NULL"
MATCH_SITES_SQL = f"WITH {sql.ZONES},{sql.matches(50.0)}\nSELECT zone, site_id, distance_km FROM matches"

_OBS = "site_id, obs_time, temp, dwpt, rhum, prcp, wspd, pres, coco, snow, wdir, wpgt, tsun, loaded_at"

FILTER_WEATHER_DAYS_SQL = f"""
SELECT {_OBS} FROM weather_obs
WHERE obs_time >= TIMESTAMP '2025-11-03 00:00:00' AND obs_time < TIMESTAMP '2025-11-10 00:00:00'"""

FILTER_WEATHER_MONTH_SQL = f"""
SELECT {_OBS} FROM weather_obs
WHERE obs_time >= TIMESTAMP '2025-11-01 00:00:00' AND obs_time < TIMESTAMP '2025-12-01 00:00:00'"""

_MATCHED = f"WITH {sql.ZONES},{sql.matches(50.0)}"

PROJECT_ZONE_WEATHER_SQL = f"""{_MATCHED}
SELECT {sql.WEATHER_COLS} FROM weather_obs o JOIN matches m ON m.site_id = o.site_id"""


def _window_sql(lo: str, hi: str, extra: str = "") -> str:
    return f"""{_MATCHED}
SELECT {sql.WEATHER_COLS}{extra} FROM weather_obs o JOIN matches m ON m.site_id = o.site_id
WHERE o.obs_time >= TIMESTAMP '{lo}' AND o.obs_time < TIMESTAMP '{hi}'"""


_YM = ", CAST(year(o.obs_time) AS INTEGER) AS year, CAST(month(o.obs_time) AS INTEGER) AS month"

ZONE_WEATHER_SQL = _window_sql("2025-11-03 00:00:00", "2025-11-10 00:00:00")
REFRESH_MONTH_SQL = _window_sql("2025-11-01 00:00:00", "2025-12-01 00:00:00", _YM)
WRITE_WEATHER_MONTH_SQL = _window_sql("2025-10-01 00:00:00", "2025-12-01 00:00:00", _YM)
REBUILD_WEATHER_MONTHS_SQL = _window_sql("2016-01-01 00:00:00", "2026-01-01 00:00:00", _YM)
STREAM_ZONE_WEATHER_SQL = REBUILD_WEATHER_MONTHS_SQL

BACKFILL_WEATHER_SQL = f"{sql.WITH_SPAN_WEATHER}\nSELECT * FROM span_weather"
SORT_ZONE_SERIES_SQL = f"{sql.WITH_SPAN_WEATHER}\nSELECT * FROM span_weather ORDER BY zone, timestamp"
WRITE_WEATHER_EXTRACT_SQL = BACKFILL_WEATHER_SQL

BACKFILL_WEATHER_OVERRIDE_SQL = f"""WITH {sql.ZONES},{sql.matches(50.0)},{sql.SPAN}
SELECT {sql.WEATHER_COLS}
FROM weather_obs o JOIN matches m ON m.site_id = o.site_id, span
WHERE o.obs_time >= TIMESTAMP '2025-01-01 00:00:00'
  AND o.obs_time < CAST(span.end_date AS TIMESTAMP) + INTERVAL 1 DAY"""

ZONE_COVERAGE_SQL = f"""{sql.WITH_SPAN_WEATHER}
SELECT e.zone, coalesce(w.n, 0) AS rows,
       CASE WHEN c.issue IS NOT NULL THEN 'invalid_coords' WHEN coalesce(w.n, 0) > 0 THEN 'ok' ELSE 'no_data' END AS status
FROM entries e JOIN checked c USING (zone)
LEFT JOIN (SELECT zone, count(*) AS n FROM span_weather GROUP BY zone) w USING (zone)"""

ZONES_WITHOUT_WEATHER_SQL = f"SELECT zone, status FROM ({ZONE_COVERAGE_SQL}) WHERE status <> 'ok'"

DERIVE_PERIODS_FROM_MONTHS_SQL = f"""{_MATCHED}
SELECT {sql.WEATHER_COLS}, p.label AS period
FROM weather_obs o JOIN matches m ON m.site_id = o.site_id
JOIN split_periods p ON o.obs_time >= p.start_ts AND o.obs_time < p.end_ts
WHERE o.obs_time >= TIMESTAMP '2016-01-01 00:00:00' AND o.obs_time < TIMESTAMP '2026-01-01 00:00:00'"""

BACKFILL_AND_SPLIT_SQL = f"""{sql.WITH_SPAN_WEATHER}
SELECT w.*, p.label AS period FROM span_weather w
JOIN split_periods p ON w.timestamp >= p.start_ts AND w.timestamp < p.end_ts"""

# Point weather: candidate stations within 35 km, the point's altitude from the
# four nearest, an altitude band of 350 m, the distance/altitude score, the best
# four; each hourly measure from the best station that has it.
POINT_WEATHER_INTERPOLATED_SQL = f"""WITH {sql.ZONES},
near AS (
  SELECT z.zone, s.site_id, CAST(s.elevation_m AS DOUBLE) AS elevation_m,
         2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
             pow(sin(radians(s.lat - z.lat) / 2), 2)
             + cos(radians(z.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - z.lon) / 2), 2))))) AS d
  FROM zones z CROSS JOIN weather_sites s
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
),
inrange AS (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY d, site_id) AS nearest FROM near WHERE d <= 35.0
),
alt AS (
  SELECT *, avg(CASE WHEN nearest <= 4 THEN elevation_m END) OVER (PARTITION BY zone) AS point_alt FROM inrange
),
scored AS (
  SELECT *, (1 - d / 35.0) * 0.6 + (1 - abs(point_alt - elevation_m) / 350.0) * 0.4 AS score
  FROM alt WHERE abs(point_alt - elevation_m) < 350.0
),
picks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone ORDER BY score DESC, d, site_id) AS rank FROM scored
  ) WHERE rank <= 4
),
obs AS (
  SELECT p.zone, p.rank, o.obs_time, o.loaded_at, date_trunc('hour', o.obs_time) AS hour,
         o.temp + 0.0065 * (p.elevation_m - p.point_alt) AS temp,
         o.dwpt, o.rhum, o.prcp, o.wspd, o.pres, o.coco
  FROM weather_obs o JOIN picks p ON p.site_id = o.site_id
)
SELECT hour AS timestamp, zone,
{",".join(f"""
  round_even(min({{'r': rank, 't': obs_time, 'l': loaded_at, 'v': {m}}}) FILTER (WHERE {m} IS NOT NULL AND NOT isnan({m})).v, 1) AS {m}""" for m in ("temp", "dwpt", "rhum", "prcp", "wspd", "pres", "coco"))}
FROM obs GROUP BY hour, zone"""

# Gaps: every month of the observation span for each matched zone, hours in the
# month against distinct hours with a row.
WEATHER_GAP_REPORT_SQL = f"""{_MATCHED},
obs_span AS (SELECT date_trunc('month', min(obs_time)) AS m0, date_trunc('month', max(obs_time)) AS m1 FROM weather_obs),
grid AS (
  SELECT m.zone, r.range AS m FROM matches m, obs_span s, range(s.m0, s.m1 + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r
),
covered AS (
  SELECT m.zone, year(o.obs_time) AS y, month(o.obs_time) AS mo,
         count(DISTINCT date_trunc('hour', o.obs_time)) AS observed_hours
  FROM weather_obs o JOIN matches m ON m.site_id = o.site_id GROUP BY ALL
)
SELECT g.zone, CAST(year(g.m) AS INTEGER) AS year, CAST(month(g.m) AS INTEGER) AS month,
       CAST(day(last_day(g.m)) * 24 AS BIGINT) AS hours,
       coalesce(c.observed_hours, 0) AS observed_hours,
       CAST(day(last_day(g.m)) * 24 AS BIGINT) - coalesce(c.observed_hours, 0) AS missing_hours
FROM grid g LEFT JOIN covered c ON c.zone = g.zone AND c.y = year(g.m) AND c.mo = month(g.m)"""
