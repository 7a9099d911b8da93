"""Jobs on the load history: its gaps, its peaks, and the weather beside it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import hour_start, ntz_literal
from gridcast.operators import forecast as FC
from gridcast.operators import history as H
from gridcast.operators import hourly as HR
from gridcast.operators import load as L
from gridcast.operators import replay as R
from gridcast.operators.weather_model import fit_weather_model, predict_load, write_weather_model
from gridcast.plans import sqltext as sql
from gridcast.plans.load import raw_load
from gridcast.plans.weather import MAX_KM
from gridcast.schemas import WEATHER_MEASURES
from gridcast.sources.tables import new_output_dir, read_table, stored
from gridcast.sources.zones import parse_zone_coords, zone_entries


def load_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of hours missing from each zone's history, to fetch their files again.

    Deduplication keeps every zone and time, so the complete lines show the same gaps without it.
    """
    return H.load_gaps(L.complete_load(raw_load(spark, tables_dir)))


def system_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's five highest system loads on different days, with every zone's part."""
    clean = L.clean_load_series(raw_load(spark, tables_dir)).select("zone", "timestamp", "load_mw")
    return H.system_peaks(stored(clean, "clean_load"))


def hourly_zone_weather(spark: SparkSession, tables_dir: str, wanted: DataFrame | None = None) -> DataFrame:
    """One weather row per zone and hour from all stations within 50 km, or only for those ``wanted``."""
    zones = parse_zone_coords(zone_entries(read_table(spark, tables_dir, "load_areas")))
    return HR.hourly_zone_weather(read_table(spark, tables_dir, "weather_obs"), zones, read_table(spark, tables_dir, "weather_sites"), MAX_KM, wanted)


def load_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean reading beside its zone's weather in that hour."""
    clean = L.clean_load_series(raw_load(spark, tables_dir)).select("zone", "timestamp", "load_mw")
    # Deduplication keeps every zone and time, so the complete lines name the same hours without it.
    hours = L.complete_load(raw_load(spark, tables_dir)).select("zone", hour_start("timestamp").alias("hour"))
    return HR.with_weather(clean, hourly_zone_weather(spark, tables_dir, hours))


def complete_load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean reading, and a value for each hour that a zone's history lacks."""
    clean = stored(L.clean_load_series(raw_load(spark, tables_dir)).select("zone", "timestamp", "load_mw"), "clean_load")
    return H.complete_series(clean, stored(FC.weekly_profile(L.add_load_calendar(clean)), "profile"))


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable loads that are implausible beside the same hour of the surrounding days."""
    found = H.suspect_readings(L.clean_load_series(raw_load(spark, tables_dir)))
    return found.select("zone", "timestamp", "load_mw", "usual_mw", "spread_mw", "source_file", "line_no")


def temperature_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a degree of cold or heat adds to each zone's load, by hour of the day."""
    return HR.temperature_response(load_with_weather(spark, tables_dir))


def station_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station beside its neighbours within 50 km, by year and measure, to expose faulty ones."""
    measures = [m for m in WEATHER_MEASURES if m != "coco"]  # a condition code has no median
    hours = HR.station_hours(read_table(spark, tables_dir, "weather_obs"), measures)
    return HR.station_agreement(hours, read_table(spark, tables_dir, "weather_sites"), MAX_KM)


def replay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored request forecast with the history of its own day, beside the load metered since."""
    clean = stored(L.clean_load_series(raw_load(spark, tables_dir)).select("zone", "timestamp", "load_mw"), "clean_load")
    return R.replay_requests(read_table(spark, tables_dir, "forecast_requests"), clean)


def _stored_load_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(load_with_weather(spark, tables_dir), "load_with_weather")


def score_weather_model(readings: DataFrame, model_path: str, test_days: int = 365) -> DataFrame:
    """Learn from all but the last ``test_days`` days of ``readings`` and forecast those.

    ``readings`` is a stored table as ``load_with_weather`` gives it. Per test reading:
    ``profile_mw``, the unrounded forecast of a profile of the earlier readings, and ``pred_mw``,
    that of the weather model, which is stored at ``model_path`` and read back. Fails where an
    hour has no profile value at any level.
    """
    last = readings.agg(F.max("timestamp").cast("date").alias("d")).first()["d"]
    if last is None:
        raise ValueError("no clean load to learn from")
    first = ntz_literal(last - dt.timedelta(days=test_days - 1))
    training, test = readings.where(F.col("timestamp") < first), readings.where(F.col("timestamp") >= first)
    if not training.isEmpty():
        write_weather_model(fit_weather_model(training), model_path)
        test = predict_load(test, readings.sparkSession.read.parquet(model_path))
    else:
        test = test.withColumn("pred_mw", F.lit(0.0))  # the profile is empty too, and the job fails on it
    profile = stored(FC.weekly_profile(L.add_load_calendar(training)), "profile")
    looked_up = FC.lookup_profile(L.add_load_calendar(test), profile)
    return FC.apply_fallbacks(looked_up, FC.zone_hour_means(profile), FC.hour_means(profile)).select(
        "zone", "timestamp", "load_mw", F.col("pred").alias("profile_mw"), "pred_mw")


def train_weather_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of the last year by calendar and weather, beside those of the profile."""
    return score_weather_model(_stored_load_with_weather(spark, tables_dir), new_output_dir(spark, "weather_model"))


# ------------------------------------------------ DuckDB statements of results

_CLEAN = ",".join([sql.TYPED_LOAD, sql.COMPLETE_LOAD, sql.CLEAN_LOAD])

# Two readings of a zone with no hour between them that has one.
LOAD_GAPS_SQL = f"""WITH {_CLEAN},
covered AS (SELECT DISTINCT zone, date_trunc('hour', timestamp) AS h FROM clean),
spans AS (SELECT zone, min(h) AS lo, max(h) AS hi FROM covered GROUP BY zone),
missing AS (
  SELECT s.zone, r.range AS h FROM spans s, range(s.lo, s.hi, INTERVAL 1 HOUR) r
  EXCEPT SELECT zone, h FROM covered
),
runs AS (SELECT zone, h, h - to_hours(row_number() OVER (PARTITION BY zone ORDER BY h)) AS run FROM missing)
SELECT zone, min(h) AS first_missing, max(h) AS last_missing, count(*) AS missing_hours FROM runs GROUP BY zone, run
HAVING NOT (count(*) = 1 AND hour(min(h)) = 2 AND month(min(h)) = 3 AND isodow(min(h)) = 7 AND day(min(h)) BETWEEN 8 AND 14)"""

SYSTEM_PEAKS_SQL = f"""WITH {_CLEAN},
system AS (SELECT timestamp, sum(load_mw) AS total FROM clean GROUP BY timestamp),
days AS (SELECT *, row_number() OVER (PARTITION BY CAST(timestamp AS DATE) ORDER BY total DESC, timestamp) AS nth FROM system),
top_days AS (SELECT *, row_number() OVER (PARTITION BY year(timestamp) ORDER BY total DESC, timestamp) AS peak_rank FROM days WHERE nth = 1)
SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(peak_rank AS INTEGER) AS peak_rank, timestamp, zone, load_mw, total AS system_load_mw
FROM top_days JOIN clean USING (timestamp) WHERE peak_rank <= 5"""

HOURLY_WEATHER = f"""{sql.ZONES},{sql.matches(50.0)},
hourly AS (
  SELECT date_trunc('hour', obs_time) AS timestamp, zone,
         {", ".join(f"first({m} ORDER BY distance_km, site_id, obs_time, loaded_at DESC, {m} DESC) FILTER (WHERE {m} IS NOT NULL AND NOT isnan({m})) AS {m}" for m in WEATHER_MEASURES)}
  FROM weather_obs JOIN dist USING (site_id) WHERE distance_km <= 50.0 GROUP BY ALL
)"""
HOURLY_ZONE_WEATHER_SQL = f"WITH {HOURLY_WEATHER}\nSELECT * FROM hourly WHERE coalesce({', '.join(WEATHER_MEASURES)}) IS NOT NULL"

LOAD_WITH_WEATHER_SQL = f"""WITH {_CLEAN},{HOURLY_WEATHER}
SELECT c.zone, c.timestamp, c.load_mw, {", ".join(f"h.{m}" for m in WEATHER_MEASURES)}
FROM clean c LEFT JOIN hourly h ON h.zone = c.zone AND h.timestamp = date_trunc('hour', c.timestamp)"""


# The forecasts that the weather model is compared with: a profile of all but the last year.
PROFILE_OF_LAST_YEAR_SQL = f"""WITH {_CLEAN},
bounds AS (SELECT CAST(max(timestamp) AS DATE) - INTERVAL 364 DAY AS cutoff FROM clean),
profile AS (
  SELECT zone, isodow(timestamp) AS dow, hour(timestamp) AS hour, avg(load_mw) AS load_mean
  FROM clean, bounds WHERE timestamp < cutoff GROUP BY ALL
)
SELECT c.zone, c.timestamp, c.load_mw, coalesce(p.load_mean,
         (SELECT avg(load_mean) FROM profile z WHERE z.zone = c.zone AND z.hour = hour(c.timestamp)),
         (SELECT avg(load_mean) FROM profile h WHERE h.hour = hour(c.timestamp))) AS profile_mw
FROM clean c JOIN bounds ON c.timestamp >= cutoff
LEFT JOIN profile p ON p.zone = c.zone AND p.dow = isodow(c.timestamp) AND p.hour = hour(c.timestamp)"""

COMPLETE_LOAD_SERIES_SQL = f"""WITH {_CLEAN},{sql.PROFILE},
covered AS (SELECT DISTINCT zone, date_trunc('hour', timestamp) AS h FROM clean),
spans AS (SELECT zone, min(h) AS lo, max(h) AS hi FROM covered GROUP BY zone),
missing AS (
  SELECT * FROM (SELECT s.zone, r.range AS h FROM spans s, range(s.lo, s.hi, INTERVAL 1 HOUR) r EXCEPT SELECT zone, h FROM covered)
  WHERE NOT (hour(h) = 2 AND month(h) = 3 AND isodow(h) = 7 AND day(h) BETWEEN 8 AND 14)
),
keyed AS (SELECT zone, timestamp, load_mw, isodow(timestamp) AS d, hour(timestamp) AS o FROM clean),
near AS (
  SELECT m.zone, m.h, e.load_mw AS earlier, l.load_mw AS later
  FROM (SELECT *, isodow(h) AS d, hour(h) AS o FROM missing) m
  ASOF LEFT JOIN keyed e ON e.zone = m.zone AND e.d = m.d AND e.o = m.o AND e.timestamp < m.h
  ASOF LEFT JOIN keyed l ON l.zone = m.zone AND l.d = m.d AND l.o = m.o AND l.timestamp > m.h
)
SELECT zone, timestamp, load_mw, false AS filled FROM clean
UNION ALL
SELECT n.zone, n.h, coalesce((earlier + later) / 2, earlier, later, zh.fallback_zone_hour, hh.fallback_hour), true
FROM near n LEFT JOIN zh ON zh.zone = n.zone AND zh.hour = hour(n.h) LEFT JOIN hh ON hh.hour = hour(n.h)"""

SUSPECT_READINGS_SQL = f"""WITH {_CLEAN},
near AS (
  SELECT a.zone, a.timestamp, any_value(a.load_mw) AS load_mw, any_value(a.source_file) AS source_file, any_value(a.line_no) AS line_no,
         median(b.load_mw) AS usual_mw, list(b.load_mw) AS loads
  FROM clean a JOIN clean b ON b.zone = a.zone AND hour(b.timestamp) = hour(a.timestamp)
   AND abs(date_diff('day', CAST(a.timestamp AS DATE), CAST(b.timestamp AS DATE))) <= 14
  GROUP BY a.zone, a.timestamp HAVING count(*) >= 7
),
spread AS (SELECT * EXCLUDE (loads), list_median(list_transform(loads, lambda x: abs(x - usual_mw))) AS spread_mw FROM near)
SELECT zone, timestamp, load_mw, usual_mw, spread_mw, source_file, line_no FROM spread WHERE abs(load_mw - usual_mw) > 10 * spread_mw"""

STATION_AGREEMENT_SQL = f"""WITH hours AS (
  SELECT site_id, date_trunc('hour', obs_time) AS h, m.measure,
         first(m.v ORDER BY obs_time, loaded_at DESC, m.v DESC) AS v
  FROM (SELECT *, unnest([{", ".join(f"{{'measure': '{m}', 'v': {m}}}" for m in WEATHER_MEASURES if m != "coco")}]) AS m FROM weather_obs)
  WHERE m.v IS NOT NULL AND NOT isnan(m.v) GROUP BY ALL
),
pairs AS (
  SELECT a.site_id AS station, b.site_id FROM weather_sites a JOIN weather_sites b ON a.site_id <> b.site_id
  WHERE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50.0
),
near AS (SELECT p.station, h.h, h.measure, median(h.v) AS v FROM hours h JOIN pairs p USING (site_id) GROUP BY ALL)
SELECT o.site_id, CAST(year(o.h) AS INTEGER) AS year, o.measure, count(*) AS hours, avg(o.v - n.v) AS mean_diff, avg(abs(o.v - n.v)) AS mean_abs_diff
FROM hours o JOIN near n ON n.station = o.site_id AND n.h = o.h AND n.measure = o.measure GROUP BY ALL"""

# One whole profile for each day on which a request was cut off.
REPLAY_REQUESTS_SQL = f"""WITH {_CLEAN},
dated AS (
  SELECT request_id, zones, date, least(CAST(requested_at AS DATE), date) AS cutoff
  FROM (SELECT *, {sql.iso_date('target_date')} AS date FROM forecast_requests) WHERE date IS NOT NULL
),
cutoffs AS (SELECT DISTINCT cutoff FROM dated),
profile AS (
  SELECT cutoff, zone, isodow(timestamp) AS dow, hour(timestamp) AS hour, avg(load_mw) AS m
  FROM cutoffs JOIN clean ON timestamp < cutoff GROUP BY ALL
),
zh AS (SELECT cutoff, zone, hour, avg(m) AS m FROM profile GROUP BY ALL),
hh AS (SELECT cutoff, hour, avg(m) AS m FROM profile GROUP BY ALL),
lists AS (
  SELECT *, list_filter(list_transform(string_split(zones, ','), lambda z: {sql.strip('z')}), lambda z: z <> '') AS lst
  FROM dated WHERE zones <> ''
),
listed AS (
  SELECT request_id, date, cutoff, unnest(range(len(lst))) AS zone_pos, unnest(lst) AS zone FROM lists
  UNION ALL
  SELECT request_id, date, d.cutoff, row_number() OVER (PARTITION BY request_id ORDER BY zone) - 1, zone
  FROM dated d JOIN (SELECT DISTINCT cutoff, zone FROM profile) USING (cutoff) WHERE coalesce(zones, '') = ''
),
grid AS (SELECT l.*, CAST(date AS TIMESTAMP) + to_hours(h.range) AS timestamp, h.range AS hour FROM listed l, range(24) h)
SELECT g.request_id, CAST(g.zone_pos AS INTEGER) AS zone_pos, g.zone, g.timestamp, coalesce(p.m, zh.m, hh.m) AS forecast_mw, c.load_mw
FROM grid g
LEFT JOIN profile p ON p.cutoff = g.cutoff AND p.zone = g.zone AND p.hour = g.hour AND p.dow = isodow(g.date)
LEFT JOIN zh ON zh.cutoff = g.cutoff AND zh.zone = g.zone AND zh.hour = g.hour
LEFT JOIN hh ON hh.cutoff = g.cutoff AND hh.hour = g.hour
LEFT JOIN clean c ON c.zone = g.zone AND c.timestamp = g.timestamp"""
