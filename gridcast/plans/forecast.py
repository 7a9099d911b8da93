"""Training the profile model and forecasting from it.

``train`` turns raw load into the stored profile; ``predict`` reads the stored
profile and forecasts 24 hours per zone for one date, falling back to the
zone-hour and then the hour mean where a weekday-hour cell is missing. The
request and range jobs run many dates and zone lists in one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import ntz_literal
from gridcast.operators import forecast as FC
from gridcast.operators import load as L
from gridcast.operators.common import broadcast_if_small, with_global_position
from gridcast.plans import sqltext as sql
from gridcast.plans.load import raw_load
from gridcast.sources.profile import read_profile as read_stored_profile
from gridcast.sources.profile import write_profile as store_profile
from gridcast.sources.sinks import read_forecast, write_forecast as store_forecast
from gridcast.sources.tables import new_output_dir, read_table

UNKNOWN_ZONE = "UNSEEN"


# ----------------------------------------------------------------- composition

def profile_from_raw(raw: DataFrame) -> DataFrame:
    """Raw load lines to the weekday-hour profile."""
    clean = L.clean_load_series(raw)
    return FC.weekly_profile(L.add_load_calendar(clean))


def train(raw: DataFrame, out_path: str) -> None:
    """Train the historical-average model from raw load and store it as Parquet."""
    store_profile(profile_from_raw(raw), out_path)


def zones_for(profile: DataFrame, zones=None, extra=()) -> DataFrame:
    """The zone list to forecast, as (zone, zone_pos).

    ``zones`` as given (order and repeats kept), or else the profile's zones in
    ascending order followed by the ``extra`` zones in the order given. Text is
    a list with commas; blank entries don't count, and empty text asks for every zone.
    """
    spark = profile.sparkSession
    if isinstance(zones, str):
        zones = [z.strip() for z in zones.split(",") if z.strip()] if zones else None
    if zones is not None:
        return spark.createDataFrame(list(enumerate(zones)), "zone_pos int, zone string").select(
            "zone", "zone_pos"
        )
    if not extra:
        return FC.all_zone_list(profile)
    known = profile.select("zone").distinct().select(
        F.lit(0).alias("_grp"), F.lit(0).alias("_ord"), "zone"
    )
    more = spark.createDataFrame([(1, i, z) for i, z in enumerate(extra)], "_grp int, _ord int, zone string")
    listed = with_global_position(known.unionByName(more), ["_grp", "_ord", "zone"], "zone_pos")
    return listed.select("zone", F.col("zone_pos").cast("int"))


def predict_frame(profile: DataFrame, date, zones=None, extra=()) -> DataFrame:
    """Predictions with tier for one date: zone_pos, date, zone, timestamp, hour, pred, tier."""
    zl = zones_for(profile, zones, extra).withColumn("date", F.lit(_as_date(date)))
    return FC.forecast(zl, profile)


def predict(spark: SparkSession, model_path: str, date, zones=None,
            out_path: str | None = None) -> DataFrame:
    """Forecast one date from the stored profile; optionally store it under its date.

    Rows follow the zone list, then the hour. Fails, naming the hour, when an
    hour has no value at any level.
    """
    profile = read_stored_profile(spark, model_path)
    pred = predict_frame(profile, date, zones)
    out = FC.finish_forecast(pred, keep=("zone_pos",))
    if out_path is not None:
        store_forecast(out, out_path)
    return out.orderBy("zone_pos", "timestamp").drop("zone_pos")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


# ---------------------------------------------------------- jobs over tables

def _profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_from_raw(raw_load(spark, tables_dir))


def _stored_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, store and read back the profile (the model as forecasting sees it)."""
    path = new_output_dir(spark, "profile")
    train(raw_load(spark, tables_dir), path)
    return read_stored_profile(spark, path)


def weekly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean load per zone, weekday and hour over the clean history."""
    return _profile(spark, tables_dir)


def train_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train from all load lines, store the profile as Parquet, return what is stored."""
    return _stored_profile(spark, tables_dir)


def read_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored profile read back with zone as text."""
    return _stored_profile(spark, tables_dir)


def write_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the profile twice at one place; the place holds it once."""
    profile = _profile(spark, tables_dir)
    path = new_output_dir(spark, "profile")
    store_profile(profile, path)
    store_profile(profile, path)
    return read_stored_profile(spark, path)


def zone_hour_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of a zone's cells per hour."""
    return FC.zone_hour_means(_profile(spark, tables_dir))


def hour_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all zones' cells per hour."""
    return FC.hour_means(_profile(spark, tables_dir))


def distinct_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's zones in ascending order."""
    return FC.distinct_zones(_profile(spark, tables_dir))


def profile_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone profile completeness."""
    return FC.profile_gaps(_profile(spark, tables_dir))


def missing_fallback_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours no zone covers; empty when forecasting can answer every hour."""
    return FC.missing_fallback_hours(_profile(spark, tables_dir))


def _grid(spark: SparkSession, tables_dir: str, date) -> tuple[DataFrame, DataFrame]:
    profile = _stored_profile(spark, tables_dir)
    zl = zones_for(profile, extra=(UNKNOWN_ZONE,)).withColumn("date", F.lit(_as_date(date)))
    return FC.forecast_grid(zl), profile


def forecast_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile zones plus an unknown zone, times the 24 hours of 2025-11-12."""
    grid, _ = _grid(spark, tables_dir, dt.datetime(2025, 11, 12, 8, 30))
    return grid.select("zone", "date", "timestamp", F.col("day_of_week").cast("int"), F.col("hour").cast("int"))


def lookup_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grid hour of 2025-11-12 with its weekday-hour cell mean, or null."""
    grid, profile = _grid(spark, tables_dir, "2025-11-12")
    return FC.lookup_profile(grid, profile).select("zone", "timestamp", "load_mean")


def _predicted(spark: SparkSession, tables_dir: str, date) -> DataFrame:
    profile = _stored_profile(spark, tables_dir)
    return predict_frame(profile, date, extra=(UNKNOWN_ZONE,))


def apply_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for 2025-11-12 with the level that answered each hour."""
    return _predicted(spark, tables_dir, "2025-11-12").select("zone", "timestamp", "pred", "tier")


def forecast_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast rows per answering level for 2025-11-12."""
    return FC.tier_counts(_predicted(spark, tables_dir, "2025-11-12"))


def finish_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded forecasts for Monday 2025-11-17, profile zones plus an unknown zone."""
    return FC.finish_forecast(_predicted(spark, tables_dir, "2025-11-17"))


def predict_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, store the model, forecast 2025-11-12 from it and store the forecast."""
    model = new_output_dir(spark, "profile")
    train(raw_load(spark, tables_dir), model)
    out = new_output_dir(spark, "forecast")
    predict(spark, model, "2025-11-12", out_path=out)
    return read_forecast(spark, out)


def predict_listed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast 2025-11-12 for every zone of the coordinate table, named in one text with commas."""
    codes = F.array_sort(F.collect_list("area_code"))
    text = read_table(spark, tables_dir, "load_areas").agg(F.array_join(codes, ", ")).first()[0]
    return FC.finish_forecast(predict_frame(_stored_profile(spark, tables_dir), "2025-11-12", zones=text), keep=("zone_pos",))


def write_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store 2025-11-12, 2025-11-17, then 2025-11-12 again in one place; each day once."""
    model = new_output_dir(spark, "profile")
    train(raw_load(spark, tables_dir), model)
    out = new_output_dir(spark, "forecast")
    for day in ("2025-11-12", "2025-11-17", "2025-11-12"):
        predict(spark, model, day, out_path=out)
    return read_forecast(spark, out)


def predict_range_frame(profile: DataFrame, start, end) -> DataFrame:
    """Forecast rows for every date from ``start`` through ``end``, all profile zones."""
    days = F.sequence(F.lit(_as_date(start)), F.lit(_as_date(end)))
    zl = FC.all_zone_list(profile).withColumn("date", F.explode(days))
    return FC.finish_forecast(FC.forecast(zl, profile))


def predict_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every day of November 2025 in one run, one stored partition per day."""
    model = new_output_dir(spark, "profile")
    train(raw_load(spark, tables_dir), model)
    profile = read_stored_profile(spark, model)
    out = new_output_dir(spark, "forecast")
    store_forecast(predict_range_frame(profile, "2025-11-01", "2025-11-30"), out)
    return read_forecast(spark, out)


def forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored forecast requests."""
    return read_table(spark, tables_dir, "forecast_requests")


def select_forecast_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's ordered zone list (all profile zones when none is given)."""
    return FC.select_zones(forecast_requests(spark, tables_dir), _stored_profile(spark, tables_dir))


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose target date is invalid."""
    return FC.rejected_requests(forecast_requests(spark, tables_dir))


def answer_requests(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """24 hourly forecasts per requested zone for every request with a valid date.

    A forecast depends on the weekday only. Requests for all zones therefore take theirs from
    one week of forecasts, which is joined with the requests, not with each of their hours.
    """
    dated = FC.request_dates(requests).where(F.col("date").isNotNull())
    listed = FC.split_zone_text(dated).join(dated.select("request_id", "date"), "request_id")
    days = F.sequence(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 1, 7)))
    week = FC.forecast(FC.all_zone_list(profile).withColumn("date", F.explode(days)), profile)
    week = week.select("zone", "zone_pos", "day_of_week", "hour", "pred")
    # Few rows make many, so they are spread over as many tasks as a shuffle has.
    week = week.repartition(int(profile.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asked = dated.where("coalesce(zones, '') = ''").select("request_id", "date", F.weekday("date").alias("day_of_week"))
    every = week.join(broadcast_if_small(asked, 1_000_000), "day_of_week").withColumn(
        "timestamp", F.timestamp_add("HOUR", F.col("hour"), F.col("date").cast("timestamp_ntz")))
    names = ["request_id", "zone_pos", "date", "zone", "timestamp", "pred"]
    pred = FC.forecast(listed, profile).select(*names).unionByName(every.select(*names))
    return FC.finish_forecast(pred, keep=("request_id", "zone_pos")).select(
        "request_id", F.col("zone_pos").cast("int"), "date", "zone", "timestamp", "pred_load_mw"
    )


def predict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every stored forecast request from the stored model."""
    model = new_output_dir(spark, "profile")
    train(raw_load(spark, tables_dir), model)
    return answer_requests(forecast_requests(spark, tables_dir), read_stored_profile(spark, model))


def backtest(clean: DataFrame, model_path: str, holdout_days: int = 28,
             last_day: dt.date | None = None) -> DataFrame:
    """Score the model on the last ``holdout_days`` days of a clean load series.

    The profile is trained only on readings before the holdout, stored at
    ``model_path`` and read back; every model zone is forecast for every
    holdout day (fallbacks included) and compared with the readings of those
    days. ``last_day`` is the series' last day; when not given it is taken
    from ``clean``. Returns ``score_forecast``'s table.
    """
    if holdout_days < 1:
        raise ValueError("holdout_days must be at least 1")
    if last_day is None:
        last_day = clean.agg(F.max("timestamp").cast("date").alias("d")).first()["d"]
    if last_day is None:
        raise ValueError("no clean load to score against")
    cutoff = last_day - dt.timedelta(days=holdout_days - 1)
    lo = ntz_literal(cutoff)
    store_profile(FC.weekly_profile(L.add_load_calendar(clean.where(F.col("timestamp") < lo))), model_path)
    profile = read_stored_profile(clean.sparkSession, model_path)
    days = F.sequence(F.lit(cutoff), F.lit(last_day))
    zone_days = FC.all_zone_list(profile).withColumn("date", F.explode(days))
    pred = FC.forecast(zone_days, profile)
    published = FC.finish_forecast(pred, keep=("tier",))
    return FC.score_forecast(published, clean.where(F.col("timestamp") >= lo))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest: train on all but the last 28 days of clean load, forecast those
    days and report the error per zone and answering level.

    Deduplication keeps every zone and hour, so the series' last day is the
    last day of the complete raw lines: one scan with a map-side partial
    maximum, without the deduplication shuffle.
    """
    raw = raw_load(spark, tables_dir)
    last = L.complete_load(raw).agg(F.max("timestamp").cast("date").alias("d")).first()["d"]
    return backtest(L.clean_load_series(raw), new_output_dir(spark, "profile_backtest"), last_day=last)


# ------------------------------------------------ DuckDB statements of results

_P = sql.WITH_PROFILE

WEEKLY_PROFILE_SQL = f"{_P}\nSELECT zone, day_of_week, hour, load_mean FROM profile"
TRAIN_PROFILE_SQL = WEEKLY_PROFILE_SQL
READ_PROFILE_SQL = WEEKLY_PROFILE_SQL
WRITE_PROFILE_SQL = WEEKLY_PROFILE_SQL
ZONE_HOUR_MEANS_SQL = f"{_P}\nSELECT zone, hour, fallback_zone_hour FROM zh"
HOUR_MEANS_SQL = f"{_P}\nSELECT hour, fallback_hour FROM hh"
DISTINCT_ZONES_SQL = f"{_P}\nSELECT DISTINCT zone FROM profile ORDER BY zone"
PROFILE_GAPS_SQL = f"""{_P}
SELECT zone, count(*) AS cells, 168 - count(*) AS missing_cells, 24 - count(DISTINCT hour) AS hours_without_cells
FROM profile GROUP BY zone"""
MISSING_FALLBACK_HOURS_SQL = f"""{_P}
SELECT CAST(range AS INTEGER) AS hour FROM range(24) WHERE range NOT IN (SELECT hour FROM profile)"""

_WITH_UNSEEN = "SELECT DISTINCT zone FROM profile UNION ALL SELECT 'UNSEEN'"


def _day_rows(day: str) -> str:
    return sql.forecast_rows(f"SELECT zone, DATE '{day}' AS date FROM ({_WITH_UNSEEN})", "date")


FORECAST_GRID_SQL = f"""{_P}
SELECT zone, date, timestamp, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, hour
FROM ({_day_rows('2025-11-12')})"""
LOOKUP_PROFILE_SQL = f"{_P}\nSELECT zone, timestamp, load_mean FROM ({_day_rows('2025-11-12')})"
APPLY_FALLBACKS_SQL = f"{_P}\nSELECT zone, timestamp, pred, tier FROM ({_day_rows('2025-11-12')})"
FORECAST_TIER_COUNTS_SQL = f"{_P}\nSELECT tier, count(*) AS rows FROM ({_day_rows('2025-11-12')}) GROUP BY tier"
FINISH_FORECAST_SQL = f"""{_P}
SELECT date, zone, timestamp, {sql.rounded('pred')} AS pred_load_mw FROM ({_day_rows('2025-11-17')})"""


def _all_zone_rows(days: str) -> str:
    return sql.forecast_rows(f"SELECT p.zone, d.date FROM (SELECT DISTINCT zone FROM profile) p, ({days}) d", "date")


PREDICT_DAY_SQL = f"""{_P}
SELECT date, zone, timestamp, {sql.rounded('pred')} AS pred_load_mw
FROM ({_all_zone_rows("SELECT DATE '2025-11-12' AS date")})"""
PREDICT_RANGE_SQL = f"""{_P}
SELECT date, zone, timestamp, {sql.rounded('pred')} AS pred_load_mw
FROM ({_all_zone_rows("SELECT CAST(range AS DATE) AS date FROM range(DATE '2025-11-01', DATE '2025-12-01', INTERVAL 1 DAY)")})"""
WRITE_FORECAST_SQL = f"""{_P}
SELECT date, zone, timestamp, {sql.rounded('pred')} AS pred_load_mw
FROM ({_all_zone_rows("SELECT DATE '2025-11-12' AS date UNION ALL SELECT DATE '2025-11-17'")})"""

PREDICT_LISTED_ZONES_SQL = f"""{_P},
named AS (
  SELECT list_filter(list_transform(string_split(string_agg(area_code, ', ' ORDER BY area_code), ','), lambda z: {sql.strip('z')}), lambda z: z <> '') AS lst
  FROM load_areas
),
listed AS (SELECT CAST(unnest(range(len(lst))) AS INTEGER) AS zone_pos, unnest(lst) AS zone FROM named)
SELECT zone_pos, date, zone, timestamp, {sql.rounded('pred')} AS pred_load_mw
FROM ({sql.forecast_rows("SELECT *, DATE '2025-11-12' AS date FROM listed", "date")})"""

_ZONE_LISTS = f"""
lists AS (
  SELECT request_id, target_date, zones,
         list_filter(list_transform(string_split(zones, ','), lambda z: {sql.strip('z')}), lambda z: z <> '') AS lst
  FROM forecast_requests
),
explicit AS (
  SELECT request_id, CAST(unnest(range(len(lst))) AS INTEGER) AS zone_pos, unnest(lst) AS zone
  FROM lists WHERE zones IS NOT NULL AND zones <> ''
),
all_zones AS (
  SELECT zone, CAST(row_number() OVER (ORDER BY zone) - 1 AS INTEGER) AS zone_pos
  FROM (SELECT DISTINCT zone FROM profile)
),
selected AS (
  SELECT request_id, zone_pos, zone FROM explicit
  UNION ALL
  SELECT l.request_id, a.zone_pos, a.zone FROM lists l, all_zones a WHERE l.zones IS NULL OR l.zones = ''
)"""

SELECT_FORECAST_ZONES_SQL = f"{_P},{_ZONE_LISTS}\nSELECT request_id, zone_pos, zone FROM selected"

PREDICT_REQUESTS_SQL = f"""{_P},{_ZONE_LISTS},
dated AS (SELECT request_id, {sql.iso_date('target_date')} AS date FROM forecast_requests)
SELECT request_id, zone_pos, date, zone, timestamp, {sql.rounded('pred')} AS pred_load_mw
FROM ({sql.forecast_rows("SELECT s.request_id, s.zone_pos, s.zone, d.date FROM selected s JOIN dated d USING (request_id) WHERE d.date IS NOT NULL", "date")})"""

REJECTED_REQUESTS_SQL = f"""
SELECT request_id, target_date FROM forecast_requests WHERE ({sql.iso_date('target_date')}) IS NULL"""

# Backtest: the clean series, the last 28 days held out, the profile and its
# fallbacks from the earlier readings, rounded forecasts scored per zone and tier.
FORECAST_ACCURACY_SQL = f"""WITH {",".join([sql.TYPED_LOAD, sql.COMPLETE_LOAD, sql.CLEAN_LOAD])},
bounds AS (
  SELECT CAST(max(timestamp) AS DATE) AS last_day,
         CAST(max(timestamp) AS DATE) - INTERVAL 27 DAY AS cutoff FROM clean
),
history AS (SELECT c.* FROM clean c, bounds b WHERE c.timestamp < CAST(b.cutoff AS TIMESTAMP)),
profile AS (
  SELECT zone, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
         CAST(hour(timestamp) AS INTEGER) AS hour, avg(load_mw) AS load_mean
  FROM history GROUP BY ALL
),
zh AS (SELECT zone, hour, avg(load_mean) AS fallback_zone_hour FROM profile GROUP BY ALL),
hh AS (SELECT hour, avg(load_mean) AS fallback_hour FROM profile GROUP BY ALL),
zone_days AS (
  SELECT z.zone, CAST(d.range AS DATE) AS date
  FROM (SELECT DISTINCT zone FROM profile) z, bounds b,
       range(CAST(b.cutoff AS TIMESTAMP), CAST(b.last_day AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) d
),
fc AS ({sql.forecast_rows("SELECT * FROM zone_days", "date")}
)
SELECT f.zone, f.tier, count(*) AS hours,
       avg(abs({sql.rounded("f.pred")} - c.load_mw)) AS mae,
       avg({sql.rounded("f.pred")} - c.load_mw) AS bias
FROM fc f JOIN clean c ON c.zone = f.zone AND c.timestamp = f.timestamp
GROUP BY f.zone, f.tier"""
