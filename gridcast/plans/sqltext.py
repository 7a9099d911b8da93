"""Fragments of DuckDB SQL that state the jobs' rules independently of Spark.

The jobs' modules compose these into one SQL constant per job, over views
named after the stored tables. They mirror the column expressions in
``gridcast.functions``: strict ISO or US AM/PM wall-clock times, plain decimal
numbers, Unicode edge-whitespace stripping and the missing-value tokens.
"""

from __future__ import annotations

from gridcast.functions.text import MISSING_TOKENS

MISSING_LIST = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN {MISSING_LIST})"


def strip(col: str) -> str:
    return f"regexp_replace(CAST({col} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


def decimal(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({col} AS DOUBLE) END"
    )


def naive_ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(replace({col}, 'T', ' '), '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
        f"THEN try_strptime({col}, '%m/%d/%Y %I:%M:%S %p') END"
    )


def iso_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]{{1,9}})?)?)?') "
        f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


# Raw lines typed: timestamp parsed, load read as a number, zone normalised.
TYPED_LOAD = f"""
typed AS (
  SELECT source_file, line_no, datetime_beginning_ept, load_area, mw,
         {naive_ts('datetime_beginning_ept')} AS ts,
         {decimal('mw')} AS load_mw,
         {missing('load_area')} AS zone_missing,
         upper({strip('load_area')}) AS norm_zone
  FROM load_readings
)"""

COMPLETE_LOAD = """
complete AS (
  SELECT source_file, line_no, ts AS timestamp, norm_zone AS zone, load_mw
  FROM typed WHERE ts IS NOT NULL AND NOT zone_missing AND load_mw IS NOT NULL
)"""

CLEAN_LOAD = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone, timestamp ORDER BY source_file, line_no) AS rn
  FROM complete
),
clean AS (SELECT zone, timestamp, load_mw, source_file, line_no FROM ranked WHERE rn = 1)"""

PROFILE = """
profile AS (
  SELECT zone, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
         CAST(hour(timestamp) AS INTEGER) AS hour, avg(load_mw) AS load_mean
  FROM clean GROUP BY ALL
),
zh AS (SELECT zone, hour, avg(load_mean) AS fallback_zone_hour FROM profile GROUP BY ALL),
hh AS (SELECT hour, avg(load_mean) AS fallback_hour FROM profile GROUP BY ALL)"""

WITH_PROFILE = "WITH " + ",".join([TYPED_LOAD, COMPLETE_LOAD, CLEAN_LOAD, PROFILE])


def forecast_rows(zone_source: str, date_col: str) -> str:
    """Forecast rows (with pred and tier) for a relation ``z`` of (zone, <date_col>, ...)."""
    return f"""
  SELECT z.*, CAST(h.range AS INTEGER) AS hour,
         CAST(z.{date_col} AS TIMESTAMP) + to_hours(h.range) AS timestamp,
         coalesce(p.load_mean, zh.fallback_zone_hour, hh.fallback_hour) AS pred,
         CASE WHEN p.load_mean IS NOT NULL THEN 'cell'
              WHEN zh.fallback_zone_hour IS NOT NULL THEN 'zone_hour' ELSE 'hour' END AS tier,
         p.load_mean AS load_mean
  FROM ({zone_source}) z CROSS JOIN range(24) h
  LEFT JOIN profile p ON p.zone = z.zone AND p.hour = h.range
       AND p.day_of_week = CAST(isodow(z.{date_col}) - 1 AS INTEGER)
  LEFT JOIN zh ON zh.zone = z.zone AND zh.hour = h.range
  LEFT JOIN hh ON hh.hour = h.range"""


def rounded(col: str) -> str:
    """Half-to-even rounding after trimming float noise to 6 places."""
    return f"CAST(round_even(round({col}, 6), 0) AS BIGINT)"


# Zone weather: usable coordinates, nearest site within 50 km, observations.
ZONES = """
entries AS (
  SELECT area_code AS zone, coords_json,
         CASE WHEN json_valid(coords_json) THEN coords_json ELSE '"not json"' END AS j
  FROM load_areas
),
checked AS (
  SELECT zone, coords_json,
         CASE WHEN json_type(j) <> 'ARRAY' THEN 'not_array'
              WHEN json_array_length(j) < 2 THEN 'too_short'
              WHEN NOT (coalesce(regexp_full_match(j->>0, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
                    AND coalesce(regexp_full_match(j->>1, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false))
                THEN 'not_numeric' END AS issue,
         j
  FROM entries
),
zones AS (
  SELECT zone, CAST(j->>0 AS DOUBLE) AS lat, CAST(j->>1 AS DOUBLE) AS lon FROM checked WHERE issue IS NULL
)"""


def matches(max_km: float = 50.0) -> str:
    return f"""
dist AS (
  SELECT z.zone, s.site_id,
         2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
             pow(sin(radians(s.lat - z.lat) / 2), 2)
             + cos(radians(z.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - z.lon) / 2), 2))))) AS distance_km
  FROM zones z CROSS JOIN weather_sites s
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
),
ranked_sites AS (
  SELECT *, row_number() OVER (PARTITION BY zone ORDER BY distance_km, site_id) AS rn
  FROM dist WHERE distance_km <= {max_km}
),
matches AS (SELECT zone, site_id, distance_km FROM ranked_sites WHERE rn = 1)"""


WEATHER_COLS = "o.obs_time AS timestamp, m.zone, o.temp, o.dwpt, o.rhum, o.prcp, o.wspd, o.pres, o.coco"

SPAN = f"""
span AS (
  SELECT CAST(min(ts) AS DATE) AS start_date, CAST(max(ts) AS DATE) AS end_date
  FROM (SELECT {naive_ts('datetime_beginning_ept')} AS ts FROM load_readings) WHERE ts IS NOT NULL
)"""

SPAN_WEATHER = f"""
span_weather AS (
  SELECT {WEATHER_COLS}
  FROM weather_obs o JOIN matches m ON m.site_id = o.site_id, span
  WHERE o.obs_time >= CAST(span.start_date AS TIMESTAMP)
    AND o.obs_time < CAST(span.end_date AS TIMESTAMP) + INTERVAL 1 DAY
)"""

WITH_SPAN_WEATHER = "WITH " + ",".join([ZONES, matches(50.0), SPAN, SPAN_WEATHER])

# The weather export parsed, readable rows only, with their period.
EXPORT_ROUTED = f"""
parsed AS (
  SELECT zone, {naive_ts('obs_time')} AS timestamp, temp, dwpt, rhum, prcp, wspd, pres, coco, update_time, note
  FROM weather_extract
),
readable AS (SELECT * FROM parsed WHERE timestamp IS NOT NULL),
routed AS (
  SELECT r.*, p.label AS period
  FROM readable r LEFT JOIN split_periods p ON r.timestamp >= p.start_ts AND r.timestamp < p.end_ts
)"""
