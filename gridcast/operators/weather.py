"""Zone weather from stored station observations.

Each zone's coordinates are matched to the nearest station within a distance
limit; the zone's series is that station's observations in a time window.
Point weather instead blends the few best stations around the zone's point.
Matching works on spatial cells so that zones are compared only with stations
that can be close enough, and the observations never enter the distance join.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import EARTH_RADIUS_KM, haversine_km, hour_start, ntz_literal
from gridcast.operators.common import broadcast_if_small
from gridcast.schemas import WEATHER_MEASURES

KM_PER_DEG_LAT = math.pi * EARTH_RADIUS_KM / 180.0


def _band_height(max_km: float) -> float:
    return max_km / KM_PER_DEG_LAT


def _lon_cells(band: F.Column, dlat: float, max_km: float) -> F.Column:
    """Number of longitude cells in a latitude band.

    A cell is at least as wide as the largest longitude gap two points within
    ``max_km`` can have, for any latitudes in the band and its two neighbours,
    so every match lies in the same or an adjacent cell.
    """
    edge = (F.abs(band) + 2) * F.lit(dlat)  # highest |lat| reachable from the band
    edge = F.least(edge, F.lit(90.0))
    ratio = F.lit(math.sin(max_km / (2 * EARTH_RADIUS_KM))) / F.cos(F.radians(edge))
    gap = F.when(ratio >= 1, F.lit(360.0)).otherwise(F.degrees(2 * F.asin(ratio)))
    return F.greatest(F.floor(F.lit(360.0) / gap), F.lit(1)).cast("int")


def _cell_of(lon: F.Column, n: F.Column) -> F.Column:
    return F.pmod(F.floor((lon + 180.0) / (F.lit(360.0) / n)).cast("int"), n)


def nearby_sites(zones: DataFrame, sites: DataFrame, max_km: float, key: str = "zone",
                 site_cols=()) -> DataFrame:
    """Every (zone entry, site) pair no more than ``max_km`` apart, with ``distance_km``.

    ``zones`` has ``key``, ``lat``, ``lon`` (other columns are carried);
    ``sites`` has ``site_id``, ``lat``, ``lon`` and the ``site_cols`` asked for.
    Both sides are keyed by (latitude band, longitude cell); each zone probes
    its own and the eight neighbouring cells, and the exact great-circle
    distance decides. Coordinates that no place has match nothing. Work grows with the pairs that are nearly in range, never
    with zones times sites.
    """
    if max_km is None or max_km <= 0:
        raise ValueError("site matching needs a positive distance limit in km")
    dlat = _band_height(max_km)

    on_earth = (F.abs("lat") <= 90) & (F.abs("lon") <= 360)
    s = sites.where(on_earth).select(
        "site_id", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), *site_cols
    )
    s = s.withColumn("band", F.floor(F.col("s_lat") / dlat).cast("int"))
    s = s.withColumn("cell", _cell_of(F.col("s_lon"), _lon_cells(F.col("band"), dlat, max_km)))

    z = zones.where(on_earth).withColumn("_zband", F.floor(F.col("lat") / dlat).cast("int"))
    z = z.withColumn("band", F.explode(F.array(*[F.col("_zband") + d for d in (-1, 0, 1)])))
    n = _lon_cells(F.col("band"), dlat, max_km)
    z = z.withColumn("_n", n).withColumn("_zcell", _cell_of(F.col("lon"), F.col("_n")))
    # Probe the zone's cell and its neighbours; a band with fewer than 3 cells
    # has all of them probed once.
    z = z.withColumn(
        "cell",
        F.explode(
            F.array_distinct(
                F.array(*[F.pmod(F.col("_zcell") + d, F.col("_n")) for d in (-1, 0, 1)])
            )
        ),
    ).drop("_zband", "_n", "_zcell")

    pairs = z.join(s, ["band", "cell"]).withColumn(
        "distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
    )
    return pairs.where(F.col("distance_km") <= max_km).drop("band", "cell", "s_lat", "s_lon")


def match_sites(zones: DataFrame, sites: DataFrame, max_km: float = 50.0,
                key: str = "zone") -> DataFrame:
    """Nearest site per zone entry within ``max_km`` (inclusive); ties to the lowest site_id.

    Entries with no site in range get no row; see ``nearby_sites`` for how
    candidate pairs are found.
    """
    cand = nearby_sites(zones, sites, max_km, key)
    carried = [c for c in zones.columns if c not in (key, "lat", "lon")]
    best = cand.groupBy(key, *carried).agg(
        F.min(F.struct("distance_km", "site_id")).alias("best")
    )
    return best.select(
        key, *carried, F.col("best.site_id").alias("site_id"), F.col("best.distance_km").alias("distance_km")
    )


# Defaults of the public weather provider's point model, which blends the
# stations around a point: search radius (km), stations blended, altitude band
# around the point (m), score weights of distance and of altitude, and the
# temperature lapse rate (degrees C per metre of altitude).
POINT_RADIUS_KM = 35.0
POINT_MAX_STATIONS = 4
POINT_ALT_RANGE_M = 350.0
POINT_WEIGHT_DIST = 0.6
POINT_WEIGHT_ALT = 0.4
LAPSE_RATE_C_PER_M = 0.0065


def point_sites(zones: DataFrame, sites: DataFrame, radius_km: float = POINT_RADIUS_KM,
                max_stations: int = POINT_MAX_STATIONS, alt_range_m: float = POINT_ALT_RANGE_M,
                weight_dist: float = POINT_WEIGHT_DIST, weight_alt: float = POINT_WEIGHT_ALT,
                elevation_col: str = "elevation_m") -> DataFrame:
    """The stations blended into each zone's point weather, best first.

    The point's altitude is the mean elevation of its ``max_stations`` nearest
    stations within ``radius_km`` (stations without an elevation don't count).
    Stations whose elevation is within ``alt_range_m`` of it are scored
    ``(1 - distance/radius) * weight_dist + (1 - |altitude gap|/alt_range) * weight_alt``
    and the best ``max_stations`` are kept (ties: nearer, then lower site_id).
    Result: zone, site_id, rank (1 = best), distance_km, elevation_m,
    point_alt_m, score. The windows run per zone over its nearby stations only.
    """
    cand = nearby_sites(
        zones.select("zone", "lat", "lon"), sites, radius_km,
        site_cols=(F.col(elevation_col).cast("double").alias("elevation_m"),),
    ).select("zone", "site_id", "distance_km", "elevation_m")
    by_distance = Window.partitionBy("zone").orderBy("distance_km", "site_id")
    nearest = F.row_number().over(by_distance) <= max_stations
    cand = cand.withColumn(
        "point_alt_m", F.avg(F.when(nearest, F.col("elevation_m"))).over(Window.partitionBy("zone"))
    )
    gap = F.abs(F.col("point_alt_m") - F.col("elevation_m"))
    kept = cand.where(gap < alt_range_m).withColumn(
        "score",
        (1 - F.col("distance_km") / radius_km) * weight_dist + (1 - gap / alt_range_m) * weight_alt,
    )
    by_score = Window.partitionBy("zone").orderBy(F.desc("score"), "distance_km", "site_id")
    ranked = kept.withColumn("rank", F.row_number().over(by_score))
    return ranked.where(F.col("rank") <= max_stations).select(
        "zone", "site_id", "rank", "distance_km", "elevation_m", "point_alt_m", "score"
    )


def point_weather(obs: DataFrame, picks: DataFrame, method: str = "nearest",
                  lapse_rate: float = LAPSE_RATE_C_PER_M, time_col: str = "obs_time",
                  broadcast_rows: int = 1_000_000) -> DataFrame:
    """Hourly weather at each zone's point from its picked stations.

    Observations are placed in the hour they fall in. Temperatures are moved
    to the point's altitude with ``lapse_rate``. With ``method="nearest"``
    each measure of an hour comes from the best-ranked station that has it
    (then the earliest observation, then the earliest load); with
    ``"weighted"`` it is the score-weighted mean of the stations that have it.
    Values are rounded to one decimal, half to even. Missing and NaN values
    don't count. Result: timestamp, zone and the standard measures present.

    The picks (a few rows per zone) are broadcast after a row-count check, so
    observations, hot stations included, are joined without a shuffle; the
    aggregation per zone and hour combines map-side first.
    """
    if method not in ("nearest", "weighted"):
        raise ValueError(f"unknown blending method: {method!r}")
    p = picks.select(
        "site_id", "zone", "rank", "score",
        (F.lit(lapse_rate) * (F.col("elevation_m") - F.col("point_alt_m"))).alias("_temp_shift"),
    )
    joined = obs.join(broadcast_if_small(p, broadcast_rows), "site_id").withColumn("_hour", hour_start(time_col))
    present = [m for m in WEATHER_MEASURES if m in obs.columns]
    order = [F.col("rank"), F.col(time_col)] + ([F.col("loaded_at")] if "loaded_at" in obs.columns else [])

    def value(m: str) -> F.Column:
        v = F.col(m).cast("double")
        return v + F.col("_temp_shift") if m == "temp" else v

    aggs = []
    for m in present:
        v = value(m)
        ok = v.isNotNull() & ~F.isnan(v)
        if method == "nearest":
            blended = F.min(F.when(ok, F.struct(*order, v.alias("v")))).getField("v")
        else:
            blended = F.try_divide(F.sum(F.when(ok, F.col("score") * v)), F.sum(F.when(ok, F.col("score"))))
        aggs.append(F.bround(blended, 1).alias(m))
    out = joined.groupBy("zone", "_hour").agg(*aggs)
    return out.select(F.col("_hour").alias("timestamp"), F.col("zone").cast("string").alias("zone"), *present)


def day_window(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open window covering whole days from ``start`` through ``end``."""
    lo = dt.datetime(start.year, start.month, start.day)
    hi = dt.datetime(end.year, end.month, end.day) + dt.timedelta(days=1)
    return lo, hi


def month_window(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open window of one calendar month; an invalid month is an error."""
    if not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"invalid month: {month!r}")
    lo = dt.datetime(year, month, 1)
    hi = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return lo, hi


def filter_window(obs: DataFrame, lo: dt.datetime, hi: dt.datetime, col: str = "obs_time") -> DataFrame:
    """Rows with ``lo <= col < hi``; literal bounds so the filter reaches the scan."""
    return obs.where((F.col(col) >= ntz_literal(lo)) & (F.col(col) < ntz_literal(hi)))


def filter_days(obs: DataFrame, start: dt.date, end: dt.date, col: str = "obs_time") -> DataFrame:
    """Observations on whole days from ``start`` through ``end``."""
    return filter_window(obs, *day_window(start, end), col=col)


def filter_month(obs: DataFrame, year: int, month: int, col: str = "obs_time") -> DataFrame:
    """Observations in one calendar month."""
    return filter_window(obs, *month_window(year, month), col=col)


def project_weather(obs: DataFrame, time_col: str = "obs_time", zone_col: str = "zone") -> DataFrame:
    """timestamp, zone, then whichever of the standard measures the input has."""
    present = [m for m in WEATHER_MEASURES if m in obs.columns]
    return obs.select(
        F.col(time_col).alias("timestamp"),
        F.col(zone_col).cast("string").alias("zone"),
        *[F.col(m).cast("double") for m in present],
    )


def zone_weather(obs: DataFrame, matches: DataFrame, time_col: str = "obs_time",
                 broadcast_rows: int = 1_000_000) -> DataFrame:
    """Each matched zone gets every observation of its site (zones may share a site).

    The match table has one row per zone entry. It is broadcast when its row
    count is at most ``broadcast_rows`` (checked here), so observations,
    hot stations included, are joined without a shuffle; beyond that the join
    shuffles and adaptive execution splits skewed stations.
    """
    m = broadcast_if_small(matches.select("site_id", "zone"), broadcast_rows)
    joined = obs.join(m, "site_id")
    return project_weather(joined, time_col=time_col)


def rows_per_zone(obs: DataFrame, matches: DataFrame) -> DataFrame:
    """How many weather rows each matched zone gets: zone, rows.

    Observations are counted per station before zones join, so their rows stay put.
    """
    counts = obs.groupBy("site_id").agg(F.count(F.lit(1)).alias("rows"))
    return matches.join(counts, "site_id").groupBy("zone").agg(F.sum("rows").alias("rows"))


def zone_coverage(entries: DataFrame, usable: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per zone entry: its weather row count (from ``rows_per_zone``) and status.

    Status is 'invalid_coords' for entries without usable coordinates, else 'ok'
    when it has rows, else 'no_data' (no site in range or no observations).
    """
    flagged = entries.select("zone").join(
        usable.select("zone").distinct().withColumn("_usable", F.lit(True)), "zone", "left"
    )
    out = flagged.join(counts, "zone", "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0).cast("bigint"))
    )
    status = (
        F.when(F.col("_usable").isNull(), F.lit("invalid_coords"))
        .when(F.col("rows") > 0, F.lit("ok"))
        .otherwise(F.lit("no_data"))
    )
    return out.select("zone", "rows", status.alias("status"))


def weather_gaps(weather: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per zone and calendar month from ``first`` through ``last``: the month's
    wall-clock hours, the hours with at least one weather row, and the rest.

    ``zones`` lists the zones to report (one row each); months without any row
    report every hour missing. Months are generated per zone with ``explode``
    (no join of zones with months), and covered hours are counted by two
    map-side combined aggregations.
    """
    m0 = dt.date(first.year, first.month, 1)
    m1 = dt.date(last.year, last.month, 1)
    months = F.sequence(F.lit(m0), F.lit(m1), F.expr("INTERVAL 1 MONTH"))
    grid = zones.select("zone").withColumn("_m", F.explode(months)).select(
        "zone", F.year("_m").alias("year"), F.month("_m").alias("month"),
        (F.dayofmonth(F.last_day("_m")) * 24).alias("hours"),
    )
    hours = weather.select("zone", hour_start("timestamp").alias("_h")).distinct()
    covered = hours.groupBy("zone", F.year("_h").alias("year"), F.month("_h").alias("month")).agg(
        F.count(F.lit(1)).alias("observed_hours")
    )
    out = grid.join(covered, ["zone", "year", "month"], "left").withColumn(
        "observed_hours", F.coalesce("observed_hours", F.lit(0).cast("bigint"))
    )
    return out.select(
        "zone", "year", "month", F.col("hours").cast("bigint").alias("hours"), "observed_hours",
        (F.col("hours") - F.col("observed_hours")).cast("bigint").alias("missing_hours"),
    )


def require_some_weather(coverage: DataFrame) -> None:
    """Fail when no zone of a coverage report (``zone_coverage``) has any weather row."""
    if coverage.where("rows > 0").isEmpty():
        raise RuntimeError("no weather: no zone has a station in reach with observations in this window")
