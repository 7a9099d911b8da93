"""The historical-average model and its day-ahead forecast.

The model (profile) is the mean load per zone, weekday (Monday 0) and wall-clock
hour. A forecast looks up each zone and hour of the date; a missing cell falls
back to the zone's mean over weekdays for that hour, then to the mean over all
zones for that hour. Both fallbacks are means of the profile's cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import parse_iso_date, strip_unicode
from gridcast.operators.common import with_global_position

HOURS = 24


def weekly_profile(calendar_load: DataFrame) -> DataFrame:
    """Mean load per (zone, day_of_week, hour); only observed cells appear."""
    return calendar_load.groupBy("zone", "day_of_week", "hour").agg(
        F.avg("load_mw").alias("load_mean")
    )


def zone_hour_means(profile: DataFrame) -> DataFrame:
    """First fallback: unweighted mean of a zone's cells for each hour."""
    return profile.groupBy("zone", "hour").agg(F.avg("load_mean").alias("fallback_zone_hour"))


def hour_means(profile: DataFrame) -> DataFrame:
    """Last fallback: unweighted mean of every zone's cells for each hour."""
    return profile.groupBy("hour").agg(F.avg("load_mean").alias("fallback_hour"))


def distinct_zones(profile: DataFrame) -> DataFrame:
    """The zones the model knows, in ascending binary order."""
    return profile.select("zone").distinct().orderBy("zone")


def missing_fallback_hours(profile: DataFrame) -> DataFrame:
    """Hours 0-23 that no zone covers on any weekday; any such hour makes forecasts fail."""
    spark = profile.sparkSession
    hours = spark.range(HOURS).select(F.col("id").cast("int").alias("hour"))
    covered = profile.select("hour").distinct()
    return F.broadcast(hours).join(covered, "hour", "left_anti")


def profile_gaps(profile: DataFrame) -> DataFrame:
    """Per zone: number of cells, cells missing of 168, and hours with no cell at all."""
    return profile.groupBy("zone").agg(
        F.count(F.lit(1)).alias("cells"),
        (F.lit(7 * HOURS) - F.count(F.lit(1))).alias("missing_cells"),
        (F.lit(HOURS) - F.countDistinct("hour")).alias("hours_without_cells"),
    )


def all_zone_list(profile: DataFrame) -> DataFrame:
    """The default zone list: profile zones in ascending order with their position."""
    listed = with_global_position(profile.select("zone").distinct(), ["zone"], "zone_pos")
    return listed.withColumn("zone_pos", F.col("zone_pos").cast("int"))


def split_zone_text(requests: DataFrame, id_col: str = "request_id", zones_col: str = "zones") -> DataFrame:
    """Explicit zone lists: split on commas, strip each entry, drop blanks, keep order.

    Case is kept and repeats stay repeated. The list is cleaned inside its own
    row with array functions, so positions need no shuffle. Rows whose list is
    null or empty are left out here; they ask for every zone (see ``select_zones``).
    """
    entries = F.filter(
        F.transform(F.split(zones_col, ",", -1), lambda z: strip_unicode(z)), lambda z: z != ""
    )
    return requests.where(F.col(zones_col).isNotNull() & (F.col(zones_col) != "")).select(
        id_col, F.posexplode(entries).alias("zone_pos", "zone")
    ).select(id_col, F.col("zone_pos").cast("int"), "zone")


def select_zones(requests: DataFrame, profile: DataFrame, id_col: str = "request_id",
                 zones_col: str = "zones", broadcast_rows: int = 100_000,
                 rows_per_task: int = 10_000) -> DataFrame:
    """One row per (request, zone_pos, zone): the request's list, or all profile zones.

    Every row produced is a result row (a request paired with a zone it asks
    for). The model's zone dimension is broadcast to the all-zones requests when
    its row count is at most ``broadcast_rows`` (checked here). A larger
    dimension is split into slices of about ``rows_per_task`` zones by
    position, and each all-zones request is repeated once per slice, so the
    pairs are spread over many tasks instead of meeting under one key.
    """
    explicit = split_zone_text(requests, id_col, zones_col)
    wants_all = requests.where(F.col(zones_col).isNull() | (F.col(zones_col) == "")).select(id_col)
    dimension = all_zone_list(profile)
    n = dimension.count()
    if n <= broadcast_rows:
        every = wants_all.withColumn("_slice", F.lit(0)).join(
            F.broadcast(dimension.withColumn("_slice", F.lit(0))), "_slice"
        )
    else:
        slices = -(-n // rows_per_task)
        sliced = dimension.withColumn("_slice", F.pmod(F.col("zone_pos"), F.lit(slices)))
        repeated = wants_all.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        every = repeated.join(sliced, "_slice")
    return explicit.unionByName(every.select(id_col, "zone_pos", "zone"))


def forecast_grid(zones: DataFrame, date_col: str = "date") -> DataFrame:
    """Each zone row times the 24 wall-clock hours of its date.

    ``zones`` carries a ``date`` column (a date, or a timestamp whose time of day
    is discarded). Hours are generated per row with ``explode``, never a join,
    and added to the naive midnight, so every date has exactly 24 hours.
    """
    day = F.col(date_col).cast("date")
    midnight = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0)
    )
    return (
        zones.withColumn(date_col, day)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
        .withColumn("timestamp", F.timestamp_add("HOUR", F.col("hour"), midnight))
        .withColumn("day_of_week", F.weekday(day))
    )


def lookup_profile(grid: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join each grid row to its (zone, day_of_week, hour) cell; exact zone match."""
    return grid.join(profile, ["zone", "day_of_week", "hour"], "left")


def apply_fallbacks(looked_up: DataFrame, zone_hour: DataFrame, hourly: DataFrame) -> DataFrame:
    """Fill missing cells from the zone-hour mean, then the hour mean; record the tier.

    An hour with no value at any level fails the job, naming the hour.
    """
    filled = looked_up.join(zone_hour, ["zone", "hour"], "left").join(
        F.broadcast(hourly), "hour", "left"
    )
    fail = F.raise_error(
        F.concat(F.lit("no profile value at any level for hour "), F.col("hour").cast("string"))
    ).cast("boolean")
    pred = F.coalesce("load_mean", "fallback_zone_hour", "fallback_hour")
    # As a filter the check runs whichever columns are read later.
    filled = filled.where(F.when(pred.isNull(), fail).otherwise(True))
    tier = (
        F.when(F.col("load_mean").isNotNull(), F.lit("cell"))
        .when(F.col("fallback_zone_hour").isNotNull(), F.lit("zone_hour"))
        .otherwise(F.lit("hour"))
    )
    return filled.withColumn("pred", pred).withColumn("tier", tier).drop(
        "load_mean", "fallback_zone_hour", "fallback_hour"
    )


def finish_forecast(predicted: DataFrame, keep=()) -> DataFrame:
    """date, zone, timestamp and the prediction rounded half to even, as bigint."""
    return predicted.select(
        *keep,
        "date",
        "zone",
        "timestamp",
        F.bround("pred", 0).cast("bigint").alias("pred_load_mw"),
    )


def forecast(zone_dates: DataFrame, profile: DataFrame) -> DataFrame:
    """Predictions with tier for every (zone, date) row of ``zone_dates``.

    The profile feeds three branches (cells, zone-hour and hour means), so it
    should be cached or read from storage by the caller.
    """
    grid = forecast_grid(zone_dates)
    looked = lookup_profile(grid, profile)
    return apply_fallbacks(looked, zone_hour_means(profile), hour_means(profile))


def tier_counts(predicted: DataFrame) -> DataFrame:
    """Rows per fallback tier that occurs."""
    return predicted.groupBy("tier").agg(F.count(F.lit(1)).alias("rows"))


def request_dates(requests: DataFrame, col: str = "target_date") -> DataFrame:
    """Requests with their parsed forecast date (null when the text is not a valid date)."""
    return requests.withColumn("date", parse_iso_date(col))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose target date is not a valid calendar date."""
    return request_dates(requests).where(F.col("date").isNull()).select("request_id", "target_date")


def score_forecast(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Error of published forecasts against metered load, per zone and answering level.

    ``forecast`` has zone, timestamp, pred_load_mw and tier; ``actual`` has
    zone, timestamp and load_mw (one reading per zone and hour, as cleaning
    leaves it). Only hours with a metered reading are scored. Result: zone,
    tier, hours, mae (mean absolute error, MW) and bias (mean of forecast
    minus actual, MW). Both sides are keyed by (zone, timestamp), so the join
    and the aggregation spread over zones and hours.
    """
    paired = forecast.join(actual.select("zone", "timestamp", "load_mw"), ["zone", "timestamp"])
    err = F.col("pred_load_mw") - F.col("load_mw")
    return paired.groupBy("zone", "tier").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )
