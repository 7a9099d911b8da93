"""What the clean load history shows: missing hours, system peaks and doubtful readings.

The history has one reading per zone and time, so a zone has at most a few thousand rows a
year and windows over a single zone stay small, however many zones and files there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import hour_start
from gridcast.operators.forecast import apply_fallbacks, hour_means, zone_hour_means


def skipped_by_clock(hour: Column) -> Column:
    """True for 02:00 on the second Sunday in March, which wall clocks skip."""
    return (F.hour(hour) == 2) & (F.month(hour) == 3) & (F.weekday(hour.cast("date")) == 6) & F.dayofmonth(hour).between(8, 14)


def hours_between(first: Column, last: Column) -> Column:
    """Clock hours from one full hour to another, by the calendar: differences of timestamps
    would follow the session's clock changes."""
    return F.date_diff(last.cast("date"), first.cast("date")) * 24 + F.hour(last) - F.hour(first)


def _uncovered(load: DataFrame) -> DataFrame:
    """Each covered hour (``hour``) that has ``missing`` hours after it before the next covered one."""
    hours = load.select("zone", hour_start("timestamp").alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy("zone").orderBy("hour"))
    return hours.withColumn("missing", hours_between(F.col("hour"), following) - 1).where("missing > 0")


def load_gaps(load: DataFrame) -> DataFrame:
    """Longest runs of clock hours without a reading, between a zone's first and last reading.

    Result: ``zone``, ``first_missing``, ``last_missing``, ``missing_hours``. An hour is covered
    by any reading in it. A run that is only the hour skipped by the clock change is no gap;
    in a longer run that hour counts. Only ``zone`` and ``timestamp`` of ``load`` are read.
    """
    hour = lambda n: F.timestamp_add("HOUR", n, F.col("hour"))
    gaps = _uncovered(load).select("zone", hour(F.lit(1)).alias("first_missing"), hour(F.col("missing")).alias("last_missing"), F.col("missing").cast("bigint").alias("missing_hours"))
    return gaps.where(~((F.col("missing_hours") == 1) & skipped_by_clock(F.col("first_missing"))))


def complete_series(load: DataFrame, profile: DataFrame) -> DataFrame:
    """``load`` with its missing hours filled: ``zone``, ``timestamp``, ``load_mw``, ``filled``.

    A missing hour gets the mean of the nearest earlier and the nearest later reading of its
    zone at the same weekday and hour, or the only one there is. Without any, it gets the
    fallbacks of ``profile``, and the job fails if those have no value. The hour that clocks
    skip in March is never filled.
    """
    nth = F.explode(F.sequence(F.lit(1), F.col("missing")))
    missing = _uncovered(load).select("zone", "hour", nth.alias("nth")).select(
        "zone", F.timestamp_add("HOUR", F.col("nth"), F.col("hour")).alias("timestamp"), F.lit(None).cast("double").alias("load_mw"), F.lit(True).alias("filled"))
    rows = load.select("zone", "timestamp", "load_mw", F.lit(False).alias("filled")).unionByName(missing.where(~skipped_by_clock(F.col("timestamp"))))
    rows = rows.withColumns({"day_of_week": F.weekday(F.col("timestamp").cast("date")), "hour": F.hour("timestamp")})
    same = Window.partitionBy("zone", "day_of_week", "hour")
    nearest = lambda order: F.last("load_mw", ignorenulls=True).over(same.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("earlier", nearest(F.asc("timestamp"))).withColumn("later", nearest(F.desc("timestamp")))
    around = F.coalesce((F.col("earlier") + F.col("later")) / 2, "earlier", "later")
    known = rows.withColumn("load_mean", F.when(F.col("filled"), around).otherwise(F.col("load_mw")))
    return apply_fallbacks(known, zone_hour_means(profile), hour_means(profile)).select("zone", "timestamp", F.col("pred").alias("load_mw"), "filled")


def _middle(ordered: str) -> Column:
    """The middle of a sorted array column, or the mean of its middle two; null if it is empty."""
    n = F.size(ordered)
    at = lambda i: F.get(F.col(ordered), F.floor(i).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2


def suspect_readings(load: DataFrame, days: int = 14, least: int = 7, most_spreads: float = 10.0) -> DataFrame:
    """Readings far from those of their zone at the same hour on the surrounding days.

    ``usual_mw`` is the median of the readings up to ``days`` days away, the reading itself
    included, and ``spread_mw`` their median distance from it. A reading that has at least
    ``least`` of them is suspect if it lies more than ``most_spreads`` spreads away. Other
    columns pass through. Readings of one day and hour have the same surroundings, which are
    judged once for all of them, however many there are.
    """
    day = F.date_diff(F.col("timestamp").cast("date"), F.lit("1970-01-01").cast("date"))
    keyed = load.select("zone", F.hour("timestamp").alias("_hour"), day.alias("_day"), F.struct(*load.columns).alias("_reading"))
    daily = keyed.repartition("zone", "_hour").groupBy("zone", "_hour", "_day").agg(F.collect_list("_reading").alias("_readings"))
    around = Window.partitionBy("zone", "_hour").orderBy("_day").rangeBetween(-days, days)
    near = F.flatten(F.collect_list(F.array_compact("_readings.load_mw")).over(around))
    judged = daily.select("_readings", F.sort_array(near).alias("_near")).withColumn("usual_mw", _middle("_near"))
    judged = judged.withColumn("_off", F.sort_array(F.transform("_near", lambda x: F.abs(x - F.col("usual_mw"))))).withColumn("spread_mw", _middle("_off"))
    # Tested as the readings are listed again: as a later filter, the medians would be worked out for every value.
    far = lambda r: (F.size("_near") >= least) & (F.abs(r["load_mw"] - F.col("usual_mw")) > most_spreads * F.col("spread_mw"))
    return judged.select(F.inline(F.filter("_readings", far)), "usual_mw", "spread_mw")


def system_peaks(load: DataFrame, per_year: int = 5) -> DataFrame:
    """What each zone drew at the ``per_year`` highest system loads of a year, on different days.

    The system load is the sum over zones at one time. Ties go to the earlier time and day.
    Result: ``year``, ``peak_rank``, ``timestamp``, ``zone``, ``load_mw``, ``system_load_mw``.
    ``load`` is read twice and should be a stored table. Zones are summed before anything is
    ranked, so the rankings see one row per time, then one per day; the few peaks are broadcast.
    """
    system = load.groupBy("timestamp").agg(F.sum("load_mw").alias("system_load_mw"))
    day = F.col("timestamp").cast("date").alias("day")
    highest = F.min(F.struct((-F.col("system_load_mw")).alias("less"), "timestamp")).alias("peak")
    days = system.groupBy(day).agg(highest).select("day", F.year("day").alias("year"), "peak.timestamp", (-F.col("peak.less")).alias("system_load_mw"))
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("system_load_mw"), "day"))
    peaks = days.withColumn("peak_rank", rank).where(F.col("peak_rank") <= per_year)
    return load.join(F.broadcast(peaks), "timestamp").select("year", "peak_rank", "timestamp", "zone", "load_mw", "system_load_mw")
