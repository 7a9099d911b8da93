"""A load model learned from the calendar and the weather, for all zones at once.

A zone's load is its own scale times a shape that all zones share. The shape is a linear
regression on the hour and weekday, the season, and how far the temperature lies below or
above a mild one. Zones whose history is short thus borrow the shape from the others.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.sources.tables import stored

MILD_C = 18.0
COLDEST_C, WARMEST_C = -60.0, 60.0  # readings beyond are taken as these


def _features() -> Column:
    """What the shape depends on, from ``timestamp`` and ``temp``; never null."""
    hour, weekday = F.hour("timestamp"), F.weekday(F.col("timestamp").cast("date"))
    flag = lambda condition: condition.cast("double")
    hours = [flag(hour == h) for h in range(24)] + [flag((hour == h) & (weekday >= 5)) for h in range(24)]
    days = [flag(weekday == d) for d in range(1, 7)]
    year, day = F.dayofyear("timestamp") * (2 * math.pi / 365.25), hour * (2 * math.pi / 24)
    seasons = [f(year * k) for k in (1, 2, 3) for f in (F.sin, F.cos)]
    by_hour = [s * d for s in seasons for d in (F.lit(1.0), F.sin(day), F.cos(day))]
    known = F.col("temp").isNotNull() & ~F.isnan("temp")
    temp = F.when(known, F.greatest(F.least(F.col("temp"), F.lit(WARMEST_C)), F.lit(COLDEST_C))).otherwise(MILD_C)
    weather = [F.greatest(MILD_C - temp, F.lit(0.0)), F.greatest(temp - MILD_C, F.lit(0.0)), flag(known)]
    return F.array(*hours, *days, *by_hour, *weather)


def _shape(weights: Column, features: Column) -> Column:
    return F.aggregate(F.zip_with(weights, features, lambda w, x: w * x), F.lit(0.0), lambda total, x: total + x)


def fit_weather_model(readings: DataFrame, rounds: int = 3) -> DataFrame:
    """The model as a table: ``zone``, ``scale`` and the shared ``weights``; zone null stands for any other.

    ``readings`` has ``zone``, ``timestamp``, ``load_mw`` and ``temp`` (null where unknown) and is
    read twice a round, so it should be a stored table. Scales start as mean loads. Each round
    fits the shape to loads divided by scales, then sets each scale so that the zone's total
    fits; this takes out that a zone may have been metered in one season only. Zones whose load
    isn't positive on average keep their mean and teach nothing. Spark sums the normal
    equations; the driver gets one value per pair of features. Scales, one per zone, go to the
    readings, whose many features are thus never moved.
    """
    scales = stored(readings.groupBy("zone").agg(F.avg("load_mw").alias("scale")), "scales")
    solver = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-4, labelCol="ratio", featuresCol="features")
    weights = None
    for _ in range(rounds):
        scaled = readings.join(F.broadcast(scales.where("scale > 0")), "zone").select(array_to_vector(_features()).alias("features"), (F.col("load_mw") / F.col("scale")).alias("ratio"))
        weights = F.array(*[F.lit(float(w)) for w in solver.fit(scaled).coefficients])
        sums = readings.select("zone", "load_mw", _features().alias("x")).groupBy("zone").agg(F.avg("load_mw").alias("mean"), F.avg(_shape(weights, F.col("x"))).alias("shape"))
        fits = (F.col("mean") > 0) & (F.col("shape") > 0.1)
        scales = stored(sums.select("zone", F.when(fits, F.col("mean") / F.col("shape")).otherwise(F.col("mean")).alias("scale")), "scales")
    other = scales.agg(F.lit(None).cast("string").alias("zone"), F.avg("scale").alias("scale"))
    return scales.unionByName(other).withColumn("weights", weights)


def write_weather_model(model: DataFrame, path: str) -> None:
    """Store the model, replacing any previous one at ``path``."""
    model.coalesce(1).write.mode("overwrite").parquet(path)


def predict_load(hours: DataFrame, model: DataFrame) -> DataFrame:
    """``hours`` (``zone``, ``timestamp``, ``temp``) with ``pred_mw``, by a stored model.

    A zone that the model doesn't know gets the mean scale. ``pred_mw`` is never null.
    """
    other = model.where("zone IS NULL").first()
    scale = F.coalesce("_scale", F.lit(other["scale"]))
    weights = F.array(*[F.lit(w) for w in other["weights"]])
    rows = hours.join(F.broadcast(model.select("zone", F.col("scale").alias("_scale"))), "zone", "left")
    return rows.withColumn("pred_mw", scale * _shape(weights, _features())).drop("_scale")
