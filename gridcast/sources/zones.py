"""Zone coordinates: a JSON object of zone to ``[lat, lon]``, one entry per zone.

Each entry is parsed on its own, so a malformed entry affects only its zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.text import DECIMAL_PATTERN


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """(zone, coords_json) rows from a JSON object file; values kept as raw JSON text."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.explode(F.from_json("value", "map<string,string>"))).select(
        F.col("key").alias("zone"), F.col("value").alias("coords_json")
    )


def zone_entries(load_areas: DataFrame) -> DataFrame:
    """(zone, coords_json) rows from the stored zone table."""
    return load_areas.select(F.col("area_code").alias("zone"), "coords_json")


def _elements(coords_json):
    return F.from_json(coords_json, "array<string>")


def _numeric(e):
    return e.isNotNull() & e.rlike(DECIMAL_PATTERN)


def coord_issue(coords_json="coords_json"):
    """Why an entry can't be used ('not_array', 'too_short', 'not_numeric'), or null."""
    c = F.col(coords_json) if isinstance(coords_json, str) else coords_json
    arr = _elements(c)
    # Reading as an array forgives single quotes and trailing text. As the only element of
    # another array, the text must be one valid JSON value.
    inside = F.concat(F.lit("["), c, F.lit("]"))
    one_value = F.coalesce(F.try_parse_json(inside).isNotNull() & (F.size(_elements(inside)) == 1), F.lit(False))
    return (
        F.when(~one_value | arr.isNull(), F.lit("not_array"))
        .when(F.size(arr) < 2, F.lit("too_short"))
        .when(~(_numeric(arr[0]) & _numeric(arr[1])), F.lit("not_numeric"))
    )


def parse_zone_coords(entries: DataFrame) -> DataFrame:
    """Usable entries as zone, lat, lon (doubles); other columns of ``entries`` kept.

    Numbers may be JSON numbers or strings holding a decimal; extra elements are
    ignored and no range check is made.
    """
    arr = _elements(F.col("coords_json"))
    return (
        entries.where(coord_issue().isNull())
        .withColumn("lat", arr[0].cast("double"))
        .withColumn("lon", arr[1].cast("double"))
        .drop("coords_json")
    )


def zone_coord_issues(entries: DataFrame) -> DataFrame:
    """Entries that can't be used, with the reason."""
    return entries.withColumn("issue", coord_issue()).where(F.col("issue").isNotNull())
