"""Declared schemas and names of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns every raw load file must provide, bound by lower-cased header name.
LOAD_TIME_COL = "datetime_beginning_ept"
LOAD_ZONE_COL = "load_area"
LOAD_VALUE_COL = "mw"
LOAD_REQUIRED = (LOAD_TIME_COL, LOAD_ZONE_COL, LOAD_VALUE_COL)

# Source-order columns carried by every raw load row.
SOURCE_FILE = "source_file"
LINE_NO = "line_no"

# The weather measures a zone series keeps, in output order.
WEATHER_MEASURES = ("temp", "dwpt", "rhum", "prcp", "wspd", "pres", "coco")

PROFILE_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("load_mean", T.DoubleType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("zone", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("pred_load_mw", T.LongType()),
])

CLEAN_LOAD_SCHEMA = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("load_mw", T.DoubleType()),
    T.StructField(SOURCE_FILE, T.StringType()),
    T.StructField(LINE_NO, T.LongType()),
])

WEATHER_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampNTZType()), T.StructField("zone", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
)

WEATHER_MONTH_SCHEMA = T.StructType(
    WEATHER_SCHEMA.fields
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
