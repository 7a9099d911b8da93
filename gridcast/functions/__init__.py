"""Column expressions shared by the operators: all built from Spark's own functions."""

from gridcast.functions.text import (
    MISSING_TOKENS,
    is_missing,
    null_if_missing,
    parse_decimal,
    is_decimal_text,
    strip_unicode,
)
from gridcast.functions.timeparse import parse_naive_timestamp, parse_iso_date, ntz_literal, hour_start
from gridcast.functions.geo import haversine_km, EARTH_RADIUS_KM

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "null_if_missing",
    "parse_decimal",
    "is_decimal_text",
    "strip_unicode",
    "parse_naive_timestamp",
    "parse_iso_date",
    "ntz_literal",
    "hour_start",
    "haversine_km",
    "EARTH_RADIUS_KM",
]
