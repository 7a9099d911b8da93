import datetime as dt

from gridcast.functions import (
    haversine_km,
    is_missing,
    parse_decimal,
    parse_iso_date,
    parse_naive_timestamp,
    strip_unicode,
)
from pyspark.sql import functions as F


def _eval(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps_both_layouts_and_strictness(spark):
    got = _eval(spark, [
        "2025-11-03 00:00:00", "2025-11-03T01:00:00", "11/3/2025 12:00:00 AM", "11/3/2025 12:30:00 PM",
        "11/3/2025 1:00:00 PM", "3/9/2025 2:00:00 AM", "2025-02-30 01:00:00", "2/30/2025 1:00:00 AM",
        "3/9/2025 13:00:00 PM", "3/9/2025 0:00:00 AM", "2025-11-03", "garbage", "", None,
        "1970-01-01 00:00:00", " 2025-11-03 00:00:00",
    ], parse_naive_timestamp)
    assert got == [
        dt.datetime(2025, 11, 3, 0), dt.datetime(2025, 11, 3, 1), dt.datetime(2025, 11, 3, 0),
        dt.datetime(2025, 11, 3, 12, 30), dt.datetime(2025, 11, 3, 13), dt.datetime(2025, 3, 9, 2),
        None, None, None, None, None, None, None, None, dt.datetime(1970, 1, 1), None,
    ]


def test_spring_gap_hour_is_kept_in_any_session_zone(spark):
    for zone in ("UTC", "America/Detroit", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert _eval(spark, ["3/9/2025 2:00:00 AM", "2025-03-09 02:00:00"], parse_naive_timestamp) == [
            dt.datetime(2025, 3, 9, 2)
        ] * 2
    spark.conf.set("spark.sql.session.timeZone", "America/Detroit")


def test_decimal_text(spark):
    got = _eval(spark, ["100", "-2.5", "1e3", ".5", "NaN", "1,234.5", "12 MW", "", None, "Infinity", " 1"],
                parse_decimal)
    assert got == [100.0, -2.5, 1000.0, 0.5, None, None, None, None, None, None, None]


def test_missing_tokens_are_exact(spark):
    got = _eval(spark, ["NA", "#N/A", "", None, " NA", "na", "x"], is_missing)
    assert got == [True, True, True, True, False, False, False]


def test_strip_unicode_whitespace(spark):
    got = _eval(spark, ["　AB\t", "\xa0x ", " ", "a b"], strip_unicode)
    assert got == ["AB", "x", "", "a b"]


def test_iso_dates(spark):
    got = _eval(spark, ["2025-11-12", "2025-11-12 08:30:00", "2025-11-12T08:30", "2025-02-30", "2025-1-5",
                        "20251112x", ""], parse_iso_date)
    assert got == [dt.date(2025, 11, 12)] * 3 + [None] * 4


def test_haversine_one_tenth_degree_latitude(spark):
    df = spark.createDataFrame([(40.0, -75.0, 40.1, -75.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(km - 11.119) < 0.01
