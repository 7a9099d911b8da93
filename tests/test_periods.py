import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators import periods as PR
from gridcast.plans.periods import split_periods, stored_periods
from gridcast.sources.weather_export import read_weather_csv
from tests import fixtures
from tests.conftest import write_text


@pytest.fixture
def export(spark, tmp):
    return read_weather_csv(spark, write_text(f"{tmp}/export.csv", fixtures.SPLIT_CSV))


def test_detect_time_column():
    assert PR.detect_time_column(["zone", "timestamp", "obs_time"]) == "timestamp"
    assert PR.detect_time_column(["zone", "Obs_Time", "update_time"]) == "Obs_Time"
    with pytest.raises(ValueError):
        PR.detect_time_column(["zone", "temp"])


def test_split_routes_and_reports(spark, export, tmp):
    out = f"{tmp}/periods"
    run = split_periods(export, out, fixtures.default_periods(spark))
    summary = {r.period: r.rows for r in run.summary.collect()}
    assert summary == {"2018": 1, "2024": 1, "2025_jan_oct": 2, "2025_nov": 1, None: 4}
    back = stored_periods(spark, out, run.routed).collect()
    assert sorted((r.period, r.note) for r in back) == [
        ("2018", "2018"), ("2024", "2024"), ("2025_jan_oct", "2025_jan_oct"),
        ("2025_jan_oct", "2025_jan_oct"), ("2025_nov", "2025_nov")]
    assert all(r.period == r.note for r in back)
    assert "year" not in run.routed.columns


def test_overwrite_modes(spark, export, tmp):
    out = f"{tmp}/periods"
    periods = fixtures.default_periods(spark)
    split_periods(export, out, periods)
    nov = export.where(F.col("note") == "2025_nov")
    run = split_periods(nov, out, periods, overwrite=False)
    kept = {r.period: r["count"] for r in stored_periods(spark, out, run.routed).groupBy("period").count().collect()}
    assert kept == {"2018": 1, "2024": 1, "2025_jan_oct": 2, "2025_nov": 1}
    run = split_periods(nov, out, periods, overwrite=True)
    left = {r.period: r["count"] for r in stored_periods(spark, out, run.routed).groupBy("period").count().collect()}
    assert left == {"2025_nov": 1}


def test_year_only_labels_read_back_as_text(spark, export, tmp):
    out = f"{tmp}/years"
    run = split_periods(export.where(F.col("note") == "2018"), out, fixtures.default_periods(spark))
    back = stored_periods(spark, out, run.routed)
    assert back.schema["period"].dataType == T.StringType()
    assert [r.period for r in back.collect()] == ["2018"]


def test_input_year_and_month_columns_survive(spark):
    df = spark.createDataFrame([("2019-05-01 00:00:00", 7, 99)], "obs_time string, year int, month int")
    routed = PR.assign_period(PR.parse_export_timestamps(df), fixtures.default_periods(spark)).first()
    assert (routed.year, routed.month, routed.period) == (7, 99, "2019")


def test_export_without_time_column(spark, tmp):
    export = read_weather_csv(spark, write_text(f"{tmp}/bad.csv", "zone,temp\nZ1,1\n"))
    with pytest.raises(ValueError, match="timestamp"):
        split_periods(export, f"{tmp}/p", fixtures.default_periods(spark))
