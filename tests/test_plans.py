"""Plan-level checks: every job stays on Spark's own functions, and results do
not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from gridcast.plans import forecast as fc
from gridcast.plans import load as ld
from gridcast.plans import periods as pr
from gridcast.plans import weather as wx
from tests.conftest import tables

PYTHON_NODES = ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")

LAZY_JOBS = [
    ld.clean_load_series,
    ld.ignored_corrections,
    ld.load_file_quality,
    ld.quarantine_load_rows,
    fc.weekly_profile,
    fc.apply_fallbacks,
    fc.predict_requests,
    fc.forecast_accuracy,
    wx.zone_weather,
    wx.point_weather_interpolated,
    wx.weather_gap_report,
    pr.assign_weather_period,
    pr.period_summary,
]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, job):
    df = job(spark, tables("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]


def _rounded(row):
    # Sums may differ in their last bits when partial results combine in another order.
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize(
    "job", [fc.weekly_profile, ld.dedupe_readings, wx.point_weather_interpolated, fc.forecast_accuracy],
    ids=["weekly_profile", "dedupe_readings", "point_weather_interpolated", "forecast_accuracy"],
)
def test_results_do_not_depend_on_partition_count(spark, job):
    d = tables("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((_rounded(r) for r in job(spark, d).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]
