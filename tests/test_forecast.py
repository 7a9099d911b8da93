import datetime as dt
import re

import pytest
from gridcast.plans.forecast import backtest
from gridcast.sources.profile import read_profile
from gridcast.sources.sinks import read_forecast


def test_backtest_scores_holdout_by_level(spark, tmp):
    # Readings are made up for the test: Monday 2025-11-03 is history, the
    # week after it is held out; B is metered only in the holdout.
    rows = [("A", dt.datetime(2025, 11, 3, h), 100.0 + h) for h in range(24)]
    rows += [("A", dt.datetime(2025, 11, 10, h), 110.0 + h) for h in range(24)]
    rows += [("A", dt.datetime(2025, 11, 5, 5), 50.0), ("B", dt.datetime(2025, 11, 6, 1), 1.0)]
    clean = spark.createDataFrame(rows, "zone string, timestamp timestamp_ntz, load_mw double")
    got = sorted(tuple(r) for r in backtest(clean, f"{tmp}/model", holdout_days=7).collect())
    # Monday cells forecast 100 + h against 110 + h; Wednesday 05:00 falls back
    # to the zone's hour-5 mean, 105, against 50.
    assert got == [("A", "cell", 24, 10.0, -10.0), ("A", "zone_hour", 1, 55.0, 55.0)]
    with pytest.raises(ValueError, match="holdout"):
        backtest(clean, f"{tmp}/model2", holdout_days=0)
