"""Incremental load merge and the streaming jobs equal their batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from gridcast.plans.periods import route
from gridcast.sources import sinks
from gridcast.sources.profile import read_profile
from gridcast.streaming.common import file_stream, run_available
from gridcast.streaming.periods import start_period_stream
from tests import fixtures
from tests.conftest import write_text


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:-1] == y[:-1] and abs(x[-1] - y[-1]) < 1e-9


def _as_parquet(spark, raw, path):
    raw.coalesce(1).write.mode("overwrite").parquet(path)


def test_period_stream_matches_batch_split(spark, tmp):
    csv = write_text(f"{tmp}/export.csv", fixtures.SPLIT_CSV)
    export = spark.read.option("header", True).csv(csv)
    src = f"{tmp}/export_parts"
    export.limit(5).coalesce(1).write.parquet(f"{src}/1")
    export.subtract(export.limit(5)).coalesce(1).write.parquet(f"{src}/2")
    periods = fixtures.default_periods(spark)
    stream = file_stream(spark, f"{src}/*/*.parquet", max_files_per_trigger=1)
    q_rows, q_counts = start_period_stream(stream, periods, f"{tmp}/table", f"{tmp}/counts", f"{tmp}/ck")
    run_available(q_rows)
    run_available(q_counts)
    schema = route(export, periods).drop("period").schema
    got = sinks.read_periods(spark, f"{tmp}/table", schema, streamed=True)
    assert sorted((r.period, r.note) for r in got.collect()) == sorted(
        (r.period, r.note) for r in route(export, periods).where(F.col("period").isNotNull()).collect()
    )
    counts = {r.period: r.rows for r in spark.read.parquet(f"{tmp}/counts").collect()}
    assert counts == {"2018": 1, "2024": 1, "2025_jan_oct": 2, "2025_nov": 1, None: 4}
