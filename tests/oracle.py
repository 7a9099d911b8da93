"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "load_areas", "load_readings", "weather_sites", "weather_obs", "weather_extract",
    "forecast_requests", "split_periods", "events", "supplier", "nation",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v) for v in row)


def compare(spark_df, sql: str, tables_dir: str, tol: float = 1e-6, ordered=()) -> str | None:
    """None when equal as multisets; else a short description of the difference.

    ``ordered`` names key columns whose sequence must also match.
    """
    cols = spark_df.columns
    got = _rows([r.asDict() for r in spark_df.collect()], cols)
    res = duck(tables_dir).sql(sql)
    dcols = [c.lower() for c in res.columns]
    if sorted(dcols) != sorted(c.lower() for c in cols):
        return f"columns differ: spark {cols} vs sql {res.columns}"
    records = [dict(zip(dcols, r)) for r in res.fetchall()]
    want = _rows(records, [c.lower() for c in cols])
    if len(got) != len(want):
        return f"row count {len(got)} vs {len(want)}"
    if ordered:
        # Order is checked on the leading key columns; ties may come in any order.
        lead = [cols.index(c) for c in ordered]
        if [tuple(r[i] for i in lead) for r in got] != [tuple(r[i] for i in lead) for r in want]:
            return "order differs"
    got, want = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"value {a} vs {b}"
                elif abs(x - y) > tol * max(1.0, abs(y)):
                    return f"value {a} vs {b}"
            elif x != y:
                return f"value {a} vs {b}"
    return None
