"""Raw metered load to a clean, deduplicated hourly series per zone.

Input is a raw load DataFrame with one row per CSV data line: ``source_file``,
``line_no`` and the file's columns as text (``datetime_beginning_ept``,
``load_area``, ``mw`` at least). Source order, file path then line, decides
which reading survives when a zone and hour occur more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import (
    is_missing,
    parse_decimal,
    parse_naive_timestamp,
    strip_unicode,
)
from gridcast.schemas import (
    LINE_NO,
    LOAD_REQUIRED,
    LOAD_TIME_COL,
    LOAD_VALUE_COL,
    LOAD_ZONE_COL,
    SOURCE_FILE,
)


def require_columns(df: DataFrame, required=LOAD_REQUIRED, what: str = "load input") -> None:
    """Fail when a required column is absent (names compared lower-cased)."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")


def raw_load_lines(raw: DataFrame) -> DataFrame:
    """The three needed columns, exactly as stored, with their source order."""
    require_columns(raw)
    return raw.select(SOURCE_FILE, LINE_NO, *LOAD_REQUIRED)


def project_load(raw: DataFrame) -> DataFrame:
    """Standard names: timestamp (text), zone (text) and load_mw (double).

    The three source columns are selected before renaming, so a ``zone`` column
    of the input never leaks in. Non-numeric load text becomes null.
    """
    require_columns(raw)
    return raw.select(
        SOURCE_FILE,
        LINE_NO,
        F.col(LOAD_TIME_COL).alias("timestamp"),
        F.col(LOAD_ZONE_COL).alias("zone"),
        parse_decimal(LOAD_VALUE_COL).alias("load_mw"),
    )


def parse_load_timestamps(raw: DataFrame) -> DataFrame:
    """Each line's local hour start as a naive timestamp (null when unreadable)."""
    return raw.select(SOURCE_FILE, LINE_NO, parse_naive_timestamp(LOAD_TIME_COL).alias("timestamp"))


def typed_load(raw: DataFrame) -> DataFrame:
    """Projected and parsed load lines, zone still as typed; nothing dropped."""
    return project_load(raw).withColumn("timestamp", parse_naive_timestamp("timestamp"))


def drop_incomplete_load(raw: DataFrame) -> DataFrame:
    """Lines with a readable timestamp, a non-missing zone and a readable load."""
    typed = typed_load(raw)
    return typed.where(
        F.col("timestamp").isNotNull() & ~is_missing("zone") & F.col("load_mw").isNotNull()
    ).select(SOURCE_FILE, LINE_NO, "timestamp", "zone", "load_mw")


def normalize_zones(df: DataFrame, col: str = "zone") -> DataFrame:
    """Strip surrounding Unicode whitespace and upper-case the zone code."""
    return df.withColumn(col, F.upper(strip_unicode(col)))


def complete_load(raw: DataFrame) -> DataFrame:
    """Complete lines with normalized zones: the input of deduplication."""
    return normalize_zones(drop_incomplete_load(raw))


def dedupe_readings(load: DataFrame, order=(SOURCE_FILE, LINE_NO)) -> DataFrame:
    """Keep the first reading per (zone, timestamp) by the ``order`` columns.

    The default order is source_file, then line_no. Expressed as ``min`` of a
    struct led by the order columns, so the hash shuffle on (zone, timestamp)
    is preceded by a map-side partial aggregate: a zone and hour repeated
    across many files is reduced before it moves, and a hot key never gathers
    in one task.
    """
    order = list(order)
    fields = order + [c for c in ("load_mw",) if c not in order]
    first = F.min(F.struct(*fields)).alias("first")
    return (
        load.groupBy("zone", "timestamp")
        .agg(first)
        .select(
            "zone",
            "timestamp",
            F.col("first.load_mw").alias("load_mw"),
            *[F.col(f"first.{c}").alias(c) for c in order if c != "load_mw"],
        )
    )


def clean_load_series(raw: DataFrame) -> DataFrame:
    """Cleaned, deduplicated hourly load: zone, timestamp, load_mw and source order."""
    return dedupe_readings(complete_load(raw))


def add_load_calendar(load: DataFrame) -> DataFrame:
    """Weekday (Monday 0) and wall-clock hour of each naive timestamp."""
    return load.withColumn("day_of_week", F.weekday(F.col("timestamp").cast("date"))).withColumn(
        "hour", F.hour("timestamp")
    )


def load_span(raw: DataFrame) -> DataFrame:
    """First and last calendar day with a readable timestamp over all raw lines.

    Zone and load are not checked: a line counts as soon as its time reads.
    """
    require_columns(raw, (LOAD_TIME_COL,), "load input for the span")
    ts = parse_naive_timestamp(LOAD_TIME_COL)
    return raw.select(ts.alias("ts")).agg(
        F.min("ts").cast("date").alias("start_date"), F.max("ts").cast("date").alias("end_date")
    )


def collect_span(raw: DataFrame):
    """Load span as two Python dates; fails when no line has a readable timestamp."""
    row = load_span(raw).first()
    if row is None or row["start_date"] is None:
        raise ValueError("no readable timestamp in the load files")
    return row["start_date"], row["end_date"]


def quarantine_load_rows(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, with the first reason each fails."""
    ts = parse_naive_timestamp(LOAD_TIME_COL)
    reason = (
        F.when(ts.isNull(), F.lit("bad_timestamp"))
        .when(is_missing(LOAD_ZONE_COL), F.lit("missing_zone"))
        .when(parse_decimal(LOAD_VALUE_COL).isNull(), F.lit("bad_load"))
    )
    return (
        raw_load_lines(raw)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def ignored_corrections(raw: DataFrame) -> DataFrame:
    """Complete readings that lost deduplication, with the survivor's file and value."""
    complete = complete_load(raw)
    kept = dedupe_readings(complete).select(
        "zone",
        "timestamp",
        F.col(SOURCE_FILE).alias("kept_source_file"),
        F.col(LINE_NO).alias("kept_line_no"),
        F.col("load_mw").alias("kept_load_mw"),
    )
    lost = complete.join(kept, ["zone", "timestamp"]).where(
        (F.col(SOURCE_FILE) != F.col("kept_source_file")) | (F.col(LINE_NO) != F.col("kept_line_no"))
    )
    return lost.select(
        SOURCE_FILE,
        LINE_NO,
        "zone",
        "timestamp",
        "load_mw",
        "kept_source_file",
        "kept_load_mw",
        (F.col("load_mw") != F.col("kept_load_mw")).alias("differs"),
    )


def load_file_quality(raw: DataFrame) -> DataFrame:
    """Per file: lines read, complete lines, surviving lines, and the losses between.

    Lines read and complete lines are counted in one pass over the raw lines;
    survivors come from deduplication and are joined by file.
    """
    typed = typed_load(raw)
    complete = F.col("timestamp").isNotNull() & ~is_missing("zone") & F.col("load_mw").isNotNull()
    counts = typed.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(complete).alias("complete_rows")
    )
    kept_counts = (
        dedupe_readings(complete_load(raw)).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("kept_rows"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        counts.join(kept_counts, SOURCE_FILE, "left")
        .select(
            SOURCE_FILE,
            "raw_rows",
            "complete_rows",
            F.coalesce("kept_rows", zero).alias("kept_rows"),
        )
        .withColumn("dropped_rows", F.col("raw_rows") - F.col("complete_rows"))
        .withColumn("superseded_rows", F.col("complete_rows") - F.col("kept_rows"))
    )
