"""Load ingestion jobs: raw metered load lines to the clean hourly series.

The stored ``load_readings`` table holds one row per CSV data line with its
``source_file`` and ``line_no``; ``gridcast.sources.load_files.read_load_csv``
produces the same shape from the CSV files themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gridcast.operators import load as L
from gridcast.plans import sqltext as sql
from gridcast.sources.tables import new_output_dir, read_table
from gridcast.schemas import CLEAN_LOAD_SCHEMA, LINE_NO, SOURCE_FILE


def raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw load lines."""
    return read_table(spark, tables_dir, "load_readings")


def read_load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line's source order and its three needed columns, as stored."""
    return L.raw_load_lines(raw_load(spark, tables_dir))


def project_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines as timestamp text, zone text and numeric load."""
    return L.project_load(raw_load(spark, tables_dir))


def parse_load_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line's naive hour-start timestamp (null when unreadable)."""
    return L.parse_load_timestamps(raw_load(spark, tables_dir))


def drop_incomplete_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with a readable timestamp, a zone and a readable load."""
    return L.drop_incomplete_load(raw_load(spark, tables_dir))


def normalize_load_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone codes stripped and upper-cased, for every line with a zone."""
    raw = raw_load(spark, tables_dir)
    with_zone = raw.where(~L.is_missing("load_area")).select(
        SOURCE_FILE, LINE_NO, F.col("load_area").alias("zone")
    )
    return L.normalize_zones(with_zone)


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First complete reading per zone and hour, by file path then line."""
    return L.dedupe_readings(L.complete_load(raw_load(spark, tables_dir)))


def clean_load_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean load series, stored sorted by zone then timestamp and read back."""
    clean = L.clean_load_series(raw_load(spark, tables_dir))
    path = new_output_dir(spark, "clean_load")
    write_clean_load(clean, path)
    return spark.read.parquet(path).select(*CLEAN_LOAD_SCHEMA.names)


def write_clean_load(clean: DataFrame, path: str) -> None:
    """Store a clean series sorted by zone then timestamp (a global range sort)."""
    clean.orderBy("zone", "timestamp").write.mode("overwrite").parquet(path)


def add_load_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings with weekday (Monday 0) and hour."""
    clean = L.clean_load_series(raw_load(spark, tables_dir))
    return L.add_load_calendar(clean).select("zone", "timestamp", "load_mw", "day_of_week", "hour")


def load_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day with a readable timestamp; fails when there is none."""
    raw = raw_load(spark, tables_dir)
    start, end = L.collect_span(raw)
    return spark.createDataFrame([(start, end)], "start_date date, end_date date")


def quarantine_load_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cleaning drops, with the reason, stored in their own table."""
    bad = L.quarantine_load_rows(raw_load(spark, tables_dir))
    path = new_output_dir(spark, "load_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that lost deduplication, with the surviving file and value."""
    return L.ignored_corrections(raw_load(spark, tables_dir))


def load_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines read, complete and surviving, and the losses between."""
    return L.load_file_quality(raw_load(spark, tables_dir))


# ------------------------------------------------------------ incremental merge

def _month_key(ts: str = "timestamp"):
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def merge_clean_load(spark: SparkSession, store_path: str, new_raw: DataFrame) -> list[int]:
    """Upsert newly arrived raw load lines into the stored clean table.

    The store is partitioned by month (``ym`` = yyyymm). Only the months the
    new lines touch are read and merged: the survivor per zone and hour is again
    the first by source_file then line_no over stored and new rows together, so
    the store always equals cleaning all files at once, and merging the same
    files again changes nothing. Merged months go to a new folder, and count from
    the moment the store's list names it; a stop before that leaves the store as
    it was. Replaced folders stay until someone removes them. Returns the months
    written.
    """
    cols = list(CLEAN_LOAD_SCHEMA.names)
    new_clean = L.clean_load_series(new_raw)
    # Deduplication keeps every zone and hour, so the complete lines name the same
    # months without running the deduplication shuffle.
    touched = L.complete_load(new_raw).select(_month_key().alias("ym")).distinct()
    months = sorted(r["ym"] for r in touched.collect())
    if not months:
        return []
    merge, current = _current_months(spark, store_path)
    kept = [ym for ym in months if ym in current]
    if kept:
        new_clean = read_clean_store(spark, store_path, kept).unionByName(new_clean.select(*cols))
    # Range partitions on (month, zone, hour) keep few files per month and split a
    # heavy month over several tasks instead of one.
    merged = L.dedupe_readings(new_clean).withColumn("ym", _month_key()).repartitionByRange("ym", "zone", "timestamp")
    folder = f"merge={uuid.uuid4().hex}"
    merged.sortWithinPartitions("ym", "zone", "timestamp").write.partitionBy("ym").parquet(f"{store_path}/months/{folder}")
    listed = spark.createDataFrame([(merge + 1, ym, folder) for ym in months], _LISTED)
    listed.coalesce(1).write.mode("append").parquet(f"{store_path}/merges")
    return months


_LISTED = "merge int, ym int, folder string"


def _current_months(spark: SparkSession, store_path: str) -> tuple[int, dict[int, str]]:
    """Number of the last merge, and the folder that holds each month now."""
    try:
        listed = spark.read.parquet(f"{store_path}/merges")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    rows = listed.groupBy("ym").agg(F.max(F.struct("merge", "folder")).alias("last")).collect()
    return max((r["last"]["merge"] for r in rows), default=0), {r["ym"]: r["last"]["folder"] for r in rows}


def read_clean_store(spark: SparkSession, store_path: str, months: list[int] | None = None) -> DataFrame:
    """The stored clean table, or some of its months."""
    current = _current_months(spark, store_path)[1]
    paths = [f"{store_path}/months/{folder}/ym={ym}" for ym, folder in sorted(current.items()) if months is None or ym in months]
    if not paths:
        return spark.createDataFrame([], CLEAN_LOAD_SCHEMA)
    return spark.read.parquet(*paths).select(*CLEAN_LOAD_SCHEMA.names)


# ------------------------------------------------ DuckDB statements of results

READ_LOAD_FILES_SQL = "SELECT source_file, line_no, datetime_beginning_ept, load_area, mw FROM load_readings"

PROJECT_LOAD_SQL = f"""
SELECT source_file, line_no, datetime_beginning_ept AS timestamp, load_area AS zone,
       {sql.decimal('mw')} AS load_mw
FROM load_readings"""

PARSE_LOAD_TIMESTAMPS_SQL = f"""
SELECT source_file, line_no, {sql.naive_ts('datetime_beginning_ept')} AS timestamp FROM load_readings"""

DROP_INCOMPLETE_LOAD_SQL = f"""WITH {sql.TYPED_LOAD}
SELECT source_file, line_no, ts AS timestamp, load_area AS zone, load_mw
FROM typed WHERE ts IS NOT NULL AND NOT zone_missing AND load_mw IS NOT NULL"""

NORMALIZE_LOAD_AREAS_SQL = f"""
SELECT source_file, line_no, upper({sql.strip('load_area')}) AS zone
FROM load_readings WHERE NOT {sql.missing('load_area')}"""

_CLEAN = "WITH " + ",".join([sql.TYPED_LOAD, sql.COMPLETE_LOAD, sql.CLEAN_LOAD])

DEDUPE_READINGS_SQL = f"{_CLEAN}\nSELECT zone, timestamp, load_mw, source_file, line_no FROM clean"

CLEAN_LOAD_SERIES_SQL = DEDUPE_READINGS_SQL

ADD_LOAD_CALENDAR_SQL = f"""{_CLEAN}
SELECT zone, timestamp, load_mw, CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(timestamp) AS INTEGER) AS hour FROM clean"""

LOAD_SPAN_SQL = f"WITH {sql.SPAN}\nSELECT start_date, end_date FROM span"

QUARANTINE_LOAD_ROWS_SQL = f"""WITH {sql.TYPED_LOAD}
SELECT source_file, line_no, datetime_beginning_ept, load_area, mw,
       CASE WHEN ts IS NULL THEN 'bad_timestamp' WHEN zone_missing THEN 'missing_zone' ELSE 'bad_load' END AS reason
FROM typed WHERE ts IS NULL OR zone_missing OR load_mw IS NULL"""

IGNORED_CORRECTIONS_SQL = f"""{_CLEAN}
SELECT r.source_file, r.line_no, r.zone, r.timestamp, r.load_mw,
       c.source_file AS kept_source_file, c.load_mw AS kept_load_mw, r.load_mw <> c.load_mw AS differs
FROM ranked r JOIN clean c ON c.zone = r.zone AND c.timestamp = r.timestamp
WHERE r.rn > 1"""

LOAD_FILE_QUALITY_SQL = f"""{_CLEAN}
SELECT f.source_file, f.raw_rows,
       coalesce(c.n, 0) AS complete_rows, coalesce(k.n, 0) AS kept_rows,
       f.raw_rows - coalesce(c.n, 0) AS dropped_rows, coalesce(c.n, 0) - coalesce(k.n, 0) AS superseded_rows
FROM (SELECT source_file, count(*) AS raw_rows FROM load_readings GROUP BY 1) f
LEFT JOIN (SELECT source_file, count(*) AS n FROM complete GROUP BY 1) c USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM clean GROUP BY 1) k USING (source_file)"""
