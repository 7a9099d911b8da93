"""Writers for forecasts, zone weather and period partitions, and their readers.

All sinks write folders. Naive timestamps are written as ``yyyy-MM-dd HH:mm:ss``,
with a fraction of a second only when the value has one, and read back exactly.
The overwrite scope is set on each writer, never on the session: dynamic
partition overwrite replaces only the partitions a write touches, static
overwrite clears the whole table folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.schemas import FORECAST_SCHEMA, WEATHER_MONTH_SCHEMA, WEATHER_SCHEMA
from gridcast.sources.csv_text import EMPTY_MARK, STANDARD_QUOTES, without_empty_mark


def _times_as_text(df: DataFrame, keep=()) -> DataFrame:
    """Naive timestamps as their canonical text (whole seconds print without a fraction)."""
    return df.select(
        *[
            F.col(f.name).cast("string").alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType) and f.name not in keep
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


#: Text keeps the spaces at its edges, in files and back.
CSV_OPTIONS = STANDARD_QUOTES | {"header": True, "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Files that may hold line breaks in text are read whole, so none may grow large.
ROWS_PER_FILE = 1_000_000


def _csv_writer(df: DataFrame, partition_cols=()):
    return _times_as_text(df, keep=partition_cols).write.options(**CSV_OPTIONS)


def _read_csv(spark: SparkSession, schema: T.StructType, path: str, partition_cols=(), line_breaks: bool = False, streamed: bool = False) -> DataFrame:
    """Read written CSV back, binding columns by their header names.

    Declared types apply by name; columns a write didn't have are absent, and
    partition columns take their declared type (a folder named '2018' stays
    text when declared text). No timestamp pattern is set, so the lenient
    parser takes the written text back exactly. A null is written as an empty
    field and an empty string as a quoted empty field; the reader keeps the
    two apart. A file whose header differs from the others fails the job. With
    ``line_breaks`` a quoted value may span lines. The files of a stream come from
    one query and agree, and Spark can't check them against partition columns.
    """
    declared = {f.name: f for f in schema.fields}
    header = [c for c in spark.read.options(**CSV_OPTIONS).csv(path).columns if c not in partition_cols]
    fields = [declared.get(c, T.StructField(c, T.StringType())) for c in header]
    fields += [declared.get(c, T.StructField(c, T.StringType())) for c in partition_cols]
    df = (
        spark.read.schema(T.StructType(fields))
        .options(**CSV_OPTIONS)
        .option("enforceSchema", streamed)
        .option("multiLine", line_breaks)
        .option("emptyValue", EMPTY_MARK)
        .csv(path)
    )
    present = [f for f in schema.fields if f.name in df.columns]
    present += [f for f in df.schema.fields if f.name not in declared]
    return df.select(
        *[
            without_empty_mark(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in present
        ]
    )


def _gathered(df: DataFrame, *partition_cols: str) -> DataFrame:
    """``df`` with the rows of each partition folder together, so that few tasks write to it.

    Adaptive execution splits a folder's rows over tasks where they are many and joins small
    folders in one task, from the sizes it sees; the rows aren't read beforehand.
    """
    return df.hint("rebalance", *partition_cols)


def report_path(path: str) -> str:
    """The folder of the reports on what is stored at ``path``, beside it."""
    return f"{path.rstrip('/')}_reports"


def add_report(report: DataFrame, path: str) -> None:
    """Add a run's report to those on what is stored at ``path``, with its time."""
    report.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(report_path(path))


def write_forecast(forecast: DataFrame, path: str) -> None:
    """Store forecasts as CSV with a header, one partition per full date.

    Rewriting a date replaces only that date's partition. A date is written by one task, or
    by several if it is large, so no task sorts the rows of many dates.
    """
    (
        _csv_writer(_gathered(forecast.select("date", "zone", "timestamp", "pred_load_mw"), "date"), ("date",))
        .partitionBy("date")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .csv(path)
    )


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Read stored forecasts back with their declared types."""
    return _read_csv(spark, FORECAST_SCHEMA, path, ("date",)).select(*FORECAST_SCHEMA.names)


def write_weather(weather: DataFrame, path: str) -> None:
    """Store the whole zone weather extract sorted by zone then timestamp.

    The sort is global: part files are range partitions in order, so reading
    the folder in file order returns the series sorted. Replaces the previous
    extract.
    """
    _csv_writer(weather.orderBy("zone", "timestamp")).mode("overwrite").csv(path)


def read_weather(spark: SparkSession, path: str, schema: T.StructType = WEATHER_SCHEMA) -> DataFrame:
    """Read a stored zone weather extract with its declared types."""
    return _read_csv(spark, schema, path)


def write_month(weather: DataFrame, path: str) -> None:
    """Write zone weather into the year/month partitioned table.

    Only the year and month partitions present in ``weather`` are replaced;
    every other stored month stays as it is. Rows are sorted by zone and time
    within each partition. Every file has all measures, null where ``weather``
    lacks one, so months written at different times agree. A month is written by one task,
    or by several if it is large.
    """
    have = set(weather.columns)
    weather = weather.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in WEATHER_MONTH_SCHEMA.fields])
    (
        _csv_writer(_gathered(weather, "year", "month").sortWithinPartitions("year", "month", "zone", "timestamp"), ("year", "month"))
        .partitionBy("year", "month")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .csv(path)
    )


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Read the year/month partitioned weather table back with declared types."""
    return _read_csv(spark, WEATHER_MONTH_SCHEMA, path, ("year", "month"))


def write_periods(routed: DataFrame, path: str, overwrite: bool = False,
                  period_col: str = "period", labels=None) -> dict | None:
    """Write each period's rows to its own CSV folder with a header.

    Rows without a period are not written. A period that receives rows replaces
    its previous content either way. With ``overwrite=False`` stored periods
    that get no rows stay; with ``overwrite=True`` the whole table is cleared
    first, so only the periods of this write remain. Give the table its own
    folder: the clearing covers everything under ``path``. Returns the rows of each of
    ``labels`` (periods, or None for rows without one), counted as they are written.
    """
    mode = "static" if overwrite else "dynamic"
    rows, counted = _gathered(routed, period_col), Observation()
    if labels is not None:
        # Counted after the rows were moved, so that a repeated task doesn't count twice.
        rows = rows.observe(counted, F.count(F.lit(1)).alias("all"), *[F.count_if(F.col(period_col).eqNullSafe(F.lit(l))).alias(f"n{i}") for i, l in enumerate(labels)])
    (
        _csv_writer(rows.where(F.col(period_col).isNotNull()), (period_col,))
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .partitionBy(period_col)
        .mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .csv(path)
    )
    return None if labels is None else {l: counted.get.get(f"n{i}", 0) for i, l in enumerate(labels)}


def read_periods(spark: SparkSession, path: str, data_schema: T.StructType,
                 period_col: str = "period", streamed: bool = False) -> DataFrame:
    """Read period partitions back with the period as text (never inferred as a number).

    ``streamed`` says that a streaming query wrote them.
    """
    schema = T.StructType(list(data_schema.fields) + [T.StructField(period_col, T.StringType())])
    return _read_csv(spark, schema, path, (period_col,), line_breaks=True, streamed=streamed)
