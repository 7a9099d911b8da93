"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, pattern: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the files matching ``pattern``; the schema is taken from the files now present."""
    schema = spark.read.format(fmt).load(pattern).schema
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(pattern)


def run_available(query, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
