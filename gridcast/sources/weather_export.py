"""The large hourly weather export (CSV) read whole, every column kept as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.csv_text import EMPTY_MARK, STANDARD_QUOTES, spans_lines, without_empty_mark


def read_weather_csv(spark: SparkSession, path: str, line_breaks: bool | None = None) -> DataFrame:
    """Every row and column of the export; nothing parsed, trimmed or dropped.

    An empty field is null, but empty text if it is quoted.
    ``line_breaks`` says whether quoted values may span lines; such files can't be
    read in splits. When it is not given, the text is searched for them first.
    """
    if line_breaks is None:
        line_breaks = not spark.read.text(path).where(spans_lines("value")).isEmpty()
    reader = spark.read.options(**STANDARD_QUOTES, header=True, inferSchema=False, mode="PERMISSIVE", multiLine=line_breaks)
    rows = reader.option("emptyValue", EMPTY_MARK).csv(path)
    return rows.select(*[without_empty_mark(c) for c in rows.columns])
