"""The stored profile model (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_profile(profile: DataFrame, path: str) -> None:
    """Store the model, replacing any previous model at ``path`` entirely."""
    profile.select(
        F.col("zone").cast("string"),
        F.col("day_of_week").cast("int"),
        F.col("hour").cast("int"),
        F.col("load_mean").cast("double"),
    ).write.mode("overwrite").parquet(path)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Load the model, with zone codes as text whatever their stored type."""
    return spark.read.parquet(path).select(
        F.col("zone").cast("string"),
        F.col("day_of_week").cast("int"),
        F.col("hour").cast("int"),
        F.col("load_mean").cast("double"),
    )
