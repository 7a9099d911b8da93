"""Keep the profile model current while load files keep arriving.

Each micro-batch of raw load lines is merged into the stored clean table (only
the months it touches are rewritten), the per-month partial sums of those
months are recomputed from the clean table, and the profile is rebuilt from
the partial sums, a table of at most 168 cells per zone and month. A reading
that arrives late but comes first by source_file then line_no replaces the
earlier survivor. Every step recomputes from stored state instead of adding
to it, so replaying a batch after a restart leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import load as L
from gridcast.plans.load import merge_clean_load, read_clean_store
from gridcast.sources.profile import read_profile, write_profile
from gridcast.sources.tables import new_output_dir
from gridcast.streaming.common import file_stream, run_available


def refresh_partial_sums(spark: SparkSession, store_path: str, sums_path: str, months: list[int]) -> None:
    """Recompute per-month cell sums and counts for ``months`` from the clean store."""
    if not months:
        return
    clean = read_clean_store(spark, store_path, months).withColumn("ym", (F.year("timestamp") * 100 + F.month("timestamp")).cast("int"))
    sums = L.add_load_calendar(clean).groupBy("ym", "zone", "day_of_week", "hour").agg(
        F.sum("load_mw").alias("load_sum"), F.count(F.lit(1)).alias("n")
    )
    (
        sums.write.partitionBy("ym")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(sums_path)
    )


def profile_from_sums(spark: SparkSession, sums_path: str) -> DataFrame:
    """The profile: per cell, total load over total readings across all months."""
    return spark.read.parquet(sums_path).groupBy("zone", "day_of_week", "hour").agg(
        (F.sum("load_sum") / F.sum("n")).alias("load_mean")
    )


def start_profile_stream(lines: DataFrame, store_path: str, sums_path: str, profile_path: str,
                         checkpoint: str, available_now: bool = True):
    """Start the query that maintains the clean store, partial sums and profile."""
    spark = lines.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        months = merge_clean_load(spark, store_path, batch)
        if months:
            refresh_partial_sums(spark, store_path, sums_path, months)
            write_profile(profile_from_sums(spark, sums_path), profile_path)

    writer = lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_train_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored load lines into a maintained profile; return the stored profile."""
    base = new_output_dir(spark, "profile_stream")
    lines = file_stream(spark, f"{tables_dir.rstrip('/')}/load_readings*.parquet")
    q = start_profile_stream(
        lines, f"{base}/clean", f"{base}/sums", f"{base}/profile", f"{base}/checkpoint"
    )
    run_available(q)
    return read_profile(spark, f"{base}/profile")
