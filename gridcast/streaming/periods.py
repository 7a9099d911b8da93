"""Route weather export rows into period folders continuously as they arrive.

Routed rows go to a partitioned file sink (exactly-once through its log);
a second query keeps running counts of routed and unrouted rows per period,
rewritten in full each batch so a replayed batch leaves the same counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.plans.periods import route, zone_first
from gridcast.sources import sinks
from gridcast.sources.tables import new_output_dir, read_table
from gridcast.streaming.common import file_stream, run_available


def start_period_stream(export: DataFrame, periods: DataFrame, table_path: str, counts_path: str,
                        checkpoint: str, available_now: bool = True):
    """Start the routing query and the running-count query; returns both."""
    routed = route(export, periods)
    rows = routed.where(F.col("period").isNotNull())
    rows = rows.select(*[F.col(c).cast("string").alias(c) if c == "timestamp" else F.col(c) for c in rows.columns])
    w_rows = (
        rows.writeStream.format("csv")
        .options(**sinks.CSV_OPTIONS)
        .partitionBy("period")
        .option("checkpointLocation", f"{checkpoint}/rows")
        .outputMode("append")
    )
    counts = routed.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))

    def store_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts_path)

    w_counts = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(store_counts)
        .option("checkpointLocation", f"{checkpoint}/counts")
    )
    if available_now:
        w_rows, w_counts = w_rows.trigger(availableNow=True), w_counts.trigger(availableNow=True)
    return w_rows.start(table_path), w_counts.start()


def stream_period_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored export into period folders; return the stored periods."""
    pattern = f"{tables_dir.rstrip('/')}/weather_extract*.parquet"
    export = file_stream(spark, pattern)
    periods = read_table(spark, tables_dir, "split_periods")
    base = new_output_dir(spark, "period_stream")
    q_rows, q_counts = start_period_stream(
        export, periods, f"{base}/table", f"{base}/counts", f"{base}/checkpoint"
    )
    run_available(q_rows)
    run_available(q_counts)
    schema = route(spark.read.parquet(pattern), periods).drop("period").schema
    return zone_first(sinks.read_periods(spark, f"{base}/table", schema, streamed=True))
