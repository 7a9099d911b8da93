"""Results stored in the shared folder, so that later steps and lost tasks read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.tables import new_output_dir, stored

__all__ = ["Steps", "stored"]

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Results that one job stores for its next steps, on no more disk than these need.

    Within its ``with`` block, what a query shuffled is removed as soon as the query ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.paths = spark, {}

    def __enter__(self) -> Steps:
        self.before = self.spark.conf.get(FREE_SHUFFLES, "false")
        self.spark.conf.set(FREE_SHUFFLES, "true")
        return self

    def __exit__(self, *error) -> None:
        self.spark.conf.set(FREE_SHUFFLES, self.before)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` stored and read back."""
        path = self.paths[name] = new_output_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Empty results of this job that nothing reads any more."""
        for name in names:
            self.spark.range(0).write.mode("overwrite").parquet(self.paths.pop(name))
