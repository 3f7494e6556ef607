"""Idempotent writes for micro-batches over plain Parquet folders.

Without a table format that offers MERGE, each micro-batch overwrites only
the partitions it owns (dynamic partition overwrite), so running a batch
again after a failure or a restart leaves the folder as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; leave the others."""
    (df.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(*partition_by).parquet(path))


def create_empty(spark: SparkSession, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Create an empty table so that the first batch can read it."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by).parquet(path)


def run_available(query_builder, checkpoint: str):
    """Run a stream over everything available now, then stop (the checkpoint keeps the position)."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
