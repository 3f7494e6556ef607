"""Helpers shared by the jobs: reading tables and writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrend.session import new_run_dir, use_utc
from geotrend.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return it read back from there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, name)
