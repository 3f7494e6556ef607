"""Read the project's tables with their fixed schemas.

A table ``name`` lives at ``<folder>/<name>.parquet`` (one file or a folder
of part files).  Batch reads go through :func:`read_table`; streams read a
landing folder of Parquet files with :func:`read_table_stream`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrend.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, landing: str, name: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder with the table's schema.

    New files are picked up oldest first; ``files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(TABLES[name]).option("pathGlobFilter", "*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)
