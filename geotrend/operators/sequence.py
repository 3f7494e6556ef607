"""Consecutive numbering of rows within groups, without one task per group.

A window ``row_number() OVER (PARTITION BY day ...)`` sends a whole group
to one task.  Here the rows are range-partitioned on the group and order
columns, so each task holds a sorted, contiguous slice; each task's rows are
counted per group, a prefix sum over those few counts gives each slice its
offset, and a row's number is its offset plus its place in the slice.

The tagged rows are written once to the shared folder, so the counts and
the rows come from the same slices.  The order columns together with the group
columns must be unique, which also makes the numbering deterministic when
a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.session import new_run_dir


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                         name: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based position of each row within its group by ``order``."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    # Written once to the shared folder: both branches below read the same
    # slices, and a retried task cannot renumber them.
    path = f"{new_run_dir(spark, 'numbered')}/rows"
    tagged.write.parquet(path)
    ranged = spark.read.parquet(path)
    slices = (ranged.groupBy("_task", *groups)
              .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    # One row per (task, group): at most tasks + groups rows, even without groups.
    before = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_task", *groups, "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(offsets, ["_task", *groups])
    return (numbered.withColumn(name, F.col("_offset") + F.col("_seq") - F.col("_first"))
            .drop("_task", "_seq", "_first", "_offset"))
