"""Data-quality report over all inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.operators import messages
from geotrend.plans.common import table
from geotrend.plans.posts import status_reasons


def rejected_inputs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per source table and reason, repeats included."""
    parts = [
        status_reasons(table(spark, folder, "statuses")).select(F.lit("statuses").alias("source"), "reason"),
        messages.read_posts(table(spark, folder, "topic_messages"))
        .select(F.lit("topic_messages").alias("source"), F.col("reject_reason").alias("reason")),
        messages.push_points(table(spark, folder, "push_requests"))
        .select(F.lit("push_requests").alias("source"), F.col("reject_reason").alias("reason")),
        messages.route_results(table(spark, folder, "result_messages"))
        .select(F.lit("result_messages").alias("source"), F.col("reject_reason").alias("reason")),
    ]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    return (allr.where(F.col("reason").isNotNull())
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n")))
