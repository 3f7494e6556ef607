"""Stream jobs over landing folders of statuses and push requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrend.operators import geo, messages
from geotrend.operators.statuses import WORLD, post_rows
from geotrend.plans.posts import status_reasons
from geotrend.schemas import HASHTAG
from geotrend.sources.tables import read_table_stream
from geotrend.streaming.sinks import create_empty, run_available

# Posts are stored by id range: a pure function of the id, so every copy of a
# status falls in the same partition, and as ids grow with time a micro-batch
# touches only a few ranges.
ID_RANGE_BITS = 46

POSTS_TABLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("hashtags", T.ArrayType(HASHTAG)),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("id_range", T.LongType()),
])


def append_new_posts(batch: DataFrame, batch_id: int, out: str) -> None:
    """Fold one micro-batch of raw statuses into the posts table, each id once.

    The batch's posts (first arrival per id within the batch) are anti-joined
    with the posts already stored in the same id ranges, then appended; only
    those partitions are read.  Set-aside statuses are counted per reason for
    the batch.
    """
    spark = batch.sparkSession
    batch.persist()
    try:
        reasons = status_reasons(batch).where(F.col("reason").isNotNull())
        (reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{out}/set_aside/batch_id={batch_id}"))
        posts = (post_rows(batch, box=WORLD)
                 .withColumn("id_range", F.shiftright(F.col("id"), ID_RANGE_BITS)).persist())
        # The id ranges of one micro-batch: a handful of values.
        ranges = [r["id_range"] for r in posts.select("id_range").distinct().collect()]
        if ranges:
            stored = (spark.read.schema(POSTS_TABLE).parquet(f"{out}/posts")
                      .where(F.col("id_range").isin(ranges)))
            new = posts.join(stored.select("id", "id_range"), ["id", "id_range"], "left_anti")
            new.write.mode("append").partitionBy("id_range").parquet(f"{out}/posts")
        posts.unpersist()
    finally:
        batch.unpersist()


def statuses_to_posts(spark: SparkSession, landing: str, out: str) -> None:
    """Run the ingest stream over what has landed, resuming from its checkpoint."""
    create_empty(spark, f"{out}/posts", POSTS_TABLE, ["id_range"])
    stream = read_table_stream(spark, landing, "statuses")
    writer = stream.writeStream.foreachBatch(lambda df, bid: append_new_posts(df, bid, out))
    run_available(writer, f"{out}/_checkpoint")


def read_posts_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(POSTS_TABLE).parquet(f"{out}/posts").drop("id_range")


def push_dots(spark: SparkSession, landing: str, out: str) -> None:
    """Append every good push point as a GeoJSON dot, exactly once, to a Parquet sink."""
    stream = read_table_stream(spark, landing, "push_requests")
    dots = (messages.push_points(stream).where(F.col("reject_reason").isNull())
            .select("request_id", "ts", geo.point_feature(F.col("lon"), F.col("lat")).alias("feature")))
    writer = dots.writeStream.format("parquet").option("path", f"{out}/dots").outputMode("append")
    run_available(writer, f"{out}/_checkpoint")
