"""Stream job refreshing map clusters as points arrive.

Each micro-batch folds its good points into the newest-points snapshot
(the last snapshot plus the batch, one point per message id, newest
``limit`` kept), counts points waiting since the last clustering and, once
``min_new`` are waiting, clusters the snapshot for the viewports open at
that time (each client's latest request) and stores the clusters in view.
Snapshots, pending counts and views are written per batch id, so a
re-run batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrend.operators import geo, messages
from geotrend.plans.map import requested_levels
from geotrend.sources.tables import read_table_stream
from geotrend.streaming.sinks import create_empty, overwrite_partitions, run_available

SNAPSHOT = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("pending", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

VIEWS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("cluster_id", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("point_count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def fold_newest(snapshot: DataFrame, arrivals: DataFrame, limit: int) -> DataFrame:
    """Newest ``limit`` points of the last snapshot plus new arrivals, one per message id."""
    pool = snapshot.select("request_id", "message_id", "ts", "lon", "lat").unionByName(arrivals)
    part = F.coalesce(F.col("message_id"), F.concat(F.lit("\u0000"), F.col("request_id").cast("string")))
    firsts = (pool.withColumn("_rn", F.row_number().over(Window.partitionBy(part).orderBy("request_id")))
              .where(F.col("_rn") == 1).drop("_rn"))
    return geo.newest_points(firsts, limit).drop("rank")


def open_viewports(viewports: DataFrame, until) -> DataFrame:
    """Each client's latest view requested up to ``until``."""
    seen = viewports.where(F.col("requested_at").cast("timestamp") <= F.lit(until))
    w = Window.partitionBy("client_id").orderBy(F.col("requested_at").desc(), F.col("request_id").desc())
    return seen.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def refresh(batch: DataFrame, batch_id: int, out: str, viewports: DataFrame, limit: int, min_new: int) -> None:
    spark = batch.sparkSession
    arrivals = (messages.push_points(batch).where(F.col("reject_reason").isNull())
                .select("request_id", "message_id", "ts", "lon", "lat")).persist()
    try:
        last = (spark.read.schema(SNAPSHOT).parquet(f"{out}/snapshot")
                .where(F.col("batch_id") < batch_id))
        last_id = last.agg(F.max("batch_id")).first()[0]
        previous = last.where(F.col("batch_id") == last_id) if last_id is not None else last.limit(0)
        waiting = (previous.agg(F.max("pending")).first()[0] or 0) + arrivals.count()
        due = waiting >= min_new
        snap = fold_newest(previous, arrivals, limit)
        snap = snap.withColumn("pending", F.lit(0 if due else waiting).cast("long")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(snap, f"{out}/snapshot", ["batch_id"])
        if due:
            until = batch.agg(F.max(F.col("received_at").cast("timestamp"))).first()[0]
            views = open_viewports(viewports, until)
            levels = requested_levels(views)
            stored = spark.read.schema(SNAPSHOT).parquet(f"{out}/snapshot").where(F.col("batch_id") == batch_id)
            if levels:
                clusters = geo.cluster_points(stored.select(F.col("request_id").alias("pid"), "lon", "lat"), levels)
                shown = geo.clusters_in_view(clusters, views).withColumn("batch_id", F.lit(batch_id).cast("long"))
                overwrite_partitions(shown, f"{out}/views", ["batch_id"])
    finally:
        arrivals.unpersist()


def refresh_stream(spark: SparkSession, landing: str, out: str, viewports: DataFrame,
                   limit: int = 100_000, min_new: int = 5) -> None:
    create_empty(spark, f"{out}/snapshot", SNAPSHOT, ["batch_id"])
    create_empty(spark, f"{out}/views", VIEWS, ["batch_id"])
    stream = read_table_stream(spark, landing, "push_requests")
    writer = stream.writeStream.foreachBatch(lambda df, bid: refresh(df, bid, out, viewports, limit, min_new))
    run_available(writer, f"{out}/_checkpoint")
