"""Stream jobs over the input topic: windowed hashtag counts and live trends.

Occurrences are counted per five-minute window, key and spelling in update
mode, behind a ten-minute watermark on the post time; every micro-batch
writes the counts it changed to a log.  Five-minute windows nest in the
30-minute and one-day windows (all epoch-aligned), so the activity, daily
and trending results are roll-ups of the latest logged counts: one
stateful aggregation serves all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrend.operators import counts, messages, topk
from geotrend.operators.ledger import Ledger, Table
from geotrend.plans import outbox
from geotrend.plans.topic import ROW_COLUMNS
from geotrend.sources.tables import read_table_stream
from geotrend.streaming.panes import pane_stream
from geotrend.streaming.sinks import create_empty, overwrite_partitions, run_available

LATENESS = "10 minutes"

LOG = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

#: The leaders of each window, by rank.
TOP = {"leaders": Table("window_start timestamp, rank int, key string, tag string, score long", ("window_start", "rank"))}


def stream_occurrences(topic: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Occurrences of a stream of topic messages, each event id once within the watermark."""
    posts = messages.decoded_posts(topic).where(F.col("hashtags").isNotNull())
    stamped = messages.assign_event_time(posts)
    unique = messages.dedupe_events_stream(stamped, lateness)
    return messages.message_occurrences(unique)


def _log_batch(batch: DataFrame, batch_id: int, log: str, partition_by: list[str]) -> None:
    overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), log, partition_by)


def count_stream(spark: SparkSession, landing: str, out: str, duration: str = counts.ACTIVITY) -> None:
    """Run the counting stream: changed counts per micro-batch go to ``out/log``."""
    create_empty(spark, f"{out}/log", LOG, ["batch_id"])
    topic = read_table_stream(spark, landing, "topic_messages")
    per_window = counts.windowed_hashtag_counts(stream_occurrences(topic), duration)
    writer = (per_window.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _log_batch(df, bid, f"{out}/log", ["batch_id"])))
    run_available(writer, f"{out}/_checkpoint")


def latest_counts(log: DataFrame, keys: list[str]) -> DataFrame:
    """The last logged count of every key: update mode logs full running totals."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def rolled_up_results(spark: SparkSession, out: str, top: int = 5) -> DataFrame:
    """Final daily, activity and trending rows from the five-minute count log."""
    five = latest_counts(spark.read.schema(LOG).parquet(f"{out}/log"), ["window_start", "key", "tag"])
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")

    def roll(duration: str) -> DataFrame:
        w = F.window("window_start", duration)
        return (five.groupBy(w.alias("w"), "key", "tag").agg(F.sum("score").alias("score"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "key", "tag", "score"))

    daily = roll(counts.DAILY).select(F.lit("DAILY_HASHTAGS").alias("category"), "window_start", "window_end",
                                      null_int.alias("rank"), "key", "tag", "score")
    activity = (five.groupBy("window_start", "window_end").agg(F.sum("score").alias("score"))
                .select(F.lit("GLOBAL_EVENTS").alias("category"), "window_start", "window_end",
                        null_int.alias("rank"), null_str.alias("key"), null_str.alias("tag"), "score"))
    half = topk.top_n_per_group(roll(counts.TRENDING), ["window_start"], top)
    trends = half.select(F.lit("TRENDING_HASHTAGS").alias("category"), "window_start", "window_end",
                         F.col("rank").cast("int").alias("rank"), "key", "tag", "score")
    return daily.unionByName(activity).unionByName(trends).select(*ROW_COLUMNS)


def leaders(spark: SparkSession, out: str) -> DataFrame:
    """Each window's leaders as the last batch that touched it left them."""
    return Ledger(spark, f"{out}/top", TOP).current("leaders").select("window_start", "rank", "key", "tag", "score")


def refresh_top(batch: DataFrame, batch_id: int, out: str, top: int) -> None:
    """Log one micro-batch of changed 30-minute counts and re-rank the windows it touched.

    Counts only grow, so a window's new leaders are among its previous
    leaders and the keys changed in this batch: any other key is still
    outranked by the previous ``top``.  Re-ranking therefore reads only the
    stored leaders of the touched days, never the whole log, and a batch
    repeated after a crash finds them as they were.
    """
    spark = batch.sparkSession
    ledger = Ledger(spark, f"{out}/top", TOP)
    if batch_id < ledger.version:
        return
    _log_batch(batch.select("window_start", "window_end", "key", "tag", "score"), batch_id, f"{out}/log", ["batch_id"])
    changed = spark.read.schema(LOG).parquet(f"{out}/log").where(F.col("batch_id") == batch_id).select("window_start", "key", "tag", "score")
    day = F.date_format("window_start", "yyyyMMdd")
    # Windows touched by one micro-batch: those still open within the watermark.
    touched = changed.select("window_start", day.alias("day")).distinct().collect()
    if touched:
        earlier = (ledger.current("leaders", {r["day"] for r in touched}).where(F.col("window_start").isin([r["window_start"] for r in touched]))
                   .select("window_start", "key", "tag", "score"))
        kept = earlier.join(changed, ["window_start", "key", "tag"], "left_anti")
        ranked = topk.top_n_per_group(changed.unionByName(kept), ["window_start"], top)
        ledger.write("leaders", ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "key", "tag", "score", day.alias("part")), batch_id)
    ledger.commit(batch_id)


def trending_stream(spark: SparkSession, landing: str, out: str, top: int = 5) -> None:
    """Live top ``top`` per open 30-minute window, kept in ``out/top``."""
    create_empty(spark, f"{out}/log", LOG, ["batch_id"])
    topic = read_table_stream(spark, landing, "topic_messages")
    per_window = counts.windowed_hashtag_counts(stream_occurrences(topic), counts.TRENDING)
    writer = (per_window.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: refresh_top(df, bid, out, top)))
    run_available(writer, f"{out}/_checkpoint")


def results_stream(spark: SparkSession, landing: str, out: str) -> None:
    """Publish changed results of open windows to the output topic under ``out``, batch by batch.

    The stream removes repeats and what lies behind the watermark; the counts live in the outbox, so
    the occurrences of a window are combined per task before they meet.
    """
    occ = stream_occurrences(read_table_stream(spark, landing, "topic_messages"))
    writer = occ.writeStream.foreachBatch(lambda df, batch_id: outbox.publish(df, out, batch_id))
    run_available(writer, f"{out}/_checkpoint")


def panes_to_sink(spark: SparkSession, landing: str, out: str, duration: str, keys: list[str], every: int,
                  accumulate: bool, value: str) -> None:
    """Emit count-triggered panes of the input topic's occurrences to an exactly-once Parquet sink."""
    topic = read_table_stream(spark, landing, "topic_messages")
    panes = pane_stream(stream_occurrences(topic), duration, keys, every, accumulate, value=value)
    writer = panes.writeStream.format("parquet").option("path", f"{out}/panes").outputMode("append")
    run_available(writer, f"{out}/_checkpoint")
