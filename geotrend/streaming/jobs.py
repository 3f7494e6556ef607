"""Stream jobs over stored tables, run as a backfill with a stop and a restart.

Each job lands its table into a fresh landing folder range by range in
arrival order (see :mod:`geotrend.streaming.replay`); after each range it
runs its stream over what has landed and stops, so every later range is
read by a restart from the same checkpoint.  It then returns the final
state of its output tables.  Outputs live under a fresh folder in the
session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.operators.store import all_tables
from geotrend.plans.outbox import published_results
from geotrend.session import new_run_dir, use_utc
from geotrend.sources.tables import read_table
from geotrend.streaming import analytics, ingest, maps, store
from geotrend.streaming.replay import Replay

PARTS = 8

def backfill(spark: SparkSession, folder: str, table: str, time_col: str, name: str,
             run: Callable[[SparkSession, str, str], None], parts: int = PARTS) -> str:
    """Replay ``table`` through ``run`` range by range, restarting after each; return the output folder."""
    use_utc(spark)
    base = new_run_dir(spark, name)
    landing, out = f"{base}/landing", f"{base}/out"
    replay = Replay(read_table(spark, folder, table), time_col, landing, parts)
    for k in range(parts):
        replay.land([k])
        run(spark, landing, out)
    return out


def statuses_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed statuses streamed into an appended posts table, each kept id exactly once."""
    out = backfill(spark, folder, "statuses", "ingested_at", "statuses_stream_ingest", ingest.statuses_to_posts)
    return ingest.read_posts_table(spark, out)


def live_dots(spark: SparkSession, folder: str) -> DataFrame:
    """Push requests streamed into map dots, each good request once."""
    out = backfill(spark, folder, "push_requests", "received_at", "live_dots", ingest.push_dots)
    return spark.read.parquet(f"{out}/dots").select("request_id", "ts", "feature")


def hashtag_analytics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics job on a stream: daily counts, 5-minute activity and 30-minute top five."""
    out = backfill(spark, folder, "topic_messages", "publish_time", "hashtag_analytics_stream",
                   analytics.count_stream)
    return analytics.rolled_up_results(spark, out)


def results_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics job publishing to the output topic while windows are open; all results it published."""
    out = backfill(spark, folder, "topic_messages", "publish_time", "results_topic_stream", analytics.results_stream, parts=4)
    return published_results(spark, out)


def live_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Top five per 30-minute window, re-ranked as counts grow."""
    out = backfill(spark, folder, "topic_messages", "publish_time", "live_trending", analytics.trending_stream)
    return analytics.leaders(spark, out)


def serving_store_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The store job on a stream: the four serving tables after the whole output topic."""
    out = backfill(spark, folder, "result_messages", "publish_time", "serving_store_stream",
                   store.results_to_tables)
    return all_tables(spark, out)


def refresh_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters in view for the open viewports, refreshed as points stream in; the latest refresh."""
    viewports = read_table(spark, folder, "viewport_requests")

    def run(s: SparkSession, landing: str, out: str) -> None:
        maps.refresh_stream(s, landing, out, viewports)

    out = backfill(spark, folder, "push_requests", "received_at", "refresh_clusters", run, parts=4)
    views = spark.read.schema(maps.VIEWS).parquet(f"{out}/views")
    last = views.agg(F.max("batch_id")).first()[0]
    return (views.where(F.col("batch_id") == last)
            .select("request_id", "cluster_id", "lon", "lat", "point_count", F.col("batch_id").alias("refresh")))


def daily_panes_stream(spark: SparkSession, folder: str, every: int = 10) -> DataFrame:
    """Daily branch of the streaming analytics: running day totals per key and spelling every ``every`` occurrences."""
    def run(s: SparkSession, landing: str, out: str) -> None:
        analytics.panes_to_sink(s, landing, out, "1 day", ["key", "tag"], every, True, "score")

    out = backfill(spark, folder, "topic_messages", "publish_time", "daily_panes_stream", run)
    return spark.read.parquet(f"{out}/panes").select("window_start", "key", "tag", "pane_index", "score")


def activity_panes_stream(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """Activity branch of the streaming analytics: new occurrences per 5-minute window every ``every`` arrivals."""
    def run(s: SparkSession, landing: str, out: str) -> None:
        analytics.panes_to_sink(s, landing, out, "5 minutes", [], every, False, "snapshot")

    out = backfill(spark, folder, "topic_messages", "publish_time", "activity_panes_stream", run)
    return spark.read.parquet(f"{out}/panes").select("window_start", "pane_index", "snapshot")
