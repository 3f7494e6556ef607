"""Store jobs over the output topic: route results and fold them into serving tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.operators import messages, store, topk
from geotrend.plans.common import run_dir, table, write_parquet


def route_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each output-topic message routed to its category or to rejects, one output per route."""
    routes = messages.route_results(table(spark, folder, "result_messages"))
    written = write_parquet(routes, f"{run_dir(spark, 'route_results')}/routes", partition_by=["route"])
    return written.select("message_id", "seq", "route", "reject_reason", "window_end")


def _stored(spark: SparkSession, folder: str, name: str, categories: list[str] = messages.CATEGORIES) -> str:
    """Merge the output topic into new serving tables; return their folder."""
    out = run_dir(spark, name)
    store.merge(table(spark, folder, "result_messages"), out, categories=categories)
    return out


def upsert_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute activity table: per window document, the sum of new-occurrence snapshots."""
    return store.activity(spark, _stored(spark, folder, "upsert_activity", ["GLOBAL_EVENTS"]))


def upsert_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per day document: the sum of reported batch events, and the occurrences of the latest scores."""
    return store.daily_totals(spark, _stored(spark, folder, "upsert_daily_totals", ["DAILY_HASHTAGS"]))


def upsert_daily_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Per day document and key, the latest reported spelling and score (spellings overwrite each other)."""
    return store.daily_hashtags(spark, _stored(spark, folder, "upsert_daily_hashtags", ["DAILY_HASHTAGS"]))


def upsert_current_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The single current-trends row: the list of the latest window, never replaced by an older one."""
    return store.current_trends(spark, _stored(spark, folder, "upsert_current_trends", ["TRENDING_HASHTAGS"]))


def serving_store_update(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the whole output topic into the four serving tables."""
    return store.all_tables(spark, _stored(spark, folder, "serving_store"))


def top_n_distinct(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Latest score per hashtag in each trending window, then the top ``n``."""
    trends = messages.routed(table(spark, folder, "result_messages"), "TRENDING_HASHTAGS")
    updates = (trends.where(F.col("output.window").isNotNull() & F.col("output.collection").isNotNull())
               .select(F.col("output.window.start").alias("window_start"), "publish_time", "seq",
                       F.explode("output.collection").alias("e"))
               .select("window_start", "publish_time", "seq", "e.key", "e.tag", "e.score")
               .where(F.col("key").isNotNull() & F.col("tag").isNotNull() & F.col("score").isNotNull()))
    order = [F.col("publish_time").desc_nulls_last(), F.col("seq").desc_nulls_last(), F.col("score").desc()]
    ranked = topk.top_n_distinct(updates, ["key", "tag"], order, n, groups=["window_start"])
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "key", "tag", "score")
