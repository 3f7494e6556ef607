"""Fold the output-topic log into keyed serving tables.

Each table is a query over the deduplicated log of valid results, so
replaying messages (a redelivery, or a restart that reads them again)
leaves every table unchanged.  "Latest" always means by publish time, then
the producer's sequence number; a later message wins even with a lower
score.

- activity (``snap_<end>``): the sum of new-occurrence snapshots;
- daily totals (``day_<end>``): the sum of reported batch events, and the
  occurrences implied by the latest score of each (key, tag);
- daily hashtags: per day and key, the latest spelling and score, since
  spellings of one key overwrite each other;
- current trends: the list of the latest window, never replaced by an
  older window arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrend.operators.messages import doc_id


def _latest_first():
    return [F.col("publish_time").desc_nulls_last(), F.col("seq").desc_nulls_last()]


def elements(daily: DataFrame) -> DataFrame:
    """Collection elements of decoded DAILY_HASHTAGS messages with their day document and order."""
    return (_with_day_doc(daily).select("doc_id", "publish_time", "seq", F.explode("output.collection").alias("e"))
            .select("doc_id", "publish_time", "seq", F.col("e.key").alias("key"),
                    F.col("e.tag").alias("tag"), F.col("e.score").alias("score")))


def latest_elements(df: DataFrame, identity: list[str]) -> DataFrame:
    """The latest element per identity (publish time, seq, higher score, smaller tag).

    A maximum over a total order: merging a stored result with new or
    repeated elements gives the same answer as folding everything at once.
    """
    order = _latest_first() + [F.col("score").desc_nulls_last(), F.col("tag").asc_nulls_last()]
    w = Window.partitionBy(*identity).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def snapshots(events: DataFrame) -> DataFrame:
    """Decoded GLOBAL_EVENTS messages as rows of the activity table."""
    return events.select(doc_id("snap_", F.col("output.window.end")).alias("doc_id"), F.col("output.window.start").alias("window_start"),
                         F.col("output.window.end").alias("window_end"), "publish_time", "seq",
                         F.coalesce(F.col("output.snapshot"), F.lit(0)).cast("long").alias("events"))


def activity_table(rows: DataFrame) -> DataFrame:
    """Fold new (``fresh``) and stored rows of the activity table: sums per window, labels as last reported."""
    last = ["window_start", "window_end", "publish_time", "seq"]
    order = F.struct("publish_time", "seq")
    return (rows.groupBy("doc_id")
            .agg(F.max_by(F.struct(*last), order).alias("last"), F.sum("events").alias("events"), F.bool_or("fresh").alias("fresh"))
            .select("doc_id", *[F.col("last")[c].alias(c) for c in last], "events", "fresh"))


def _with_day_doc(daily: DataFrame) -> DataFrame:
    return daily.withColumn("doc_id", doc_id("day_", F.col("output.window.end")))


def reported_events(daily: DataFrame) -> DataFrame:
    """Decoded DAILY_HASHTAGS messages as rows of the daily totals, without their occurrences."""
    return _with_day_doc(daily).select("doc_id", F.col("output.window.end").alias("window_end"),
                                       F.coalesce(F.col("output.events"), F.lit(0)).cast("long").alias("processed_events"),
                                       F.lit(0).cast("long").alias("occurrences"))


def daily_totals_table(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Per-day totals of new (``fresh``) and stored rows, and of the latest element per (key, tag)."""
    totals = rows.groupBy("doc_id").agg(F.max("window_end").alias("window_end"), F.sum("processed_events").alias("processed_events"),
                                        F.bool_or("fresh").alias("fresh"))
    scores = latest.groupBy(F.col("doc_id").alias("scored")).agg(F.sum("score").alias("occurrences"))
    return (totals.join(scores, F.col("doc_id").eqNullSafe(F.col("scored")), "left")
            .select("doc_id", "window_end", "processed_events",
                    F.coalesce(F.col("occurrences"), F.lit(0)).cast("long").alias("occurrences"), "fresh"))


def trend_winner(trends: DataFrame) -> DataFrame:
    """The decoded TRENDING_HASHTAGS message with the latest window end, then publish time, then seq."""
    return trends.orderBy(F.col("output.window.end").desc_nulls_last(), *_latest_first()).limit(1)


def current_trends_row(winner: DataFrame) -> DataFrame:
    return winner.select(F.col("output.window.start").alias("window_start"),
                         F.col("output.window.end").alias("window_end"),
                         F.col("output.collection").alias("hashtags"))


def serving_rows(activity: DataFrame, totals: DataFrame, hashtags: DataFrame, trends: DataFrame) -> DataFrame:
    """The four tables as one keyed frame ``collection, doc_id, rank, key, tag, value``."""
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    events = activity.select(F.lit("events").alias("collection"), "doc_id", null_int.alias("rank"),
                             null_str.alias("key"), null_str.alias("tag"), F.col("events").alias("value"))
    daily = totals.select(F.lit("daily").alias("collection"), "doc_id", null_int.alias("rank"),
                          null_str.alias("key"), null_str.alias("tag"), F.col("processed_events").alias("value"))
    tags = hashtags.select(F.lit("daily_hashtags").alias("collection"), "doc_id", null_int.alias("rank"),
                           "key", "tag", F.coalesce(F.col("score"), F.lit(0)).cast("long").alias("value"))
    current = (trends.select(F.posexplode("hashtags").alias("pos", "h"))
               .select(F.lit("trends").alias("collection"), F.lit("current").alias("doc_id"),
                       (F.col("pos") + 1).cast("int").alias("rank"), F.col("h.key").alias("key"),
                       F.col("h.tag").alias("tag"), F.coalesce(F.col("h.score"), F.lit(0)).cast("long").alias("value")))
    return events.unionByName(daily).unionByName(tags).unionByName(current)
