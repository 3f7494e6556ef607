"""Keyed serving tables in a stored folder, merged batch by batch.

:func:`merge` folds one batch of output-topic messages into four tables: activity per 5-minute
window, daily totals, daily hashtags per key, and the current trends.  The tables live in a
:class:`~geotrend.operators.ledger.Ledger`: a batch writes only the rows it changes and commits them
together, so a crash leaves all tables as they were, and repeating a batch changes nothing.

Every message id counts once.  Its decoded message is kept (rejected ones with their reason), and
later copies are found among the messages of the same day.  Results without a window end share one
document without an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.operators import messages, serving
from geotrend.operators.ledger import Ledger, Table
from geotrend.schemas import RESULT_OUTPUT

_OUTPUT = RESULT_OUTPUT.simpleString()
_ELEMENT = "doc_id string, publish_time timestamp, seq long, key string, tag string, score long"
TABLES = {
    "messages": Table(f"message_id string, seq long, publish_time timestamp, reject_reason string, output {_OUTPUT}, route string"),
    "events": Table("doc_id string, window_start string, window_end string, publish_time timestamp, seq long, events long", ("doc_id",)),
    "daily": Table("doc_id string, window_end string, processed_events long, occurrences long", ("doc_id",)),
    "daily_hashtags": Table(_ELEMENT, ("doc_id", "key")),
    "latest_by_tag": Table(_ELEMENT, ("doc_id", "key", "tag")),
    # One row, whatever its message.
    "trends": Table(f"slot int, message_id string, seq long, publish_time timestamp, output {_OUTPUT}", ("slot",)),
}


def _day(text: Column) -> Column:
    """The day (yyyyMMdd) in a window end or a document id; ``none`` without one."""
    return F.coalesce(F.nullif(F.regexp_extract(F.regexp_replace(text, "[^0-9]", ""), r"^\d{8}", 0), F.lit("")), F.lit("none"))


def next_version(spark: SparkSession, out: str) -> int:
    """The version after the last committed one, from 0."""
    return Ledger(spark, out, TABLES).version


def merge(results: DataFrame, out: str, version: int | None = None,
          categories: list[str] = messages.CATEGORIES) -> None:
    """Fold output-topic messages into the tables under ``out``; only ``categories`` and rejects are kept.

    A stream passes its batch id as ``version``; other callers leave it out.
    """
    ledger = Ledger(results.sparkSession, out, TABLES)
    version = ledger.version if version is None else version
    if version < ledger.version:
        return
    decoded = messages.decode_envelopes(results).where(F.col("route").isin(["reject", *categories]))
    ledger.write("messages", decoded.withColumn("part", _day(F.col("output.window.end"))), version)
    batch = ledger.fresh("messages", "message_id", version).persist()  # every table reads it
    try:
        _fold(ledger, batch, version, categories)
    finally:
        batch.unpersist()
    ledger.commit(version)


def _fold(ledger: Ledger, batch: DataFrame, version: int, categories: list[str]) -> None:
    """Write the rows of each table that new messages change."""
    days = ledger.touched("messages")

    def pool(name: str, rows: DataFrame) -> DataFrame:
        """New rows of a table beside the stored ones of the same days."""
        stored = ledger.current(name, days)
        return rows.withColumn("fresh", F.lit(True)).unionByName(stored.drop("part").withColumn("fresh", F.lit(False)))

    def write(name: str, rows: DataFrame) -> None:
        ledger.write(name, rows.where("fresh").drop("fresh").withColumn("part", _day(F.col("doc_id"))), version)

    if "GLOBAL_EVENTS" in categories:
        write("events", serving.activity_table(pool("events", serving.snapshots(batch.where("route = 'GLOBAL_EVENTS'")))))
    if "DAILY_HASHTAGS" in categories:
        daily = batch.where("route = 'DAILY_HASHTAGS'")
        fresh = serving.elements(daily).where("key is not null")
        for name, rows in (("latest_by_tag", fresh.where("score is not null")), ("daily_hashtags", fresh)):
            write(name, serving.latest_elements(pool(name, rows), list(TABLES[name].keys)))
        write("daily", serving.daily_totals_table(pool("daily", serving.reported_events(daily)), ledger.current("latest_by_tag", days)))
    if "TRENDING_HASHTAGS" in categories:
        trends = batch.where("route = 'TRENDING_HASHTAGS'").select(F.lit(0).alias("slot"), "message_id", "seq", "publish_time", "output")
        stored = ledger.current("trends").drop("part").withColumn("fresh", F.lit(False))
        winner = serving.trend_winner(trends.withColumn("fresh", F.lit(True)).unionByName(stored))
        ledger.write("trends", winner.where("fresh").drop("fresh").withColumn("part", F.lit("current")), version)


def _table(spark: SparkSession, out: str, name: str) -> DataFrame:
    return Ledger(spark, out, TABLES).current(name)


def activity(spark: SparkSession, out: str) -> DataFrame:
    """``doc_id, window_start, window_end, events`` per 5-minute window."""
    return _table(spark, out, "events").select("doc_id", "window_start", "window_end", "events")


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """``doc_id, window_end, processed_events, occurrences`` per day."""
    return _table(spark, out, "daily").select("doc_id", "window_end", "processed_events", "occurrences")


def daily_hashtags(spark: SparkSession, out: str) -> DataFrame:
    """``doc_id, key, tag, score``: the latest element per day document and key."""
    return _table(spark, out, "daily_hashtags").select("doc_id", "key", "tag", "score")


def current_trends(spark: SparkSession, out: str) -> DataFrame:
    """The single current-trends row: the list of the latest window."""
    return serving.current_trends_row(_table(spark, out, "trends"))


def all_tables(spark: SparkSession, out: str) -> DataFrame:
    """The four tables as one keyed frame."""
    return serving.serving_rows(activity(spark, out), daily_totals(spark, out), daily_hashtags(spark, out),
                                current_trends(spark, out))
