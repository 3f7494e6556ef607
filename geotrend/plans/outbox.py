"""Publish windowed hashtag results to the output topic while their windows are open.

:func:`publish` takes the occurrences that have arrived since the last call, adds them to the running
counts of their windows, and appends a result for everything that changed: new occurrences per
5-minute window, running day counts in batches of 50, and the top five of each 30-minute window.
Counts and results are one :class:`~geotrend.operators.ledger.Ledger`, committed together: a crash
between writing and committing neither loses nor repeats a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.operators import counts, messages, topk
from geotrend.operators.ledger import Ledger, Table
from geotrend.plans.topic import envelopes, with_sequence

_COUNT = "window_start timestamp, window_end timestamp, key string, tag string, score long"
_WINDOW_KEY = ("window_start", "key", "tag")
TABLES = {
    "arrivals": Table(_COUNT),
    "days": Table(_COUNT, _WINDOW_KEY),
    "half_hours": Table(_COUNT, _WINDOW_KEY),
    "topic": Table("message_id string, seq long, publish_time timestamp, data binary"),
}


def _rolled_up(arrivals: DataFrame, duration: str) -> DataFrame:
    window = F.window("window_start", duration)
    return arrivals.select(window.start.alias("window_start"), window.end.alias("window_end"), "key", "tag", "score")


def publish(occ: DataFrame, out: str, version: int | None = None, top: int = 5, size: int = 50) -> None:
    """Count new occurrences and append the changed results to the output topic under ``out``.

    A stream passes its batch id as ``version``; a version that is already committed changes nothing.
    """
    ledger = Ledger(occ.sparkSession, out, TABLES)
    version = ledger.version if version is None else version
    if version < ledger.version:
        return
    per_window = counts.windowed_hashtag_counts(occ, counts.ACTIVITY)
    ledger.write("arrivals", per_window.withColumn("part", F.date_format("window_start", "yyyyMMdd")), version)
    days = ledger.touched("arrivals")
    if not days:
        ledger.commit(version)
        return
    arrivals = ledger.added("arrivals", version).drop("part")

    def running(name: str, duration: str) -> DataFrame:
        """Counts of the touched days with the new ones added; ``fresh`` where they changed."""
        stored = ledger.current(name, days).drop("part").withColumn("fresh", F.lit(False))
        both = _rolled_up(arrivals, duration).withColumn("fresh", F.lit(True)).unionByName(stored)
        return both.groupBy("window_start", "window_end", "key", "tag").agg(F.sum("score").alias("score"), F.bool_or("fresh").alias("fresh"))

    for name, duration in (("days", counts.DAILY), ("half_hours", counts.TRENDING)):
        changed = running(name, duration).where("fresh").drop("fresh")
        ledger.write(name, changed.withColumn("part", F.date_format("window_start", "yyyyMMdd")), version)

    null = lambda kind: F.lit(None).cast(kind)
    activity = arrivals.groupBy("window_start", "window_end").agg(F.sum("score").alias("score")).select(
        F.lit("GLOBAL_EVENTS").alias("category"), "window_start", "window_end", null("int").alias("rank"), null("string").alias("key"), null("string").alias("tag"), "score")
    daily = ledger.added("days", version).select(F.lit("DAILY_HASHTAGS").alias("category"), "window_start", "window_end", null("int").alias("rank"), "key", "tag", "score")
    open_windows = _rolled_up(arrivals, counts.TRENDING).select("window_start").distinct()
    half_hours = ledger.current("half_hours", days).drop("part").join(open_windows, "window_start", "left_semi")
    trends = topk.top_n_per_group(half_hours, ["window_start"], top).select(
        F.lit("TRENDING_HASHTAGS").alias("category"), "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "key", "tag", "score")

    published = [e.version for e in ledger.committed if e.name == "topic"]
    last = ledger.added("topic", published[-1]).agg(F.max("seq")).first()[0] + 1 if published else 0
    results = messages.envelope_json(with_sequence(envelopes(activity.unionByName(daily).unionByName(trends), size)))
    seq = F.col("seq") + last
    ledger.write("topic", results.select(seq.cast("string").alias("message_id"), seq.alias("seq"), F.current_timestamp().alias("publish_time"),
                                         F.encode("value", "UTF-8").alias("data"), F.lit("results").alias("part")), version)
    ledger.commit(version)


def published(spark: SparkSession, out: str) -> DataFrame:
    """The output topic: all committed results."""
    return Ledger(spark, out, TABLES).current("topic").drop("part")


def published_results(spark: SparkSession, out: str) -> DataFrame:
    """The output topic decoded: ``seq`` and the fields of each envelope."""
    found = messages.decode_envelopes(published(spark, out))
    return found.select("seq", F.col("route").alias("category"), F.col("output.window.start").alias("window_start"),
                        F.col("output.window.end").alias("window_end"), "output.timestamp", "output.snapshot", "output.events", "output.collection")
