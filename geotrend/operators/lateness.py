"""What late arrivals do to windowed counts: occurrences dropped behind a watermark, and counts restated later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrend.operators import counts
from geotrend.operators.ledger import Ledger, Table
from geotrend.operators.messages import assign_event_time, decoded_posts, first_per_event

WINDOWS = {"GLOBAL_EVENTS": counts.ACTIVITY, "TRENDING_HASHTAGS": counts.TRENDING, "DAILY_HASHTAGS": counts.DAILY}


def watermarks(newest: DataFrame, lateness: str) -> DataFrame:
    """``batch_start, watermark``: the greatest ``newest`` of all earlier micro-batches minus ``lateness``.

    A running maximum in two steps: within each day, and over the days' maxima (one row a day), so no
    task sees all batches.  The first batch has no watermark.
    """
    day = F.to_date("batch_start").alias("day")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    within = F.max("newest").over(earlier(Window.partitionBy("day").orderBy("batch_start")))
    days = newest.groupBy(day).agg(F.max("newest").alias("newest"))
    before = days.select("day", F.max("newest").over(earlier(Window.orderBy("day"))).alias("before"))
    seen = newest.select("*", day).withColumn("within", within).join(before, "day")
    return seen.select("batch_start", (F.greatest("within", "before") - F.expr(f"INTERVAL {lateness}")).alias("watermark"))


def dropped_occurrences(topic: DataFrame, lateness: str = "10 minutes", batch: str = "5 minutes") -> DataFrame:
    """``batch_start, category, window_start, dropped``: occurrences whose window had closed when they came.

    Messages are taken in micro-batches of ``batch`` publish time.  A window is closed once the
    watermark reaches its end, so an occurrence can miss its 5-minute window and still count in its day.
    """
    posts = assign_event_time(decoded_posts(topic)).withColumn("batch_start", F.window("publish_time", batch).start)
    marks = watermarks(posts.groupBy("batch_start").agg(F.max("ts").alias("newest")), lateness)
    uses = F.size(F.filter("hashtags", lambda h: h["tag"].isNotNull() & h["key"].isNotNull()))
    used = first_per_event(posts.where("hashtags is not null")).where("ts is not null")
    per_batch = (used.groupBy("batch_start", F.window("ts", counts.ACTIVITY).start.alias("start")).agg(F.sum(uses).alias("n"))
                 .where("n > 0").join(marks, "batch_start"))
    found = None
    for category, duration in WINDOWS.items():
        late = (per_batch.withColumn("window", F.window("start", duration)).where("window.end <= watermark")
                .groupBy("batch_start", F.lit(category).alias("category"), F.col("window.start").alias("window_start")).agg(F.sum("n").alias("dropped")))
        found = late if found is None else found.unionByName(late)
    return found


RESTATED = {
    "counts": Table("day date, key string, tag string, score long", ("day", "key", "tag")),
    "restatements": Table("arrival_day date, day date, key string, tag string, old_score long, new_score long"),
}


def _part(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd")


def restate(spark: SparkSession, arrived: DataFrame, arrival_day: dt.date, days: list[dt.date], out: str) -> None:
    """Add one arrival day's occurrences to the stored daily counts, and record every count of an earlier day that changes.

    ``arrived`` has ``day, key, tag, n``, and ``days`` are its days.  Arrival days come in order; one
    that is already in the counts is left out, so replaying it changes nothing.
    """
    ledger, version = Ledger(spark, out, RESTATED), arrival_day.toordinal()
    if version < ledger.version:
        return
    stored = ledger.current("counts", {f"{day:%Y%m%d}" for day in days}).select("day", "key", "tag", F.lit(0).alias("n"), F.col("score").alias("old_score"))
    totals = (arrived.withColumn("old_score", F.lit(0)).unionByName(stored).groupBy("day", "key", "tag")
              .agg(F.sum("n").alias("n"), F.sum("old_score").alias("old_score")).where("n > 0")
              .withColumn("new_score", F.col("n") + F.col("old_score")).withColumn("part", _part(F.col("day"))))
    ledger.write("counts", totals.select("day", "key", "tag", F.col("new_score").alias("score"), "part"), version)
    late = totals.where(F.col("day") < F.lit(arrival_day)).select(F.lit(arrival_day).alias("arrival_day"), "day", "key", "tag", "old_score", "new_score")
    ledger.write("restatements", late.withColumn("part", _part(F.col("arrival_day"))), version)
    ledger.commit(version)
