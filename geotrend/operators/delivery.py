"""How well a topic's messages reach a subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.operators.sequence import number_within_groups


def deliveries(topic: DataFrame, requests: DataFrame) -> DataFrame:
    """Each message once, with the requests that carried it and the seconds until the first.

    ``topic`` has message_id, publish_time and further columns; ``requests`` has message_id and
    received_at.  Requests are counted per message first, so one that was sent again and again is one row.
    """
    carried = (requests.where("message_id is not null").groupBy("message_id")
               .agg(F.count("*").alias("requests"), F.min("received_at").alias("first_received")))
    delay = (F.unix_micros("first_received") - F.unix_micros("publish_time")) / 1_000_000
    return (topic.dropDuplicates(["message_id"]).join(carried, "message_id", "left")
            .withColumn("requests", F.coalesce("requests", F.lit(0))).withColumn("delay", delay).drop("first_received"))


def hourly(delivered: DataFrame) -> DataFrame:
    """Per hour of publishing: messages published, reached and repeated, and the median and 99th percentile delay.

    A percentile is the smallest delay that so many do not exceed.  Delays are numbered across tasks,
    so a busy hour is not sorted in one.
    """
    rows = delivered.select(F.date_trunc("hour", "publish_time").alias("hour"), "message_id", "requests", "delay")
    totals = rows.groupBy("hour").agg(F.count("*").alias("published"), F.count_if(F.col("requests") > 0).alias("reached"),
                                      F.count_if(F.col("requests") > 1).alias("repeated"))
    numbered = number_within_groups(rows.where("requests > 0").select("hour", "delay", "message_id"), ["hour"], ["delay", "message_id"])
    # The place, from 0, of the delay that a share of all does not exceed.
    at = lambda percent: F.max(F.when(F.col("n") == F.floor((F.col("reached") * percent + 99) / 100) - 1, F.col("delay")))
    delays = numbered.join(totals.select("hour", "reached"), "hour").groupBy("hour").agg(at(50).alias("median_delay"), at(99).alias("p99_delay"))
    return totals.join(delays, "hour", "left")
