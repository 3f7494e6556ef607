"""Hourly forecasts of hashtag use, each day from the days before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = 24


def hourly_forecast(hourly: DataFrame) -> DataFrame:
    """``day, hour, key, expected, actual`` for every key and each day after its first, and one day ahead.

    ``hourly`` has the uses ``n`` of a ``key`` per ``day`` and ``hour``, one row at most for each.  A
    day's forecast is the key's mean daily use so far, spread over the day by a rhythm: that of all
    hashtags together, drawn towards the key's own as far as the two differ by more than chance
    would make them (James-Stein shrinkage).  A rare hashtag so follows the shared rhythm, and a
    common one with habits of its own keeps them.  ``actual`` is null on the day ahead.

    Only counts come together here: a key has at most 24 rows a day, however hot it is.
    """
    # One row for each day of the calendar.
    days = [r["day"] for r in hourly.select("day").distinct().orderBy("day").collect()]
    listed = days + [days[-1] + dt.timedelta(days=1)] if days else []
    calendar = F.array(*[F.struct(F.lit(i).alias("past"), F.lit(day).alias("day")) for i, day in enumerate(listed)])
    if not listed:
        calendar = calendar.cast("array<struct<past:int,day:date>>")
    every_hour = F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour")
    keys = hourly.groupBy("key").agg(F.min("day").alias("first"))
    grid = (keys.select("key", F.explode(F.filter(calendar, lambda c: c["day"] >= F.col("first"))).alias("c"))
            .select("key", "c.past", "c.day", every_hour))
    uses = grid.join(hourly, ["key", "day", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))

    def before(*keys: str) -> Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy("past").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))

    together = uses.groupBy("past", "hour").agg(F.sum("n").alias("n")).withColumn("n", before("hour"))
    shared = together.select("past", "hour", F.try_divide("n", F.sum("n").over(Window.partitionBy("past"))).alias("shared"))
    known = (uses.withColumn("total", before("key")).withColumn("own", F.try_divide(before("key", "hour"), F.col("total")))
             .where(F.col("total") > 0).join(F.broadcast(shared), ["past", "hour"]))  # 24 rows a day
    day = Window.partitionBy("key", "past")
    apart = F.sum(F.pow(F.col("own") - F.col("shared"), 2)).over(day)
    chance = F.sum(F.col("shared") * (1 - F.col("shared"))).over(day) / F.col("total")
    trust = F.when(apart > chance, 1 - F.try_divide(chance, apart)).otherwise(0.0)
    rhythm = F.col("shared") + F.col("trust") * (F.col("own") - F.col("shared"))
    return known.withColumn("trust", trust).select(
        "day", "hour", "key", (F.col("total") / F.col("past") * rhythm).alias("expected"),
        F.when(F.col("past") < len(days), F.col("n")).alias("actual"))
