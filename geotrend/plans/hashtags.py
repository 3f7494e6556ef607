"""Hashtag analytics over the occurrences of landed statuses.

Counts per (key, tag) overall and in tumbling windows of post time, the
trending top five per half hour, rankings, count-triggered panes, and the
daily messages of at most 50 scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrend.operators import counts, forecast, lateness, panes, topk, usage
from geotrend.operators.ledger import Ledger
from geotrend.operators.statuses import in_box, occurrences, post_rows
from geotrend.plans.common import run_dir, table, write_parquet


def _occ(spark: SparkSession, folder: str) -> DataFrame:
    return occurrences(table(spark, folder, "statuses"))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per key and spelling over all posts."""
    return counts.hashtag_counts(_occ(spark, folder))


def daily_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per key and spelling in one-day windows."""
    return counts.daily_hashtag_counts(_occ(spark, folder))


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All occurrences per five-minute window."""
    return counts.activity_counts(_occ(spark, folder))


def trending(occ: DataFrame, n: int = 5, duration: str = counts.TRENDING) -> DataFrame:
    """Top ``n`` (key, tag) per window: ``window_start, rank, key, tag, score``."""
    per_window = counts.windowed_hashtag_counts(occ, duration)
    ranked = topk.top_n_per_group(per_window, ["window_start"], n)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "key", "tag", "score")


def trending_hashtags(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The five most used hashtags in each 30-minute window of post time."""
    return trending(_occ(spark, folder), n)


def trend_lists(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each 30-minute window's trending hashtags as one list, best first."""
    ranked = trending(_occ(spark, folder), n)
    return topk.ranked_list(ranked, ["window_start"], ["key", "tag", "score"], name="hashtags")


def top_n(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n most used hashtags overall, best first."""
    ranked = topk.top_n(counts.hashtag_counts(_occ(spark, folder)), n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "key", "tag", "score")


def bottom_n(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n least used hashtags overall, least first."""
    ranked = topk.bottom_n(counts.hashtag_counts(_occ(spark, folder)), n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "key", "tag", "score")


def top_n_per_key(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """For every key, its n most used spellings."""
    c = counts.hashtag_counts(_occ(spark, folder))
    ranked = topk.top_n_per_group(c, ["key"], n, ties=("tag",))
    return ranked.select("key", F.col("rank").cast("int").alias("rank"), "tag", "score")


def bottom_n_per_key(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """For every day, the n least used hashtags."""
    c = counts.daily_hashtag_counts(_occ(spark, folder))
    ranked = topk.bottom_n_per_group(c, ["window_start"], n)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "key", "tag", "score")


def daily_hashtag_leaderboard(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per day, keys ranked over all their spellings, with each key's top spelling."""
    c = counts.daily_hashtag_counts(_occ(spark, folder))
    best = F.struct((-F.col("score")).alias("neg"), F.col("tag").alias("tag"))
    per_key = (c.groupBy("window_start", "key")
               .agg(F.sum("score").alias("score"), F.min_by("tag", best).alias("tag")))
    ranked = topk.top_n_per_group(per_key, ["window_start"], n, ties=("key",))
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "key", "tag", "score")


def batch_scores(spark: SparkSession, folder: str, size: int = 50) -> DataFrame:
    """Each day's scores in key, tag order, packed into messages of at most ``size``."""
    c = counts.daily_hashtag_counts(_occ(spark, folder))
    return panes.pack_batches(c, ["window_start"], ["key", "tag"], size)


def accumulating_panes(spark: SparkSession, folder: str, every: int = 10, flush: bool = True) -> DataFrame:
    """Running day totals per key and spelling, one row per multiple of ``every``."""
    c = counts.daily_hashtag_counts(_occ(spark, folder))
    p = panes.accumulating_panes(c, every, flush)
    return p.select("window_start", "key", "tag", F.col("pane_index").cast("int").alias("pane_index"), "score")


def discarding_panes(spark: SparkSession, folder: str, every: int = 20, flush: bool = True) -> DataFrame:
    """New occurrences per five-minute window, one row per ``every`` arrivals, plus the remainder."""
    c = counts.activity_counts(_occ(spark, folder))
    p = panes.discarding_panes(c, every, flush)
    return p.select("window_start", F.col("pane_index").cast("int").alias("pane_index"), "snapshot")


def daily_result_batches(spark: SparkSession, folder: str, every: int = 10, size: int = 50) -> DataFrame:
    """The daily branch: accumulating day panes, packed into messages of at most ``size``."""
    c = counts.daily_hashtag_counts(_occ(spark, folder))
    p = panes.accumulating_panes(c, every, flush=True)
    return panes.pack_batches(p, ["window_start"], ["pane_index", "key", "tag"], size)


def hashtag_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when each hashtag key was first used, with its spelling there and its total uses."""
    posts = post_rows(table(spark, folder, "statuses"))
    return counts.first_seen(posts.where(in_box(F.col("lon"), F.col("lat"))))


def _world_posts(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    posts = post_rows(table(spark, folder, "statuses"), keep=keep)
    return posts.where(in_box(F.col("lon"), F.col("lat")))


def hashtag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and key: occurrences, distinct authors, and the busiest author's share."""
    return usage.reach(_world_posts(spark, folder, "user_id"))


def related_hashtags(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """For every key, the ``n`` others whose posts overlap most with its own."""
    return usage.related(_world_posts(spark, folder), n)


def daily_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Which past daily counts change on each arrival day, from what to what.

    Occurrences are counted by arrival day and post day once; the arrival days then go into the
    stored daily counts one after another.
    """
    out = run_dir(spark, "daily_restatements")
    each = _world_posts(spark, folder).select(F.to_date("ingested_at").alias("arrival_day"), F.to_date("ts").alias("day"), F.explode("hashtags").alias("h"))
    arrived = write_parquet(each.groupBy("arrival_day", "day", "h.key", "h.tag").agg(F.count("*").alias("n")), f"{out}/arrived", ["arrival_day"])
    calendar: dict = {}
    # At most one row for each pair of days.
    for r in arrived.select("arrival_day", "day").distinct().collect():
        calendar.setdefault(r["arrival_day"], []).append(r["day"])
    for arrival_day, days in sorted(calendar.items()):
        lateness.restate(spark, arrived.where(F.col("arrival_day") == F.lit(arrival_day)).drop("arrival_day"), arrival_day, days, f"{out}/counts")
    return Ledger(spark, f"{out}/counts", lateness.RESTATED).current("restatements").drop("part")


def breakout_hashtags(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """Per half hour, the keys used most beyond their own past day.

    ``lift`` is a key's use over one plus its mean use per half hour in the 24 hours before.  Uses are
    counted per half hour first, so a key has at most 48 rows a day, however hot it is.
    """
    half_hours = (_occ(spark, folder).groupBy(F.window("ts", counts.TRENDING).start.alias("window_start"), "key").agg(F.count("*").alias("score")))
    past_day = Window.partitionBy("key").orderBy(F.unix_seconds("window_start")).rangeBetween(-86_400, -1)
    lifted = half_hours.withColumn("before", F.coalesce(F.sum("score").over(past_day), F.lit(0)))
    lifted = lifted.withColumn("lift", 48 * F.col("score") / (48 + F.col("before"))).withColumn("rarer", -F.col("score"))
    return topk.top_n_per_group(lifted, ["window_start"], top, by="lift", ties=("rarer", "key")).select(
        "window_start", F.col("rank").cast("int").alias("rank"), "key", "score", "before", "lift")


def hashtag_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's hourly use forecast from the days before, beside what came, and one day ahead."""
    each = _occ(spark, folder).groupBy("key", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(F.count("*").alias("n"))
    return forecast.hourly_forecast(write_parquet(each, f"{run_dir(spark, 'hashtag_forecast')}/hourly"))
