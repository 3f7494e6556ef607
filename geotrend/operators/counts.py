"""Hashtag counts, over all posts or in tumbling windows of post time.

Counts are per (key, tag): spellings of one key are counted apart and a
``$`` or any other character is ordinary text.  Windows are tumbling,
epoch-aligned, start inclusive and end exclusive.  Each count is a partial
aggregate per task followed by one shuffle of the partial counts, so a hot
hashtag is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY = "1 day"
ACTIVITY = "5 minutes"
TRENDING = "30 minutes"


def hashtag_counts(occ: DataFrame) -> DataFrame:
    """``key, tag, score`` over all occurrences."""
    return occ.groupBy("key", "tag").agg(F.count(F.lit(1)).alias("score"))


def windowed_hashtag_counts(occ: DataFrame, duration: str, time_col: str = "ts") -> DataFrame:
    """``window_start, window_end, key, tag, score`` per tumbling window."""
    return (occ.groupBy(F.window(time_col, duration).alias("w"), "key", "tag")
            .agg(F.count(F.lit(1)).alias("score"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "key", "tag", "score"))


def daily_hashtag_counts(occ: DataFrame) -> DataFrame:
    return windowed_hashtag_counts(occ, DAILY)


def activity_counts(occ: DataFrame, duration: str = ACTIVITY, time_col: str = "ts") -> DataFrame:
    """Occurrences (not posts) per tumbling window; empty windows give no row."""
    return (occ.groupBy(F.window(time_col, duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events"))


def hashtag_spellings(occ: DataFrame) -> DataFrame:
    """Per key: its distinct spellings in binary order, their number, and occurrences.

    Counted per (key, tag) first, so the per-key list is built from at most
    one row per spelling and never from raw occurrences.
    """
    per_tag = hashtag_counts(occ)
    return (per_tag.groupBy("key")
            .agg(F.sort_array(F.collect_list("tag")).alias("spellings"),
                 F.count(F.lit(1)).cast("int").alias("n_spellings"),
                 F.sum("score").alias("occurrences")))


def first_seen(posts: DataFrame) -> DataFrame:
    """Per key: the first use (earliest post time, then smallest post id, then position) and all uses.

    ``posts`` is the internal post form (``id, ts, lon, lat, hashtags``).
    One aggregate per key; it is combined per task before the shuffle, so a
    hot key costs no more than any other.
    """
    uses = posts.select("id", "ts", "lon", "lat", F.posexplode("hashtags").alias("pos", "h"))
    order = F.struct("ts", "id", "pos")
    first = F.struct(F.col("h.tag").alias("tag"), "id", "ts", "lon", "lat")
    per_key = (uses.groupBy(F.col("h.key").alias("key"))
               .agg(F.min_by(first, order).alias("f"), F.count(F.lit(1)).alias("occurrences")))
    return per_key.select("key", "f.tag", F.col("f.id").cast("string").alias("id"), "f.ts", "f.lon", "f.lat",
                          "occurrences")
