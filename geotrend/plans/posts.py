"""Listener jobs over landed raw statuses: read, filter, clean, key, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrend.functions.keys import hashtag_key, is_valid_key
from geotrend.functions.timefmt import parse_feed_time, utc
from geotrend.operators import geo, messages
from geotrend.operators import statuses as st
from geotrend.operators.counts import hashtag_spellings as spellings_of
from geotrend.plans.common import run_dir, table, write_parquet


def ingest_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed statuses with only the listener's fields, one row per landed row."""
    return st.ingest_statuses(table(spark, folder, "statuses"))


def filter_geotagged(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses that carry point coordinates: id, ingested_at."""
    s = table(spark, folder, "statuses")
    return st.filter_geotagged(s).select("id", utc(F.col("ingested_at")).alias("ingested_at"))


def filter_bbox(spark: SparkSession, folder: str, box=st.WORLD) -> DataFrame:
    """Statuses whose point lies in the box (default: the world): id, lon, lat."""
    return st.filter_bbox(table(spark, folder, "statuses"), box).select("id", "lon", "lat")


def filter_has_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses with at least one hashtag entity: id, n_hashtags."""
    s = st.filter_has_hashtags(table(spark, folder, "statuses"))
    return s.select("id", F.size("entities.hashtags").alias("n_hashtags"))


def dedupe_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per status id (first arrival), with the number of copies."""
    s = table(spark, folder, "statuses").select("id", "ingested_at", "text")
    kept = st.first_arrivals(s, count_copies=True)
    return kept.select("id", utc(F.col("ingested_at")).alias("ingested_at"), "text", "copies")


def key_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct hashtag spelling with its normalised key and validity.

    Spellings are made distinct first, so each is keyed once.
    """
    s = table(spark, folder, "statuses")
    tags = (s.select(F.explode("entities.hashtags.text").alias("tag"))
            .where(F.col("tag").isNotNull()).distinct())
    keyed = tags.withColumn("key", hashtag_key(F.col("tag")))
    return keyed.select("tag", "key", is_valid_key(F.col("key")).alias("valid"))


def filter_valid_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Valid hashtag entities of every status row: id, pos, tag, key."""
    ent = st.hashtag_entities(table(spark, folder, "statuses"))
    return ent.where(is_valid_key(F.col("key"))).select("id", "pos", "tag", "key")


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Geotagged statuses with a readable time as cleaned posts."""
    return st.clean_posts(table(spark, folder, "statuses"))


def explode_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences of the cleaned posts inside the world box."""
    return st.occurrences(table(spark, folder, "statuses"))


def point_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned post as a GeoJSON point feature, longitude first."""
    posts = st.post_rows(table(spark, folder, "statuses"))
    return posts.select(F.col("id").cast("string").alias("id"), "ts", "lon", "lat",
                        geo.point_feature(F.col("lon"), F.col("lat")).alias("feature"))


def late_arrivals(spark: SparkSession, folder: str, late_after_seconds: int = 600) -> DataFrame:
    """Per post day: statuses, those that landed more than ten minutes late, and the largest delay."""
    s = table(spark, folder, "statuses")
    timed = (s.select("id", "text", "ingested_at", parse_feed_time(F.col("created_at")).alias("ts"))
             .where(F.col("ts").isNotNull()))
    first = st.first_arrivals(timed)
    delay = (F.unix_micros(utc(F.col("ingested_at"))) - F.unix_micros(F.col("ts"))) / F.lit(1_000_000.0)
    return (first.withColumn("delay", delay)
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_statuses"),
                 F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("n_late"),
                 F.floor(F.max("delay")).cast("long").alias("max_delay_seconds")))


def publish_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned posts as input-topic messages, written to a new output folder."""
    posts = st.clean_posts(table(spark, folder, "statuses"))
    msgs = messages.publish_posts(posts).withColumn("attributes", F.create_map(F.lit("event_id"), F.col("event_id")))
    written = write_parquet(msgs, f"{run_dir(spark, 'publish_posts')}/messages")
    return written.select("event_id", "data")


def listener_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The listener job: keep located statuses in the world box, clean and publish them.

    Statuses without a point, outside the box or with an unreadable time are
    set aside with a reason; the rest are written as messages.
    """
    s = table(spark, folder, "statuses")
    out = run_dir(spark, "listener_publish")
    write_parquet(_status_rejects(s), f"{out}/rejects")
    posts = st.clean_posts(s, box=st.WORLD)
    msgs = (messages.with_payload(posts).withColumn("event_id", F.col("id"))
            .withColumn("attributes", F.create_map(F.lit("event_id"), F.col("id"))))
    written = write_parquet(msgs, f"{out}/messages")
    return written.select("id", "timestamp", "hashtags", "coordinates", "event_id", "data")


def _status_rejects(s: DataFrame) -> DataFrame:
    return status_reasons(s).where(F.col("reason").isNotNull()).select("id", "reason")


def status_reasons(s: DataFrame) -> DataFrame:
    """The listener's reason to set each status aside (null when it is kept)."""
    reason = (F.when(~st.has_point(), F.lit("no_coordinates"))
              .when(~st.in_box(st.point_lon(), st.point_lat()), F.lit("out_of_box"))
              .when(parse_feed_time(F.col("created_at")).isNull(), F.lit("bad_created_at")))
    return s.select("id", reason.alias("reason"))


def hashtag_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: its distinct spellings, their number, and its occurrences."""
    return spellings_of(st.occurrences(table(spark, folder, "statuses")))
