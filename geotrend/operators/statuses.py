"""From landed raw statuses to cleaned posts and hashtag occurrences.

The listener keeps geotagged statuses, keys their hashtags, drops invalid
tags and publishes the rest; the analytics explode posts into one row per
hashtag occurrence.  All of it is narrow (no shuffle) except removing
redelivered statuses, which shuffles once by post id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.functions.keys import hashtag_key, hashtag_keys, is_valid_key
from geotrend.functions.timefmt import epoch_seconds, parse_feed_time, utc

# The world box [west, south, east, north] the listener subscribes to.
WORLD = (-180.0, -90.0, 180.0, 90.0)


def point_lon() -> Column:
    """Longitude of a status point (first coordinate), null when absent."""
    return F.try_element_at(F.col("coordinates.coordinates"), F.lit(1))


def point_lat() -> Column:
    """Latitude of a status point (second coordinate), null when absent."""
    return F.try_element_at(F.col("coordinates.coordinates"), F.lit(2))


def ingest_statuses(raw: DataFrame) -> DataFrame:
    """Only the fields the listener uses, unchanged, one row per landed row."""
    return raw.select(
        "id",
        "created_at",
        F.col("entities.hashtags.text").alias("hashtag_texts"),
        point_lon().alias("lon"),
        point_lat().alias("lat"),
        utc(F.col("ingested_at")).alias("ingested_at"),
    )


def has_point() -> Column:
    """Two non-null coordinates."""
    c = F.col("coordinates.coordinates")
    return F.coalesce((F.size(c) >= 2) & point_lon().isNotNull() & point_lat().isNotNull(), F.lit(False))


def in_box(lon: Column, lat: Column, box=WORLD) -> Column:
    west, south, east, north = box
    return F.coalesce(lon.between(west, east) & lat.between(south, north), F.lit(False))


def filter_geotagged(statuses: DataFrame) -> DataFrame:
    """Statuses that carry a coordinates list (no range check)."""
    return statuses.where(F.col("coordinates").isNotNull() & F.col("coordinates.coordinates").isNotNull())


def filter_bbox(statuses: DataFrame, box=WORLD) -> DataFrame:
    """Statuses whose point lies in ``box`` = (west, south, east, north), edges included."""
    return (statuses.where(has_point())
            .select("*", point_lon().alias("lon"), point_lat().alias("lat"))
            .where(in_box(F.col("lon"), F.col("lat"), box)))


def filter_has_hashtags(statuses: DataFrame) -> DataFrame:
    """Statuses with at least one hashtag entity, valid or not."""
    return statuses.where(F.coalesce(F.size("entities.hashtags") > 0, F.lit(False)))


def first_arrivals(statuses: DataFrame, count_copies: bool = False) -> DataFrame:
    """One row per status id: the earliest ``ingested_at``, then the smallest text.

    Shuffles once by id; the row limit is applied per partition before the
    exchange as well, so repeated ids are thinned map-side.  ``copies``
    counts the rows that shared the id.
    """
    w = Window.partitionBy("id").orderBy(F.col("ingested_at").asc_nulls_last(), F.col("text").asc_nulls_last())
    if count_copies:
        counted = statuses.withColumn(
            "copies", F.count(F.lit(1)).over(Window.partitionBy("id")))
        ranked = counted.withColumn("_rn", F.row_number().over(w))
    else:
        ranked = statuses.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def with_post_fields(statuses: DataFrame) -> DataFrame:
    """Add ``lon``, ``lat`` and keyed ``hashtags``.

    ``hashtags`` holds ``{tag, key}`` for every valid entity text, in entity
    order with repeats kept; a null entities field gives an empty list.
    """
    texts = F.coalesce(F.col("entities.hashtags.text"), F.array().cast("array<string>"))
    with_keys = statuses.select(
        "*",
        point_lon().alias("lon"),
        point_lat().alias("lat"),
        texts.alias("_texts"),
        hashtag_keys(texts).alias("_keys"),
    )
    pairs = F.arrays_zip(F.col("_texts").alias("tag"), F.col("_keys").alias("key"))
    valid = F.filter(pairs, lambda p: p["tag"].isNotNull() & is_valid_key(p["key"]))
    tags = F.transform(valid, lambda p: F.struct(p["tag"].alias("tag"), p["key"].alias("key")))
    return with_keys.withColumn("hashtags", tags).drop("_texts", "_keys")


def located_statuses(statuses: DataFrame, box=None, keep: Sequence[str] = ()) -> DataFrame:
    """Statuses with two coordinates and a readable post time ``ts``, each id once.

    With ``box``, only points inside it are kept, before repeats are removed.  ``keep`` names
    further columns to carry along.
    """
    usable = has_point()
    if box is not None:
        usable = usable & in_box(point_lon(), point_lat(), box)
    kept = (statuses.select("id", "entities", "coordinates", "ingested_at", "text", *keep,
                            parse_feed_time(F.col("created_at")).alias("ts"))
            .where(usable & F.col("ts").isNotNull()))
    return first_arrivals(kept)


def post_rows(statuses: DataFrame, box=None, keep: Sequence[str] = ()) -> DataFrame:
    """Internal post form: id, ts, lon, lat, hashtags, ingested_at and ``keep`` (located, deduplicated)."""
    posts = with_post_fields(located_statuses(statuses, box, keep))
    return posts.select("id", "ts", "lon", "lat", "hashtags", utc(F.col("ingested_at")).alias("ingested_at"), *keep)


def clean_posts(statuses: DataFrame, box=None) -> DataFrame:
    """Posts as the listener publishes them: string id, epoch time, keyed tags, [lon, lat]."""
    return published_form(post_rows(statuses, box))


def published_form(posts: DataFrame) -> DataFrame:
    """The internal post form as published: string id, epoch seconds, [lon, lat]."""
    return posts.select(
        F.col("id").cast("string").alias("id"),
        epoch_seconds(F.col("ts")).alias("timestamp"),
        "hashtags",
        F.array("lon", "lat").alias("coordinates"),
    )


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """One occurrence per element of a post's hashtags: id, ts, pos, key, tag.

    ``posts`` is the internal post form of :func:`post_rows`; points outside
    the world box are left out, as the listener never receives them.
    """
    inside = posts.where(in_box(F.col("lon"), F.col("lat")))
    return inside.select(
        F.col("id").cast("string").alias("id"), "ts",
        F.posexplode("hashtags").alias("pos", "h"),
    ).select("id", "ts", "pos", F.col("h.key").alias("key"), F.col("h.tag").alias("tag"))


def occurrences(statuses: DataFrame) -> DataFrame:
    """Hashtag occurrences of raw statuses: located, deduplicated, valid tags only."""
    return explode_hashtags(post_rows(statuses))


def hashtag_entities(statuses: DataFrame) -> DataFrame:
    """Every hashtag entity with its position, tag text and key (repeats kept)."""
    return (statuses.select("id", F.posexplode("entities.hashtags").alias("pos", "h"))
            .select("id", "pos", F.col("h.text").alias("tag"))
            .withColumn("key", hashtag_key(F.col("tag"))))
