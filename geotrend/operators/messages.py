"""Topic messages: decode posts and envelopes, encode posts and results.

Decoding never fails a job: a row that does not decode gets a
``reject_reason`` and the rest carry on.  All steps are row-local (no
shuffle) except removing redelivered messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrend.functions.fence import once
from geotrend.functions.payload import base64_bytes, event_id, has_value, holds_object, is_json_object, parsed_object, post_fields, utf8_text
from geotrend.functions.timefmt import epoch_seconds, label, seconds_to_timestamp, utc
from geotrend.schemas import ENVELOPE

CATEGORIES = ["GLOBAL_EVENTS", "DAILY_HASHTAGS", "TRENDING_HASHTAGS"]
_BASE64_SHAPE = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def read_posts(messages: DataFrame) -> DataFrame:
    """Posts of input-topic messages, one row per message, with a reject reason.

    ``bad_utf8`` when the payload is not UTF-8, ``bad_json`` when it is not a
    JSON object; accepted rows carry the post's fields (null where missing
    or mistyped, element by element in lists) and the ``event_id`` attribute.
    """
    text = utf8_text(F.col("data"))
    staged = messages.select("message_id", utc(F.col("publish_time")).alias("publish_time"),
                             event_id(F.col("attributes")).alias("event_id"), once(text).alias("_text"))
    # Parsed once; the checks and all fields are read from the result.
    staged = staged.withColumn("_json", once(parsed_object(F.col("_text"))))
    reason = (F.when(F.col("_text").isNull(), F.lit("bad_utf8"))
              .when(~holds_object(F.col("_json")), F.lit("bad_json")))
    staged = staged.withColumn("reject_reason", reason)
    staged = staged.withColumn("_post", once(F.when(F.col("reject_reason").isNull(), post_fields(F.col("_json")))))
    fields = [F.col("_post")[f].alias(f) for f in ("id", "timestamp", "hashtags", "coordinates")]
    return staged.select("message_id", "publish_time", "event_id", *fields, "reject_reason")


def decoded_posts(messages: DataFrame) -> DataFrame:
    """Accepted input-topic posts with ``event_key``: the event id, else the post id."""
    posts = read_posts(messages).where(F.col("reject_reason").isNull()).drop("reject_reason")
    return posts.withColumn("event_key", F.coalesce(F.col("event_id"), F.col("id")))


def assign_event_time(posts: DataFrame, lateness: str | None = None) -> DataFrame:
    """Event time ``ts`` from the post's own timestamp, whole seconds, UTC.

    On a stream pass ``lateness`` (such as ``"10 minutes"``) to declare the
    watermark; rows behind it are then dropped by stateful operators.
    """
    stamped = posts.withColumn("ts", seconds_to_timestamp(F.col("timestamp")))
    return stamped.withWatermark("ts", lateness) if lateness else stamped


def _event_identity() -> Column:
    """The event key, or the message id for a message that carries no event id at all."""
    return F.coalesce(F.col("event_key"), F.concat(F.lit("\u0000"), F.col("message_id")))


def first_per_event(posts: DataFrame, count_copies: bool = False) -> DataFrame:
    """One post per event id: the earliest publish time, then smallest message id.

    Rows without any event id are kept apart, one per message id.
    """
    part = _event_identity()
    w = Window.partitionBy(part).orderBy(F.col("publish_time").asc_nulls_last(), F.col("message_id").asc_nulls_last())
    ranked = posts.withColumn("_rn", F.row_number().over(w))
    if count_copies:
        ranked = ranked.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(part)))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def dedupe_events_stream(posts: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Streaming form: drop repeats of an event id within the watermark on ``ts``."""
    return (posts.where(F.col("ts").isNotNull()).withWatermark("ts", lateness)
            .withColumn("_identity", _event_identity())
            .dropDuplicatesWithinWatermark(["_identity"]).drop("_identity"))


def message_occurrences(posts: DataFrame) -> DataFrame:
    """One occurrence per hashtag element with non-null tag and key, at the post time."""
    return (posts.where(F.col("ts").isNotNull())
            .select(F.col("event_key").alias("id"), "ts", F.posexplode("hashtags").alias("pos", "h"))
            .where(F.col("h.tag").isNotNull() & F.col("h.key").isNotNull())
            .select("id", "ts", "pos", F.col("h.key").alias("key"), F.col("h.tag").alias("tag")))


def has_field(messages: DataFrame, field: str = "venue") -> DataFrame:
    """Messages whose JSON object payload has ``field`` at top level, even when null."""
    text = utf8_text(F.col("data"))
    staged = messages.select("message_id", once(text).alias("_text"))
    keys = F.json_object_keys(F.col("_text"))
    kept = staged.where(is_json_object(F.col("_text")) & F.coalesce(F.array_contains(keys, F.lit(field)), F.lit(False)))
    value = F.get_json_object(F.col("_text"), f"$['{field}']")
    return kept.select("message_id", value.isNull().alias(f"{field}_is_null"))


def with_payload(posts: DataFrame) -> DataFrame:
    """Cleaned posts with ``data``, their UTF-8 JSON."""
    payload = F.to_json(F.struct("id", "timestamp", "hashtags", "coordinates"))
    return posts.withColumn("data", F.encode(payload, "UTF-8"))


def publish_posts(posts: DataFrame) -> DataFrame:
    """Input-topic messages of cleaned posts: UTF-8 JSON ``data`` and ``event_id``."""
    return with_payload(posts).select(F.col("id").alias("event_id"), "data")


def unwrap_push(requests: DataFrame) -> DataFrame:
    """Posts carried by push bodies ``{"message": {"data": base64}}``, with a reject reason.

    Checks in order: ``no_body``, ``no_message``, ``no_data``, ``bad_base64``,
    ``bad_utf8``, ``bad_json``.  ``message_id`` is kept wherever the message
    is an object.
    """
    body = F.col("body")
    parsed = requests.select(
        "request_id", utc(F.col("received_at")).alias("received_at"), is_json_object(body).alias("_is_obj"),
        once(F.from_json(body, "message struct<data string, messageId string>")["message"]).alias("_msg"))
    staged = parsed.withColumn("_data", F.col("_msg")["data"])
    staged = staged.withColumn("_raw", once(F.when(F.col("_data").rlike(_BASE64_SHAPE), base64_bytes(F.col("_data")))))
    staged = staged.withColumn("_text", once(utf8_text(F.col("_raw"))))
    staged = staged.withColumn("_json", once(parsed_object(F.col("_text"))))
    reason = (F.when(~F.col("_is_obj"), F.lit("no_body"))
              .when(F.col("_msg").isNull(), F.lit("no_message"))
              .when(F.col("_data").isNull(), F.lit("no_data"))
              .when(F.col("_raw").isNull(), F.lit("bad_base64"))
              .when(F.col("_text").isNull(), F.lit("bad_utf8"))
              .when(~holds_object(F.col("_json")), F.lit("bad_json")))
    staged = staged.withColumn("reject_reason", reason)
    staged = staged.withColumn("_post", once(F.when(F.col("reject_reason").isNull(), post_fields(F.col("_json")))))
    return staged.select(
        "request_id", "received_at",
        F.col("_msg")["messageId"].alias("message_id"),
        *[F.col("_post")[f].alias(f) for f in ("id", "timestamp", "hashtags", "coordinates")],
        "reject_reason")


def push_points(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map intake: located points of push bodies, ``no_coordinates`` for the unlocated.

    ``ts`` is the post time in whole seconds when present, else the arrival
    time; ``lon`` and ``lat`` are the first two coordinates, unchanged; further ones, such as an altitude, are ignored.
    ``keep`` names further fields of the post to return.
    """
    posts = unwrap_push(requests)
    coords = F.col("coordinates")
    located = F.coalesce(F.get(coords, F.lit(0)).isNotNull() & F.get(coords, F.lit(1)).isNotNull(), F.lit(False))
    reason = F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason")).when(~located, F.lit("no_coordinates"))
    staged = posts.withColumn("reject_reason", reason)
    good = F.col("reject_reason").isNull()
    ts = F.coalesce(seconds_to_timestamp(F.col("timestamp")), F.col("received_at"))
    return staged.select(
        "request_id", "message_id",
        F.when(good, F.col("id")).alias("id"),
        F.when(good, ts).alias("ts"),
        F.when(good, coords[0]).alias("lon"),
        F.when(good, coords[1]).alias("lat"),
        "reject_reason", *keep)


def decode_envelopes(results: DataFrame) -> DataFrame:
    """Output-topic messages with their parsed envelope and a route.

    ``route`` is the category when the payload is a JSON object with non-null
    ``category`` and ``output`` and a known category (exact text), else
    ``reject`` with ``bad_format`` or ``unknown_category``.
    """
    text = utf8_text(F.col("data"))
    staged = results.select("message_id", "seq", utc(F.col("publish_time")).alias("publish_time"),
                            once(text).alias("_text"))
    staged = staged.withColumn("_json", once(parsed_object(F.col("_text"))))
    env = F.when(holds_object(F.col("_json")), F.from_json(F.col("_text"), ENVELOPE))
    # An output of another type than an object is still an output; it has no fields to read.
    staged = staged.withColumn("_env", once(env)).withColumn("_has_output", once(has_value(F.col("_json"), "output")))
    cat = F.col("_env.category")
    well_formed = F.col("_env").isNotNull() & cat.isNotNull() & F.col("_has_output")
    reason = (F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("bad_format"))
              .when(~cat.isin(CATEGORIES), F.lit("unknown_category")))
    staged = staged.withColumn("reject_reason", reason)
    return staged.select(
        "message_id", "seq", "publish_time",
        F.when(F.col("reject_reason").isNull(), cat).otherwise(F.lit("reject")).alias("route"),
        "reject_reason",
        F.when(F.col("reject_reason").isNull(), F.col("_env.output")).alias("output"))


def route_results(results: DataFrame) -> DataFrame:
    """One row per output-topic message: route, reject reason and window end text."""
    env = decode_envelopes(results)
    return env.select("message_id", "seq", "route", "reject_reason",
                      F.col("output.window.end").alias("window_end"))


def routed(results: DataFrame, category: str) -> DataFrame:
    """Valid messages of one category, each message id once."""
    env = decode_envelopes(results).where(F.col("route") == category)
    return env.dropDuplicates(["message_id"])


def doc_id(prefix: str, window_end: Column) -> Column:
    """Serving document id: prefix plus the window end without non-alphanumerics."""
    return F.concat(F.lit(prefix), F.regexp_replace(window_end, "[^A-Za-z0-9]", ""))


def envelope_rows(category: str, start: Column, end: Column, *, batch: Column | None = None,
                  snapshot: Column | None = None, events: Column | None = None,
                  collection: Column | None = None) -> list[Column]:
    """Flat envelope columns: window labels, the window's last millisecond in epoch seconds, and the payload."""
    null_long = F.lit(None).cast("long")
    return [
        F.lit(category).alias("category"),
        label(start).alias("window_start"),
        label(end).alias("window_end"),
        (batch if batch is not None else F.lit(None).cast("int")).alias("batch"),
        ((F.unix_millis(end) - 1).cast("double") / 1000).alias("timestamp"),
        (snapshot if snapshot is not None else null_long).alias("snapshot"),
        (events if events is not None else null_long).alias("events"),
        (collection if collection is not None
         else F.lit(None).cast("array<struct<key:string,tag:string,score:bigint>>")).alias("collection"),
    ]


def envelope_json(envelopes: DataFrame) -> DataFrame:
    """``category`` and ``value``: the envelope as JSON text ``{category, output}``."""
    output = F.struct(
        F.col("timestamp").alias("timestamp"),
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias("window"),
        "batch", "snapshot", "events", "collection")
    return envelopes.select("*", F.to_json(F.struct("category", output.alias("output"))).alias("value"))
