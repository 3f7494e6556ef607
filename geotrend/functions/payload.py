"""Decoding of message payloads: bytes to UTF-8 text to JSON objects.

All checks return null instead of failing, so a bad row gets a reason and
the job carries on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Text of a binary payload, null if it is not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object: no array or scalar, no single quotes, nothing after it."""
    # Within brackets, text after the object breaks the list or adds an element to it.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.json_object_keys(text).isNotNull() & (F.size(alone) == 1), F.lit(False))


def _typed(value: Column, kinds: str, target: str) -> Column:
    """``value`` (a variant) as ``target`` if its JSON type matches ``kinds``, else null."""
    return F.when(F.schema_of_variant(value).rlike(kinds), F.try_variant_get(value, "$", target))


def _text(value: Column) -> Column:
    return _typed(value, "^STRING$", "string")


def _number(value: Column) -> Column:
    return _typed(value, "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "double")


def parsed_object(text: Column) -> Column:
    """One JSON object as a variant, in a list; null for anything else.

    The text is parsed once, within brackets: text after the object breaks the list or adds an
    element to it.  Callers hold the result with :func:`~geotrend.functions.fence.once`.
    """
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<map<string,variant>>")


def holds_object(parsed: Column) -> Column:
    """Whether :func:`parsed_object` found exactly one object."""
    return F.coalesce((F.size(parsed) == 1) & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))


def has_value(parsed: Column, name: str) -> Column:
    """Whether the object of :func:`parsed_object` has a field that is not null."""
    value = F.try_element_at(F.get(parsed, F.lit(0)), F.lit(name))
    return F.coalesce(value.isNotNull() & ~F.is_variant_null(value), F.lit(False))


def post_fields(parsed: Column) -> Column:
    """The post in a :func:`parsed_object`: a struct of id, timestamp, hashtags and coordinates.

    A field that is missing or of the wrong type is null.  Lists are read element by element,
    so one malformed hashtag or coordinate is null and its neighbours stay.
    """
    field = lambda name: F.try_element_at(F.get(parsed, F.lit(0)), F.lit(name))
    tag = lambda e: F.when(F.schema_of_variant(e).startswith("OBJECT"), F.struct(
        _text(F.try_variant_get(e, "$.tag", "variant")).alias("tag"),
        _text(F.try_variant_get(e, "$.key", "variant")).alias("key")))
    elements = lambda name: F.try_variant_get(field(name), "$", "array<variant>")
    return F.struct(_text(field("id")).alias("id"), _number(field("timestamp")).alias("timestamp"),
                    F.transform(elements("hashtags"), tag).alias("hashtags"),
                    F.transform(elements("coordinates"), _number).alias("coordinates"))


def base64_bytes(text: Column) -> Column:
    """Bytes of base64 text, null if it is not valid base64."""
    return F.try_to_binary(text, F.lit("base64"))


def event_id(attributes: Column) -> Column:
    """The ``event_id`` attribute of a message, null if absent."""
    return F.try_element_at(attributes, F.lit("event_id"))
