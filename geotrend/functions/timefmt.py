"""Feed time parsing and UTC formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day abbreviations that open a feed time, as in "Sun Mar 01 10:15:00 +0000 2026".
FEED_DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Spark refuses to parse day names, so the day is checked as text and the
# rest ("Mar 01 10:15:00 +0000 2026") is parsed with an explicit offset.
_FEED_REST = "MMM dd HH:mm:ss Z yyyy"
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"


#: Epoch seconds of the first and the last moment that have a four-digit year.
YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)


def parse_feed_time(text: Column) -> Column:
    """Post time of a feed text ``EEE MMM dd HH:mm:ss +0000 yyyy``; null if unreadable."""
    shaped = (F.substring(text, 1, 4).isin([d + " " for d in FEED_DAYS])
              & (F.substring(text, 20, 7) == F.lit(" +0000 ")))
    return F.when(shaped, F.try_to_timestamp(F.substring(text, 5, 64), F.lit(_FEED_REST)))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, as a double."""
    return F.unix_seconds(ts).cast("double")


def seconds_to_timestamp(seconds: Column) -> Column:
    """A UTC timestamp from epoch seconds, truncated to whole seconds; null outside the years 1 to 9999."""
    return F.when(seconds.between(*YEARS_1_TO_9999), F.timestamp_seconds(F.floor(seconds)))


def utc(ts_ntz: Column) -> Column:
    """Stored wall-clock UTC times (timestamp_ntz) as timestamps."""
    return ts_ntz.cast("timestamp")


def label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp, UTC."""
    return F.date_format(ts, LABEL_FORMAT)
