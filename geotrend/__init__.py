"""geotrend: hashtag and map analytics over geotagged posts, on Spark.

The package turns raw posts into cleaned posts and hashtag occurrences,
counts them in tumbling windows, ranks what is trending, folds published
results into keyed serving tables, and clusters recent map points for any
viewport and zoom.  Every job is a plain ``DataFrame -> DataFrame`` function
(``geotrend.operators``) or a job over stored tables (``geotrend.plans``,
``geotrend.streaming``), so batch backfills and Structured Streaming share
the same logic.
"""

__version__ = "0.1.0"
