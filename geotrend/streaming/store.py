"""Stream job keeping the four serving tables current from the output topic.

Each micro-batch is one version of the tables (see :mod:`geotrend.operators.store`), so a batch
that is repeated after a crash or a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from geotrend.operators.store import merge
from geotrend.sources.tables import read_table_stream
from geotrend.streaming.sinks import run_available


def results_to_tables(spark: SparkSession, landing: str, out: str) -> None:
    """Run the store stream over what has landed, resuming from its checkpoint."""
    stream = read_table_stream(spark, landing, "result_messages")
    run_available(stream.writeStream.foreachBatch(lambda df, batch_id: merge(df, out, batch_id)), f"{out}/_checkpoint")
