"""Count-triggered panes on a stream.

One counter per group (window and keys) is kept in state.  Each time the
running count passes another multiple of ``every`` a pane is emitted at
once; when the watermark passes the window end, an event-time timeout
flushes the remainder and drops the state.  Accumulating panes carry the
running total, discarding panes only what is new since the previous pane.
For a window that has closed, the emitted panes equal the batch panes of
:mod:`geotrend.operators.panes` over the counted elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def _emitter(every: int, accumulate: bool, flush: bool, columns: list[str]):
    """The per-group state function; a closure, so it ships to executors by value."""

    def emit(key, batches, state):
        import pandas as pd

        start_ms, end_ms = int(key[0]), int(key[1])
        rest = tuple(key[2:])
        total = int(state.get[0]) if state.exists else 0
        rows = []

        def pane(i, value):
            rows.append((start_ms, *rest, i, value))

        def close(count):
            if flush and count % every:
                i = count // every
                pane(i, count if accumulate else count - i * every)
            state.remove()

        if state.hasTimedOut:
            close(total)
        else:
            arrived = int(sum(len(b) for b in batches))
            grown = total + arrived
            for m in range(total // every + 1, grown // every + 1):
                pane(m - 1, m * every if accumulate else every)
            if end_ms <= state.getCurrentWatermarkMs():
                close(grown)
            else:
                state.update((grown,))
                state.setTimeoutTimestamp(end_ms)
        yield pd.DataFrame(rows, columns=columns)

    return emit


def pane_stream(occ: DataFrame, duration: str, keys: Sequence[str], every: int, accumulate: bool,
                flush: bool = True, value: str = "score") -> DataFrame:
    """Panes of a watermarked occurrence stream per tumbling window and ``keys``.

    Returns ``window_start, *keys, pane_index, <value>`` rows in append mode.
    """
    w = F.window("ts", duration)
    grouped = (occ.withColumn("_start_ms", F.unix_millis(w.start)).withColumn("_end_ms", F.unix_millis(w.end))
               .groupBy("_start_ms", "_end_ms", *keys))
    fields = ([T.StructField("_start_ms", T.LongType())] + [T.StructField(k, T.StringType()) for k in keys]
              + [T.StructField("pane_index", T.IntegerType()), T.StructField(value, T.LongType())])
    out = T.StructType(fields)
    state = T.StructType([T.StructField("count", T.LongType())])
    panes = grouped.applyInPandasWithState(
        _emitter(every, accumulate, flush, [f.name for f in fields]), out, state, "append",
        GroupStateTimeout.EventTimeTimeout)
    return panes.select(F.timestamp_millis("_start_ms").alias("window_start"), *keys, "pane_index", value)
