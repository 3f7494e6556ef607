"""Land a stored table into a folder as an ordered series of files.

To backfill a stream from a table (or to rehearse stops and restarts), the
table is cut into ``parts`` consecutive ranges of its arrival-time column.
Each range is landed with the write's natural parallelism (many files), and
the caller runs the stream over what has landed before landing the next
range, so the stream sees the rows range by range, in arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Replay:
    def __init__(self, table: DataFrame, time_col: str, landing: str, parts: int = 8):
        self.table = table
        self.time_col = time_col
        self.landing = landing
        self.parts = parts
        self.time_type = "timestamp_ntz" if isinstance(table.schema[time_col].dataType, T.TimestampNTZType) \
            else "timestamp"
        bounds = table.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
        lo, hi = bounds["lo"], bounds["hi"]
        if lo is None:
            self.edges = []
        else:
            step = (hi - lo) / parts
            self.edges = [lo + step * k for k in range(parts)] + [hi]

    def _range(self, k: int) -> Column:
        """Rows of range ``k`` as a literal range on the time column, so the scan can skip row groups."""
        t = F.col(self.time_col)
        if not self.edges:
            return t.isNull() if k == 0 else F.lit(False)
        lo, hi = (F.lit(self.edges[i]).cast(self.time_type) for i in (k, k + 1))
        inside = (t >= lo) & ((t <= hi) if k == self.parts - 1 else (t < hi))
        return (inside | t.isNull()) if k == 0 else inside

    def land(self, parts: Iterable[int]) -> None:
        """Land the given ranges in the order given."""
        for k in parts:
            rows = self.table.where(self._range(k)).sortWithinPartitions(self.time_col)
            rows.write.mode("append").parquet(self.landing)
