"""Early results ("panes") of windowed counts, and packing scores into messages.

A count trigger fires each time another ``every`` elements have arrived.
Here the panes are defined by the totals alone: for a group with total T,
pane i (from 0) carries ``least((i + 1) * every, T)`` when accumulating and
``least(every, T - i * every)`` when discarding; ``flush`` adds the remainder
when the window closes.  So the batch form needs no ordering of the input,
and the stream form emits the same rows as totals grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrend.operators.sequence import number_within_groups

#: Panes that one row is spread into at a time.
_BLOCK = 4096


def pane_count(total: Column, every: int, flush: bool) -> Column:
    n = F.lit(every)
    return F.ceil(total / n).cast("int") if flush else F.floor(total / n).cast("int")


def _panes(counts: DataFrame, total: str, every: int, flush: bool) -> DataFrame:
    with_n = counts.withColumn("_panes", pane_count(F.col(total), every, flush)).where(F.col("_panes") >= 1)
    # In two steps, so that no row ever holds a list of all panes of a hot window.
    blocks = with_n.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_panes") - 1, F.lit(_BLOCK))))
    last = F.least(F.col("_from") + F.lit(_BLOCK), F.col("_panes")) - 1
    return blocks.withColumn("pane_index", F.explode(F.sequence(F.col("_from"), last))).drop("_panes", "_from")


def accumulating_panes(counts: DataFrame, every: int = 10, flush: bool = True,
                       total: str = "score") -> DataFrame:
    """One row per pane with the running total ``score`` at that pane."""
    panes = _panes(counts, total, every, flush)
    running = F.least((F.col("pane_index") + 1) * F.lit(every), F.col(total)).cast("long")
    return panes.withColumn(total, running)


def discarding_panes(counts: DataFrame, every: int = 20, flush: bool = True,
                     total: str = "events", out: str = "snapshot") -> DataFrame:
    """One row per pane with only the new elements since the previous pane."""
    panes = _panes(counts, total, every, flush)
    delta = F.least(F.lit(every), F.col(total) - F.col("pane_index") * F.lit(every)).cast("long")
    return panes.withColumn(out, delta).drop(total)


def pack_batches(scores: DataFrame, groups: Sequence[str], order: Sequence[str], size: int = 50,
                 fields: Sequence[str] = ("key", "tag", "score")) -> DataFrame:
    """Pack ordered rows of each group into messages of at most ``size`` rows.

    Rows are numbered within the group by ``order`` (distributed, see
    :mod:`geotrend.operators.sequence`); message ``batch`` holds numbers
    ``[batch * size, (batch + 1) * size)``.  ``events`` is the sum of scores.
    """
    numbered = number_within_groups(scores, groups, order, name="_n")
    item = F.struct(F.col("_n"), *[F.col(f) for f in fields])
    return (numbered.withColumn("batch", F.floor(F.col("_n") / F.lit(size)).cast("int"))
            .groupBy(*groups, "batch")
            .agg(F.sort_array(F.collect_list(item)).alias("_items"), F.sum("score").alias("events"))
            .select(*groups, "batch",
                    F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("collection"),
                    "events"))
