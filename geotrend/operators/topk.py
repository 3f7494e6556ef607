"""Top-k and bottom-k, over all rows or per group.

Every ranking has a total order: the score, then the tie-break columns in
ascending binary order, nulls last.  Per-group ranks use ``row_number``
filtered to ``<= n``, which Spark plans as a per-task group limit before
the shuffle (only n rows per group and task cross the network).  A global
top-k is a ``TakeOrderedAndProject`` (one heap per task, merged), and the
rank is numbered only over the n kept rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(by: str, descending: bool, ties: Sequence[str]) -> list[Column]:
    first = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    return [first] + [F.col(t).asc_nulls_last() for t in ties]


def top_n(df: DataFrame, n: int, by: str = "score", ties: Sequence[str] = ("key", "tag"),
          descending: bool = True) -> DataFrame:
    """The first ``n`` rows by ``by`` (descending by default), with ``rank`` from 1."""
    order = _order(by, descending, ties)
    kept = df.orderBy(*order).limit(n)
    # The window below sees at most n rows: the limit above bounds it.
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def bottom_n(df: DataFrame, n: int, by: str = "score", ties: Sequence[str] = ("key", "tag")) -> DataFrame:
    """The ``n`` least rows, least first."""
    return top_n(df, n, by, ties, descending=False)


def top_n_per_group(df: DataFrame, groups: Sequence[str], n: int, by: str = "score",
                    ties: Sequence[str] = ("key", "tag"), descending: bool = True) -> DataFrame:
    """The first ``n`` rows of every group, with ``rank`` from 1."""
    w = Window.partitionBy(*groups).orderBy(*_order(by, descending, ties))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def bottom_n_per_group(df: DataFrame, groups: Sequence[str], n: int, by: str = "score",
                       ties: Sequence[str] = ("key", "tag")) -> DataFrame:
    return top_n_per_group(df, groups, n, by, ties, descending=False)


def latest_per_identity(updates: DataFrame, identity: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per identity: the greatest by ``order`` (the latest update).

    A later update replaces an earlier one even when its score is lower.
    """
    w = Window.partitionBy(*identity).orderBy(*order)
    return updates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_distinct(updates: DataFrame, identity: Sequence[str], order: Sequence[Column], n: int,
                   groups: Sequence[str] = (), by: str = "score",
                   ties: Sequence[str] = ("key", "tag")) -> DataFrame:
    """Rank after replacing each identity's updates by its latest one."""
    latest = latest_per_identity(updates, [*groups, *identity], order)
    if groups:
        return top_n_per_group(latest, groups, n, by, ties)
    return top_n(latest, n, by, ties)


def ranked_list(ranked: DataFrame, groups: Sequence[str], fields: Sequence[str],
                name: str = "collection") -> DataFrame:
    """One row per group with its rows as an array ordered by ``rank``.

    The input is already limited to a few rows per group, so the list is
    bounded.
    """
    item = F.struct(F.col("rank"), *[F.col(f) for f in fields])
    return (ranked.groupBy(*groups)
            .agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select(*groups, F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name)))
