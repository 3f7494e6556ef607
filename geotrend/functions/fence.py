"""Keep a costly per-row expression computed once.

Catalyst substitutes a derived column's definition wherever it is used: a
filter on a decoded field is pushed below the projection that decodes it,
and the decoding is then copied into every branch of the filter and again
into the projection (a JSON parse evaluated dozens of times per row).  A
projection that holds a nondeterministic expression is neither pushed
through nor merged, so wrapping the costly value in an always-true guard on the
(nondeterministic) task id pins it: it is computed once, and filters on it
stay above it.  A guard on ``rand`` would not do: the optimizer knows its
range and folds the comparison away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column) -> Column:
    """``value`` unchanged, computed once per row (see module notes)."""
    return F.when(F.spark_partition_id() >= F.lit(0), value)
