"""Connected components of a graph given as an edge table, by repeated contraction.

Each round every node joins the neighbour (or itself) that comes first in a fresh random order,
and the edges are rewritten between the joined nodes.  A random order shrinks any graph, long
chains included, by a constant factor a round, so the number of rounds grows with the logarithm
of the longest chain.  Edges and joins stay in tables; nothing is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrend.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (two long columns); nodes of a component share a root."""
    a, b = edges.columns
    edges = written(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b"), "edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node).alias("order"), node.alias("node"))
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        joined = (ends.groupBy("a").agg(F.min(order(F.col("b"))).alias("other"))
                  .select(F.col("a").alias("node"), F.least(order(F.col("a")), "other")["node"].alias("root")))
        joined = written(joined, "contraction")
        rounds.append(joined)
        to_a = joined.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        to_b = joined.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        edges = written(edges.join(to_a, "a").join(to_b, "b").where("root_a != root_b")
                        .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                        .distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        roots = (rounds.pop().join(above, "root", "left")
                 .select("node", F.coalesce("top", "root").alias("root")))
    return roots
