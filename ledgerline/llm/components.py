"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import stored


def _hang_on_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replaces the edges ``(a, b)`` of each node ``a`` by edges from its neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("_a"), F.least("a", "least").alias("least"))
    joined = edges.join(least, F.col("a") == F.col("_a"))
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node of
    ``edges`` (``a``, ``b``: long). An edge from a node to itself is ignored.

    Large-star and small-star steps (Kiveris and others, 2014) turn the graph into stars
    around the least nodes, in a number of steps that grows with the logarithm of its
    size. Each step is written to the shared folder.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        mark = state
        both = edges.union(edges.select("b", "a"))
        edges = _hang_on_least(both, larger_only=True).distinct()
        edges = stored(_hang_on_least(edges, larger_only=False).distinct(), "edges")
