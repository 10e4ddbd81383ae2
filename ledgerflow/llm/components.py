"""Connected components of a graph given as edges, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (long columns ``a``, ``b``) to ``root``, the smallest node it is connected with.

    Each round links larger neighbours, then smaller ones, to the smallest node around (Kiveris et al., "Connected
    Components in MapReduce and Beyond"). The number of edges never grows, and rounds grow with the logarithm of the
    longest path. Self-loops, repeated edges and an empty table are fine; a node seen only in a self-loop is left out.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = checkpointed(edges), None
    while True:
        both = edges.union(edges.select("v", "u"))
        around = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(around, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = checkpointed(large)
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(small.union(lowest).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38, 0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = state
