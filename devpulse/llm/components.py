"""Connected components of a graph, by rounds of joins and aggregations over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for each id of ``edges`` (a, b).

    Each round hangs every larger neighbour of a node on the node's smallest neighbour, then
    every smaller one likewise, until all edges lead to the smallest id of their component.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = staged(large, "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        small = staged(small.distinct(), "edges")
        # Done when each node has one smaller neighbour that has none itself.
        nested = small.join(small.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count()
        if not nested and not small.groupBy("a").count().where("count > 1").limit(1).count():
            break
        edges = small
    roots = small.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return small.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
