"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Nodes (``node``) of undirected edges (``a``, ``b``) with the least node of their component (``root``).

    Every node repeatedly takes the least root among its neighbours and then that
    root's own root, so that chains shorten by half each time. The state of each
    step is checkpointed, which keeps plans short and survives lost executors.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        near = both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = lower.join(above, "root", "left").select("node", "old", F.coalesce(F.least("root", "above"), "root").alias("root")).checkpoint()
        roots = new.select("node", "root")
        if new.where(F.col("old") != F.col("root")).isEmpty():
            return roots
