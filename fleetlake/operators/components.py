"""Connected components of a graph, found by passing on the smallest name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.workspace import checkpoint_root


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) for every row of ``nodes`` (node); a component is named by its smallest node.

    ``links`` (a, b) join nodes in either direction. In each round a node takes
    the smallest name among its neighbours and itself, and then the name that
    this node has taken, so names travel ever further and a long chain takes few
    rounds. Every round is checkpointed.
    """
    checkpoint_root(nodes.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    named = nodes.select("node", F.col("node").alias("component")).distinct()
    while True:
        around = both.join(named.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        closer = named.join(around, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("next")
        )
        jump = closer.select(F.col("node").alias("next"), F.col("next").alias("further"))
        moved = closer.join(jump, "next").select("node", "before", F.col("further").alias("component")).checkpoint()
        named = moved.select("node", "component")
        if moved.filter("component <> before").isEmpty():
            return named
