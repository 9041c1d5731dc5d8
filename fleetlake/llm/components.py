"""Connected components of a large graph by alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round points the neighbours of a node at the smallest of them. The
    links never grow in number, and both steps combine rows before the shuffle.
    The links of every round are written to the shared scratch folder.
    """
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    current = written(links.filter("a <> b").select(low, high).distinct(), "links")
    before = None
    while (state := _fingerprint(current)) != before:
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.filter("b > a").join(least, "a").select(F.col("root").alias("a"), "b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("root"))
        small = large.join(least, "b").select(
            F.explode(F.array(F.struct(F.col("root").alias("a"), "b"), F.struct(F.col("root").alias("a"), F.col("a").alias("b")))).alias("link")
        )
        current = written(small.select("link.a", "link.b").filter("a <> b").distinct(), "links")
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
