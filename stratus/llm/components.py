"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import settle


def _to_nearest(pairs: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or the node itself."""
    return pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Alternates two steps until nothing changes (Kiveris et al. 2014): larger
    neighbours, then smaller ones, are linked to the smallest neighbour. Only
    minima are gathered by node, so a node may have any number of links.
    """
    edges = settle(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_to_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = settle(large.where("a != b").distinct(), "links")
        nearest = _to_nearest(large)
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            nearest.select("a", F.col("m").alias("b")))
        edges = settle(small.where("a != b").distinct(), "links")
