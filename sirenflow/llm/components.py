"""Connected components of an edge list by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.session import checkpoint_dir

# Links that one task holds, about.
LINKS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (columns a, b of type long); component is its smallest node.

    A large-star step joins each node's larger neighbours to its smallest one;
    a small-star step does so for the smaller neighbours. Both keep the
    components, and the rounds grow with the logarithm of the node count. Each
    step is a minimum per node, combined before the shuffle, and an equi-join
    of two stored tables, which Spark splits where one node has most edges.
    Self-links, repeated and null links are ignored. An empty list gives no rows.
    """
    checkpoint_dir(edges.sparkSession)
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (state := _state(links)) != before:
        before = state
        # Links get fewer with each round; so do the tasks and files that hold them.
        parts = 1 + state[0] // LINKS
        links = links.coalesce(parts)
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).coalesce(parts).checkpoint()
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = large.coalesce(parts).checkpoint()
        # Each node now links to the minima of its neighbourhoods: few, so its links need no splitting.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = small.union(lowest.select("a", F.col("low").alias("b"))).distinct().coalesce(parts).checkpoint()
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links: their count and a sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
