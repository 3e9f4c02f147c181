"""Groups of things that are joined by chains of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.session import checkpoint_dir


# One task can finish this many links.
LINKS_AT_ONCE = 200_000


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From all links that are left (a, b) to a representative of each id (a, into)."""
    above: dict[int, int] = {}

    def top(i: int) -> int:
        while (up := above.setdefault(i, i)) != i:
            above[i] = i = above[up]
        return i

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            above[top(a)] = top(b)
    ids = list(above)
    yield pd.DataFrame({"a": ids, "into": [top(i) for i in ids]}, dtype="int64")


def linked_groups(links: DataFrame, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """(id, group_id) for each id in `links` (a, b: long); ids have the same group_id if a chain of links joins them.

    Each round puts all ids in a new random order, and merges each one with the
    first of its neighbours, itself included. Only links between merged ids are
    left, so that they get fewer by a constant factor on average, whatever the
    shape of the groups: long chains take no more rounds than stars. The last
    `at_once` links are followed in one task.
    """
    checkpoint_dir(links.sparkSession)
    left = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct().checkpoint()
    groups = left.select(F.col("a").alias("id"), F.col("a").alias("group_id")).distinct().checkpoint()
    turn = 0
    while left.count() > at_once:
        turn += 1

        def place(node: str):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), F.col(node).alias("node"))

        merged = left.groupBy("a").agg(F.least(F.min(place("b")), place("a"))["node"].alias("into")).checkpoint()
        # An id that is alone by now has no links, and stays as it is.
        groups = groups.join(merged.withColumnRenamed("a", "group_id"), "group_id", "left").select(
            "id", F.coalesce("into", "group_id").alias("group_id")
        ).checkpoint()
        ends = merged.select(F.col("a").alias("b"), F.col("into").alias("b_into"))
        left = left.join(merged, "a").join(ends, "b").where("into <> b_into").select(
            F.col("into").alias("a"), F.col("b_into").alias("b")
        ).distinct().checkpoint()
    last = left.coalesce(1).mapInPandas(_finish, "a long, into long")
    return groups.join(last.withColumnRenamed("a", "group_id"), "group_id", "left").select(
        "id", F.coalesce("into", "group_id").alias("group_id")
    ).checkpoint()
