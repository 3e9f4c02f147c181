"""Ordered computations that stay distributed: global positions, and per-key sequences split by chunks.

A window partitioned only by a key sends all of that key's rows to one task;
one busy unit or one long history would then be sorted by a single core. These
helpers partition by (key, chunk) instead, and carry what crosses a chunk
border through a small per-chunk table: one row per key and chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.session import checkpoint_dir


def previous_in_sequence(df: DataFrame, key: str, chunk: Column, order: str) -> DataFrame:
    """Add `_prev`: the `order` struct of the previous row of the same key, in `order` order.

    `order` must be a struct column whose ordering is the sequence order, and
    `chunk` a column that never decreases along the sequence (a day of the
    event time, say). The first row of a chunk takes the last row of the key's
    latest earlier chunk.
    """
    d = df.withColumn("_chunk", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(order)
    d = d.withColumn("_prev", F.lag(order).over(within))
    last = d.groupBy(key, "_chunk").agg(F.max(order).alias("_last"))
    border = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk"))
    ).select(key, "_chunk", "_carry")
    return (
        d.join(border, [key, "_chunk"], "left")
        .withColumn("_prev", F.coalesce(F.col("_prev"), F.col("_carry")))
        .drop("_carry", "_chunk")
    )


def count_before_in_sequence(df: DataFrame, key: str, chunk: Column, order: str, flag: Column) -> DataFrame:
    """Add `_before`: how many earlier rows of the same key (in `order` order) have `flag` true.

    Running counts are taken within (key, chunk); each chunk adds the total of
    the key's earlier chunks from a per-chunk prefix sum.
    """
    d = df.withColumns({"_chunk": chunk, "_flag": F.coalesce(flag, F.lit(False)).cast("bigint")})
    within = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.coalesce(F.sum("_flag").over(within), F.lit(0)))
    totals = d.groupBy(key, "_chunk").agg(F.sum("_flag").alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).select(
        key, "_chunk", "_offset"
    )
    return (
        d.join(offsets, [key, "_chunk"], "left")
        .withColumn("_before", F.col("_local") + F.col("_offset"))
        .drop("_chunk", "_flag", "_local", "_offset")
    )


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in `order`, with no gaps, without moving all rows to one task.

    The frame is range-partitioned and sorted, then checkpointed, which fixes
    each row's partition and place. Positions are a partition's offset (from
    per-partition counts, one row per partition) plus the place within it.
    Rows equal in `order` take their positions in any order.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    placed = ordered.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    )
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    # One row per partition of the checkpoint: a size known before the join.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )


# Most group rows broadcast with the first-position table; beyond it the join is shuffled.
MAX_BROADCAST_GROUPS = 1_000_000


def with_position_within(df: DataFrame, group: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n within each group in `order`, without sorting a whole group in one task.

    Global positions over (group, order) minus the group's first position. The
    first positions (one row per group) are broadcast after a row-count check,
    so a group holding a large share of the rows is never gathered by a join.
    """
    numbered = with_position(df, [F.col(g) for g in group] + order, "_global")
    firsts = numbered.groupBy(*group).agg(F.min("_global").alias("_first")).select(
        *[F.col(g).alias(f"_g_{g}") for g in group], "_first"
    )
    if firsts.count() <= MAX_BROADCAST_GROUPS:
        firsts = F.broadcast(firsts)
    same_group = [numbered[g].eqNullSafe(firsts[f"_g_{g}"]) for g in group]
    return (
        numbered.join(firsts, same_group)
        .withColumn(name, (F.col("_global") - F.col("_first") + 1).cast("bigint"))
        .drop("_global", "_first", *[f"_g_{g}" for g in group])
    )
