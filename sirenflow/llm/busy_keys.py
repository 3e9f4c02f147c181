"""Joins with a table of one row per key, where some keys have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is busy if it has over one in so many rows; there are fewer such keys than this.
BUSY = 1000


def join_busy(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """`rows` with the columns of `table` but `count`, which has one row for each `key` and says how many of `rows` it meets.

    Busy keys are broadcast, so that their rows stay where they are; only the
    other rows are shuffled. Every key of `rows` must be in `table`, and none null.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    busy = F.col(count) * BUSY > total
    columns = [*rows.columns, *[c for c in table.columns if c not in (key, count)]]
    few = F.broadcast(table.where(busy).drop(count))
    near = rows.join(few, key)
    far = rows.join(few, key, "left_anti").join(table.where(~busy).drop(count), key)
    return near.select(columns).union(far.select(columns))
