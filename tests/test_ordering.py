"""Distributed ordering helpers against plain-Python versions, ties and day borders included."""

import random

from pyspark.sql import functions as F

from sirenflow.operators.ordering import (
    count_before_in_sequence,
    previous_in_sequence,
    with_position,
    with_position_within,
)


def _rows(n=400, seed=5):
    rnd = random.Random(seed)
    return [(f"k{rnd.randint(0, 3)}", rnd.randint(0, 5), rnd.randint(0, 50), i) for i in range(n)]


def test_positions_are_gapless_and_ordered(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, day int, v int, id int").repartition(5)
    out = with_position(df, [F.col("v"), F.col("k")]).collect()
    assert sorted(r.position for r in out) == list(range(1, len(rows) + 1))
    by_pos = sorted(out, key=lambda r: r.position)
    keys = [(r.v, r.k) for r in by_pos]
    assert keys == sorted(keys)


def test_positions_within_groups(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, day int, v int, id int").repartition(3)
    out = with_position_within(df, ["k"], [F.col("v"), F.col("id")]).collect()
    for k in {r.k for r in out}:
        mine = sorted((r for r in out if r.k == k), key=lambda r: r.position)
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
        assert [(r.v, r.id) for r in mine] == sorted((r.v, r.id) for r in mine)


def test_previous_and_count_before_cross_chunk_borders(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, day int, v int, id int").withColumn(
        "seq", F.struct(F.col("day"), F.col("v"), F.col("id"))
    )
    prev = {r.id: (r._prev.id if r._prev else None) for r in previous_in_sequence(df, "k", F.col("day"), "seq").collect()}
    counted = {r.id: r._before for r in
               count_before_in_sequence(df, "k", F.col("day"), "seq", F.col("v") > 25).collect()}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3]))
        seen = 0
        for i, r in enumerate(seq):
            assert prev[r[3]] == (seq[i - 1][3] if i else None)
            assert counted[r[3]] == seen
            seen += r[2] > 25
