"""Hard negatives for contrastive training: the best rows of other labels that score just below a positive.

Scores are inner products of whole-number vectors. A vector is cut into
segments, and each segment's mean and deviation are stored. Over a segment of
length L, two vectors' product lies within L * (m1 * m2 +- d1 * d2), so sums
over the segments bound the score. Pairs whose bounds miss the wanted range are
dropped; the others are looked at again with segments a quarter as long, and
what is left is scored exactly.

Anchors and rows are dealt to blocks, and each block of anchors meets each
block of rows in a task of its own. Of every task only the best few rows of each
anchor go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.session import checkpoint_dir

# Rows and anchors of a block, and anchors compared at a time.
ROWS, ANCHORS, TILE = 10_000, 20_000, 64
# Lengths of the segments, from coarse to fine.
SEGMENTS = (8, 2)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null for null vectors and those with a null or non-finite component."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to a multiple of the longest segment."""
    full = np.zeros((len(vectors), -(-width // SEGMENTS[0]) * SEGMENTS[0]), np.int64)
    for n, rows in vectors.reset_index(drop=True).groupby(vectors.str.len().to_numpy()):
        full[rows.index, :n] = np.stack(rows.to_list()) if n else 0
    return full


def _summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length of segments: means and deviations, times the root of the length."""
    parts = [vectors.reshape(len(vectors), vectors.shape[1] // n, n) for n in SEGMENTS]
    return [(p.mean(axis=2) * p.shape[2] ** 0.5, p.std(axis=2) * p.shape[2] ** 0.5) for p in parts]


def _products(left: np.ndarray, a: np.ndarray, right: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows, some pairs at a time."""
    step = 1 + 4_000_000 // left.shape[1]
    parts = [np.einsum("ij,ij->i", left[a[i : i + step]], right[r[i : i + step]]) for i in range(0, len(a), step)]
    return np.concatenate(parts or [np.empty(0, left.dtype)])


def pairs_in_range(
    anchors: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, summaries: tuple | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all pairs whose score is from `low` to `high`, which are given for each anchor."""
    coarse, *finer = zip(*(summaries or (_summaries(anchors), _summaries(rows))))
    (mean_a, dev_a), (mean_r, dev_r) = coarse
    middle, reach = mean_a @ mean_r.T, dev_a @ dev_r.T + 0.5
    a, r = np.nonzero((middle + reach >= low[:, None]) & (middle - reach <= high[:, None]))
    for (mean_a, dev_a), (mean_r, dev_r) in finer:
        middle, reach = _products(mean_a, a, mean_r, r), _products(dev_a, a, dev_r, r)
        near = (middle + reach + 0.5 >= low[a]) & (middle - reach - 0.5 <= high[a])
        a, r = a[near], r[near]
    score = _products(anchors, a, rows, r)
    near = (score >= low[a]) & (score <= high[a])
    return a[near], r[near], score[near]


def _best(group: np.ndarray, score: np.ndarray, row_id: np.ndarray, count: int) -> np.ndarray:
    """Places of the first `count` of each group: higher scores first, then smaller ids."""
    order = np.lexsort((row_id, -score, group))
    group = group[order]
    return order[np.arange(len(group)) - np.searchsorted(group, group) < count]


def _tiles(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
    """Anchors, a few at a time, and all rows: table, vectors and summaries of both sides."""
    width = max(anchors["vector"].str.len().max(), rows["vector"].str.len().max(), 1)
    right = _matrix(rows["vector"], width)
    right_summaries = _summaries(right)
    for i in range(0, len(anchors), TILE):
        some = anchors.iloc[i : i + TILE]
        left = _matrix(some["vector"], width)
        yield some, left, _summaries(left), right, right_summaries


def _nearest_alike(count: int):
    """Function of two blocks: for each anchor the `count` best other rows of its label."""

    def nearest(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "row_id": [], "score": []}, dtype="int64")]
        for label, same in anchors.groupby("label"):
            alike = rows[rows["label"] == label]
            if alike.empty:
                continue
            ids = alike["vec_id"].to_numpy()
            for some, left, left_summaries, right, right_summaries in _tiles(same, alike):
                # The rows that look best by their finest means give a score that the best ones reach.
                seeds = min(count + 1, len(ids))
                looks = np.argpartition(-(left_summaries[-1][0] @ right_summaries[-1][0].T), seeds - 1, axis=1)[:, :seeds]
                seen = np.einsum("ij,ikj->ik", left, right[looks])
                # An anchor may be among its own seeds.
                low = np.sort(seen, axis=1)[:, 0] if seeds > count else np.full(len(left), np.iinfo(np.int64).min)
                high = np.full(len(left), np.iinfo(np.int64).max)
                a, r, score = pairs_in_range(left, right, low, high, (left_summaries, right_summaries))
                own = some["vec_id"].to_numpy()[a]
                other = own != ids[r]
                best = _best(own[other], score[other], ids[r][other], count)
                found.append(pd.DataFrame({"anchor_id": own[other][best], "row_id": ids[r][other][best], "score": score[other][best]}))
        return pd.concat(found)

    return nearest


def _below_positives(count: int, share: tuple[int, int]):
    """Function of two blocks: for each positive of an anchor the `count` best rows of other labels within its range."""

    def below(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        found = [pd.DataFrame({c: [] for c in names}, dtype="int64")]
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for some, left, left_summaries, right, right_summaries in _tiles(anchors, rows) if len(anchors) and len(rows) else ():
            positive = [np.array([p["score"] for p in many]) for many in some["positives"]]
            least = np.array([-(-p.min() * share[0] // share[1]) for p in positive])
            most = np.array([p.max() for p in positive])
            a, r, score = pairs_in_range(left, right, least, most, (left_summaries, right_summaries))
            other = some["label"].to_numpy()[a] != labels[r]
            a, r, score = a[other], r[other], score[other]
            starts = np.searchsorted(a, np.arange(len(some) + 1))
            for k, (anchor, many) in enumerate(zip(some["vec_id"], some["positives"])):
                part = slice(starts[k], starts[k + 1])
                for p in many:
                    fits = np.flatnonzero((share[0] * p["score"] <= share[1] * score[part]) & (score[part] <= p["score"]))
                    fits = fits[_best(np.zeros(len(fits)), score[part][fits], ids[r[part][fits]], count)]
                    found.append(pd.DataFrame(dict(zip(names, (anchor, p["row_id"], ids[r[part][fits]], p["score"], score[part][fits])))))
        return pd.concat(found).astype("int64")

    return below


def _first(found: DataFrame, keys: list[str], score: str, row_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: tuple[int, int] = (80, 100)
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from `vectors` (vec_id, label, vector).

    `vector` holds whole numbers below 2**24; shorter ones count as filled up
    with zeros. `is_anchor` marks the anchors by vec_id. An anchor's positives are
    the `positives` other rows of its label with the highest scores; for each of
    them come the `negatives` best rows of other labels that score at most as
    high and at least `share` (a fraction) of it. Ties go to the smaller vec_id.
    Rows with a null take no part; of rows that share a vec_id, the least does.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.struct("label", F.col("vector").cast("array<int>").alias("vector")).alias("row")
    ).where("vec_id is not null and row.label is not null and row.vector is not null").groupBy("vec_id").agg(
        F.min("row").alias("row")
    ).select("vec_id", "row.*").checkpoint()
    anchors = rows.where(is_anchor)
    row_blocks, anchor_blocks = 1 + rows.count() // ROWS, 1 + anchors.count() // ANCHORS

    def meet(anchors: DataFrame, compare, schema: str) -> DataFrame:
        def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
            place = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
            return side.withColumns({own: place, other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))}).groupBy("x", "y")

        return dealt(anchors, "x", anchor_blocks, "y", row_blocks).cogroup(dealt(rows, "y", row_blocks, "x", anchor_blocks)).applyInPandas(
            lambda left, right: compare(left, right), schema
        )

    alike = meet(anchors, _nearest_alike(positives), "anchor_id long, row_id long, score long")
    best = _first(alike, ["anchor_id"], "score", "row_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("row_id", "score")).alias("positives")
    )
    asked = anchors.join(best, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = meet(asked, _below_positives(negatives, share), columns)
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
