"""Toxicity by a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

The ratio of a gram says how much likelier it is in toxic texts than in others.
The grams with the strongest evidence become features of value ratio-if-present,
and logistic regression finds their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.grams import hashed_grams, labelled_sample

GRAMS = (4, 5, 6)
BITS = 20


class ToxicityModel(NamedTuple):
    """weights: of each hashed gram, 0 for those without a say."""

    weights: np.ndarray
    bias: float


def present(text: bytes | None, used: np.ndarray) -> np.ndarray:
    """Distinct hashed grams of a text among those marked in `used`."""
    return np.unique(np.concatenate([g[used[g]] for g in hashed_grams(text, GRAMS, BITS)] or [np.empty(0, np.int32)]))


def train(docs: DataFrame, labels: DataFrame, rows: int = 8000, features: int = 3000) -> ToxicityModel:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1; other values don't count).

    At most `rows` labelled rows of either class are used, and their `features`
    most telling grams; both bound what reaches the driver. Without rows of both
    classes, every text scores as the share of toxic ones, or 0.
    """
    sample = labelled_sample(labels.where("toxic in (0, 1)"), F.col("toxic").cast("int"), rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(sample, "doc_id").select("label", "text")

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, sums = np.ones(1 << BITS, bool), np.zeros((2, 1 << BITS), np.int64)
        totals = [0, 0]
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                sums[label][present(text, every)] += 1
                totals[label] += 1
        seen = np.flatnonzero(sums.sum(axis=0))
        yield pd.DataFrame({"gram": np.append(seen, -1), "clean": np.append(sums[0][seen], totals[0]), "toxic": np.append(sums[1][seen], totals[1])})

    table = texts.mapInPandas(counts, "gram int, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    n_clean, n_toxic = next(((r["clean"], r["toxic"]) for r in table.where("gram = -1").collect()), (0, 0))
    if not n_clean or not n_toxic:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 30.0 if n_toxic else -30.0)
    share = [(F.col(c) + 0.5) / (n + 1) for c, n in (("toxic", n_toxic), ("clean", n_clean))]
    ratio = F.log(share[0] / share[1])
    # Evidence: how far the two shares are apart, for their ratio.
    strongest = table.where("gram >= 0 and clean + toxic >= 5").select(
        "gram", ratio.alias("ratio"), F.abs(ratio * (share[0] - share[1])).alias("evidence")
    ).orderBy(F.desc("evidence"), "gram").limit(features).toPandas()
    ratios = np.zeros(1 << BITS)
    ratios[strongest["gram"]] = strongest["ratio"]
    used = ratios != 0

    @F.pandas_udf("array<int>")
    def found(text: pd.Series) -> pd.Series:
        return pd.Series([present(t, used) for t in text])

    rows_found = texts.select("label", found("text").alias("grams")).toArrow().combine_chunks()
    grams = [part for chunk in rows_found["grams"].chunks for part in np.split(chunk.values.to_numpy(), chunk.offsets.to_numpy()[1:-1])]
    return _fit(rows_found["label"].to_numpy(), grams, ratios)


def _fit(labels: np.ndarray, grams: list[np.ndarray], ratios: np.ndarray, steps: int = 400) -> ToxicityModel:
    """Logistic regression with a small penalty, by Adam over all rows."""
    row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    kept, column = np.unique(np.concatenate([*grams, np.empty(0, np.int64)]).astype(np.int64), return_inverse=True)
    value = ratios[kept][column]
    weights = np.zeros(len(kept) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * weights[column], len(grams)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(column, value * error[row], len(kept)), error.sum())
        slope[:-1] += 1e-5 * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    scaled = np.zeros(len(ratios), np.float32)
    scaled[kept] = weights[:-1] * ratios[kept]
    return ToxicityModel(scaled, float(weights[-1]))


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """Function of a text column: score from 0 to 1, higher for likelier toxic texts. Null is scored as an empty text."""
    weights, used, bias = model.weights, model.weights != 0, model.bias

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = np.array([weights[present(t, used)].sum(dtype=float) for t in texts]) + bias
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return lambda text: score(text.cast("binary"))
