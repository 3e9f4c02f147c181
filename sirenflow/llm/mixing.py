"""Mixing of domains to target weights, where documents belong to domains by degrees.

A naive Bayes classifier on character trigrams, trained on labelled rows, gives
each stretch of a text its domain probabilities; a document's membership is
their mean. Least squares then finds a rate for each document (how often it
should occur), such that the expected tokens of each domain match the targets.
The descent runs over all documents in Spark; only one number per domain and
step passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.grams import hashed_grams, labelled_sample
from sirenflow.session import checkpoint_dir

BITS = 14
STRETCH = 512


def train_domains(docs: DataFrame, labels: DataFrame, domains: list[str], rows: int = 2000) -> np.ndarray:
    """Log-probabilities of trigrams, one row per domain, from at most `rows` labelled rows of each (doc_id, domain)."""
    sample = labelled_sample(labels.where(F.col("domain").isin(domains)), F.col("domain"), rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(sample, "doc_id").select("label", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(domains), 1 << BITS), np.int64)
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                for grams in hashed_grams(text, (3,), BITS):
                    sums[domains.index(label)] += np.bincount(grams, minlength=1 << BITS)
        domain, gram = np.nonzero(sums)
        yield pd.DataFrame({"domain": domain, "gram": gram, "n": sums[domain, gram]})

    counts = np.full((len(domains), 1 << BITS), 0.5)
    schema = "domain int, gram int, n long"
    for r in texts.mapInPandas(count, schema).groupBy("domain", "gram").agg(F.sum("n").alias("n")).collect():
        counts[r["domain"], r["gram"]] += r["n"]
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def membership(model: np.ndarray):
    """Function of a text column: words, and the share of each domain in the text (equal shares for an empty one)."""
    k = len(model)
    table = np.ascontiguousarray(model.T)

    @F.pandas_udf("n_tokens long, shares array<double>")
    def shares(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            grams = [g for g in hashed_grams(text, (3,), BITS) if len(g)]
            if not text or not grams:
                out.append((0, [1 / k] * k))
                continue
            score = np.add.reduceat(table[grams[0]], np.arange(0, len(grams[0]), STRETCH), axis=0)
            share = np.exp(score - score.max(axis=1, keepdims=True)).astype(float)
            out.append((len(text.split()), (share / share.sum(axis=1, keepdims=True)).mean(axis=0).tolist()))
        return pd.DataFrame(out, columns=["n_tokens", "shares"])

    return lambda text: shares(text.cast("binary"))


def _rate(shares: Column, steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given steps of the descent, from 1 on and never below `least`."""
    if not steps:
        return F.lit(max(1.0, least))

    def down(rate: Column, step: Column) -> Column:
        dot = F.aggregate(F.zip_with(shares, step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(float(least)), rate - dot)

    every = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in steps])
    return F.aggregate(every, F.lit(max(1.0, float(least))), down)


def fit_steps(members: DataFrame, weights: list[float], least: float, tolerance: float = 1e-3, most: int = 40) -> list[list[float]]:
    """Steps of the projected gradient until each domain is within `tolerance` of its target, relatively.

    `members`: n_tokens and shares per document. The total to reach is the least
    one at which no domain has to lose tokens. Squares are weighted by the
    domains' sizes, and steps by the documents' lengths, so that few steps do.
    """
    k = len(weights)

    def totals(steps: list[list[float]]) -> np.ndarray:
        rate = _rate(F.col("shares"), steps, least) * F.col("n_tokens")
        row = members.withColumn("r", rate).agg(*[F.sum(F.col("r") * F.col("shares")[j]) for j in range(k)]).first()
        return np.array([x or 0.0 for x in row])

    steps: list[list[float]] = []
    natural = now = totals(steps)
    present = (natural > 0) & (np.array(weights) > 0)
    if not present.any():
        return steps
    share = np.where(present, weights, 0) / np.sum(np.array(weights)[present])
    target = share * (natural[present] / share[present]).max()
    while len(steps) < most and (np.abs(now - target)[present] > tolerance * target[present]).any():
        steps.append(np.where(natural > 0, (now - target) / np.maximum(natural, 1e-9), 0).tolist())
        now = totals(steps)
    return steps


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float], least: float = 1.0) -> DataFrame:
    """`docs` with a struct column `mix`: n_tokens, shares (by domain, in the order of `weights`), rate and copies.

    `labels` (doc_id, domain) names the domains of some documents; `weights` are
    the wanted shares of tokens. Rates never fall below `least`: with 1, every
    document stays and scarce domains repeat; with 0, documents may go. copies
    is the rate, rounded up or down by a hash of doc_id so that it is right on
    average. Null and empty texts count for no tokens and belong to all domains
    alike. Where no document or label is given, rates are 1.
    """
    checkpoint_dir(docs.sparkSession)
    domains = list(weights)
    shares = membership(train_domains(docs, labels, domains))
    members = docs.select(shares(F.col("text")).alias("m")).select("m.*").checkpoint()
    steps = fit_steps(members, list(weights.values()), least)
    rate = _rate(F.col("mix.shares"), steps, least)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return docs.withColumn("mix", shares(F.col("text"))).withColumn("mix", F.col("mix").withField("rate", rate)).withColumn(
        "mix", F.col("mix").withField("copies", (F.floor("mix.rate") + (chance < F.col("mix.rate") % 1).cast("int")).cast("int"))
    )


def repeated_by_mix(mixed: DataFrame) -> DataFrame:
    """The rows of `mix` as often as `copies` says, without the column `mix`."""
    times = F.explode(F.array_repeat(F.lit(1), F.col("mix.copies")))
    return mixed.withColumn("mix", times).drop("mix")
