"""Learn incident labels from call text: a distributed bag-of-words model trained on earlier calls.

Call texts mix English, Roman Urdu, Urdu script and emoji, so tokens are runs
of letters or digits in any script, lower-cased. Words and word pairs are
hashed into a fixed feature space (no vocabulary held on the driver) and
counted per label by multinomial naive Bayes. Training and scoring are Spark
ML stages: the model is fitted over all training rows on the executors, and
scoring is a per-row transform.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.session import checkpoint_dir


log = logging.getLogger("sirenflow")

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def usable_calls(incidents: DataFrame) -> DataFrame:
    """Incidents whose call text is not empty after removing white space."""
    return incidents.where(F.col("call_text").isNotNull() & ~F.regexp_like("call_text", F.lit(r"^\s*$")))


def split_by_time(calls: DataFrame, cutoff: str, ts: str = "ts_call") -> tuple[DataFrame, DataFrame]:
    """Calls before `cutoff` for training, from `cutoff` on for testing."""
    boundary = F.to_timestamp(F.lit(cutoff))
    return calls.where(F.col(ts) < boundary), calls.where(F.col(ts) >= boundary)


def featurize(calls: DataFrame, features: int = 1 << 16) -> DataFrame:
    """Add `_features`: hashed counts of words and word pairs (stateless transformers, no fitting)."""
    half = features // 2
    words = RegexTokenizer(inputCol="call_text", outputCol="_words", pattern=TOKEN_SPLIT, toLowercase=True)
    stages = [
        words,
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=half),
        HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=half),
        VectorAssembler(inputCols=["_tf1", "_tf2"], outputCol="_features"),
    ]
    out = calls
    for stage in stages:
        out = stage.transform(out)
    return out.drop("_words", "_pairs", "_tf1", "_tf2")


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    """Multinomial naive Bayes: one aggregation pass over the training rows (term counts per label)."""
    return NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                      modelType="multinomial", smoothing=smoothing)


@dataclass
class TextModelRun:
    """Predictions on the test calls, their accuracy, the majority baseline, and the chosen predictor."""

    predictions: DataFrame
    accuracy: float
    baseline_accuracy: float
    chosen: str


def train_and_predict(
    incidents: DataFrame,
    label: str,
    labels: tuple[str, ...],
    output: str,
    cutoff: str = "2026-10-01",
    validation_days: int = 30,
) -> TextModelRun:
    """Fit on calls before `cutoff` whose label is canonical, predict the later ones, and score.

    The last `validation_days` before the cutoff decide between the text model
    and always answering the most common label of the earlier calls: the model
    is kept only when it does at least as well there. The chosen predictor is
    then refitted on all training calls. Test accuracy is logged next to the
    majority baseline.
    """
    vocab = list(labels)
    as_index = (F.array_position(F.array(*[F.lit(v) for v in vocab]), F.col(label)) - 1).cast("double")
    calls = (
        usable_calls(incidents)
        .where(F.col(label).isin(*vocab))
        .select("incident_id", "ts_call", "call_text", label, as_index.alias("_label"))
    )
    cut = F.to_timestamp(F.lit(cutoff))
    valid_from = cut - F.expr(f"INTERVAL {validation_days} DAYS")
    phase = (
        F.when(F.col("ts_call") >= cut, "test").when(F.col("ts_call") >= valid_from, "valid").otherwise("early")
    )
    feats = featurize(calls.withColumn("_phase", phase)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {(r["_phase"], r[label]): r["n"] for r in feats.groupBy("_phase", label).agg(F.count(F.lit(1)).alias("n")).collect()}

    def majority(phases: tuple[str, ...]) -> str | None:
        totals = {v: sum(counts.get((p, v), 0) for p in phases) for v in vocab}
        best = max(totals.items(), key=lambda kv: (kv[1], -vocab.index(kv[0])))
        return best[0] if best[1] else None

    def hits(predicted: dict[str, str | None] | None, phase_name: str, model=None) -> tuple[int, int]:
        rows = feats.where(F.col("_phase") == phase_name)
        if model is not None:
            rows = model.transform(rows).withColumn(output, F.element_at(F.array(*[F.lit(v) for v in vocab]),
                                                                          F.col("_pred").cast("int") + 1))
        else:
            rows = rows.withColumn(output, F.lit(predicted))
        r = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(output) == F.col(label)).alias("h")).first()
        return r["n"], r["h"]

    chosen = "text_model"
    early_major = majority(("early",))
    if early_major is not None and any(counts.get(("valid", v)) for v in vocab):
        model_early = naive_bayes().fit(feats.where(F.col("_phase") == "early"))
        n, h_model = hits(None, "valid", model_early)
        _, h_major = hits(early_major, "valid")
        if h_model < h_major:
            chosen = "majority"
    train_major = majority(("early", "valid"))
    test = feats.where(F.col("_phase") == "test")
    if chosen == "text_model":
        model = naive_bayes().fit(feats.where(F.col("_phase") != "test"))
        decoded = F.element_at(F.array(*[F.lit(v) for v in vocab]), F.col("_pred").cast("int") + 1)
        scored = model.transform(test).withColumn(output, decoded)
    else:
        scored = test.withColumn(output, F.lit(train_major))
    checkpoint_dir(incidents.sparkSession)
    scored = scored.select("incident_id", output, label).checkpoint(eager=True)
    feats.unpersist()
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(output) == F.col(label)).alias("hits"),
        F.count_if(F.col(label) == F.lit(train_major)).alias("base"),
    ).first()
    n = stats["n"]
    acc = stats["hits"] / n if n else float("nan")
    base = stats["base"] / n if n else float("nan")
    log.info("%s: %s, test accuracy %.4f, majority baseline %.4f, %d test calls", label, chosen, acc, base, n)
    return TextModelRun(scored.select("incident_id", output), acc, base, chosen)
