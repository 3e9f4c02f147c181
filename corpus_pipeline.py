"""From raw documents to packed training sequences, in stages that are each stored before the next one.

A stage is a function of (spark, docs, folder). All but the last return the
columns of `docs`; `folder` holds the tables that a stage may learn from.

    spark-submit --py-files sirenflow.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.jobs import LANGUAGE_WEIGHTS, language_labels, tokenizer_json
from sirenflow.llm.mixing import mix, repeated_by_mix
from sirenflow.llm.near_copies import near_copies
from sirenflow.llm.packing import pack
from sirenflow.llm.passages import repeated_passages
from sirenflow.llm.quality import keep_good
from sirenflow.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: those whose sets of five-word shingles are 0.8 alike or more."""
    # Not all rows have a doc_id of their own.
    key = F.xxhash64("doc_id", "text")
    groups = near_copies(docs.select(key.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("_key")).agg(
        F.first("kept").alias("kept"), F.count("*").alias("n")
    ).where("n > 1 or not kept").checkpoint()
    keyed = docs.withColumn("_key", key)
    single = keyed.join(groups, "_key", "left_anti")
    # Of rows that are repeated, one stays.
    repeated = keyed.join(groups.where("kept"), "_key", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.union(repeated).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words and more that occur more than once; all documents stay."""
    cut = repeated_passages(docs.select("doc_id", "text"), window=50).where("n_removed > 0").select(
        F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), F.col("kept_text").alias("_kept")
    ).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text"))
    text = F.coalesce("_kept", "text")
    changed = {"text": text, "n_chars": F.when(F.col("_text").isNull(), F.col("n_chars")).otherwise(F.char_length(text).cast("long"))}
    return docs.join(cut, same, "left").select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def mixed_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of scarce languages repeated, so that all languages have their target shares of tokens."""
    return repeated_by_mix(mix(docs, language_labels(spark, folder), LANGUAGE_WEIGHTS))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return pack(docs, tokenizer_json(), size=1024, end_id=2)


STAGES = [
    ("quality_rules", good_documents),
    ("near_copies", one_of_each),
    ("repeated_passages", without_repeated_passages),
    ("language_mix", mixed_languages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder`; each result is stored as Parquet, and read again by the next."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
