"""The training-data operators applied to the tables of a data folder: documents, embeddings, pages, labels, conversations.

Each job takes (spark, folder), reads `<folder>/<table>.parquet` whole and returns one row per input row or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.chat import chat_texts
from sirenflow.llm.hard_negatives import hard_negatives, whole_numbers
from sirenflow.llm.host_reputation import url_parts, url_verdicts
from sirenflow.llm.main_text import main_text
from sirenflow.llm.mixing import mix
from sirenflow.llm.near_copies import near_copies
from sirenflow.llm.packing import pack
from sirenflow.llm.passages import repeated_passages
from sirenflow.llm.quality import quality_report
from sirenflow.llm.spelling_model import score_texts
from sirenflow.llm.toxicity import toxicity, train
from sirenflow.llm.vectors import near_vectors
from sirenflow.llm.whitening import whiten

# Shares of tokens that the languages of a training set should have.
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.18, "de": 0.18, "es": 0.14}
TOXIC_FROM = 0.7
# Sites that are always or never taken, whatever their reputation; the longest rule wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Names under which anyone can open a site.
URL_SUFFIXES = ("example.com", "example.net", "example.org")


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _remainder(divisor: int) -> F.Column:
    """A fixed remainder for each document, to hold some of them out of what is learnt."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, domain): the language of the documents that were labelled as good."""
    good = _read(spark, folder, "labels").where("quality = 1").select("doc_id")
    return _read(spark, folder, "documents").select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a similarity of 0.85 or more."""
    return near_copies(_read(spark, folder, "documents"), shingle_words=3, similarity=0.85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality_report(_read(spark, folder, "documents"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(_read(spark, folder, "embeddings"), similarity=0.95)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return pack(_read(spark, folder, "documents"), tokenizer_json(), size=1024, end_id=2)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words and more that occur elsewhere, too."""
    return repeated_passages(_read(spark, folder, "documents"), window=35).drop("text_id", "kept_text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a third of the labels is held out of training."""
    docs, held_out = _read(spark, folder, "documents"), _remainder(3) == 1
    model = train(docs, _read(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model)(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return main_text(_read(spark, folder, "pages"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of each document; a seventh of the documents is held out of training."""
    held_out = _remainder(7) == 2
    return score_texts(_read(spark, folder, "documents"), ~held_out).withColumn("held_out", held_out)


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should occur for the languages to have their target shares of tokens."""
    mixed = mix(_read(spark, folder, "documents"), language_labels(spark, folder), LANGUAGE_WEIGHTS)
    return mixed.select("doc_id", "mix.*")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations with a legal order of turns, as chat text."""
    return chat_texts(_read(spark, folder, "conversations"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five best positives.

    A seventh of the vectors is first given the next label, so that some wrong
    labels are close to each anchor.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _read(spark, folder, "embeddings").select("vec_id", moved.alias("label"), whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked.

    A page shows the document whose number ends its path. Pages whose document
    was labelled as toxic or of low quality are bad ones.
    """
    pages = _read(spark, folder, "pages")
    host, path = url_parts(F.col("url"))
    shown = pages.select(host.alias("host"), F.regexp_extract(path, r"/(\d{1,18})(?:\.html|/)?$", 1).try_cast("long").alias("doc_id"))
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    labels = _read(spark, folder, "labels").select("doc_id", bad.alias("bad"))
    return url_verdicts(pages, shown.join(labels, "doc_id").select("host", "bad"), URL_RULES, suffixes=URL_SUFFIXES)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their four strongest components, whitened.

    Deviations grow with the square of the number of vectors; those over 64 bits are null here, but not in `whiten`.
    """
    rows = _read(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return whiten(rows, components=4).withColumn("deviation", F.col("deviation").try_cast("long"))
