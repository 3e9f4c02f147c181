"""Removal of passages that occur more than once anywhere in a corpus.

Comparing every window of every text would shuffle one row per word. Instead,
short anchor windows are hashed at the positions of a difference cover only:
residues modulo a period, chosen so that any two positions have a common shift,
less than the period, that takes both to covered residues. So two equal long
windows always hold an equal anchor at the same place in both. Only where an
anchor repeats are whole windows hashed, which extends the match exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from sirenflow.llm.words import WindowHashes, WordHashes, mixed
from sirenflow.session import checkpoint_dir

# Perfect difference covers, by period: every difference modulo the period occurs among the residues.
COVERS = {31: (1, 5, 11, 24, 25, 27), 21: (3, 6, 7, 12, 14), 13: (0, 1, 3, 9), 7: (1, 2, 4), 3: (1, 2), 1: (0,)}

# What differs from row to row stands together, and what doesn't, too, so that shuffles compress better.
_PLACES = "hash long, position int, known boolean, more array<int>, text_id long, doc_id long"


def anchors(window: int) -> tuple[int, tuple[int, ...], int]:
    """Period, covered residues and anchor length for windows of `window` words: the longest period with long anchors."""
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * window)
    return period, COVERS[period], window - period + 1


def _table(doc_ids: list, text_ids: list, counts: list[int], positions: list, hashes: list) -> pa.RecordBatch:
    """One row per place, but for hashes that occur twice within the batch: these are known to repeat.

    Of those, only the first place needs to meet the places of other batches. The
    others come as one row per text that lists them in `more`, with a hash of its
    own, so that a passage found in a third of all texts doesn't meet in one task.
    """
    position, h = (np.concatenate([np.empty(0, kind), *x]) for kind, x in ((np.int32, positions), (np.uint64, hashes)))
    _, first, inverse, n = np.unique(h, return_index=True, return_inverse=True, return_counts=True)
    known = n[inverse] > 1
    later = known.copy()
    later[first] = False
    text = np.repeat(np.arange(len(counts)), counts)
    listed = np.bincount(text[later], minlength=len(counts))
    having, single = np.flatnonzero(listed), np.flatnonzero(~later)
    rows = np.concatenate([text[single], having])
    doc_id, text_id = (np.array(x, np.int64)[rows] for x in (doc_ids, text_ids))
    own = mixed((text_id * 31 + doc_id)[len(single) :].astype(np.uint64))
    is_list = np.arange(len(rows)) >= len(single)
    ends = np.concatenate([np.zeros(len(single) + 1, np.int32), np.cumsum(listed[having], dtype=np.int32)])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(h[single], own).view(np.int64)),
         pa.array(np.append(position[single], np.zeros(len(having), np.int32)), mask=is_list),
         pa.array(np.append(known[single], np.ones(len(having), bool))),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(position[later]), mask=pa.array(~is_list)),
         pa.array(text_id), pa.array(doc_id)],
        ["hash", "position", "known", "more", "text_id", "doc_id"],
    )


def _repeated(places: DataFrame) -> DataFrame:
    """The places whose hash occurs elsewhere too, as arrays of positions per text."""
    twice = F.count("*").over(Window.partitionBy("hash")) > 1
    # Neither list takes nulls in.
    found = F.concat(F.collect_list("position"), F.flatten(F.collect_list("more")))
    return (
        places.withColumn("known", F.col("known") | twice).where("known")
        .groupBy("doc_id", "text_id").agg(found.alias("positions"))
    )


def _base(docs: DataFrame) -> DataFrame:
    """Per row: a digest of the text, its number of words, and the SHA-256 of its words joined by one blank."""

    def base(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(t.as_py() or b"").split() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), batch.column("unnamed"), pa.array(map(len, words), pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string())],
                ["doc_id", "text_id", "unnamed", "n_words", "words_sha256"],
            )

    return docs.mapInArrow(base, "doc_id long, text_id long, unnamed boolean, n_words long, words_sha256 string")


def _anchor_places(docs: DataFrame, window: int) -> DataFrame:
    period, cover, length = anchors(window)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashed = WordHashes(), WindowHashes(length)
        for batch in batches:
            doc_ids, text_ids, counts, positions, hashes = [], [], [], [], []
            for doc_id, text_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_id", "text"))):
                words = (text or b"").split()
                if len(words) < window:
                    continue
                all_hashes = hashed(ids.of(words))
                at = np.concatenate([np.arange(r, len(all_hashes), period, dtype=np.int32) for r in cover])
                doc_ids.append(doc_id), text_ids.append(text_id), counts.append(len(at))
                positions.append(at), hashes.append(all_hashes[at])
            yield _table(doc_ids, text_ids, counts, positions, hashes)

    return docs.mapInArrow(places, _PLACES)


def _packed(text: str) -> Column:
    """A column of texts in compressed form, in which they are shuffled and stored. Null stays null."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(ZstdCompressor(level=1).compress, na_action="ignore")

    return pack(text)


def _window_places(candidates: DataFrame, window: int) -> DataFrame:
    """Whole windows that hold a repeated anchor; texts are `_packed`."""
    period, _, _ = anchors(window)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashed, unpack = WordHashes(), WindowHashes(window), ZstdDecompressor().decompress
        for batch in batches:
            doc_ids, text_ids, counts, positions, hashes = [], [], [], [], []
            columns = (batch.column(c) for c in ("doc_id", "text_id", "text", "positions"))
            for doc_id, text_id, text, found in zip(*columns):
                all_hashes = hashed(ids.of(unpack(text.as_py()).split()))
                # Windows from `period - 1` words before an anchor up to the anchor itself.
                at = np.flatnonzero(_covered(len(all_hashes), found.values.to_numpy() - period + 1, period))
                doc_ids.append(doc_id.as_py()), text_ids.append(text_id.as_py()), counts.append(len(at))
                positions.append(at.astype(np.int32)), hashes.append(all_hashes[at])
            yield _table(doc_ids, text_ids, counts, positions, hashes)

    return candidates.mapInArrow(places, _PLACES)


def _covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of n places lie in one of the stretches of `length` from `starts` on."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.clip(starts, 0, n), 1)
    np.add.at(change, np.clip(starts + length, 0, n), -1)
    return np.cumsum(change[:n]) > 0


def _cut(candidates: DataFrame, window: int) -> DataFrame:
    """Texts of `candidates` (`_packed`) without the words covered by the windows that start at `positions`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = ZstdDecompressor().decompress
        for batch in batches:
            removed, texts, digests = [], [], []
            for text, found in zip(batch.column("text"), batch.column("positions")):
                text = unpack(text.as_py())
                words = text.split()
                gone = _covered(len(words), found.values.to_numpy(), window)
                kept, rest, at = [], [], 0
                for word, drop in zip(words, gone.tolist()):
                    start = text.index(word, at)
                    end = start + len(word)
                    if not drop:
                        # The white space before a kept word stays with it.
                        rest.append(text[at:end])
                        kept.append(word)
                    at = end
                rest.append(text[at:])
                removed.append(int(gone.sum())), texts.append(b"".join(rest).decode())
                digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string()), pa.array(digests, pa.string())],
                ["doc_id", "text_id", "n_removed", "kept_text", "kept_sha256"],
            )

    schema = "doc_id long, text_id long, n_removed long, kept_text string, kept_sha256 string"
    return candidates.mapInArrow(cut, schema)


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """What is left of each row of `docs` (doc_id, text) without the passages that occur more than once.

    A word goes if a window of `window` consecutive words that covers it also
    starts anywhere else, in another text or the same one; all occurrences go.
    One row per document: doc_id, text_id (a digest of the text), n_words,
    n_removed, kept_text (null where nothing was removed) and kept_sha256 (of
    the kept words joined by one blank). Texts shorter than a window, empty and
    null ones stay as they are. Repeated rows are copies of each other, so they
    lose all words. Words are compared by 64-bit hashes of whole windows.
    """
    checkpoint_dir(docs.sparkSession)
    doc_id, text_id = F.col("doc_id").cast("long"), F.xxhash64("text")
    # Joins match no nulls: until the end, a row without a doc_id has 0, and the complement of its digest.
    texts = docs.select(
        F.coalesce(doc_id, F.lit(0)).alias("doc_id"),
        F.when(doc_id.isNull(), F.bitwise_not(text_id)).otherwise(text_id).alias("text_id"),
        F.col("text").cast("binary"),
        doc_id.isNull().alias("unnamed"),
    )
    base = _base(texts).checkpoint()
    texts = texts.drop("unnamed")

    # Whole copies lose every word. One of them still stands for its windows when others are compared.
    long = base.where(F.col("n_words") >= window)
    copies = long.groupBy("words_sha256").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_id")).alias("one"))
    copies = long.join(copies.where("n > 1").checkpoint(), "words_sha256").select(
        "doc_id", "text_id", (F.struct("doc_id", "text_id") != F.col("one")).alias("other")
    ).distinct().checkpoint()

    # Texts with a repeated anchor; from here on only these are read.
    found = _repeated(_anchor_places(texts, window)).join(copies.where("other"), ["doc_id", "text_id"], "left_anti")
    candidates = texts.withColumn("text", _packed("text")).join(found, ["doc_id", "text_id"]).checkpoint()
    starts = _repeated(_window_places(candidates, window))
    cut = _cut(candidates.drop("positions").join(starts, ["doc_id", "text_id"]), window).dropDuplicates(["doc_id", "text_id"])

    whole = F.col("other").isNotNull()
    return base.join(copies, ["doc_id", "text_id"], "left").join(cut, ["doc_id", "text_id"], "left").select(
        F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"),
        F.when(F.col("unnamed"), F.bitwise_not("text_id")).otherwise(F.col("text_id")).alias("text_id"),
        "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
        F.when(whole, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"),
    )
