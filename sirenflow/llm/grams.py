"""Hashed character n-grams of texts (on UTF-8 bytes, A-Z lower-cased) and bounded samples of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_grams(text: bytes | None, lengths: tuple[int, ...], bits: int) -> list[np.ndarray]:
    """For each of the ascending `lengths` (up to 7 bytes), the grams in text order as numbers below 2**bits."""
    data = np.frombuffer(b" " + (text or b"").lower() + b" ", np.uint8)
    found, gram = [], data.astype(np.uint64)
    for n in range(2, lengths[-1] + 1):
        gram = (gram[:-1] << np.uint64(8)) | data[n - 1 :]
        if n in lengths:
            # A length of its own for each n keeps, say, "\0ab" and "ab" apart.
            key = (gram + np.uint64(n << 56)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((key >> np.uint64(64 - bits)).astype(np.int32))
        if len(gram) < 2:
            break
    return found


def labelled_sample(labels: DataFrame, label: Column, rows: int) -> DataFrame:
    """(doc_id, label) of at most `rows` labelled rows for each label, the same ones each time; null labels are left out.

    The result is small, as long as labels are few, and marked for broadcasting.
    """
    named = labels.select(F.col("doc_id").cast("long"), label.alias("label")).where("label is not null and doc_id is not null")
    parts = [
        named.where(F.col("label") == r["label"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        for r in named.select("label").distinct().collect()
    ]
    sample = named.limit(0)
    for part in parts:
        sample = sample.union(part)
    return F.broadcast(sample.dropDuplicates(["doc_id"]))
