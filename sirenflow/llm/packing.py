"""Packing of tokenized documents into training sequences of a fixed size, planned on a histogram of lengths.

Documents of one length are alike to a packer, so best-fit decreasing runs over
counts per length: at most `size` of them, whatever the number of documents.
The plan is a short list of runs of slots; documents take their slots by their
rank among the documents of the same length.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sirenflow.session import checkpoint_dir

# How byte-level BPE vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TWO_SPACES = re.compile(r"\s\s")
# Looking ahead takes memory for each character of such a run, up to a fixed limit. Each run is tried once.
_LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")


class TokenBytes:
    """Token ids of texts as little-endian unsigned 32-bit integers, for a byte-level BPE `tokenizer.json`.

    The ids are those of `tokenizers` with the settings of the file, so an added
    token in a text has its own id. They must follow the order of the merges.
    Most texts take a faster way; those with added tokens or very long white
    space are left to `tokenizers`.
    """

    def __init__(self, tokenizer: str):
        """`tokenizer`: the JSON text of the tokenizer file."""
        spec = json.loads(tokenizer)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in printable} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)
        }
        self._added = [t["content"] for t in spec.get("added_tokens", [])]
        self._whole = Tokenizer.from_str(tokenizer)
        ranks = {bytes(shown[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self._added}
        # Looking ahead matters only after two white-space characters, and is slow.
        self._encode, self._encode_plain = (
            tiktoken.Encoding("bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
            for pattern in (PATTERN, PATTERN.replace(r"\s+(?!\S)|", ""))
        )

    def of(self, text: str) -> bytes:
        spaces = _TWO_SPACES.search(text)
        if any(t in text for t in self._added) or (spaces and _LONG_SPACE.search(text)):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        encode = self._encode if spaces else self._encode_plain
        return encode(text, disallowed_special=()).tobytes()


class Run(NamedTuple):
    """Slots of the documents of one length with ranks from `rank` on: `per` in each sequence, from `offset` on."""

    length: int
    rank: int
    count: int
    per: int
    sequence: int
    offset: int


def plan_runs(counts: dict[int, int], size: int) -> list[Run]:
    """Best-fit decreasing over `counts` (documents per length, none above `size`)."""
    runs: list[Run] = []
    # Sequences alike: by free space, (first number, how many).
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)
    used = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(sequence: int, n: int, room: int, per: int) -> None:
            nonlocal rank, left
            runs.append(Run(length, rank, n * per, per, sequence, size - room))
            rank, left = rank + n * per, left - n * per
            free[room - per * length].append((sequence, n))

        for room in range(length, size + 1):
            while left and free.get(room):
                sequence, n = free[room].pop()
                per = min(room // length, left)
                taken = min(n, left // per)
                if taken < n:
                    free[room].append((sequence + taken, n - taken))
                fill(sequence, taken, room, per)
        while left:
            per = min(size // length, left)
            n = left // per
            fill(used, n, size, per)
            used += n
    return runs


def pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's tokens and `end_id`, cut to at most `size`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = TokenBytes(tokenizer), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = tokens.of(text.as_py() or "") + end
                # Only the first piece may be shorter than `size`.
                stop = (len(ids) // 4 - 1) % size + 1
                start = piece = 0
                while start < len(ids) // 4:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + size, piece + 1
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Place all `docs` (columns doc_id, text) in sequences of at most `size` tokens, without gaps.

    `tokenizer` is the JSON text of a byte-level BPE tokenizer file. One row
    per piece: doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers),
    sequence_id and offset. Each document ends with `end_id`; only documents
    longer than `size` are cut, and only their first piece may be shorter than
    `size`. A null text is an empty one: just `end_id`. Repeated rows are
    packed as often as they occur. No documents give no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    cut = pieces(docs, tokenizer, size, end_id).checkpoint()
    # At most `size` rows.
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    # Fewer than a few runs per length.
    runs = F.broadcast(spark.createDataFrame(
        plan_runs(counts, size), "length long, rank long, count long, per long, sequence long, offset long"
    ).withColumnRenamed("length", "_length"))

    # Ranks within a length, by parts of about the root of its number of documents.
    parts = F.broadcast(spark.createDataFrame(
        [(n, int(c**0.5) + 1) for n, c in counts.items()], "length long, parts int"
    ))
    key = ["length", "part"]
    dealt = cut.join(parts, "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), "parts")).drop("parts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy(key).count().select(*key, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy(key).orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = dealt.withColumn("place", F.row_number().over(within) - 1).join(first, key)
    ranked = ranked.withColumn("place", F.col("place") + F.col("first"))
    placed = ranked.join(
        runs, (F.col("length") == F.col("_length")) & (F.col("place") >= F.col("rank"))
        & (F.col("place") < F.col("rank") + F.col("count"))
    ).withColumn("nth", F.col("place") - F.col("rank"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(F.col("nth") / F.col("per"))).alias("sequence_id"),
        (F.col("offset") + F.col("nth") % F.col("per") * F.col("length")).alias("offset"),
    )
