"""Groups of near-identical texts: MinHash bands find candidates, full shingle sets confirm them.

1. Each text becomes its set of distinct word windows ("shingles"). Texts with
   equal sets are one node from here on, so thousands of exact copies cost one.
2. 512 minima of universal hashes make 64 bands of 8. Sets of similarity 0.85
   share no band with probability 1e-9 (0.8: 1e-5); sets of similarity 0.1
   share one with probability 1e-6.
3. Nodes that share a band, directly or through others, form a loose group.
   Only there can links exist, and only its texts are read again.
4. Loose groups are compared in tiles of bounded size. Signatures rule pairs out
   first; the rest are confirmed on their full sets, until all texts of a tile
   are connected or every pair between components has been ruled out. A tile
   returns at most one link per text.
5. Large groups take two passes: all texts against one tile of the group, then
   only the texts that have not joined its main component against all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.components import connected_components
from sirenflow.llm.words import WindowHashes, WordHashes, mixed, shingles
from sirenflow.session import checkpoint_dir

BANDS, ROWS = 64, 8
SIGNATURE = 256
# A tile holds at most about so many texts, and shingles, of either side.
TILE_TEXTS, TILE_SHINGLES = 1024, 1_000_000

_SKETCH = "doc_id long, id long, n_shingles long, node long, bands array<long>, signature binary"
_random = np.random.default_rng(20240229)
_A = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None] | np.uint32(1)
_B = _random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None]
_C = _random.integers(0, 1 << 63, ROWS, np.uint64) | np.uint64(1)


def minima(sets: np.ndarray) -> np.ndarray:
    """The least value of a*x+b modulo 2^32 over the set, for each of the hash functions."""
    x = (sets >> np.uint64(32)).astype(np.uint32)
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 2048):
        np.minimum(low, (_A * x[i : i + 2048] + _B).min(axis=1), out=low)
    return low


def _node(sets: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(sets.tobytes(), digest_size=8).digest(), "little", signed=True)


def _id() -> Column:
    """What a row is joined by: its doc_id, or a digest of its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id")


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of `docs`: `_id`, set size, a digest of the set, band hashes and a signature; the last three null if it is empty."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, windows = WordHashes(), WindowHashes(shingle_words)
        for batch in batches:
            sizes, nodes, bands, signatures = [], [], [], []
            for text in batch.column("text"):
                sets = shingles(ids.of((text.as_py() or b"").lower().split()), windows)
                sizes.append(len(sets))
                if not len(sets):
                    nodes.append(None), bands.append(None), signatures.append(None)
                    continue
                low = minima(sets)
                nodes.append(_node(sets))
                keys = (low.reshape(BANDS, ROWS).astype(np.uint64) * _C).sum(axis=1, dtype=np.uint64)
                bands.append(mixed(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                signatures.append(low[:SIGNATURE].astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "id", "n_shingles", "node", "bands", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), _id(), F.col("text").cast("binary")).mapInArrow(sketch, _SKETCH)


def _links(similarity: float, shingle_words: int):
    """Function of one tile: (id, node, component, signature, text) rows to confirmed links between components."""
    slack = 5 * (similarity * (1 - similarity) / SIGNATURE) ** 0.5

    def links(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates(["id", "text"]).sort_values("id")
        ids, windows, made = WordHashes(), WindowHashes(shingle_words), []
        sets = [shingles(ids.of((t or b"").lower().split()), windows) for t in tile["text"]]
        # Another text under the same doc_id is another node.
        own = [i for i, node in enumerate(tile["node"]) if _node(sets[i]) == node]
        tile, sets = tile.iloc[own], [sets[i] for i in own]
        nodes, sizes = tile["id"].to_numpy(), np.array([len(s) for s in sets])
        group = np.unique(tile["component"].to_numpy(), return_inverse=True)[1]
        signatures = np.frombuffer(b"".join(tile["signature"]), np.uint8).reshape(-1, SIGNATURE)
        for i in range(len(nodes) - 1):
            rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
            if not len(rest):
                continue
            small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
            rest = rest[small >= similarity * large - 1e-9]
            alike = (signatures[rest] == signatures[i]).mean(axis=1)
            order = np.argsort(-alike, kind="stable")
            for j in rest[order[: np.count_nonzero(alike >= similarity - slack)]]:
                if group[j] == group[i]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common >= similarity * (sizes[i] + sizes[j] - common) - 1e-9:
                    made.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(made, columns=["a", "b"], dtype="int64")

    return links


def near_copies(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of `docs` (columns doc_id, text).

    Texts are linked if their sets of distinct `shingle_words`-word windows,
    A-Z lower-cased, have a Jaccard similarity of at least `similarity`.
    component_id is the smallest doc_id reachable by links, and kept marks it.
    A text with fewer words is one window of all its words; one without words,
    or null, has none, and is linked with nothing. Rows that share a doc_id
    are one document: repeated rows are all kept or all dropped. Rows without a
    doc_id link others as any text does. They are kept only where no row of
    their group has a doc_id, and its component_id is null.
    """
    checkpoint_dir(docs.sparkSession)
    sketch = sketches(docs, shingle_words).checkpoint()
    # A row with a doc_id stands for its equals, if there is one.
    first = F.min(F.struct(F.col("doc_id").isNull(), "id", "doc_id", "n_shingles", "bands", "signature"))
    nodes = sketch.where("node is not null").groupBy("node").agg(first.alias("first")).select(
        "node", "first.id", "first.doc_id", "first.n_shingles", "first.bands", "first.signature"
    ).checkpoint()

    links = _confirmed(docs, nodes.drop("doc_id"), _loose_groups(nodes), similarity, shingle_words)
    components = connected_components(links).withColumnRenamed("node", "id")
    named = nodes.select("node", "id", "doc_id").join(components, "id", "left").select(
        "node", "doc_id", F.coalesce("component", "id").alias("component")
    ).checkpoint()
    # Where texts without a doc_id take part, the smallest id may be a digest.
    unnamed = named.where("doc_id is null").select("component").distinct()
    smallest = named.join(unnamed, "component", "left_semi").groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.lit(True).alias("mixed")
    ).checkpoint()
    named = named.join(smallest, "component", "left").select(
        "node", F.when(F.col("mixed"), F.col("smallest")).otherwise(F.col("component")).alias("component_id")
    ).checkpoint()
    component = F.coalesce("component_id", "doc_id")
    return sketch.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _loose_groups(nodes: DataFrame) -> DataFrame:
    """(id, loose): nodes connected by shared bands. Nodes that share none are left out."""
    banded = nodes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    stars = banded.join(shared.select("band", "low").checkpoint(), "band").select(F.col("low").alias("a"), F.col("id").alias("b"))
    return connected_components(stars).select(F.col("node").alias("id"), F.col("component").alias("loose"))


def _confirmed(docs: DataFrame, nodes: DataFrame, loose: DataFrame, similarity: float, shingle_words: int) -> DataFrame:
    """Links (a, b) that connect whatever is linked within each loose group."""
    confirm, zero = _links(similarity, shingle_words), F.lit(0).cast("long")
    members = loose.join(nodes.drop("bands"), "id").checkpoint()
    named = docs.where("doc_id is not null").select(_id(), F.col("text").cast("binary"))
    # Any number of equal texts without a doc_id share one id.
    texts = named.union(docs.where("doc_id is null").select(_id(), F.col("text").cast("binary")).dropDuplicates(["id"]))
    texts = members.select("id", "node", "signature").join(texts, "id").checkpoint()

    def compare(placed: DataFrame) -> DataFrame:
        tiles = placed.select("loose", "x", "y", "id", "component").join(texts, "id")
        return tiles.groupBy("loose", "x", "y").applyInPandas(confirm, "a long, b long").checkpoint()

    def upto(n: str):
        return F.explode(F.sequence(zero, F.col(n) - 1))

    sizes = members.groupBy("loose").agg(_tiles().alias("tiles")).checkpoint()
    members = members.select("id", "loose", "n_shingles").join(sizes, "loose").withColumn(
        "x", F.pmod(F.xxhash64("id"), "tiles")
    ).checkpoint()
    # The first tile of a group meets each of the others.
    first = members.where("x > 0").union(members.where("x = 0").withColumn("x", upto("tiles")))
    links = compare(first.withColumns({"y": zero, "component": F.col("id")}))

    # In groups of several tiles, what has not joined the main component meets all others.
    found = connected_components(links).withColumnRenamed("node", "id")
    large = members.where("tiles > 1").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    large = large.checkpoint()
    main = large.groupBy("loose", "component").agg(F.count("*").alias("n")).groupBy("loose").agg(
        F.max(F.struct("n", "component"))["component"].alias("main")
    ).checkpoint()
    apart = large.join(main, "loose").where("component <> main").drop("main").checkpoint()
    parts = apart.groupBy("loose").agg(_tiles().alias("parts")).checkpoint()
    others = large.join(parts, "loose").withColumn("y", upto("parts"))
    apart = apart.join(parts, "loose").withColumns({"y": F.pmod(F.xxhash64("id"), "parts"), "x": upto("tiles")})
    return links.union(compare(others.unionByName(apart)))


def _tiles():
    """Number of tiles for the rows of a group: their sides grow with the root of its size, up to a fixed size."""
    n = F.count("*")
    side = F.least(F.lit(TILE_TEXTS), F.greatest(F.lit(64), 2 * F.sqrt(n)))
    return F.greatest(F.ceil(n / side), F.ceil(F.sum("n_shingles") / TILE_SHINGLES)).cast("long")
