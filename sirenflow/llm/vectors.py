"""Near-duplicate vectors by an exact range join in a metric space.

On unit vectors, a cosine of at least c is a distance of at most r = sqrt(2 - 2c).
Each vector belongs to the cell of its nearest pivot and is stored once, in a
block of its cell. Any two blocks meet in one task, which reads them where they
are stored: nothing is copied for a comparison, so that disk grows with the
vectors, not with their pairs. Of two cells, only vectors at most r from the
border between them can be linked, by the triangle inequality. Equal vectors are
one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.components import connected_components
from sirenflow.session import checkpoint_dir

# Vectors a cell should own, up to a fixed number of pivots, and vectors of a block.
CELL, MAX_PIVOTS, SIDE = 2500, 256, 5000
# Blocks on either side of a task, and parts that few blocks are dealt to.
BLOCKS, LEAST_PARTS = 12, 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    # Scaled first, so that squares neither overflow nor vanish.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cell(pivots: dict[int, np.ndarray]):
    """Function of a vector column: the nearest pivot of each vector. Pivots are given by dimension."""

    @F.pandas_udf("int")
    def cell(embeddings: pd.Series) -> pd.Series:
        out = pd.Series(0, index=embeddings.index, dtype="int64")
        for dimension, rows in embeddings.groupby(embeddings.str.len()):
            out[rows.index] = (_unit(np.stack(rows.to_list())) @ pivots[dimension].T).argmax(axis=1)
        return out

    return cell


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for the vectors of a block."""
    first = rows.iloc[0]
    return pd.DataFrame({
        "d": [first["d"]], "cell": [first["cell"]], "part": [first["part"]], "ids": [rows["id"].to_numpy("int64").tobytes()],
        "n": [rows["n"].to_numpy("int64").tobytes()], "vectors": [np.stack(rows["embedding"].to_list()).tobytes()],
    })


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same ids: from each id to the smallest that it is connected with."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if (new == label).all():
            return ids, ids[label]
        label = new


def _merged(found: np.ndarray) -> np.ndarray:
    """Counts and links (a, b, n) with at most one of each for a vector."""
    a, b, n = found
    ids, place = np.unique(a[n > 0], return_inverse=True)
    counts = np.zeros(len(ids), "int64")
    np.add.at(counts, place, n[n > 0])
    node, low = _stars(a[a != b], b[a != b])
    node, low = node[node != low], low[node != low]
    return np.stack([np.concatenate(c) for c in ((ids, node), (ids, low), (counts, np.zeros(len(node), "int64")))])


def _compare(pivots: dict[int, np.ndarray], similarity: float, kind: str):
    """Function of pairs of blocks: link counts (a = b) of their vectors, and links that connect all that is linked."""
    radius = (2 - 2 * similarity) ** 0.5

    def block(pair, side: str, other: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, copies and unit vectors of a block, without those too far from the other's cell."""
        ids, n = (np.frombuffer(pair[f"{side}_{c}"], "int64") for c in ("ids", "n"))
        vectors = _unit(np.frombuffer(pair[f"{side}_vectors"], kind).reshape(len(ids), -1))
        own, far = (pivots[pair["a_d"]][pair[f"{s}_cell"]] for s in (side, other))
        # The distance to the plane halfway between both pivots: (a^2 - b^2) / (2 * their distance).
        near = vectors @ (own - far) <= np.linalg.norm(own - far) * radius + 1e-9
        return ids[near], n[near], vectors[near]

    def links(pair) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        (a, a_n, left), (b, b_n, right) = block(pair, "a", "b"), block(pair, "b", "a")
        same = (pair["a_cell"], pair["a_part"]) == (pair["b_cell"], pair["b_part"])
        # Single precision rules out most pairs; its error is below this margin.
        least = similarity - 1e-6 - 1.2e-7 * left.shape[1]
        rough_left, rough_right = left.astype("float32"), right.astype("float32").T
        for i in range(0, len(a), 128):
            maybe = rough_left[i : i + 128] @ rough_right >= least
            if not maybe.any():
                continue
            x, y = i + np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
            linked = left[x] @ right[y].T >= similarity
            if same:
                linked &= x[:, None] != y
            else:
                yield b[y], b[y], a_n[x] @ linked
            yield a[x], a[x], linked @ b_n[y]
            p, q = np.nonzero(linked)
            ids, low = _stars(a[x[p]], b[y[q]])
            yield ids, low, np.zeros(len(ids), "int64")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((3, 0), "int64")
        for batch in batches:
            for pair in batch.to_dict("records"):
                if new := [np.stack(link) for link in links(pair)]:
                    found = _merged(np.concatenate([found, *new], axis=1))
        yield pd.DataFrame(dict(zip("abn", found)))

    return compare


def near_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of `vectors` (columns vec_id, embedding).

    Two vectors of one dimension are linked if their cosine, in double
    precision, is at least `similarity` (above 0). n_links counts the other
    vectors linked directly, component_id is the smallest vec_id reachable, and
    kept marks it. Vectors that are null, empty, zero, or hold nulls or numbers
    that aren't finite are linked with nothing. Repeated rows are vectors of
    their own that are linked.
    """
    checkpoint_dir(vectors.sparkSession)
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col("vec_id").cast("long"), x if single else x.cast("array<double>")).withColumn(
        "embedding", F.when(sound, x)
    )
    distinct = rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n")
    ).checkpoint()

    sizes = {r["d"]: r["count"] for r in distinct.groupBy(F.size("embedding").alias("d")).count().collect()}
    pivots = {}
    for d, n in sizes.items():
        chosen = distinct.where(F.size("embedding") == d).orderBy(F.xxhash64("embedding"), "id")
        chosen = chosen.limit(min(MAX_PIVOTS, n // CELL + 1)).select("embedding").toPandas()["embedding"]
        pivots[d] = _unit(np.stack(chosen.to_list()))
    placed = distinct.withColumns({"d": F.size("embedding"), "cell": _cell(pivots)("embedding")})

    # Rows per cell: at most MAX_PIVOTS for each dimension.
    parts = placed.groupBy("d", "cell").agg(F.ceil(F.count("*") / SIDE).cast("int").alias("parts")).checkpoint()
    count = parts.agg(F.sum("parts")).first()[0] or 0
    part = F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part")
    # The tasks that compare are the square of this number.
    held = max(1, min(count, LEAST_PARTS), count // BLOCKS)
    dealt = placed.join(F.broadcast(parts), ["d", "cell"]).select("d", "cell", part, "id", "n", "embedding").repartition(held, "d", "cell", "part")
    blocks = dealt.groupBy("d", "cell", "part").applyInPandas(_pack, "d int, cell int, part int, ids binary, n binary, vectors binary").checkpoint().coalesce(held)

    left, right = (blocks.select([F.col(c).alias(f"{side}_{c}") for c in blocks.columns]) for side in "ab")
    once = (F.col("a_d") == F.col("b_d")) & (F.struct("a_cell", "a_part") <= F.struct("b_cell", "b_part"))
    # Never broadcast: a task reads its blocks from where they are stored.
    pairs = left.join(right.hint("shuffle_replicate_nl"), once)
    found = pairs.mapInPandas(_compare(pivots, similarity, "float32" if single else "float64"), "a long, b long, n long").checkpoint()

    counts = found.where("a = b").groupBy("a").agg(F.sum("n").alias("links"))
    components = connected_components(found.select("a", "b"))

    def key(embedding) -> list:
        """128 bits that tell vectors apart, so that the vectors themselves aren't shuffled again."""
        return [F.xxhash64(embedding).alias("key"), F.xxhash64(F.lit(1), embedding).alias("key2")]

    # Copies of a vector are linked with it, too.
    known = distinct.select("id", "n", *key(x)).join(counts, F.col("id") == F.col("a"), "left").join(
        components, F.col("id") == F.col("node"), "left"
    ).select(
        "key", "key2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    ).checkpoint()
    keys = [F.when(x.isNotNull(), k).alias(name) for k, name in zip(key(x), ("key", "key2"))]
    return rows.select("vec_id", *keys).join(known, ["key", "key2"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
