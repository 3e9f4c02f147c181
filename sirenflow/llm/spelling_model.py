"""Log-probability of texts by partial matching: a byte-context trie over words, pretrained on the corpus.

A text is a sequence of words, each ended by a blank, and an empty word at its
end. The next byte of a word is predicted from up to ORDER bytes before it,
back to the blank before the word. If the byte never followed that context, the
model escapes to the next shorter one, where the bytes known to the longer
context are excluded. Contexts don't reach over words, so a word has one
probability wherever it stands: it is worked out once per distinct word, and
texts only add up what their words have.

The model also adapts to the text at hand. Where two words have occurred in it
before, it first expects the word that followed them last time, as surely as
such guesses have held in the text so far, and escapes to the trie if they fail.

All contexts of the corpus count, however rare. Only the longest context of each
byte is counted and shuffled, as it holds the shorter ones. Contexts are dealt out
by their last two bytes, which a context shares with all longer ones, so that each
task holds whole branches of the trie and works out every distinct byte in context
once. Words get these by a join.

Frequent words and frequent bytes in context, a fixed number of each, are known to
every task. All others, which grow with the corpus, come by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sirenflow.llm.words import mixed
from sirenflow.session import checkpoint_dir

ORDER = 6
FREQUENT = 100_000
# Bytes of text that a task splits into words at a time.
PORTION = 8_000_000


def _steps(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of each word and the blank after it: the 8 bytes up to it as a number, its word, and its place there."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    data = np.frombuffer(b" " * 8 + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    n = len(data) - 8
    gram = np.zeros(n, np.uint64)
    for back in range(8):
        gram |= data[8 - back : 8 - back + n] << np.uint64(8 * back)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(n) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return gram, word, place


def _last(gram: np.ndarray, size: int) -> np.ndarray:
    return gram & np.uint64((1 << (8 * size)) - 1)


class Level(NamedTuple):
    """Contexts of one length, sorted, and the grams (context and next byte) seen with them.

    total and kinds: bytes that followed a context, all and distinct ones;
    less: how many followed the next shorter context that also followed this one.
    """

    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    less: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def build_trie(grams: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Levels by context length, from sorted grams and their counts."""
    trie: list[Level] = []
    for length in range(ORDER + 1):
        keys, counts = grams.get(length, (np.empty(0, np.uint64), np.empty(0)))
        contexts, place = np.unique(keys >> np.uint64(8), return_inverse=True)
        less = np.zeros(len(contexts))
        if length and len(keys):
            at, known = _find(trie[-1].grams, _last(keys, length))
            less = np.bincount(place, np.where(known, trie[-1].counts[at], 0), len(contexts))
        total, kinds = np.bincount(place, counts, len(contexts)), np.bincount(place, minlength=len(contexts))
        trie.append(Level(contexts, total, kinds, less, keys, counts))
    return trie


def spelling_scores(trie: list[Level], words: list[bytes]) -> np.ndarray:
    """log10 probability of each word and the blank after it."""
    gram, word, place = _steps(words)
    return np.bincount(word, byte_scores(trie, gram, place + 1), len(words))


def byte_scores(trie: list[Level], gram: np.ndarray, before: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each gram, after as many bytes as `before` says, or ORDER."""
    logs = np.zeros(len(gram))
    # Bytes still to be predicted; what the context before has excluded: occurrences and kinds.
    open_, gone, gone_kinds = np.arange(len(gram)), np.zeros(len(gram)), np.zeros(len(gram))
    for length in range(ORDER, -1, -1):
        level = trie[length]
        reach = before[open_] >= length
        at, known = _find(level.contexts, _last(gram[open_] >> np.uint64(8), length))
        known &= reach
        total = np.where(known, level.total[at] - gone[open_], 0) if len(level.contexts) else np.zeros(len(open_))
        kinds = np.where(known, level.kinds[at] - gone_kinds[open_], 0) if len(level.contexts) else np.zeros(len(open_))
        spot, seen = _find(level.grams, _last(gram[open_], length + 1))
        seen &= known
        useful = kinds > 0
        # A new byte is as likely as there are kinds of bytes.
        share = np.where(seen, level.counts[spot] if len(level.grams) else 0, kinds)
        logs[open_[useful]] += np.log10(share[useful] / (total + kinds)[useful])
        gone[open_] = np.where(known, level.less[at] if len(level.contexts) else 0, 0)
        gone_kinds[open_] = np.where(known, level.kinds[at] if len(level.contexts) else 0, 0)
        left = ~seen
        open_ = open_[left]
    logs[open_] -= np.log10(np.maximum(256 - gone_kinds[open_], 1))
    return logs


def guesses(words: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words the two before them in their text gave away, and the log10 probability of each outcome.

    `words` are those of whole texts, one after the other, as numbers from 0;
    `place` is each word's place in its text.
    """
    late = np.flatnonzero(place >= 2)
    context = words[late - 2].astype(np.int64) * (words.max(initial=0) + 1) + words[late - 1]
    order = np.argsort(context, kind="stable")
    context, order = context[order], late[order]
    start = order - place[order]
    again = np.flatnonzero((context[1:] == context[:-1]) & (start[1:] == start[:-1]))
    now, last = order[again + 1], order[again]
    tried, right = np.zeros(len(words), bool), np.zeros(len(words), bool)
    tried[now], right[now] = True, words[now] == words[last]
    # Guesses and right ones before each that is made, in its text.
    now = np.flatnonzero(tried)
    start = now - place[now]
    made, held = (np.concatenate([[0], np.cumsum(x)]) for x in (tried, right))
    chance = (held[now] - held[start] + 0.5) / (made[now] - made[start] + 1.0)
    logs = np.zeros(len(words))
    logs[now] = np.log10(np.where(right[now], chance, 1 - chance))
    return right, logs


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in portions of about PORTION bytes of text; longer texts stay whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of texts, A-Z lower-cased; the words of all texts as places among these; how many each text has.

    An empty word ends each text.
    """
    # With a blank at its end and none at its start, a text splits into its words and an empty one.
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.string()), ""), "", " ")
    split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(ended)))
    words = split.flatten().dictionary_encode()
    return words.dictionary.cast(pa.binary()), words.indices.to_numpy(), pc.list_value_length(split).to_numpy()


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words)).view(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in rows with `learn`, also 0. An empty word ends each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            words, at, sizes = _split(batch.column("text"))
            learnt = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), sizes)
            n = np.bincount(at[learnt], minlength=len(words))
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

    return docs.select("text", "learn").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _code(gram: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """A context of `length` bytes and the byte after it as one number."""
    length = np.asarray(length, np.uint64)
    return (gram & ((np.uint64(1) << (np.uint64(8) * (length + np.uint64(1)))) - np.uint64(1))) | (length << np.uint64(56))


def _codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word, and the blank after it, in its longest context; and the word's number."""
    gram, word, place = _steps(words)
    return _code(gram, np.minimum(place + 1, ORDER)), word


def gram_counts(words: DataFrame) -> DataFrame:
    """(code, n, uses): bytes of `words` (word, n) in their longest contexts.

    n: how often each occurs in the learnt texts, also 0; uses: how often in distinct words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, word = _codes(batch.column("word").to_pylist())
            codes, at, uses = np.unique(codes, return_inverse=True, return_counts=True)
            n = np.bincount(at, batch.column("n").to_numpy()[word], len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n), pa.array(uses)], ["code", "n", "uses"])

    counted = words.mapInArrow(count, "code long, n long, uses long")
    return counted.groupBy("code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _shortened(codes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Grams with contexts of `length` bytes, sorted, and their counts, from codes with at least such contexts."""
    reach = codes >> np.uint64(56) >= length
    grams, at = np.unique(_last(codes[reach], length + 1), return_inverse=True)
    return grams, np.bincount(at, counts[reach], len(grams))


def gram_scores(grams: DataFrame) -> DataFrame:
    """(code, uses, score): log10 probability of the last byte of each gram that holds all a word tells about that byte."""
    # Contexts of one byte, which hold those of none: 65,536 rows at most.
    pair = F.col("code").bitwiseAND(0xFFFF).bitwiseOR(1 << 56)
    short = grams.where("n > 0").groupBy(pair.alias("code")).agg(F.sum("n").alias("n")).toArrow()
    short = short["code"].to_numpy().view(np.uint64), short["n"].to_numpy()
    short = grams.sparkSession.sparkContext.broadcast({length: _shortened(*short, length) for length in range(2)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("code", pa.int64()), ("n", pa.int64()), ("uses", pa.int64())]))
        codes, n, uses = (table[c].to_numpy() for c in table.column_names)
        codes, learnt = codes.view(np.uint64), n > 0
        trie = build_trie(short.value | {length: _shortened(codes[learnt], n[learnt], length) for length in range(2, ORDER + 1)})
        for i in range(0, len(codes), 100_000):
            part = codes[i : i + 100_000]
            scores = byte_scores(trie, part, (part >> np.uint64(56)).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.view(np.int64)), pa.array(uses[i : i + 100_000]), pa.array(scores)], ["code", "uses", "score"]
            )

    branch = F.shiftright("code", 8).bitwiseAND(0xFFFF)
    return grams.select("code", "n", "uses").repartition(branch).mapInArrow(score, "code long, uses long, score double")


def word_scores(words: DataFrame) -> DataFrame:
    """`words` (word, n) with a hash as key, and the log10 probability of each word and the blank after it as score."""
    # The first two bytes of words are few, and most words share them: 65,792 rows at most, all taken as frequent.
    early = F.col("code") < 3 << 56
    # Whole millionths take half the room of doubles when shuffled.
    millionths = F.round(F.col("score") * 1_000_000).cast("long")
    score = F.when(early, F.col("score")).otherwise(millionths / 1_000_000)
    scores = gram_scores(gram_counts(words).checkpoint()).checkpoint()
    top = scores.orderBy(early.desc(), F.desc("uses"), "code").limit(FREQUENT).select("code", score.alias("score")).toArrow().sort_by("code")
    frequent = words.sparkSession.sparkContext.broadcast((top["code"].to_numpy().view(np.uint64), top["score"].to_numpy()))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per word, the sum over frequent grams."""
        for batch in batches:
            words = batch.column("word")
            codes, word = _codes(words.to_pylist())
            at, known = _find(frequent.value[0], codes)
            begun = np.bincount(word[known], frequent.value[1][at[known]], len(words))
            yield pa.RecordBatch.from_arrays(
                [words, pa.array(word_keys(words)), batch.column("n"), pa.array(begun)], ["word", "key", "n", "begun"]
            )

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per word and other gram."""
        for batch in batches:
            codes, word = _codes(batch.column("word").to_pylist())
            other = ~_find(frequent.value[0], codes)[1]
            keys = word_keys(batch.column("word"))[word[other]]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(codes[other].view(np.int64))], ["key", "code"])

    others = words.mapInArrow(go_on, "key long, code long").join(scores.select("code", "score"), "code")
    rest = others.groupBy("key").agg((F.sum(millionths) / 1_000_000).alias("rest"))
    return words.mapInArrow(begin, "word binary, key long, n long, begun double").join(rest, "key", "left").select(
        "word", "key", "n", (F.col("begun") + F.coalesce("rest", F.lit(0.0))).alias("score")
    )


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text), learnt from the rows where `learn` is true.

    Words are A-Z lower-cased; each text has one more token, its end, so a null
    or empty text has just that. Returns doc_id, n_tokens, n_known (tokens that
    occur in the learnt texts), train_tokens, base_score (log10 probability by
    word counts plus one) and score (log10 probability by this model). Repeated
    rows are scored alike. If nothing is learnt, all bytes are equally likely.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("text_id"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    counted = word_counts(texts).checkpoint()
    scored = word_scores(counted).checkpoint()
    total, kinds = scored.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    total = total or 0
    top = scored.orderBy(F.desc("n"), "word").limit(FREQUENT).select(
        "word", (F.col("n") > 0).cast("double"), F.log10(F.col("n") + 1), "score"
    ).toArrow()
    frequent = spark.sparkContext.broadcast((top["word"].cast(pa.binary()).combine_chunks(), np.array([c.to_numpy() for c in top.columns[1:]])))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text, one row of the sums over frequent words, and one row per other word."""
        done = 0
        for batch in _portions(batches):
            words, at, sizes = _split(batch.column("text"))
            text = np.repeat(np.arange(len(sizes)), sizes)
            right, guessed = guesses(at, np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
            place = pc.index_in(words, value_set=frequent.value[0])
            rare = place.is_null().to_numpy(zero_copy_only=False)
            known, base, spelling = np.where(rare, 0, frequent.value[1][:, place.fill_null(0).to_numpy()])
            keys = np.zeros(len(words), np.int64)
            keys[rare] = word_keys(words.filter(pa.array(rare)))
            other = np.flatnonzero(rare[at])
            # The rows of sums meet no word, and shouldn't meet each other in one task.
            own = mixed(np.arange(done, done + len(sizes), dtype=np.uint64)).view(np.int64)
            done += len(sizes)
            score = np.where(right, 0, spelling[at]) + guessed
            sums = [sizes, *(np.bincount(text, v, len(sizes)) for v in (known[at], base[at], score))]
            rows = pa.array(np.concatenate([np.arange(len(sizes)), text[other]]))
            is_sum = np.arange(len(rows)) < len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_id").take(rows), pa.array(np.concatenate([own, keys[at[other]]])),
                 pa.array(is_sum), pa.array(np.concatenate([np.zeros(len(sizes), bool), ~right[other]])),
                 *(pa.array(np.concatenate([v, np.zeros(len(other))])) for v in sums)],
                ["doc_id", "text_id", "key", "sums", "spelt", "n_tokens", "n_known", "base", "score"],
            )

    schema = "doc_id long, text_id int, key long, sums boolean, spelt boolean, n_tokens double, n_known double, base double, score double"
    parts = texts.select("doc_id", "text_id", "text").mapInArrow(add_up, schema)
    rare = scored.select("key", "n", F.col("score").alias("spelling"))
    joined = parts.join(rare, "key", "left")
    other = ~F.col("sums")
    sums = joined.groupBy("doc_id", "text_id").agg(
        F.count_if("sums").alias("rows"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(other & (F.col("n") > 0), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(other, F.log10(F.col("n") + 1)).otherwise(0)).alias("base"),
        F.sum(F.col("score") + F.when(F.col("spelt"), F.col("spelling")).otherwise(0)).alias("score"),
    )
    # Repeated rows were added up together.
    each = sums.withColumn("row", F.explode(F.array_repeat(F.lit(1), F.col("rows").cast("int"))))
    tokens = F.col("n_tokens") / F.col("rows")
    return each.select(
        "doc_id",
        F.round(tokens).cast("long").alias("n_tokens"),
        F.round(F.col("n_known") / F.col("rows")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows") - tokens * F.lit(float(np.log10(total + kinds + 1)))).alias("base_score"),
        (F.col("score") / F.col("rows")).alias("score"),
    )
