"""Operators on documents against plain-Python versions. All texts are made up for the tests."""

import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sirenflow.llm import packing, spelling_model
from sirenflow.llm.components import connected_components
from sirenflow.llm.jobs import tokenizer_json
from sirenflow.llm.mixing import mix, repeated_by_mix
from sirenflow.llm.near_copies import near_copies
from sirenflow.llm.passages import COVERS, repeated_passages
from sirenflow.llm.quality import MEASURES, keep_good, quality_report
from sirenflow.llm.spelling_model import score_texts
from sirenflow.llm.toxicity import toxicity, train

_random = random.Random(7)
VOCABULARY = ["".join(_random.choices("abcdefgé", k=_random.randint(2, 7))) for _ in range(900)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def edited(text, changes, seed):
    words, r = text.split(), random.Random(seed)
    for i in r.sample(range(len(words)), changes):
        words[i] = f"x{r.random()}"
    return " ".join(words)


def odd_texts():
    """Near and exact copies, shared passages, repeated rows, nulls, texts without words, one word, very long texts."""
    base, passage = prose(200, 1), prose(60, 2)
    texts = [base, base, base.upper(), *(edited(base, n, n) for n in (1, 2, 4, 9, 30)), None, "", " \n\t ", "one", "one", "two words"]
    texts += [prose(80, 3) + "\n" + passage + " \n" + prose(30, 4), passage, prose(20, 5) + "  " + passage, passage + " " + passage]
    texts += [prose(20_000, 6), "a" * 50_000, "b b b b " * 30, *(prose(1 + 37 * i % 120, 100 + i) for i in range(40))]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns carry names that the operators use themselves.
    rows = [(i, t, 1, "x", -1) for i, t in odd_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, node long, component string, n int").repartition(3).cache()


def words(text):
    return (text or "").encode().split()


def empty(docs):
    return docs.limit(0)


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 150)]
    edges = spark.createDataFrame(path + star + [(7, 7), (None, 3), (300, 200)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {200: 200, 300: 200}
    assert connected_components(edges.limit(0)).count() == 0


def test_near_copies_equal_all_pairs(docs):
    sets = {}
    for i, t in odd_texts():
        w = (t or "").encode().lower().split()
        sets[i] = frozenset(zip(w, w[1:], w[2:])) if len(w) > 2 else frozenset([tuple(w)] if w else [])
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    expected = collections.Counter((i, len(sets[i]), group[i], group[i] == i) for i, _ in odd_texts())
    assert collections.Counter(map(tuple, near_copies(docs, 3, 0.85).collect())) == expected
    assert near_copies(empty(docs)).count() == 0


def test_large_family_is_compared_in_tiles(spark):
    """A family too large for one tile, with members that are linked to a few others only."""
    base = prose(150, 11)
    texts = [edited(base, i % 7, i) for i in range(400)]
    found = near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 0.85).collect()
    sets = [frozenset(zip(w, w[1:], w[2:])) for w in (t.split() for t in texts)]
    label = list(range(len(sets)))
    links = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 85 * len(a | b)] for a in sets]
    while (new := [min(label[j] for j in some) for some in links]) != label:
        label = new
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(label))


def test_texts_without_doc_id_link_others(spark):
    base = [prose(200, 31), prose(200, 32)]
    # The two ends are alike only by way of the text without a doc_id.
    path = [prose(200, 33)]
    for i in range(2):
        path.append(path[-1].replace(" ".join(path[0].split()[40 * i + 20 : 40 * i + 24]), f"new{i} words{i}"))
    rows = [(5, base[0]), (None, base[0]), (7, base[0]), (None, edited(base[0], 1, 1)), (9, edited(base[0], 2, 2)),
            (None, base[1]), (None, base[1]), (None, None), (20, path[0]), (None, path[1]), (21, path[2])]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 0.93).drop("n_shingles").collect()
    expected = [(5, 5, True), (None, 5, False), (7, 5, False), (None, None, True), (None, None, True), (None, None, True),
                (20, 20, True), (None, 20, False), (21, 20, False), (None, 5, False), (9, 5, False)]
    assert collections.Counter(map(tuple, found)) == collections.Counter(expected)


def test_one_row_stays_of_each_group(spark):
    first, second, third, other = (prose(120, 40 + i) for i in range(4))
    rows = [(1, first), (1, first), (2, second), (2, third), (3, edited(third, 1, 1)), (None, other), (None, other), (4, other), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.one_of_each(spark, docs, "").cache()
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 5 and {first, second, other, None} < set(texts)
    # Nothing is left that the removal of passages could take for a copy.
    left = corpus_pipeline.without_repeated_passages(spark, kept, "")
    assert collections.Counter(r["text"] for r in left.collect()) == collections.Counter(texts)


def test_passages_without_doc_id(spark):
    passage = prose(60, 51)
    rows = [(None, passage), (None, passage), (1, f"{prose(9, 52)} {passage}"), (None, f"{prose(8, 53)} {passage}"), (None, prose(70, 54))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    expected = [(None, 60, 60), (None, 60, 60), (1, 69, 60), (None, 68, 60), (None, 70, 0)]
    assert collections.Counter((r["doc_id"], r["n_words"], r["n_removed"]) for r in found) == collections.Counter(expected)


def test_passages_equal_all_windows(docs):
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    for window in (50, 35, 5):
        seen = collections.Counter(tuple(w[i : i + window]) for w in (words(t) for _, t in odd_texts()) for i in range(len(w) - window + 1))
        expected = collections.Counter()
        for doc_id, text in odd_texts():
            w = words(text)
            gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
            kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
            expected[doc_id, len(w), len(gone), hashlib.sha256(kept).hexdigest()] += 1
        found = repeated_passages(docs, window).cache()
        assert collections.Counter(map(tuple, found.drop("text_id", "kept_text").collect())) == expected
        for r in found.where("kept_text is not null").collect():
            assert hashlib.sha256(b" ".join(words(r["kept_text"]))).hexdigest() == r["kept_sha256"]
    assert repeated_passages(empty(docs)).count() == 0


def test_quality_measures_and_verdict(docs, spark):
    rows = {r["doc_id"]: r for r in quality_report(docs).collect()}
    for doc_id, text in odd_texts():
        w = (text or "").split()
        triples = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if triples[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        expected = (len(w), sum(map(len, w)), 0, len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[doc_id][m] for m in MEASURES) == expected
        assert rows[doc_id]["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))
    good = prose(100, 21)
    texts = [good, good.replace(" ", " ## "), "\n".join([prose(12, 22)] * 3 + [good[:400]] * 9), good[:100]]
    kept = keep_good(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [tuple(r) for r in kept.collect()] == [(0, good)]
    assert keep_good(empty(docs)).columns == docs.columns


def test_packing_round_trip(docs):
    found = packing.pack(docs, tokenizer_json(), 256, 2).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = collections.Counter()
    for doc_id, text in odd_texts():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        pieces.update((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:])))
    assert collections.Counter(map(tuple, found.iloc[:, :5].values.tolist())) == pieces
    used = 0
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum().tolist()[:-1]] and part["length"].sum() <= 256
        used += 1
    assert used <= math.ceil(found["length"].sum() / 256) * 1.05 + 1
    assert packing.pack(empty(docs), tokenizer_json()).count() == 0


def test_plan_is_best_fit_and_complete():
    for seed in range(30):
        r = random.Random(seed)
        counts = {r.randint(1, 100): r.randint(1, 50) for _ in range(r.randint(1, 60))}
        slots = collections.defaultdict(list)
        for run in packing.plan_runs(counts, 100):
            for i in range(run.count):
                slots[run.sequence + i // run.per].append((run.offset + i % run.per * run.length, run.length))
        placed = collections.Counter(length for s in slots.values() for _, length in s)
        assert placed == counts
        for some in slots.values():
            ends = [a + n for a, n in sorted(some)]
            assert [a for a, _ in sorted(some)] == [0, *ends[:-1]] and ends[-1] <= 100


def test_tokens_equal_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours, r = packing.TokenBytes(tokenizer_json()), random.Random(3)
    for _ in range(2000):
        text = "".join(r.choices([" ", "\n", "\t", "a", "b'", "é", "1", "!", "the", "日", "<|endoftext|>"], k=25))
        assert ours.of(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_200_000, " " * 9_999 + "b", "a <|endoftext|>  b"):
        assert ours.of(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_base_scores_and_adaptation(docs):
    learn = F.col("doc_id") % 3 != 0
    counts = collections.Counter(w for i, t in odd_texts() if i % 3 for w in [*(t or "").encode().lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    expected = {}
    for i, t in odd_texts():
        tokens = [*(t or "").encode().lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        expected[i] = (len(tokens), sum(w in counts for w in tokens), total, pytest.approx(base))
    rows = score_texts(docs, learn).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == expected[r["doc_id"]]
        assert r["score"] <= 0
    repeated = next(r for r in rows if r["n_tokens"] == 121)
    assert repeated["score"] > repeated["base_score"]
    assert score_texts(empty(docs), learn).count() == 0
    assert score_texts(docs, F.lit(False)).where("score < 0").count() == len(odd_texts())


def test_spelling_is_a_distribution():
    from sirenflow.llm.spelling_model import ORDER, _last, _steps, build_trie, spelling_scores

    learnt = [b"the", b"then", b"they", b"a", b"", b"ten"]
    gram, _, place = _steps(learnt)
    grams = {}
    for n in range(ORDER + 1):
        keys, counts = np.unique(_last(gram[place + 1 >= n], n + 1), return_counts=True)
        grams[n] = keys, counts.astype(float)
    trie = build_trie(grams)
    # The blank is a word's end: the chances of all next bytes after "th" sum to 1.
    whole = {b: 10 ** spelling_scores(trie, [b"th" + bytes([b])])[0] for b in range(256) if b != 32}
    assert all(0 < p < 1 for p in whole.values())
    scores = spelling_scores(trie, [b"the", b"qqq", b""])
    assert scores[0] > scores[1] and scores[2] > scores[1]


def test_rare_contexts_count(spark):
    """Words are scored as by one trie of all contexts, also of those that are rare in much text."""
    learnt = {b"the": 3_000_000, b"then": 400_000, b"zyxwvut": 1, b"": 9, b"a": 5, "日本語".encode(): 2}
    others = [b"zyxwvuts", b"xwvut", b"q", b"\xff" * 20]
    gram, word, place = spelling_model._steps(list(learnt))
    n, grams = np.array([*learnt.values()])[word], {}
    for size in range(spelling_model.ORDER + 1):
        reach = place + 1 >= size
        keys, at = np.unique(spelling_model._last(gram[reach], size + 1), return_inverse=True)
        grams[size] = keys, np.bincount(at, n[reach])
    words = [*learnt, *others]
    expected = spelling_model.spelling_scores(spelling_model.build_trie(grams), words)
    counted = spark.createDataFrame([*learnt.items(), *((w, 0) for w in others)], "word binary, n long")
    found = {bytes(r["word"]): r["score"] for r in spelling_model.word_scores(counted).collect()}
    assert found == {w: pytest.approx(e) for w, e in zip(words, expected)}


def test_each_byte_is_counted_once(spark):
    """A byte is shuffled with its longest context only, which holds the shorter ones."""
    counted = spark.createDataFrame([(b"abcdefghij", 2), (b"abcx", 0), (b"", 5)], "word binary, n long")
    rows = spelling_model.gram_counts(counted).collect()
    # 11, 5 and 1 bytes with the blanks that end words; "a", "b" and "c" begin two words alike.
    assert len(rows) == 14 and sum(r["n"] for r in rows) == 27 and sum(r["uses"] for r in rows) == 17


def test_texts_split_at_once():
    """Many texts are split together as bytes.split() does it one by one, each ended by an empty word."""
    texts = [b" A b\x0bb\r\n", None, b"", b" \t ", "É\u00a0É\u2003x \x1c\x1f".encode(), b"\xffB b", b"b"]
    words, at, sizes = spelling_model._split(pa.array(texts, pa.binary()).view(pa.string()))
    found = np.split(np.array(words.to_pylist(), object)[at], np.cumsum(sizes)[:-1])
    assert [list(f) for f in found] == [[*(t or b"").lower().split(), b""] for t in texts]
    assert len(set(words.to_pylist())) == len(words)


def test_guesses_stay_within_a_text():
    r = random.Random(5)
    texts = [r.choices(range(3), k=n) for n in (1, 2, 40, 3, 25, 60)]
    right, logs = spelling_model.guesses(np.array(sum(texts, [])), np.concatenate([np.arange(len(t)) for t in texts]))
    expected = []
    for text in texts:
        seen, made, held = {}, 0, 0
        for i, word in enumerate(text):
            guess = seen.get(tuple(text[i - 2 : i])) if i >= 2 else None
            chance = (held + 0.5) / (made + 1)
            expected.append((guess == word, 0 if guess is None else math.log10(chance if guess == word else 1 - chance)))
            made, held = made + (guess is not None), held + (guess == word)
            if i >= 2:
                seen[tuple(text[i - 2 : i])] = word
    assert list(right) == [e[0] for e in expected] and logs == pytest.approx([e[1] for e in expected])


def test_toxicity_on_held_out_texts(spark):
    # Insults made up for the test.
    insults = ["zorkhead", "blimpfool"]
    rows = []
    for i in range(600):
        text, toxic = prose(60, 1000 + i), i % 4 == 0
        if toxic:
            text = text.replace(" ", f" {insults[i % 8 // 4]} ", 2)
        rows.append((i, text, int(toxic)))
    rows += [(1000, None, None), (1001, "", 0), (1002, "x" * 40_000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic")
    # Labels that say neither yes nor no teach nothing.
    labels = labels.union(spark.createDataFrame([(1, 7), (2, -1), (3, None)], "doc_id long, toxic int"))
    model = train(docs, labels.where("doc_id % 3 <> 1"))
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity(model)(F.col("text")).alias("s")).collect()}
    held_out = [(scores[i] >= 0.7, bool(t)) for i, _, t in rows if i % 3 == 1 and t is not None]
    assert np.mean([a == b for a, b in held_out]) > 0.98
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] < 0.7
    none = train(docs, labels.limit(0))
    assert docs.select(toxicity(none)(F.col("text")).alias("s")).where("s > 0.01").count() == 0


def test_mix_reaches_targets_and_keeps_all(spark):
    letters = {"one": "abcde", "two": "vwxyz"}
    rows = []
    for i in range(400):
        domain = "two" if i % 5 == 0 else "one"
        r = random.Random(i)
        rows.append((i, " ".join("".join(r.choices(letters[domain], k=5)) for _ in range(r.randint(20, 200))), domain if i % 2 else None, "m"))
    rows += [(500, None, None, "m"), (501, "", "one", "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, shares string")
    mixed = mix(docs, docs.select("doc_id", "domain"), {"one": 0.5, "two": 0.5}).cache()
    totals = mixed.agg(*[F.sum(F.col("mix.shares")[k] * F.col("mix.n_tokens") * F.col("mix.rate")) for k in (0, 1)]).first()
    assert totals[0] == pytest.approx(totals[1], rel=0.01)
    repeated = repeated_by_mix(mixed)
    assert repeated.columns == docs.columns and repeated.select("doc_id").distinct().count() == len(rows)
    assert repeated.count() == pytest.approx(mixed.agg(F.sum("mix.rate")).first()[0], rel=0.05)
    assert mix(docs.limit(0), docs.limit(0).select("doc_id", "domain"), {"one": 1.0}).count() == 0
