"""Hard negatives, URL verdicts and whitening against plain versions. All rows are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenflow.llm import hard_negatives as mining
from sirenflow.llm import whitening
from sirenflow.llm.host_reputation import beta_quantile, host_shares, url_verdicts


def plain_negatives(rows, anchors, count=5):
    """Every pair scored, one by one."""
    found = []
    for a, label, x in rows:
        if a not in anchors:
            continue
        scores = sorted((-int(np.dot(x, y)), b, other) for b, other, y in rows if b != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:count]:
            near = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            found += [(a, positive, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(near[:count])]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(10_000, 20_000), (37, 11)])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(mining, "ROWS", blocks[0])
    monkeypatch.setattr(mining, "ANCHORS", blocks[1])
    r = np.random.default_rng(1)
    centres = r.normal(size=(4, 13))
    vectors = np.floor(40 * (centres[r.integers(0, 4, 240)] + 0.6 * r.normal(size=(240, 13)))).astype(int)
    vectors[50:60] = vectors[0]
    vectors[70] = 0
    rows = [(i, int(i % 3) if i else 9, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, 1, [1] * 13), (900, None, [1] * 13), (901, 1, None)]
    schema = "vec_id long, label int, vector array<long>, anchor_id string"
    df = spark.createDataFrame([(*q, "x") for q in rows + odd + rows[:20]], schema)
    found = mining.hard_negatives(df, F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows, set(range(0, 240, 10)))
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 100
    assert mining.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_segment_bounds_hold():
    r = np.random.default_rng(2)
    a, b = r.integers(-99, 99, (20, 16)), r.integers(-99, 99, (300, 16))
    scores = a @ b.T
    low, high = np.quantile(scores, 0.6, axis=1), np.quantile(scores, 0.9, axis=1)
    i, j, score = mining.pairs_in_range(a, b, low, high)
    inside = (scores >= low[:, None]) & (scores <= high[:, None])
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*map(np.ndarray.tolist, np.nonzero(inside)))) and (score == scores[i, j]).all()


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(mining.whole_numbers(F.col("v"))).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, [], None]


RULES = {"net/": "block", "shop.net/en/": "allow", "b.org/x": "block", "b.org/xy/": "allow"}


def test_url_rules(spark):
    urls = [
        "http://A.Shop.NET/en/1?q", "https://shop.net/de/", "https://shop.net", "http://myshop.net/en/", "http://b.org/xy/z", "http://b.org/xyz#/xy/",
        "http://ab.org/x", "b.org/x", None, "",
    ]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, bad string")
    none = spark.createDataFrame([], "host string, bad int")
    found = {r.page_id: tuple(r)[1:5] for r in url_verdicts(pages, none, RULES).collect()}
    assert found == {
        0: ("a.shop.net", "/en/1", "shop.net/en/", "allow"), 1: ("shop.net", "/de/", "net/", "block"), 2: ("shop.net", "", None, "allow"),
        3: ("myshop.net", "/en/", "net/", "block"), 4: ("b.org", "/xy/z", "b.org/xy/", "allow"), 5: ("b.org", "/xyz", "b.org/x", "block"),
        6: ("ab.org", "/x", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
    }
    assert url_verdicts(pages.limit(0), none, {}).count() == 0
    assert url_verdicts(pages.union(pages), none, {}).count() == 2 * len(urls)


def test_bounds_of_shares():
    r = np.random.default_rng(3)
    a, b = np.array([0.3, 2, 900, 40, 5]), np.array([1.2, 0.6, 100, 4000, 5])
    drawn = np.quantile(r.beta(a, b, (200_000, len(a))), 0.05, axis=0)
    assert np.allclose(beta_quantile(a, b, 0.05), drawn, rtol=0.06, atol=1e-4)


def test_reputation_comes_from_relatives_and_own_pages(spark):
    r = np.random.default_rng(4)
    # Sites of bad.com are bad but one; a single bad page doesn't condemn a host among good ones.
    rows = [(f"s{k}.bad.com", int(r.random() < (0.02 if k == 0 else 0.9))) for k in range(20) for _ in range(60)]
    rows += [(f"www.good{k}.com", int(r.random() < 0.05)) for k in range(40) for _ in range(30)]
    rows += [("new.bad.com", None), ("once.good1.com", 1), ("other.org", None)]
    found = {q.host: q for q in host_shares(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["s0.bad.com"].share < 0.15 and all(found[f"s{k}.bad.com"].least_share > 0.6 for k in range(1, 20))
    assert found["new.bad.com"].share > 0.6 and found["once.good1.com"].least_share < 0.5 and found["other.org"].least_share < 0.5
    # Held-out pages: shares learnt from a sample of pages beat each host's own average.
    truth = r.beta(2, 6, 300)
    seen = [(f"h{k}.site.com", int(r.random() < p)) for k, p in enumerate(truth) for _ in range(4)]
    drawn = {q.host: q.share for q in host_shares(spark.createDataFrame(seen, "host string, bad int")).collect()}
    own = {h: np.mean([b for g, b in seen if g == h]) for h in drawn}
    error = [np.mean([(s[f"h{k}.site.com"] - p) ** 2 for k, p in enumerate(truth)]) for s in (drawn, own)]
    assert error[0] < 0.6 * error[1]


def test_polynomial_equals_its_roots(spark):
    r = np.random.default_rng(5)
    m = r.integers(-9, 9, (7, 4))
    matrix = (m @ m.T).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    # Values at whole numbers are determinants; the rank is 4, so three roots are zero.
    assert polynomial[-3:] == [0, 0, 0] and polynomial[4] != 0
    for t in (1, 5, 100):
        value = sum(c * t ** (7 - k) for k, c in enumerate(polynomial))
        assert abs(value - np.linalg.det(t * np.eye(7) - (m @ m.T))) <= 1e-6 * abs(value)
    roots, bits = whitening.largest_roots(polynomial, 6)
    assert np.allclose([x / 2**bits for x in roots], np.linalg.eigvalsh(m @ m.T)[::-1][:4], rtol=1e-12)


def test_whitening(spark):
    r = np.random.default_rng(6)
    x = np.floor(256 * r.normal(size=(400, 12)) * np.linspace(1, 0.2, 12)).astype(int)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(500 + i, x[0].tolist(), "x") for i in range(100)]
    rows += [(900, None, "x"), (901, [], "x"), (902, [7], "x"), (0, x[0].tolist(), "x")]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string")
    found = whitening.whiten(df, 4).collect()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 4 * 501 and {q.n for q in found} == {400}
    first = {q.vec_id: q for q in found}
    assert all(int(first[i].deviation) == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for i, v in enumerate(x))
    for k in range(4):
        mine = {q.vec_id: q for q in found if q.component == k + 1}
        plain = (x - x.mean(axis=0)) @ vectors[:, -1 - k] / values[-1 - k] ** 0.5
        whitened = np.array([mine[i].whitened for i in range(400)])
        assert np.allclose(whitened * np.sign(whitened @ plain), plain, atol=1e-9)
        assert mine[0].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-9) and mine[0].identity_error < 1e-9
    assert whitening.whiten(df.limit(0)).count() == 0


def test_equal_variances_and_few_directions(spark):
    # Two equal variances, then none: two components, orthogonal and whitened.
    square = [(0, [3, 0, 5]), (1, [-3, 0, 5]), (2, [0, 3, 5]), (3, [0, -3, 5])]
    found = whitening.whiten(spark.createDataFrame(square, "vec_id long, vector array<int>"), 4).collect()
    assert len(found) == 8 and max(q.identity_error for q in found) < 1e-12 and {q.explained for q in found} == {0.5}
    single = spark.createDataFrame([(0, [3, 4]), (1, [3, 4])], "vec_id long, vector array<int>")
    assert whitening.whiten(single).count() == 0
