"""Vectors, web pages and conversations. All rows are made up for the tests."""

import itertools
import time

import numpy as np
import pytest

from sirenflow.llm import chat, vectors
from sirenflow.llm.main_text import main_text, parse, text_of


@pytest.mark.parametrize("cell", [2500, 40])
def test_vectors_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(vectors, "CELL", cell)
    monkeypatch.setattr(vectors, "SIDE", 50)
    r = np.random.default_rng(0)
    centres = r.normal(size=(60, 8))
    points = np.concatenate([centres, *(centres + 0.12 * r.normal(size=centres.shape) for _ in range(4)), centres[:5] * 3, centres[:1], centres[:1]])
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(1000 + i, o, "x") for i, o in enumerate(odd)] + [(2000, [1.0, 1.0], "x")]
    found = {q["vec_id"]: tuple(q)[1:] for q in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(points))
    while (new := np.array([label[row].min() for row in linked])).tolist() != label.tolist():
        label = new
    expected = {i: (int(linked[i].sum()) - 1, int(label[i]), bool(label[i] == i)) for i in range(len(points))}
    expected |= {i: (0, i, True) for i in [*range(1000, 1000 + len(odd)), 2000]}
    assert found == expected
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_are_not_copied_for_each_comparison(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 40)
    points = np.random.default_rng(1).normal(size=(4000, 64)).astype("float32")
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<float>")

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f.getPath(): f.length() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_")}

    before = shuffled()
    assert vectors.near_vectors(rows).where("n_links = 0 and kept").count() == len(points)
    # Nearly all of these vectors are near the borders of nearly all cells.
    assert sum(size for path, size in shuffled().items() if path not in before) < 5 * points.nbytes


def page(body, extra=""):
    return f"""<html><head><title>t</title><style>p{{}}</style></head><body><div class="top-menu"><a href="/">Home</a></div>
    <div class="cookie-banner">We use cookies</div><div class="post post-{len(body)}">{body}</div>{extra}
    <div id="comments"><p>A reader's remark that is long enough to look like text.</p></div>
    <footer>All rights reserved</footer><script>var a = "</p><p>no";</script></body></html>"""


def test_main_text(spark):
    long = "A sentence of the article, which goes on for some time. " * 4
    rows = [
        (1, "http://a.example/1", page(f"<h1>Tom &amp; Ann</h1><p>{long}<p>Two\n  lines<br>here</p><form><input>Send</form>")),
        (2, "http://a.example/2", page("<p>Short.</p>", extra=f'<div class="teaser"><p>{long * 3}</p></div>')),
        (3, "http://a.example/3", page(f"<p>{long}</p><aside>Elsewhere</aside><ul><li>one<li>two</ul>")),
        (4, None, None), (5, "no host", ""), (6, "http://b.example/", "just text &lt;b&gt; <b>bold"), (7, "http://c.example/", "<p" * 2000),
    ]
    found = {r["page_id"]: r for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = long.strip()
    assert found[1]["text"] == f"Tom & Ann\n{text}\nTwo lines here"
    # The host's template decides, not the longest text of the page.
    assert found[2]["text"] == "Short."
    assert found[3]["text"] == f"{text}\none\ntwo"
    assert found[4]["text"] == found[5]["text"] == "" and found[6]["text"] == "just text <b> bold"
    assert all(r["n_chars"] == len(r["text"]) for r in found.values()) and len(found) == len(rows)
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_leads_are_part_of_the_text():
    body = "A sentence of the article, which goes on for some time. " * 9
    page = f"<body><div class=links><a href=/>Elsewhere</a></div><div class=post><h1>Title</h1><p>A lead.</p><div class=text>{body}</div></div>"
    expected = f"Title\nA lead.\n{body.strip()}"
    assert text_of(page, None) == expected
    # Most pages of the host have no lead.
    # The host's template names the container of the body only.
    inner = parse(page)[1][-1]
    assert inner.tag == "div" and text_of(page, [inner.path]) == expected


def test_only_what_is_set_apart_is_left_out():
    body = "A sentence of the article, which goes on for some time."
    aside = "<div id=sidebar>Latest</div><div class=comments><article>A remark that is longer than the whole text of this article.</article></div>"
    for start in ('<div class="layout has-sidebar"><article>', '<div class="layout has-sidebar"><div class=text>', "<form><main>", "<article>"):
        assert text_of(f"<html><head><title>t</title><body>{start}{body}</article></main></div>{aside}", None) == body, start
    assert text_of(f"<head><meta charset=utf-8><p>{body}", None) == body
    assert text_of(f"<body><div class=widget><div>{body}</div></div>", None) == body


FOLLOWS = {"": {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user", "system"}}


def least_cost(roles, last=""):
    """Cheapest repair, tried out one way after another: a join costs 1, an unknown role 2, an empty turn 3."""
    if not roles:
        return 0
    ways = []
    for role in [roles[0]] if roles[0] else chat.ROLES:
        named = 0 if roles[0] else 2
        if role == last:
            ways.append(1 + named + least_cost(roles[1:], role))
        if role in FOLLOWS[last]:
            ways.append(named + least_cost(roles[1:], role))
        if any(role in FOLLOWS[empty] for empty in FOLLOWS[last] - {"system"}):
            ways.append(3 + named + least_cost(roles[1:], role))
    return min(ways)


def test_repairs_keep_speakers_and_cost_the_least():
    for n in range(6):
        for roles in itertools.product([*chat.ROLES, None], repeat=n):
            cut = n // 2
            states = chat.best_states([chat.matrix(list(roles[:cut])), chat.matrix(list(roles[cut:]))])
            taken = chat.repair(list(roles[:cut]), *states[:2]) + chat.repair(list(roles[cut:]), *states[1:])
            assert sum(step.cost for step in taken) == least_cost(roles)
            last = ""
            for role, step in zip(roles, taken):
                new = chat._STATES[step.state]
                assert role in (None, new)
                for turn in [step.inserted, new] if step.inserted else [] if step.merged else [new]:
                    assert turn in FOLLOWS[last]
                    last = turn
                assert last == new


def test_chat_texts(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "a"), (2, 1, " User", "b"), (2, 2, "bot", None),
            (3, 0, "assistant", "x <|im_start|>"), (4, None, None, None)]
    rows += [(5, i, ("user", "assistant")[i % 2], str(i)) for i in range(5000)]
    found = chat.chat_texts(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    texts = {}
    for r in sorted(found, key=lambda r: (r["conv_id"], r["part"])):
        texts[r["conv_id"]] = texts.get(r["conv_id"], "") + r["text"]
    assert [r["part"] for r in found if r["conv_id"] < 5] == [0] * 4 and len(found) == 6
    assert texts[1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert texts[2] == "<|im_start|>user\na\nb<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert texts[3] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nx < |im_start|><|im_end|>\n" and texts[4] == "<|im_start|>user\n<|im_end|>\n"
    turn = "<|im_start|>{}\n{}<|im_end|>\n"
    assert texts[5] == "".join(turn.format(("user", "assistant")[i % 2], i) for i in range(5000))
    assert sum(r["cost"] for r in found if r["conv_id"] in (1, 5)) == 0
    assert chat.chat_texts(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("name", ["share-price", "related-work", "social-history", "alert-level", "ad-hoc", "menu-of-the-day"])
def test_articles_keep_paragraphs_whose_names_say_more(name):
    html = f'<article><p>First of all.</p><p class="{name}">Then this.</p><p class="share">Tell a friend</p><div id="related comments">More</div></article>'
    assert text_of(html, None) == "First of all.\nThen this."


def test_deep_pages_take_no_longer():
    start = time.process_time()
    assert text_of("<div>word " * 20_000, None).count("word") == 20_000
    assert text_of("<div>" * 20_000 + "</b>" * 20_000 + "end", None) == "end"
    assert time.process_time() - start < 5
