"""Main text of web pages, by containers that the pages of a host agree on.

Each page scores its containers: how much running text they hold, links aside.
Every page then votes for its best container's path of tags and classes, with
numbers taken out, so that pages of one template vote alike. The text is taken
from the container that won on the host, or from the page's own best one where
the page has no winning container.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from sirenflow.llm.busy_keys import join_busy
from sirenflow.session import checkpoint_dir

# A tag ends before the next one at the latest, and nothing is tried twice, so that broken pages take no longer.
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*'|["'])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>"
    rf"|<(script|style|noscript|template|svg|iframe|object|canvas|textarea|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*+)({_ATTRIBUTES})>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset("article body div main section td".split())
# Never part of the main text.
ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav select".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related reply replies share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# What may stand in a page's head; anything else ends it.
_HEAD_TAGS = frozenset("base head html link meta".split())
# Elements that end when another of their kind begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table select".split())


class Block(NamedTuple):
    """A run of text, the number of the innermost container around it, and how much of it is in links."""

    text: str
    container: int
    linked: int


class Container(NamedTuple):
    """An element that may hold the main text: a digest of its path of tags and classes, the container around it, and its tag."""

    path: str
    parent: int
    tag: str


class Open(NamedTuple):
    """An open element: its tag, innermost container and mark, whether it is in a link, and whether in an article."""

    tag: str
    container: int
    mark: int
    link: bool
    article: bool


class Mark(NamedTuple):
    """An element that its name sets apart: the mark around it, and whether a whole class, id or role says so."""

    around: int
    whole: bool


# Marks by number: 0 is none, and elements whose tag sets them apart have this one.
_NEVER = -1


def _aside(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element's tag (true) or only its name (false) sets it apart from the main text; None if neither.

    A header counts as set apart outside of an article. A form may hold a whole page, so it is judged like a name.
    Within an article, a name must say nothing else: "share", but not "share-price".
    """
    if tag == "form":
        return False
    if tag in ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main") or not attributes:
        return None
    if in_article:
        return False if _says_so(attributes) else None
    return None if ASIDE_NAMES.isdisjoint(w for words in _names(attributes) for w in words) else False


def _says_so(attributes: str) -> bool:
    """Whether a whole class attribute, id or role is made up of names that set apart."""
    return any(words and ASIDE_NAMES.issuperset(words) for words in _names(attributes))


def _names(attributes: str) -> list[list[str]]:
    return [_WORD.findall((a or b or c).lower()) for _, a, b, c in _NAMES.findall(attributes)]


def _shown(marks: list[Mark], articles: list[int], weights: dict[int, int]) -> set[int]:
    """The marks whose text is shown: 0, and those around the main text itself, such as a layout named after its sidebar.

    These are the marks around the first article, if all articles have some, and
    those with most of the page's running text. A name that says nothing else,
    such as "comments", is only doubted if no other text is left, and its text
    doesn't count before.
    """
    whole, depth = [False], [0]
    for around, says_so in marks[1:]:
        whole.append(says_so or whole[around])
        depth.append(depth[around] + 1)

    def with_most(weights: dict[int, int]) -> set[int]:
        held = [weights.get(m, 0) for m in range(len(marks))]
        for m in range(len(marks) - 1, 0, -1):
            held[marks[m].around] += held[m]
        return {m for m in range(1, len(marks)) if 2 * held[m] > held[0]}

    def without(mistaken: set[int]) -> set[int]:
        shown = {0}
        for m in range(1, len(marks)):
            if m in mistaken and marks[m].around in shown:
                shown.add(m)
        return shown

    mistaken = with_most({m: weight for m, weight in weights.items() if not whole[m]})
    mark = min(articles, key=depth.__getitem__, default=0)
    while mark:
        if not marks[mark].whole:
            mistaken.add(mark)
        mark = marks[mark].around
    shown = without(mistaken)
    if not any(weights.get(m) for m in shown):
        shown = without(mistaken | with_most(weights))
    return shown


def parse(html: str) -> tuple[list[Block], list[Container]]:
    """Blocks of a page in order, without what is set apart, and its containers; the first one is the page."""
    containers = [Container("", 0, "")]
    marks, articles = [Mark(0, False)], []
    open_, opened = [Open("", 0, 0, False, False)], Counter()
    # Per block, its container and its parts: text, mark, in a link.
    runs: list[tuple[int, list[tuple[str, int, bool]]]] = []
    parts: list[tuple[str, int, bool]] = []
    at = 0

    def end_block() -> None:
        nonlocal parts
        if parts:
            runs.append((open_[-1].container, parts))
            parts = []

    def close(kinds, scopes=frozenset()) -> None:
        """End the innermost open element of `kinds`, and all within it, unless one of `scopes` is in between."""
        if not any(opened[k] for k in kinds):
            return
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in kinds:
                opened.subtract(e.tag for e in open_[i:])
                del open_[i:]
                return
            if open_[i].tag in scopes:
                return

    def add(text: str) -> None:
        if text and open_[-1].mark != _NEVER:
            parts.append((text, open_[-1].mark, open_[-1].link))

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_block()
        if token[2]:
            close({tag})
            continue
        if open_[-1].tag == "head" and tag not in _HEAD_TAGS:
            close({"head"})
        if tag in BLOCKS:
            close({"p"}, CONTAINERS)
        if tag in _SIBLINGS:
            close(_SIBLINGS[tag], _SCOPES)
        if tag in VOID:
            add(" ")
            continue
        _, container, mark, link, in_article = open_[-1]
        if mark != _NEVER:
            apart = _aside(tag, token[4], in_article)
            if apart:
                mark = _NEVER
            elif apart is not None:
                marks.append(Mark(mark, tag != "form" and _says_so(token[4])))
                mark = len(marks) - 1
            elif tag in ("article", "main") and not any(not ASIDE_NAMES.isdisjoint(w) for w in _names(token[4])):
                articles.append(mark)
        if tag in CONTAINERS and mark != _NEVER:
            named = next((a or b or c for k, a, b, c in _NAMES.findall(token[4]) if k.lower() == "class"), "")
            classes = ".".join(sorted({re.sub(r"\d+", "#", n) for n in named.lower().split()}))
            path = xxh3_64_hexdigest(f"{containers[container].path}/{tag}.{classes}")
            containers.append(Container(path, container, tag))
            container = len(containers) - 1
        open_.append(Open(tag, container, mark, link or tag == "a", in_article or tag in ("article", "main")))
        opened[tag] += 1
    add(html[at:])
    end_block()

    shown = {0}
    if len(marks) > 1:
        weights: dict[int, int] = defaultdict(int)
        for _, run in runs:
            for text, mark, link in run:
                weights[mark] += 0 if link else len(text.strip())
        shown = _shown(marks, articles, weights)
    blocks = []
    for container, run in runs:
        run = [part for part in run if part[1] in shown]
        text = _SPACE.sub(" ", unescape("".join(part[0] for part in run))).strip()
        if text:
            blocks.append(Block(text, container, sum(len(part[0]) for part in run if part[2])))
    return blocks, containers


class Held(NamedTuple):
    """How much text a container holds, how much of it in links, and how much running text."""

    length: int = 0
    linked: int = 0
    weight: int = 0

    def plus(self, other: Held, sign: int = 1) -> Held:
        return Held(*(a + sign * b for a, b in zip(self, other)))

    def only_links(self) -> bool:
        """Whether nearly all of the text is in links."""
        return 5 * self.linked >= 4 * self.length


def _held(blocks: list[Block], containers: list[Container]) -> tuple[list[Held], list[Held]]:
    """What each container holds itself, and with all containers in it."""
    own = [Held()] * len(containers)
    for b in blocks:
        own[b.container] = own[b.container].plus(Held(len(b.text), min(b.linked, len(b.text)), max(0, len(b.text) - 2 * b.linked)))
    # Inner containers have higher numbers.
    whole = own.copy()
    for c in range(len(containers) - 1, 0, -1):
        whole[containers[c].parent] = whole[containers[c].parent].plus(whole[c])
    return own, whole


def best_container(blocks: list[Block], containers: list[Container]) -> int:
    """The innermost container that leaves nothing but links outside. An article is not split up."""
    _, whole = _held(blocks, containers)
    heaviest: dict[int, int] = {}
    for c in range(1, len(containers)):
        parent = containers[c].parent
        if whole[c].weight > (whole[heaviest[parent]].weight if parent in heaviest else 0):
            heaviest[parent] = c
    best = 0
    while containers[best].tag != "article" and best in heaviest and whole[best].plus(whole[heaviest[best]], -1).only_links():
        best = heaviest[best]
    return best


def _text_in(taken: set[int], blocks: list[Block], containers: list[Container]) -> str:
    """Blocks of the containers `taken`, and of those in them."""
    inside = [0 in taken]
    for c in range(1, len(containers)):
        inside.append(c in taken or inside[containers[c].parent])
    return "\n".join(b.text for b in blocks if inside[b.container])


def text_of(html: str | None, winners: list[str] | None) -> str:
    """Main text of a page: the blocks in the containers of the first of the paths `winners` that holds text here.

    Where running text, such as a lead, stands right in a container around them, that whole container is taken.
    """
    blocks, containers = parse(html or "")
    own, whole = _held(blocks, containers)
    # The outermost container around each one that has running text of its own.
    outer: list[int | None] = []
    for c, container in enumerate(containers):
        around = outer[container.parent] if c else None
        outer.append(around if around is not None else None if own[c].only_links() else c)
    for path in winners if winners is not None else ():
        taken = {c if outer[c] is None else outer[c] for c, container in enumerate(containers) if container.path == path and whole[c].length}
        if taken:
            return _text_in(taken, blocks, containers)
    return _text_in({best_container(blocks, containers)}, blocks, containers)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of `pages` (page_id, url, html).

    Blocks are in page order, one per line, white space within them is one
    blank, and character references are decoded. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and comments are left
    out. A null or empty page gives an empty text. Pages without a host vote
    together. Repeated rows give equal results.
    """
    checkpoint_dir(pages.sparkSession)

    @F.pandas_udf("path string, weight long")
    def vote(pages: pd.Series) -> pd.DataFrame:
        out = []
        for html in pages:
            blocks, containers = parse(html or "")
            out.append((containers[best_container(blocks, containers)].path, int(bool(blocks))))
        return pd.DataFrame(out, columns=["path", "weight"])

    @F.pandas_udf("string")
    def extract(pages: pd.Series, winners: pd.Series) -> pd.Series:
        return pd.Series([text_of(html, paths) for html, paths in zip(pages, winners)], dtype=object)

    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    votes = hosted.select("host", vote("html").alias("v")).select("host", "v.*").groupBy("host", "path").agg(
        F.sum("weight").alias("votes")
    ).where("votes > 0")
    # Paths with a tenth of a host's votes: ten at most.
    all_votes = votes.groupBy("host").agg(F.sum("votes").alias("all"))
    winners = votes.join(all_votes, "host").where("10 * votes >= all").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("less"), "path")))["path"].alias("winners")
    ).checkpoint()
    # Pages of a busy host stay where they are.
    known = hosted.groupBy("host").agg(F.count("*").alias("pages")).join(winners, "host", "left").checkpoint()
    texts = join_busy(hosted, known, "host", "pages").select("page_id", "url", extract("html", "winners").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
