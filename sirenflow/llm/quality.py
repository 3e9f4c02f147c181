"""Quality rules as a short-circuit cascade: the rule that rejects most for its cost goes first.

Costs and rejection rates are measured on a small sample, in a task. They set
the order only: a text is rejected if any rule rejects it, in any order. What
several rules need (words, say) is worked out once per text, and not at all
for texts rejected before it is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from time import perf_counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.llm.words import WindowHashes, WordHashes

SYMBOLS = b"#*$%&|<>"
_BLANK = b" \t\n\v\f\r"
# What isn't the first byte of a character that a word can hold.
_NO_WORD_CHARACTER = _BLANK + bytes(range(0x80, 0xC0))


class Facts:
    """Measures of one text (UTF-8 bytes or null), each worked out when first asked for."""

    _windows = WindowHashes(3)
    _hashes = WordHashes()

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text.translate(None, _NO_WORD_CHARACTER))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in three-word windows that occur twice or more."""
        _, window, n = np.unique(self._windows(self._hashes.of(self.words)), return_inverse=True, return_counts=True)
        repeated = n[window] > 1
        inside = np.zeros(self.n_words, bool)
        for shift in range(3 if len(window) else 0):
            inside[shift : shift + len(window)] |= repeated
        return int(inside.sum())


# Each says whether it rejects a text. Shares are taken by multiplication, so that empty texts need no case of their own.
RULES: dict[str, Callable[[Facts], bool]] = {
    "few_words": lambda t: t.n_words < 50,
    "repeated_words": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "repeated_lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words,
}
BASE_RULES = ("few_words", "repeated_words")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cascade_order(docs: DataFrame, rules: dict[str, Callable[[Facts], bool]] = RULES, sample: int = 1000) -> list[str]:
    """Names of `rules` by rejections per second on `sample` rows of `docs`, best first."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rejects in rules.items():
                began = perf_counter()
                rejected = sum(bool(rejects(Facts(text))) for text in batch["text"])
                yield pd.DataFrame({"rule": [name], "rejected": [rejected], "seconds": [perf_counter() - began]})

    found = docs.select(F.col("text").cast("binary")).limit(sample).mapInPandas(measure, "rule string, rejected long, seconds double")
    rates = {r["rule"]: r["rate"] for r in found.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()}
    return sorted(rules, key=lambda name: -rates.get(name, 0))


def verdict(
    order: list[str], rules: dict[str, Callable[[Facts], bool]] = RULES, measures: bool = False
) -> Callable[[Column], Column]:
    """Function of a text column: the first rule in `order` that rejects the text, or null.

    With `measures`, a struct of that (rejected_by) and all MEASURES, also of rejected texts.
    """

    def first(text: Facts) -> str | None:
        return next((name for name in order if rules[name](text)), None)

    if not measures:
        @F.pandas_udf("string")
        def judge(texts: pd.Series) -> pd.Series:
            return pd.Series([first(Facts(t)) for t in texts], dtype=object)
    else:
        @F.pandas_udf("rejected_by string, " + ", ".join(f"{m} long" for m in MEASURES))
        def judge(texts: pd.Series) -> pd.DataFrame:
            facts = map(Facts, texts)
            rows = [(first(t), *(getattr(t, m) for m in MEASURES)) for t in facts]
            return pd.DataFrame(rows, columns=["rejected_by", *MEASURES])

    return lambda text: judge(text.cast("binary"))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict per row of `docs` (doc_id, text): base_failed by BASE_RULES, kept if no rule rejects.

    Null and empty texts have no words, and so are rejected. Repeated rows get equal results.
    """
    judged = docs.select("doc_id", verdict(cascade_order(docs), measures=True)(F.col("text")).alias("v"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", *(f"v.{m}" for m in MEASURES), F.col("v.rejected_by").isNull().alias("kept")
    ).withColumn("base_failed", base)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all columns, whose text no rule rejects."""
    return docs.where(verdict(cascade_order(docs))(F.col("text")).isNull())
