"""Words and word windows of a text as NumPy arrays of 64-bit hashes, for use inside Spark tasks.

A word is a run of characters other than blanks, tabs, line feeds, vertical
tabs, form feeds and carriage returns. Texts are handled as UTF-8 bytes, where
`bytes.split()` and `bytes.lower()` do just that and touch ASCII only.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Distinct words a task remembers; further ones are hashed again each time.
REMEMBERED = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class WordHashes(dict):
    """Word (bytes) to 64-bit hash, remembering the first `REMEMBERED` words."""

    def __missing__(self, word: bytes) -> int:
        value = xxh3_64_intdigest(word)
        if len(self) < REMEMBERED:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole word (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WindowHashes:
    """Hashes of all windows of `size` consecutive words, by prefix sums of a polynomial modulo 2^64."""

    def __init__(self, size: int):
        self.size = size
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self._up) < n:
            n = max(n, 2 * len(self._up))
            self._up, self._down = (_powers_of(base, n) for base in (_BASE, _BASE_INVERSE))

    def __call__(self, words: np.ndarray) -> np.ndarray:
        n = len(words) - self.size + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        self._powers(len(words))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self._up[: len(words)], dtype=np.uint64)])
        return mixed((sums[self.size :] - sums[:n]) * self._down[:n])


def shingles(words: np.ndarray, windows: WindowHashes) -> np.ndarray:
    """Distinct windows, sorted; a shorter text is one window of all its words, an empty one has none."""
    if 0 < len(words) < windows.size:
        return WindowHashes(len(words))(words) ^ np.uint64(len(words))
    return np.unique(windows(words))
