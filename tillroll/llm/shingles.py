"""Word-shingle hashes of whole texts, computed with numpy over the UTF-8 bytes.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as lower case. A text's set holds
its distinct five-word shingles. A text with fewer words has one shingle, the
whole word sequence, and a text without words has none. Shingles are compared
by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.RandomState(11).randint(1, 2**62, 256).astype(_U)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]  # A-Z as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that sums of scrambled values rarely meet."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def powers(n: int, base: int) -> np.ndarray:
    """1, base, base^2, ... as 64-bit numbers."""
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Keeps the tables of powers between texts; they grow to the longest text seen."""

    def __init__(self, words: int = 5, fold: bool = True) -> None:
        self.words = words
        self._bytes = _FOLDED if fold else _BYTES
        self._up = self._down = np.ones(1, _U)

    @staticmethod
    def word_edges(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word among a text's bytes."""
        gap = np.ones(len(raw) + 2, bool)
        gap[1:-1] = _SPACE.take(raw)
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        return edges[::2], edges[1::2]

    def _hashes(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of each word."""
        raw = np.frombuffer(data, np.uint8)
        if not len(raw):
            return np.zeros(0, _U), np.zeros(0, np.int64)
        if len(raw) >= len(self._up):
            n = 2 * len(raw)
            self._up, self._down = powers(n, BASE), powers(n, pow(BASE, -1, 2**64))
        starts, ends = self.word_edges(raw)
        sums = np.zeros(len(raw) + 1, _U)
        np.cumsum(self._bytes.take(raw) * self._up[: len(raw)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(_U)), starts

    def word_hashes(self, text: str | None) -> np.ndarray:
        """One hash for each word, in order."""
        return self._hashes((text or "").encode("utf-8", "surrogatepass"))[0]

    def joined_hashes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The word hashes of all texts in a row, and the number of the text that each is from.

        For many short texts this is much faster than one call for each.
        """
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        hashes, starts = self._hashes(b" ".join(parts))
        last = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
        return hashes, np.repeat(np.arange(len(parts)), np.diff(last, prepend=0))

    def shingle_set(self, text: str | None) -> np.ndarray:
        """Sorted distinct shingle hashes."""
        return distinct(self.shingles(self.word_hashes(text)))

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """One hash for each shingle, in order."""
        if not len(words):
            return words
        width = min(self.words, len(words))
        out = np.full(len(words) - width + 1, width, _U)
        for i in range(width):
            out = out * _U(BASE) + words[i : len(words) - width + 1 + i]
        return mix(out)
