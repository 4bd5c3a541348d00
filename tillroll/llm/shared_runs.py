"""Finding every run of `RUN` or more words that an earlier document has too.

A run is shared if each of its windows of `RUN` words is. To look up only
windows that can be shared, each has an anchor: the smallest hash of the
shorter word sequences in it. Equal windows have equal anchors, and neighbours
mostly have the same one, so documents first meet by their few anchors. An
anchor stands for all windows of a document that have it. Where the documents
that share an anchor have the very same windows, as inside long runs, these go
together. Only at the ends of runs, where documents differ, are windows
compared one by one. So a run is found from its first word to its last,
wherever lines and sentences end.

Windows are equal if both their own and their anchor's 64-bit hashes are.
White space between words doesn't count.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tillroll.llm.shingles import BASE, Shingler, mix, powers

_U = np.uint64
RUN = 50  # words
PART = 20  # words of an anchor
FEW = 5  # fewer equal words at the edge of a line that otherwise differs are chance


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbours."""
    n = 1
    while n < width:
        step = min(n, width - n)
        x = np.minimum(x[:-step], x[step:])
        n += step
    return x


@lru_cache(8)
def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    return powers(n, BASE), powers(n, pow(BASE, -1, 2**64))


def windows(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and hash of each window of a text's word hashes."""
    n = len(words)
    if n < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = _tables(1 << n.bit_length())
    sums = np.zeros(n + 1, _U)
    np.cumsum(words * up[:n], out=sums[1:])
    sequences = lambda width: mix((sums[width:] - sums[:-width]) * down[: n - width + 1])
    return _least(sequences(PART), RUN - PART + 1).view(np.int64), sequences(RUN).view(np.int64)


def _added(text: np.ndarray, found: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours of the same text and anchor as one, with the sum of their hashes."""
    starts = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]) | (text[1:] != text[:-1]))))
    return text[starts], found[starts], np.add.reduceat(hashes, starts)


def anchors(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different anchors, and a hash of all its windows that have the anchor.

    `words` are the word hashes of several texts in a row, `text` the number of
    the text that each is from.
    """
    found, hashes = windows(words)
    inside = np.flatnonzero(text[: len(found)] == text[RUN - 1 :])  # other windows reach into the next text
    if not len(inside):
        return inside, found[:0], hashes[:0]
    text, found, hashes = _added(text[inside], found[inside], mix(hashes[inside].view(_U)))
    order = np.lexsort((found, text))
    text, found, hashes = _added(text[order], found[order], hashes[order])
    return text, found, hashes.view(np.int64)


def first_words(text: str, single: list[int] | None, whole: list[int] | None, shingler: Shingler) -> list[int]:
    """First words of the `single` windows and of all that have one of the anchors `whole`."""
    if not whole:
        return single or []
    own = windows(shingler.word_hashes(text))[0]
    return sorted({*(single or ()), *np.flatnonzero(np.isin(own, np.array(whole))).tolist()})


def run_spans(text: str, firsts: list[int], shingler: Shingler) -> list[tuple[int, int]]:
    """Spans of the runs that the windows starting at the words `firsts` make up, in code points.

    White space goes with a run so that the lines around it stay apart. A few
    words that happen to be equal in the line before or after stay there.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = shingler.word_edges(raw)
    line = np.concatenate(([0], np.cumsum(raw == 10)))[starts]
    point = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    at = np.sort(np.array(firsts))
    new = np.flatnonzero(np.diff(at) > RUN) + 1
    spans = []
    for a, b in zip(at[np.concatenate(([0], new))].tolist(), (at[np.concatenate((new - 1, [len(at) - 1]))] + RUN).tolist()):
        next_line, last_line = np.searchsorted(line, line[a], "right"), np.searchsorted(line, line[b - 1])
        if a and line[a - 1] == line[a] and next_line - a < FEW:
            a = int(next_line)
        if b < len(line) and line[b] == line[b - 1] and b - last_line < FEW:
            b = int(last_line)
        if a and line[a - 1] == line[a]:
            spans.append((int(point[ends[a - 1]]), int(point[ends[b - 1]])))
        else:
            spans.append((int(point[starts[a]]), int(point[starts[b]]) if b < len(starts) else len(text)))
    return spans
