"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Boundaries cut a word into parts, one symbol each at first. Beside them stands
one array with the merge rank of each pair of neighbours. Encoding scans that
array for the smallest rank, deletes the boundary inside that pair and looks up
the two ranks next to it again, until no pair can be merged. All words of one
length take each step together, as rows of the same arrays. Scanning is
quadratic in the word's length, so words of more than `SHORT` symbols keep
their ranks in a heap instead; both give the same merges.

Texts repeat their words, so every Python worker keeps the ids of up to
`CACHED` distinct words.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SHORT, CACHED, ROWS = 64, 300_000, 400
_NEVER = 1 << 30
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_ODD_SPACES = re.compile(r"[\x1c-\x1f]")  # str.split() takes these for white space, the vocabulary doesn't


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """BPE over lower-cased words whose last symbol carries a word-end mark.

    `spec` is the text of a tokenizers JSON file with a split pattern, byte
    letters, merges and an end_of_word_suffix. White space is dropped. Special
    tokens found in a text become their own ids.
    """

    def __init__(self, spec: str) -> None:
        file = json.loads(spec)
        model = file["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.names = {i: token for token, i in (ids | self.special).items()}
        split = next(p for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + model["end_of_word_suffix"]] for c in letters], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)  # by rank
        self.width = max(self.names) + 1
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], self.width**2)
        self.pair_ranks = np.append(order, _NEVER).astype(np.int32)
        self.rank_of = dict(zip(pairs.tolist(), range(len(merges))))
        self._forget()

    def _forget(self) -> None:
        """Empties the table of words; special tokens stay in it."""
        self.known = {token: i for i, token in enumerate(self.special)}
        self.flat = np.array(list(self.special.values()), np.int32)
        self.starts = np.arange(len(self.special) + 1)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], _NEVER)

    def merge(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(rows, their parts) as words finish; each row of `parts` is a word of the same length."""
        rows = np.arange(len(parts))
        near = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(rows) and near.shape[1]:
            at = near.argmin(axis=1)
            least = near[np.arange(len(rows)), at]
            more = least < _NEVER
            if not more.all():
                yield rows[~more], parts[~more]
                rows, parts, near, at, least = (x[more] for x in (rows, parts, near, at, least))
            # the boundary behind part `at` goes, and what follows moves up
            before = np.arange(near.shape[1]) <= at[:, None]
            parts = np.where(before, parts[:, :-1], parts[:, 1:])
            parts[np.arange(len(rows)), at] = self.merged[least]
            near = np.where(before[:, 1:], near[:, :-1], near[:, 1:])
            for side in (at - 1, at):
                i = np.flatnonzero((side >= 0) & (side < near.shape[1]))
                near[i, side[i]] = self._ranks(parts[i, side[i]], parts[i, side[i] + 1])
        if len(rows):
            yield rows, parts

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same for a single word, in a time that hardly grows faster than its length."""
        part: list[int | None] = list(symbols)
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(part):
                rank = self.rank_of.get(part[i] * self.width + part[after[i]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, part[i], part[after[i]]))

        for i in range(len(part)):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if part[i] != a or j >= len(part) or part[j] != b:
                continue  # one of the two has been merged meanwhile
            part[i], part[j], after[i] = int(self.merged[rank]), None, after[j]
            if after[i] < len(part):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [p for p in part if p is not None]

    def _merge_all(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and where each piece starts in it."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        data = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        first = np.cumsum(sizes) - sizes
        done = []
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            symbols = data[first[rows][:, None] + np.arange(size)]
            parts = self.inner[symbols]
            parts[:, -1] = self.last[symbols[:, -1]]
            if size <= SHORT:
                done += [(rows[i], left) for i, left in self.merge(parts)]
            else:
                done += [(rows[i : i + 1], np.array([self.merge_long(p.tolist())], np.int32)) for i, p in enumerate(parts)]
        lengths = np.zeros(len(raw) + 1, np.int64)
        for rows, left in done:
            lengths[rows + 1] = left.shape[1]
        starts = np.cumsum(lengths)
        flat = np.empty(starts[-1], np.int32)
        for rows, left in done:
            flat[starts[rows][:, None] + np.arange(left.shape[1])] = left
        return flat, starts

    def _learn(self, words: list[str]) -> None:
        """Puts all words into the table."""
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > CACHED:
            self._forget()
            new = set(words).difference(self.known)
        if not new:
            return
        pieces, ends = [], [0]
        for word in new:
            if not word.isascii():
                # sigma first, as str.lower() gives it another form at a word's end
                word = unicodedata.normalize("NFC", word).replace("Σ", "σ")
            pieces += self.pattern.findall(word.lower())
            ends.append(len(pieces))
        flat, starts = self._merge_all(pieces)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate((self.starts, len(self.flat) + starts[ends[1:]]))
        self.flat = np.concatenate((self.flat, flat))

    def _words(self, text: str) -> list[str]:
        """Runs of characters without white space, and special tokens."""
        if self.split_special and len(parts := self.split_special.split(text)) > 1:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._words(part))]
        return [w for w in _SPACES.split(text) if w] if _ODD_SPACES.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts in it; the end comes last.

        Null and white space have no ids.
        """
        words: list[str] = []
        ends = [0]
        for text in texts:
            words += self._words(text or "")
            ends.append(len(words))
        self._learn(words)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        lengths = self.starts[at + 1] - self.starts[at]
        starts = np.concatenate(([0], np.cumsum(lengths)))
        return self.flat[np.arange(starts[-1]) + np.repeat(self.starts[at] - starts[:-1], lengths)], starts[ends]

    @cached_property
    def _names(self) -> np.ndarray:
        """The token of each id."""
        names = np.full(max(self.names) + 1, None, object)
        for i, name in self.names.items():
            names[i] = name
        return names

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The texts of all `ids`; each text's ids begin at its start, and the end comes last."""
        return pa.array([" ".join(self._names[ids[a:b]].tolist()) for a, b in zip(starts, starts[1:])], pa.string())


_loaded: dict[int, WordBpe] = {}


def _model(key: int, spec: str) -> WordBpe:
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordBpe(spec)
    return _loaded[key]


def released(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The task's batches; after the last, the model goes, as Spark keeps the worker for other tasks."""
    yield from batches
    _loaded.clear()


def _shared(spark: SparkSession, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(spark: SparkSession, path: str) -> Callable[[str], Column]:
    """A function of a text column that gives its ids as array<int>.

    `path` is a vocabulary file the driver can open; its content (a few MB,
    whatever the corpus holds) is broadcast. Null and empty texts give an
    empty array. Other columns of the table aren't touched.
    """
    spec = _shared(spark, path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(hash(spec.value), spec.value)
        for batch in released(batches):
            for i in range(0, len(batch), ROWS):
                ids, starts = model.encode(batch[i : i + ROWS].to_pylist())
                yield pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))

    return encode


def decoder(spark: SparkSession, path: str) -> Callable[[str], Column]:
    """A function of an id column (array<int>) that gives the decoded text; null counts as no ids."""
    spec = _shared(spark, path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(hash(spec.value), spec.value)
        for batch in released(batches):
            ends, flat = batch.offsets.to_numpy(), batch.values.to_numpy(zero_copy_only=False)
            for i in range(0, len(batch), ROWS):
                yield model.decode(flat, ends[i : i + ROWS + 1])

    return decode


def round_trip(spark: SparkSession, path: str) -> Callable[[str], Column]:
    """A function of a text column that gives what `encoder` and then `decoder` give, as struct<ids, decoded>.

    One Python worker does both, so a task holds the vocabulary once and the
    ids needn't be sent to a second one.
    """
    spec = _shared(spark, path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(hash(spec.value), spec.value)
        for batch in released(batches):
            for i in range(0, len(batch), ROWS):
                ids, starts = model.encode(batch[i : i + ROWS].to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))
                yield pa.StructArray.from_arrays([lists, model.decode(ids, starts)], ["ids", "decoded"])

    return both
