"""Aligning the tokens of two tokenizers over the same bytes.

Both token sequences of a text spell the same bytes, so each token ends at a
byte offset. Offsets where tokens of both sides end cut the text into groups,
the smallest stretches that both sides cover with whole tokens. They are found
by galloping: each end of the shorter list is searched in the longer one from
where it should stand, in steps that double, and then by halving the last step.

Two tokens of a group overlap if neither ends before the other begins. As a
group has no common end but its last, its p and q tokens have p + q - 1 such
pairs, so positions alone tell the overlaps. The two tokens that end a group
together are linked; how often ids are linked over a whole corpus tells which
tokens of the two vocabularies correspond.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.fertility import PATTERN
from tillroll.session import stored

ROWS = 100  # texts encoded at a time
BLOCK = 8_000_000  # tokens of a block, about
_B = 32  # bits of a pair that hold the second id


def gallop(values: np.ndarray, into: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """Where in the ascending `into` the first item not below each value stands, searched from `guess`."""
    least = np.iinfo(np.int64).min
    padded = np.concatenate(([least], into, [np.iinfo(np.int64).max]))
    low = np.clip(guess, 0, len(into)) + 1
    high = low.copy()
    for end, other, sign in ((high, low, 1), (low, high, -1)):  # afterwards padded[low] < value <= padded[high]
        step, open_ = 1, np.arange(len(values))
        while len(open_ := open_[(padded[end[open_]] < values[open_]) == (sign > 0)]):
            other[open_] = end[open_]
            end[open_] = np.clip(end[open_] + sign * step, 0, len(padded) - 1)
            step *= 2
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        below = padded[middle] < values[open_]
        low[open_[below]] = middle[below]
        high[open_[~below]] = middle[~below]
        open_ = open_[high[open_] - low[open_] > 1]
    return high - 1


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of the offsets that both have.

    The starts say where each text begins in either list, and hold the lists' lengths at the end.
    """
    if len(a_ends) > len(b_ends):
        return common_ends(b_ends, a_ends, b_starts, a_starts)[::-1]
    sizes, others = np.diff(a_starts), np.diff(b_starts)
    inside = np.arange(len(a_ends)) - np.repeat(a_starts[:-1], sizes)
    guess = np.repeat(b_starts[:-1], sizes) + inside * np.repeat(others, sizes) // np.maximum(1, np.repeat(sizes, sizes))
    at = gallop(a_ends, b_ends, guess)
    same = np.flatnonzero(b_ends[np.minimum(at, len(b_ends) - 1)] == a_ends) if len(b_ends) else np.zeros(0, np.int64)
    return same, at[same]


def _byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 for itself, the others from 256 up."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()


def _end_to_end(values: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """The values of all ids in one buffer, and where each starts in it; the end comes last."""
    taken = values.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    return np.frombuffer(offsets, np.int32)[: len(ids) + 1], memoryview(data or b"").cast("B")


@dataclass
class Aligned:
    """Ids of all texts on both sides, the positions of tokens that end a group, and where each text starts in all four."""

    a: np.ndarray
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray
    groups: np.ndarray


class Aligner:
    """Side a has a byte-level vocabulary (the content of a tokenizers file whose ids are in the order of its
    merges), side b is a sentencepiece model that puts a space before each text. Side a gets that space, too.
    Strings of special tokens are ordinary text.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        known = _byte_level_bytes()
        ranks = {bytes(known[c] for c in token): i for token, i in json.loads(byte_level)["model"]["vocab"].items() if all(c in known for c in token)}
        special = {x["content"].encode() for x in json.loads(byte_level)["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if token not in special}
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self._a_bytes = pa.array(a_bytes, pa.binary())
        self._b_bytes = pa.array([_piece_bytes(self._b, i) for i in range(self._b.vocab_size())], pa.binary())

    def __call__(self, texts: list[str | None]) -> Aligned:
        """Null and empty texts have no tokens, nor have those whose bytes either side doesn't give back."""
        a = [self._a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self._b.encode([t or "" for t in texts], num_threads=1)
        starts, ends, ids = [], [], []
        wrong = np.zeros(len(texts), bool)
        for side, values in ((a, self._a_bytes), (b, self._b_bytes)):
            starts.append(np.cumsum([0, *map(len, side)]))
            ids.append(np.fromiter(chain.from_iterable(side), np.int32, starts[-1][-1]))
            offsets, data = _end_to_end(values, ids[-1])
            edges = offsets[starts[-1]].tolist()
            wrong |= [bool(t) and data[x:y] != (" " + t).encode() for t, x, y in zip(texts, edges, edges[1:])]
            ends.append(offsets[1:].astype(np.int64))
        if wrong.any():
            return self([None if bad else t for t, bad in zip(texts, wrong)])
        a_at, b_at = common_ends(*ends, *starts)
        return Aligned(*ids, a_at, b_at, *starts, np.searchsorted(a_at, starts[0]))


def _files(byte_level: str, pieces: str) -> tuple[str, bytes]:
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        return a.read(), b.read()


def aligned_tokens(byte_level: str, pieces: str) -> Callable[[Column | str], Column]:
    """A function of a text column that gives the tokens of both sides and where their groups end.

    The paths name a tokenizers file and a sentencepiece model (see `Aligner`).
    The struct has the ids `a` and `b`, and `a_ends` and `b_ends`: the number of
    tokens up to the end of each group.
    """
    files = _files(byte_level, pieces)

    @F.arrow_udf("struct<a: array<int>, b: array<int>, a_ends: array<int>, b_ends: array<int>>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(*files)
        lists = lambda values, starts: pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, pa.int32()))
        for batch in batches:
            parts = []
            for i in range(0, max(1, len(batch)), ROWS):
                x = aligner(batch[i : i + ROWS].to_pylist())
                a_first, b_first = (np.repeat(starts[:-1], np.diff(x.groups)) for starts in (x.a_starts, x.b_starts))
                columns = [lists(x.a, x.a_starts), lists(x.b, x.b_starts), lists(x.a_at + 1 - a_first, x.groups), lists(x.b_at + 1 - b_first, x.groups)]
                parts.append(pa.StructArray.from_arrays(columns, ["a", "b", "a_ends", "b_ends"]))
            yield pa.concat_arrays(parts)

    return align


def _spelling(size: int) -> pa.Array:
    """`1,` for each id, then `1|` and `1;`."""
    return pa.array([f"{i}{end}" for end in ",|;" for i in range(size)], pa.binary())


def spelled_groups(x: Aligned, spelling: pa.Array) -> tuple[np.ndarray, memoryview]:
    """All groups as `a1,a2|b1;a3|b2,b3;` in one buffer, and where each text starts in it."""
    size = len(spelling) // 3
    out = np.empty(len(x.a) + len(x.b), np.int32)
    a_ends, b_ends = x.a_at + 1, x.b_at + 1
    a_to = np.arange(len(x.a)) + np.repeat(np.concatenate(([0], b_ends[:-1])), np.diff(a_ends, prepend=0))
    b_to = np.arange(len(x.b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))
    out[a_to], out[b_to] = x.a, x.b
    out[a_to[x.a_at]] += size
    out[b_to[x.b_at]] += 2 * size
    offsets, data = _end_to_end(spelling, out)
    return offsets[x.a_starts + x.b_starts], data


def _summaries(files: tuple[str, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text its counts, the digest of its groups, its different links and how often each occurs."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, spelling = Aligner(*files), _spelling(1 << 17)
        block, tokens = TaskContext.get().partitionId() << 33, 0
        kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                part = batch.slice(i, ROWS)
                x = aligner(part.column(1).to_pylist())
                edges, data = spelled_groups(x, spelling)
                digests = [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(edges.tolist(), edges[1:].tolist())]
                links = (x.a[x.a_at].astype(np.int64) << _B) + x.b[x.b_at]
                found = [np.unique(links[a:b], return_counts=True) for a, b in zip(x.groups, x.groups[1:])]
                columns = [np.full(len(part), block), *(np.diff(s) for s in (x.a_starts, x.b_starts, x.groups)), digests, *zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", "block", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])
                tokens += len(x.a)
                if tokens > BLOCK:
                    block, tokens = block + 1, 0

    return summed


def _scored(texts: pa.Table, weights: pa.Table) -> pa.Table:
    """The texts of a block with the corpus-wide weights of their links."""
    order = np.argsort(weights["pair"].to_numpy())
    pairs, counts, best = (weights[c].to_numpy()[order] for c in ("pair", "count", "best"))
    starts = np.concatenate(([0], np.cumsum(pc.list_value_length(texts["pairs"]).to_numpy())))
    own, times = (texts[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
    at = np.searchsorted(pairs, own)
    sums = [np.concatenate(([0], np.cumsum(times * w[at]))) for w in (best.astype(np.int64), counts)]
    n_best, count_sum = (s[starts[1:]] - s[starts[:-1]] for s in sums)
    links = np.concatenate(([0], np.cumsum(times)))
    kept = texts.select(["id", "n_a", "n_b", "n_groups"])
    for name, values in (("n_links", links[starts[1:]] - links[starts[:-1]]), ("n_best", n_best), ("count_sum", count_sum)):
        kept = kept.append_column(name, pa.array(values, pa.int64()))
    return kept.append_column("groups_sha256", texts["groups_sha256"])


def link_counts(links: DataFrame) -> DataFrame:
    """(pair, count, best): how often a corpus links each pair of ids, and whether that is the most for its second id."""
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "token_alignment")
    second = F.col("pair").bitwiseAND(F.lit((1 << _B) - 1)).alias("second")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))  # a row for each id of the vocabulary at most
    return counts.withColumn("second", second).join(F.broadcast(most), "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def alignment_summary(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """How each document's two token sequences fit, and how common its links are in the whole corpus.

    n_links counts the pairs of tokens that end together, n_best those whose
    count is the highest for their second id, and count_sum adds the counts of
    all. Texts without tokens (see `Aligner`) have zeros and an empty digest.
    Every row has a result, also where ids repeat.

    Documents are summed up in blocks of about `BLOCK` tokens. A block asks for
    each pair's count once, so frequent pairs cost a row a block, not a row a
    document.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shape = "block long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
    texts = stored(rows.mapInArrow(_summaries(_files(byte_level, pieces)), f"id {kind}, {shape}"), "token_alignment")
    links = texts.select("block", F.explode(F.arrays_zip(F.col("pairs").alias("pair"), "times")).alias("link")).select("block", "link.*")
    links = stored(links.groupBy("block", "pair").agg(F.sum("times").alias("times")), "token_alignment")
    weights = links.select("block", "pair").join(link_counts(links), "pair")
    out = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return texts.groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(_scored, out).withColumnRenamed("id", id_column)
