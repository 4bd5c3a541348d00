"""Quality rules from how well public vocabularies fit a text.

Fluent text needs few tokens for its characters, hardly any tokens for single
bytes, and repeats tokens about as often as other texts of its language. So
each text is encoded with two vocabularies and measured:

- characters per token, for either vocabulary;
- the share of tokens that stand for a single byte, white space left out;
- the entropy of its tokens, as the mean over windows of `WINDOW` tokens, so
  that long texts compare with short ones.

Each language has a band around the median of each measure over all its
texts; a text outside any of them is rejected. Counts of symbols, repeated
lines and repeated words come along, as plain rules need them.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shingles import Shingler
from tillroll.session import stored

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#*$%&|<>"
WINDOW = 50  # tokens
ROWS = 100  # texts encoded at a time
MEASURES = ("piece_chars", "rank_chars", "byte_share", "entropy")

LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
SPREAD = 6.0  # a band's half width in standard deviations, estimated from the quartiles
LEAST_WIDTH = 0.04  # of the median
BYTES = 0.05  # the half width for shares of byte tokens
LEAST_TEXTS = 30  # a language with fewer takes the band of all texts


def entropy(tokens: np.ndarray) -> float:
    """Mean entropy in bits of a text's windows of tokens; the last one may overlap the one before."""
    n = len(tokens)
    if not n:
        return 0.0
    width = min(n, WINDOW)
    rows = tokens[: n - n % width].reshape(-1, width)
    if n % width:
        rows = np.vstack((rows, tokens[-width:]))
    rows = np.sort(rows, axis=1)
    new = np.ones(rows.shape, bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(new), rows.size))
    return float(np.log2(width) - (counts * np.log2(counts)).sum() / rows.size)


def repeated_words(words: np.ndarray, shingler: Shingler) -> int:
    """Words that lie in a three-word window which the text has more than once."""
    if len(words) < 3:
        return 0
    _, at, counts = np.unique(shingler.shingles(words), return_inverse=True, return_counts=True)
    again = counts[at] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES.decode())]
    return len(lines) - len(set(lines))


def measures(pieces: str, ranks: str) -> Callable[[Column | str], Column]:
    """A function of a text column that gives a struct of counts and measures.

    `pieces` is a sentencepiece model and `ranks` a tiktoken rank file; the
    driver reads both, and their content goes to the tasks. Null counts as
    empty, and an empty text has zeros.
    """
    with open(pieces, "rb") as a, open(ranks, "rb") as b:
        model, table = a.read(), b.read()

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    shape = ", ".join([f"{c}: bigint" for c in counts] + [f"{m}: double" for m in MEASURES])

    @F.arrow_udf(f"struct<{shape}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = sentencepiece.SentencePieceProcessor(model_proto=model)
        rank = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(k): int(v) for k, v in map(bytes.split, table.splitlines())}, special_tokens={})
        spaces = {f"<0x{b:02X}>" for b in SPACES}
        single = np.array([piece.is_byte(i) and piece.id_to_piece(i) not in spaces for i in range(piece.vocab_size())])
        shingler = Shingler(words=3, fold=False)
        for batch in batches:
            rows = []
            for i in range(0, len(batch), ROWS):
                texts = [t or "" for t in batch[i : i + ROWS].to_pylist()]
                for text, ids in zip(texts, piece.encode(texts, num_threads=1)):
                    of = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
                    words = shingler.word_hashes(text)
                    chars = len(text) - int(of[list(SPACES)].sum())
                    tokens, others = np.array(ids, np.int64), len(rank.encode_ordinary(text))
                    rows.append((len(words), chars, int(of[list(SYMBOLS)].sum()), repeated_lines(text), repeated_words(words, shingler),
                                 chars / max(1, len(tokens)), chars / max(1, others), float(single[tokens].mean()) if len(tokens) else 0.0, entropy(tokens)))
            columns = list(zip(*rows)) or [()] * (len(counts) + len(MEASURES))
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64() if k < len(counts) else pa.float64()) for k, c in enumerate(columns)], [*counts, *MEASURES])

    return measure


def _language(lang: Column) -> Column:
    """The first two or three letters of a language code, else empty: under 20,000 groups, whatever the column holds."""
    return F.coalesce(F.regexp_extract(F.lower(lang), r"^([a-z]{2,3})(?:[-_].*)?$", 1), F.lit(""))


def judge_quality(docs: DataFrame, pieces: str, ranks: str, id_column: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Each document's id, counts, measures, whether it fails the plain rules, and whether it is kept.

    The plain rules ask for `LEAST_WORDS` words of which at most half are
    repeated. Texts that pass them form the bands of their language; null and
    odd language codes form one group, and languages with few texts take the
    band of all texts. Null and empty texts fail. Every row has a result, also
    where ids repeat.
    """
    rows = docs.select(F.col(id_column).alias("id"), _language(F.col(lang)).alias("language"), measures(pieces, ranks)(text).alias("m"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stored(rows.select("id", "language", "m.*").withColumn("base_failed", failed), "fertility")
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in MEASURES]
    bands = rows.where(~F.col("base_failed")).rollup("language").agg(F.count("*").alias("texts"), F.struct(*quartiles).alias("own"))
    bands = stored(bands, "fertility")
    every = bands.where("language is null").select("own").scalar()
    bands = bands.where(f"language is not null and texts >= {LEAST_TEXTS}").select("language", "own")
    found = rows.join(F.broadcast(bands), "language", "left")
    band = F.coalesce("own", every)

    def fits(m: str) -> Column:
        low, middle, high = (band[m][i] for i in range(3))
        least = F.lit(BYTES) if m == "byte_share" else LEAST_WIDTH * middle
        return F.abs(F.col(m) - middle) <= F.greatest(SPREAD * (high - low) / 1.349, least)

    kept = ~F.col("base_failed")
    for m in MEASURES:
        kept &= F.coalesce(fits(m), F.lit(False))
    return found.select(F.col("id").alias(id_column), *rows.columns[2:], kept.alias("kept"))
