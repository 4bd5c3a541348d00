"""URL block and allow lists without joins: a cascade of Bloom filters.

The first level encodes the listed keys. Some other keys of the corpus pass
it by chance; the second level encodes exactly those. Some listed keys pass
that one by chance; the third level encodes them, and so on until none is
left. As the levels are built over every key that the corpus holds, the level
at which a key stops tells for certain whether it is listed.

The first level's false-positive rate is chosen so that about as many other
keys pass as are listed. So the cascade's size follows from the length of the
list, by a few bits a key, and hardly from the corpus. It is small enough to
send to every task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rows import free_name
from tillroll.llm.shingles import mix
from tillroll.session import stored

_U = np.uint64


@dataclass(frozen=True)
class Level:
    """One Bloom filter: `bits` 64-bit words, `hashes` positions a key, a salt of its own."""

    bits: np.ndarray
    hashes: int
    salt: int

    def passes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which keys, each given by two 64-bit hashes, the filter lets pass."""
        found = np.ones(len(a), bool)
        for at in positions(a, b, 64 * len(self.bits), self.hashes, self.salt):
            found &= (self.bits[at >> _U(6)] >> (at & _U(63))) & _U(1) == 1
        return found


def positions(a: np.ndarray, b: np.ndarray, n_bits: int, hashes: int, salt: int) -> Iterator[np.ndarray]:
    """The bits that stand for each key, one array for each hash."""
    seed = mix(a + _U(salt) * _U(0x9E3779B97F4A7C15))
    step = mix(b ^ seed) | _U(1)
    for i in range(hashes):
        yield (seed + _U(i) * step) % _U(n_bits)


def _encode(keys: DataFrame, n: int, rate: float, salt: int) -> Level:
    """A filter of `n` keys (columns a, b); tasks send only the words that they set."""
    n_words = max(1, math.ceil(n * math.log(1 / rate) / math.log(2) ** 2 / 64))
    hashes = max(1, round(-math.log2(rate)))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(n_words, _U)
        for batch in batches:
            a, b = (batch.column(i).to_numpy().view(_U) for i in (0, 1))
            for at in positions(a, b, 64 * n_words, hashes, salt):
                np.bitwise_or.at(bits, at >> _U(6), _U(1) << (at & _U(63)))
        at = np.flatnonzero(bits)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits[at].view(np.int64))], ["word", "bits"])

    bits = np.zeros(n_words, _U)
    for word, found in keys.select("a", "b").mapInArrow(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits")).toLocalIterator():
        bits[word] = _U(found & (2**64 - 1))
    return Level(bits, hashes, salt)


def _passes(level: Level) -> Callable[..., Column]:
    @F.arrow_udf("boolean")
    def passes(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(level.passes(a.to_numpy().view(_U), b.to_numpy().view(_U)))

    return passes


def build_cascade(keys: DataFrame) -> list[Level]:
    """Levels that tell the keys with `listed` true from all others, for certain.

    `keys` has one row for each different key: its hashes a and b (longs) and
    listed (boolean).
    """
    levels: list[Level] = []
    counts = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
    encode, test = keys.where("listed"), keys.where("not listed")
    n, others = counts.get(True, 0), counts.get(False, 0)
    while n:
        rate = min(0.5, n / others) if others and not levels else 0.5
        levels.append(level := _encode(encode, n, rate, len(levels)))
        if len(levels) > 200:
            raise ValueError("two different keys have the same 128-bit hash")
        survivors = stored(test.where(_passes(level)("a", "b")), "url_filter")
        encode, test, n = survivors, encode, survivors.count()
    return levels


def is_listed(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Membership of keys over which the cascade was built."""
    answer, open_ = np.zeros(len(a), bool), np.arange(len(a))
    for i, level in enumerate(levels):
        passed = level.passes(a[open_], b[open_])
        answer[open_[~passed]] = i % 2 == 1
        open_ = open_[passed]
    answer[open_] = len(levels) % 2 == 1
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"(?s)^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.substring(rest, F.length(host) + 1, F.length(rest))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules such as ("block", "example.com/en/") as a table (verdict, host, path)."""
    rows = [(verdict, rule.partition("/")[0], "/" + rule.partition("/")[2]) for verdict, rule in rules]
    return spark.createDataFrame(rows, "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """`pages` with host, path, rule and verdict of each URL.

    `rules` has one row (verdict, host, path) for each rule. A rule fits its
    host and all subdomains, if the URL's path starts with the rule's. The
    longest fitting rule gives the verdict, the longer host if two are equally
    long. URLs without a fitting rule get rule null and verdict "allow", as
    only listed keys can be blocked. URLs that are null or lack "://" have an
    empty host and path. A column of `pages` with one of these four names is
    replaced. Repeated pages are judged alike.
    """
    host, path = split_url(F.col(url_column))
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()
    keys_name = free_name(pages, "url_keys")
    judged = pages.withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    fits = [
        F.when((F.size(labels) >= n) & (F.length("path") >= m), F.struct(F.lit(0).alias("size"), F.array_join(F.slice(labels, -n, n), ".").alias("host"), F.substring("path", 1, m).alias("path")))
        for n in range(1, (shape["labels"] or 0) + 1)
        for m in sorted(shape["lengths"])
    ]
    if not fits:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    sized = F.transform(F.array_compact(F.array(*fits)), lambda k: F.struct((F.length(k["host"]) + F.length(k["path"])).alias("size"), F.length(k["host"]).alias("longer"), F.concat(k["host"], k["path"]).alias("key")))
    longest_first = F.transform(F.sort_array(sized, asc=False), lambda k: k["key"])
    judged = judged.withColumn(keys_name, longest_first)

    corpus = judged.select(F.explode(keys_name).alias("key")).distinct().withColumns({"listed": F.lit(False), "block": F.lit(False)})
    given = rules.select(F.concat("host", "path").alias("key"), F.lit(True).alias("listed"), (F.col("verdict") == "block").alias("block"))
    known = corpus.unionByName(given).groupBy("key").agg(F.max("listed").alias("listed"), F.max("block").alias("block"))
    known = stored(known.select(F.xxhash64("key").alias("a"), F.xxhash64(F.lit("b"), "key").alias("b"), "listed", "block"), "url_filter")
    listed = build_cascade(known.select("a", "b", "listed"))
    blocked = build_cascade(known.where("listed").select("a", "b", F.col("block").alias("listed")))
    levels = pages.sparkSession.sparkContext.broadcast((listed, blocked))

    @F.arrow_udf("struct<at: int, block: boolean>")
    def first_listed(a: pa.Array, b: pa.Array) -> pa.Array:
        ends = a.offsets.to_numpy()
        x, y = (v.flatten().to_numpy(zero_copy_only=False).view(_U) for v in (a, b))
        ends = ends - ends[0]
        hits = np.flatnonzero(is_listed(levels.value[0], x, y))
        at = np.searchsorted(hits, ends[:-1])
        found = np.append(hits, len(x))[at]
        known = found < ends[1:]
        block = np.zeros(len(known), bool)
        block[known] = is_listed(levels.value[1], x[found[known]], y[found[known]])
        return pa.StructArray.from_arrays([pa.array(np.where(known, found - ends[:-1], -1).astype(np.int32)), pa.array(block)], ["at", "block"])

    keys, hit = F.col(keys_name), free_name(pages, "url_hit")
    judged = judged.withColumn(hit, first_listed(F.transform(keys, lambda k: F.xxhash64(k)), F.transform(keys, lambda k: F.xxhash64(F.lit("b"), k))))
    rule = F.when(F.col(hit)["at"] >= 0, F.get(keys, F.col(hit)["at"]))
    return judged.withColumns({"rule": rule, "verdict": F.when(F.col(hit)["block"], "block").otherwise("allow")}).drop(keys_name, hit)
