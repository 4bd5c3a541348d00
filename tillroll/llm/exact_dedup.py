"""Exact duplicates by an extendible-hash index on shared files.

Texts count as equal when they are identical after each run of white space
becomes one space. A text's 64-bit hash is its key. The directory starts as
one bucket of all keys; a bucket with too many texts is split by the next bit
of the key, doubling the directory when that bit is new to it. Each bucket is
then a range of keys with one owner task, which walks its keys in order,
chains texts that share a key and tells them apart by comparing bytes.

Copies are folded before they travel: every input task sends one row for
each different text of a batch, so an owner gets a few rows for a text that
a third of the corpus repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import SPACE
from tillroll.session import stored

DEPTH = 16  # bits of the key that a directory can tell apart: 65,536 counters at most


def normal_text(text: Column) -> Column:
    """The text with one space for each run of white space; empty for null."""
    return F.coalesce(F.regexp_replace(text, SPACE + "+", " "), F.lit(""))


def bucket_ranges(counts: dict[int, int], most: int, depth: int = DEPTH) -> list[int]:
    """First key prefix of each bucket, in order.

    `counts` has the texts under each `depth`-bit prefix. A bucket is split in
    halves while it holds more than `most` texts and its prefixes differ.
    """
    sums = np.concatenate(([0], np.cumsum(np.bincount(list(counts), list(counts.values()), 1 << depth))))
    starts, open_ = [], [(0, 1 << depth)]
    while open_:
        low, high = open_.pop()
        if sums[high] - sums[low] > most and high - low > 1:
            middle = (low + high) // 2
            open_ += [(middle, high), (low, middle)]
        else:
            starts.append(low)
    return starts


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each different text of a batch, with its smallest id and how often it comes."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by(["key", "digest", "body"]).aggregate([("id", "min"), ("id", "count"), ("one", "sum")])
        yield from table.select(["key", "digest", "body", "id_min", "one_sum"]).rename_columns(["key", "digest", "body", "id", "n"]).combine_chunks().to_batches()


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different texts of each key, told apart by their bytes; rows come in the order of keys."""
    key, chain = None, []  # entries: text, digest, smallest id, number of rows
    for batch in batches:
        done: list[tuple] = []
        for k, digest, body, i, n in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                done += [(key, *entry[1:]) for entry in chain]
                key, chain = k, []
            for entry in chain:
                if entry[0] == body:
                    entry[2] = i if entry[2] is None else entry[2] if i is None else min(i, entry[2])
                    entry[3] += n
                    break
            else:
                chain.append([body, digest, i, n])
        kinds = [batch.schema.field(c).type for c in ("key", "digest", "id", "n")]
        yield _index_rows(done, kinds)
    if chain:
        yield _index_rows([(key, *entry[1:]) for entry in chain], kinds)


def _index_rows(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["key", "digest", "keep_id", "group_size"])


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", bucket_texts: int = 20_000) -> DataFrame:
    """One row for each row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays (`kept`); ids that are
    null come last. If the rows of a group repeat its smallest id, one of them
    stays. Null texts count as empty and equal each other. text_sha256 is of
    the text after white space is evened out.
    """
    body = normal_text(F.col(text))
    keyed = docs.select(F.col(id_column).alias("id"), body.alias("body")).withColumns({"key": F.xxhash64("body"), "digest": F.sha2("body", 256)})
    # one row for each id and text; the rest of the work reads this small table and, once more, the texts
    rows = stored(keyed.groupBy("id", "key", "digest").agg(F.count("*").alias("copies")), "exact_dedup")
    prefix = F.shiftrightunsigned("key", 64 - DEPTH).cast("int")
    counts = {r["p"]: r["n"] for r in rows.groupBy(prefix.alias("p")).agg(F.count("*").alias("n")).collect()}
    starts = bucket_ranges(counts, bucket_texts)
    owner_of = np.repeat(np.arange(len(starts)), np.diff([*starts, 1 << DEPTH])).astype(np.int32)

    @F.arrow_udf("int")
    def owner(p: pa.Array) -> pa.Array:
        return pa.array(owner_of[p.to_numpy()])

    kind = keyed.schema["id"].dataType.simpleString()
    folded = keyed.select("key", "digest", "body", "id", F.lit(1).cast("long").alias("one")).mapInArrow(_fold, f"key long, digest string, body string, id {kind}, n long")
    owned = folded.repartitionById(len(starts), owner(prefix)).sortWithinPartitions("key")
    index = stored(owned.mapInArrow(_chain, f"key long, digest string, keep_id {kind}, group_size long"), "exact_dedup")
    joined = rows.join(index, ["key", "digest"])
    one = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return joined.select("id", "keep_id", "group_size", one.alias("copy"), "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), F.col("digest").alias("text_sha256")
    )
