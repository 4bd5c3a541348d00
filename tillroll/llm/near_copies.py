"""Similarity join of documents on word shingles, by PartEnum signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. For sets of given sizes this bounds the number k of shingles
that only one of them has. The domain of all shingles is cut into groups of
three partitions. A set signs each pair of partitions in a group, by what the
two hold together. To spoil all pairs of a group that holds anything in two
partitions takes two differing shingles, so k of them can't spoil the first
k / 2 + 1 such groups: two similar sets share at least one signature.

* Each band of set sizes has its own k and its own number of groups. A
  set signs for its own band and for the next one, where larger partners are.
* Shingles that very many documents have are left out of the partitions.
  This keeps k valid and prevents documents that only share a passage from
  meeting. A set that has too few others left also signs over all shingles.

Sets that share signatures form clusters. Within a cluster the exact
similarity decides: a search from set to set compares each one only with
those not reached yet, so a large group of near copies is linked without
looking at all its pairs. A cluster too large for one task is dealt out in
pairs of blocks. No link is lost, and no group is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.rows import free_name, row_key
from tillroll.llm.shingles import Shingler, distinct, mix
from tillroll.session import only_last_stored, stored

_U = np.uint64
PERCENT = 80
FREQUENT = 2_000  # a shingle is frequent if more than one document in so many has it
SHARE = 2_000_000  # shingles, whose signatures a task brings together
SLICE = 500  # documents whose signatures are folded before they are sent
BLOCK = 500_000  # shingles of a block of sets that are compared with another
SENT = 5  # bytes of a signature that are exchanged besides its bucket; sets that meet by chance are told apart later
MAP_BITS = 1 << 26  # at most, of the map that tells which texts are worth exchanging

_BANDS = [1]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(max(_BANDS[-1] + 1, _BANDS[-1] * 5 // 4))
BANDS = np.array(_BANDS)  # the largest size of each band


def set_number(shingles: np.ndarray) -> int:
    """64 bits that stand for a set; 0 is the empty one."""
    return int((mix(shingles + _U(len(shingles))).sum() if len(shingles) else _U(0)).view(np.int64))


def signatures(shingles: np.ndarray, size: int, percent: int, domain: int) -> tuple[np.ndarray, bool]:
    """Signatures of a sorted set that belongs to one of `size` shingles, and whether they suffice.

    They do if it takes more differing shingles to spoil them all than two
    similar sets may have.
    """
    found, enough = [], True
    own = int(np.searchsorted(BANDS, size))
    most = size * 100 // percent  # a similar set's size
    values = mix(shingles)
    for band in range(own, int(np.searchsorted(BANDS, most)) + 1):
        largest = int(BANDS[band])
        differ = (100 - percent) * (size + min(largest, most)) // (100 + percent)
        groups = (100 - percent) * 9 * largest // (8 * (100 + percent)) + 3
        part = (((shingles >> _U(32)) * _U(3 * groups)) >> _U(32)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1]))) if len(part) else np.zeros(0, int)
        held, filled = np.zeros(3 * groups, _U), np.zeros(3 * groups, np.int64)
        if len(starts):
            held[part[starts]] = np.add.reduceat(values, starts)
            filled[part[starts]] = 1
        held, filled = held.reshape(-1, 3), filled.reshape(-1, 3)
        spoilt = np.cumsum(np.minimum(filled.sum(1), 2))  # by so many differing shingles at least
        if spoilt[-1] <= differ:
            enough = False
            found.append(np.array([band * 4 + domain], _U))  # meets all others that lack partitions
        kept = int(np.searchsorted(spoilt, differ + 1)) + 1
        held, filled = held[:kept], filled[:kept]
        pairs = held.sum(1, keepdims=True) - held  # each leaves one partition out
        names = np.arange(pairs.size, dtype=_U).reshape(-1, 3) * _U(4) + _U(band << 40 | domain)
        found.append((pairs + mix(names))[filled.sum(1, keepdims=True) > filled])
    return mix(np.concatenate(found)), enough


def reachable(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first one that links lead to."""
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int64)
    ends = np.cumsum(sizes)
    mine = np.split(flat, ends[:-1])
    has = np.zeros(int(flat.max()) + 1, np.int64)
    root = np.full(len(sets), -1)
    left = np.arange(len(sets))  # not reached yet; rest holds their shingles
    rest, n_rest = flat, sizes
    while (unreached := root[left] < 0).any():
        first = left[unreached.argmax()]
        root[first] = first
        queue, gone = [first], 1
        while queue:
            i = queue.pop()
            open_ = root[left] < 0
            if open_.sum() * 4 < len(left) * 3 or gone:
                rest, n_rest, left, gone = rest[np.repeat(open_, n_rest)], n_rest[open_], left[open_], 0
                open_ = np.ones(len(left), bool)
            if not len(left):
                break
            has[mine[i]] = 1
            both = np.add.reduceat(has[rest], np.cumsum(n_rest) - n_rest)
            has[mine[i]] = 0
            near = left[open_ & (100 * both >= percent * (n_rest + sizes[i] - both))]
            root[near] = first
            queue += near.tolist()
    return root


def _describe(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set number and size of each text; then, without a key, shingles that are frequent in the batch."""
    shingler = Shingler()
    for batch in texts:
        sets = [shingler.shingle_set(t.as_py()) for t in batch.column("body")]
        sizes, numbers = [len(s) for s in sets], [set_number(s) for s in sets]
        values = np.concatenate([np.zeros(0, _U), *sets])
        del sets  # as large as the texts
        values.sort()
        often = max(2, -(-len(sizes) // (2 * FREQUENT)))
        found = distinct(values[: 1 - often][values[: 1 - often] == values[often - 1 :]])
        counts = np.searchsorted(values, found, "right") - np.searchsorted(values, found)
        values = found
        none = len(values)
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([batch.column("key"), pa.nulls(none, batch.schema.field("key").type)]),
                pa.concat_arrays([batch.column("id"), pa.nulls(none, batch.schema.field("id").type)]),
                pa.array(np.concatenate((sizes, counts)).astype(np.int64)),
                pa.array(np.concatenate((numbers, values.view(np.int64))).astype(np.int64)),
            ],
            ["key", "id", "n", "set"],
        )


def fold(signs: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each different signature with its smallest set, and distinct edges from that to the others that have it."""
    order = np.lexsort((sets, signs))
    signs, sets = signs[order], sets[order]
    starts = np.flatnonzero(np.concatenate(([True], signs[1:] != signs[:-1]))) if len(signs) else np.zeros(0, int)
    smallest = np.repeat(sets[starts], np.diff(np.append(starts, len(sets))))
    far = smallest != sets
    a, b = smallest[far], sets[far]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else np.zeros(0, bool)
    return signs[starts], sets[starts], a[new], b[new]


def _sign(texts: Iterator[pa.RecordBatch], common: np.ndarray, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Signatures and sets for each bucket, and the edges already found, as bytes."""
    shingler, seen = Shingler(), set()
    for column in (batch.column(0).slice(i, SLICE) for batch in texts for i in range(0, len(batch), SLICE)):
        signs, sets, counts = [np.zeros(0, _U)], [], []
        for t in column:
            shingles = shingler.shingle_set(t.as_py())
            number = set_number(shingles)
            if not len(shingles) or number in seen:
                continue
            seen.add(number)
            rare = shingles
            if len(common):
                at = np.searchsorted(common, shingles)
                at[at == len(common)] = 0
                rare = shingles[common[at] != shingles]
            found, enough = signatures(rare, len(shingles), percent, 0)
            if not enough and len(rare) < len(shingles):
                found = np.concatenate((found, signatures(shingles, len(shingles), percent, 1)[0]))
            signs.append(found)
            sets.append(number)
            counts.append(len(found))
        flat, owner, a, b = fold(np.concatenate(signs), np.repeat(np.array(sets, np.int64), counts))
        bucket = (flat % _U(buckets)).astype(np.int32)
        flat = (flat // _U(buckets)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT]
        order = np.argsort(bucket, kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        cut = lambda x: [part.tobytes() for part in np.split(x[order], starts[1:])] if len(x) else []
        rows = list(zip(names.tolist(), cut(flat), cut(owner)))
        if len(a):
            rows.append((int(a[0] % buckets), a.tobytes(), b.tobytes()))
        numbers, first, second = zip(*rows) if rows else ((), (), ())
        edges = [False] * len(names) + [True] * (len(rows) - len(names))
        columns = [pa.array(numbers, pa.int32()), pa.array(first, pa.binary()), pa.array(second, pa.binary()), pa.array(edges, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "first", "second", "edges"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between sets with the same signature, and those that senders have found."""
    signs, sets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for first, second, edges in zip(*(batch.column(i) for i in (1, 2, 3))):
            y = np.frombuffer(second.as_buffer(), np.int64)
            if edges.as_py():
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(first.as_buffer(), np.int64)), pa.array(y)], ["a", "b"])
            else:
                x = np.zeros((len(y), 8), np.uint8)
                x[:, :SENT] = np.frombuffer(first.as_buffer(), np.uint8).reshape(-1, SENT)
                signs.append(x.view("<i8").ravel())
                sets.append(y)
    a, b = fold(np.concatenate(signs), np.concatenate(sets))[2:]
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def likely_among(rows: DataFrame, wanted: DataFrame, bits: int) -> DataFrame:
    """The `rows` whose `key` is in `wanted`, and few others.

    A map of `bits` bits, one for each hash of a wanted key, is small enough for
    every task. So most other rows are dropped before a join would exchange them.
    """
    place = F.pmod(F.xxhash64("key"), F.lit(bits)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = wanted.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("map"))
    byte = F.conv(F.hex(F.substring("map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(maps), part == F.col("part")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select(rows.columns)


def _link(docs: DataFrame, id_column: str, text: str, percent: int) -> tuple[DataFrame, DataFrame]:
    """Rows (key, id, n, set) of all documents, and (set, root) of the sets that link with others."""
    spark = docs.sparkSession
    bodies = docs.select(row_key(id_column, text).alias("key"), F.col(id_column).alias("id"), F.col(text).alias("body"))
    kind = bodies.schema["id"].dataType.simpleString()
    described = stored(bodies.mapInArrow(_describe, f"key binary, id {kind}, n long, set long"), "near_copies")
    rows = described.where("key is not null")
    total = rows.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("shingles")).first()
    often = described.where("key is null").groupBy("set").agg(F.sum("n").alias("n")).where(F.col("n") > max(50, total["docs"] / FREQUENT))
    # at most FREQUENT times the mean size of a set
    frequent = spark.sparkContext.broadcast(np.sort(np.array([r["set"] for r in often.select("set").toLocalIterator()], np.int64).view(_U)))
    buckets = max(1, -(-total["shingles"] // SHARE))

    signed = bodies.select("body").mapInArrow(lambda texts: _sign(texts, frequent.value, percent, buckets), "bucket int, first binary, second binary, edges boolean")
    clusters = components(signed.repartitionById(buckets, "bucket").mapInArrow(_meet, "a long, b long"))

    # one row of each set in a cluster brings its text
    one = rows.groupBy("set").agg(F.min("key").alias("key"), F.first("n").alias("n")).join(clusters.withColumnRenamed("node", "set"), "set")
    one = stored(one, "near_copies")
    blocks = one.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    members = one.join(blocks, "root").select("key", "set", "root", "blocks")
    mine = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    texts = likely_among(bodies.select("key", "body"), one, min(MAP_BITS, 64 * total["docs"] + 1))
    dealt = texts.join(members, "key").dropDuplicates(["key"])
    dealt = dealt.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("root", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "set", "body")

    def compare(group: pa.Table) -> pa.Table:
        shingler, numbers = Shingler(), group.column("set").to_numpy()
        root = reachable([shingler.shingle_set(t.as_py()) for t in group.column("body")], percent)
        far = root != np.arange(len(root))
        return pa.table({"a": numbers[root[far]], "b": numbers[far]})

    links = components(dealt.groupBy("root", "i", "j").applyInArrow(compare, "a long, b long"))
    return rows, links.select(F.col("node").alias("set"), "root")


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row for each row of `docs`: its id, n_shingles and component_id.

    Documents link when 100 * |intersection| >= percent * |union| of their
    distinct five-word shingles. component_id is the smallest id that links
    lead to, the document's own included. A document with fewer than five
    words has one shingle, all its words; one without words or text has none
    and links with nothing. Equal sets link. Null ids never name a component
    that has another id.
    """
    rows, links = _link(docs, id_column, text, percent)
    sets = rows.where("n > 0").groupBy("set").agg(F.min("id").alias("id")).join(links, "set", "left").withColumn("root", F.coalesce("root", "set"))
    sets = stored(sets, "near_copies")
    smallest = sets.groupBy("root").agg(F.min("id").alias("component_id"))
    named = stored(sets.join(smallest, "root").select("set", "component_id"), "near_copies")
    linked = rows.where("n > 0").join(named, "set").select("id", "n", "component_id")
    alone = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """`docs` with one document of each group of near copies: the one with the smallest id.

    Documents without words stay. Rows that repeat id and text are copies too.
    """
    key = free_name(docs, "row_key")
    with only_last_stored():
        rows, links = _link(docs, id_column, text, percent)
        first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first")
        sets = rows.where("n > 0").groupBy("set").agg(first).join(links, "set", "left")
        kept = sets.groupBy(F.coalesce("root", "set")).agg(F.min("first").alias("first")).select("first.key")
        kept = stored(kept.union(rows.where("n = 0").select("key").distinct()).withColumnRenamed("key", key), "near_copies")
    return docs.withColumn(key, row_key(id_column, text)).join(kept, key).dropDuplicates([key]).drop(key)
