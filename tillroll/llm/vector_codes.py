"""Compressing vectors to short codes: each part of a vector is replaced by the nearest entry of a small codebook.

The nearest entry is found with a geometric near-neighbour access tree over
the codebook. A node has a few entries as split points, and every other entry
belongs to the nearest of them. For each split point it keeps the least and
greatest distance to the entries of each subtree. A query at distance d from
a split point can be no nearer than d - greatest or least - d to any of these
entries, so a subtree is left out when that is more than the best distance
found so far. Bounds are rounded to the safe side, and the squared distances
that decide are whole numbers, so results are exact and ties go to the lower
entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
SPLITS = 8  # split points of a node
ROWS = 5_000  # vectors compared at a time
_SAFE = 1e-9  # share by which bounds are widened


@dataclass
class Node:
    """Split points, and for each subtree its least and greatest distance to each of them."""

    splits: np.ndarray
    children: list[tuple[Node, np.ndarray, np.ndarray]] = field(default_factory=list)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of `a` to each of `b`, in whole numbers."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def build(entries: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """The tree over `entries`, whose split points lie far apart."""
    rows = np.arange(len(entries)) if rows is None else rows
    if len(rows) <= SPLITS:
        return Node(rows)
    chosen, near = [0], squared(entries[rows], entries[rows[:1]])[:, 0]
    while len(chosen) < SPLITS and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, squared(entries[rows], entries[rows[chosen[-1:]]])[:, 0])
    node, rest = Node(rows[chosen]), np.delete(rows, chosen)
    if len(chosen) < SPLITS:  # all others repeat a split point
        node.splits = rows
        return node
    far = np.sqrt(squared(entries[rest], entries[node.splits]))
    nearest = far.argmin(axis=1)
    for i in np.unique(nearest):
        own = far[nearest == i]
        node.children.append((build(entries, rest[nearest == i]), own.min(axis=0) * (1 - _SAFE), own.max(axis=0) * (1 + _SAFE)))
    return node


def nearest(node: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to each query's nearest entry; of equal ones the lowest index."""
    best, at = np.full(len(queries), np.iinfo(np.int64).max), np.full(len(queries), len(entries))

    def visit(node: Node, rows: np.ndarray) -> None:
        away = squared(queries[rows], entries[node.splits])
        for i, entry in enumerate(node.splits):
            better = (away[:, i] < best[rows]) | ((away[:, i] == best[rows]) & (entry < at[rows]))
            best[rows[better]], at[rows[better]] = away[better, i], entry
        away = np.sqrt(away)
        for child, least, greatest in node.children:
            bound = np.maximum(away - greatest, least - away).max(axis=1)
            open_ = bound <= np.sqrt(best[rows]) * (1 + _SAFE) + _SAFE * away.max(axis=1)
            if open_.any():
                visit(child, rows[open_])

    visit(node, np.arange(len(queries)))
    return at, best


class Codebooks:
    """`entries` has one codebook for each part: part x entry x component."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.trees = [build(e) for e in entries]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each vector's parts."""
        found = [nearest(t, e, vectors[:, p]) for p, (t, e) in enumerate(zip(self.trees, self.entries))]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_parts(column: pa.ListArray, parts: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, cut into parts; zeros fill up the last one."""
    x = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).astype(np.int64).reshape(len(column), -1)
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    return x.reshape(len(column), parts, -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), ROWS):
            yield batch.slice(i, ROWS)


def improved(rows: DataFrame, entries: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay."""
    parts, size, width = entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, total, n = Codebooks(entries), np.zeros(entries.shape, np.int64), np.zeros((parts, size), np.int64)
        for batch in _slices(batches):
            x = whole_parts(batch.column(1), parts, scale)
            at = books.assign(x)[0]
            for p in range(parts):
                np.add.at(total[p], at[:, p], x[:, p])
                n[p] += np.bincount(at[:, p], minlength=size)
        used = np.flatnonzero(n.ravel())
        columns = [used // size, used % size, n.ravel()[used], *total.reshape(-1, width)[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", *(f"x{i}" for i in range(width))])

    names = [f"x{i}" for i in range(width)]
    found = rows.mapInArrow(sums, "part long, entry long, n long, " + ", ".join(f"{x} long" for x in names))
    entries = entries.copy()
    for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(x).alias(x) for x in names)).collect():  # at most parts x entries rows
        entries[r.part, r.entry] = [r[x] // r.n for x in names]
    return entries


def vector_codes(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, size: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> DataFrame:
    """Each vector's code, its squared error, the error of all vectors with its label, and a digest of the codebooks.

    Each component x counts as floor(scale * x), which may have up to 30 bits.
    Codebooks start as the parts of the `size` vectors with the smallest ids and
    are improved `rounds` times over all vectors. Null vectors and those with a
    component that is null or not finite are left out, and so are empty ones
    and those of another length than the first vector by id. Null labels count
    as one. Repeated rows are coded each; rows without an id come last by id.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & fine & (F.size(vector) > 0))
    rows = rows.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    first = rows.orderBy(F.asc_nulls_last("id"), "v").limit(1).collect()
    rows = rows.where(F.size("v") == (len(first[0].v) if first else 0))
    start = [r.v for r in rows.orderBy(F.asc_nulls_last("id"), "v").limit(size).collect()]
    entries = whole_parts(pa.array(start or [[0.0] * parts], pa.list_(pa.float64())), parts, scale).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        entries = improved(rows, entries, scale)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = Codebooks(entries)
        for batch in _slices(batches):
            at, away = books.assign(whole_parts(batch.column(1), parts, scale))
            text = pa.array([bytes(row).hex() for row in at.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), text, pa.array(away.sum(axis=1))], ["id", "label", "code", "error"])

    kinds = rows.schema
    coded = stored(rows.mapInArrow(codes, f"id {kinds['id'].dataType.simpleString()}, label {kinds['label'].dataType.simpleString()}, code string, error long"), "vector_codes")
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "vector_codes")
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
    return joined.select(F.col("id").alias(id_column), "code", "error", "label_error", F.lit(Codebooks(entries).digest()).alias("codebooks_sha256"))
