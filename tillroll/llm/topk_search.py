"""Exact nearest vectors by inner product, with cover trees on both sides.

Queries and data are each dealt into blocks; every pair of a query block and
a data block is one task. It builds a cover tree over either side: a node has
a centre and a radius that covers all vectors below it, and its children
cover them with half the radius. No inner product between two nodes exceeds

    c.d + r|d| + s|c| + rs        (centres c and d, radii r and s)

so a pair of nodes is dropped when this is below the worst k-th score of the
queries in it. What remains is compared in full. The best k of each block are
then ranked over all blocks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF, CHILDREN = 128, 24
QUERIES, VECTORS = 2_000, 20_000  # of a block


@dataclass
class Node:
    """Vectors `rows` within `radius` of `centre`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """The tree over `vectors`.

    A node's children have centres that lie further apart than half its
    radius and cover what is within that distance. Where vectors are spread so
    evenly that more than `CHILDREN` are needed, the rest forms one child with
    the radius it has.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    mine = vectors[rows]
    centre = mine.mean(axis=0) if len(rows) else np.zeros(vectors.shape[1])
    far = np.sqrt(((mine - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(far.max(initial=0.0)))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    left, near = np.arange(len(rows)), np.full(len(rows), np.inf)
    groups = []
    at = int(far.argmax())
    for _ in range(CHILDREN):
        away = np.sqrt(((mine[left] - mine[at]) ** 2).sum(axis=1))
        covered = away <= node.radius / 2
        groups.append(left[covered])
        near = np.minimum(near, away)[~covered]
        left = left[~covered]
        if not len(left):
            break
        at = int(left[near.argmax()])
    if len(left) > 0.9 * len(rows):
        return node  # no cluster to speak of
    node.children = [cover_tree(vectors, rows[g]) for g in groups]
    if len(left):
        rest = mine[left]
        middle = rest.mean(axis=0)
        node.children.append(Node(rows[left], middle, float(np.sqrt(((rest - middle) ** 2).sum(axis=1)).max())))
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the scores and row numbers of its k best vectors; -1 where there are fewer.

    Equal scores go to the smaller id. Vectors with the query's own id don't count.
    """
    scores, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
    order = np.argsort(ids, kind="stable")  # a smaller row number is a smaller id
    vectors, ids = vectors[order], ids[order]
    stack = [(cover_tree(queries), cover_tree(vectors))] if len(queries) and len(vectors) else []
    while stack:
        q, d = stack.pop()
        c, e = np.sqrt(q.centre @ q.centre), np.sqrt(d.centre @ d.centre)
        most = q.centre @ d.centre + q.radius * e + d.radius * c + q.radius * d.radius
        if most * (1 + 1e-9 * np.sign(most)) + 1e-6 < scores[q.rows, -1].min():
            continue
        if d.children and (not q.children or d.radius >= q.radius):
            nearest = np.argsort([q.centre @ child.centre for child in d.children])
            stack += [(q, d.children[i]) for i in nearest]  # the last is looked at first
        elif q.children:
            stack += [(child, d) for child in q.children]
        else:
            for start in range(0, len(d.rows), 4096):
                _compare(q.rows, d.rows[start : start + 4096], queries, query_ids, vectors, ids, scores, found)
    return scores, np.where(found >= 0, order[found], -1)


def _compare(q: np.ndarray, d: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
    """Puts what is better into `scores` and `found`."""
    k = scores.shape[1]
    new = queries[q] @ vectors[d].T
    new[query_ids[q][:, None] == ids[d][None, :]] = -np.inf
    for i in np.flatnonzero((new >= scores[q, -1:]).any(axis=1)):
        row = q[i]
        better = np.flatnonzero((new[i] >= scores[row, -1]) & np.isfinite(new[i]))
        all_scores, all_rows = np.concatenate((scores[row], new[i, better])), np.concatenate((found[row], d[better]))
        best = np.lexsort((all_rows, -all_scores))[:k]
        scores[row], found[row] = all_scores[best], all_rows[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best partners of each row where `is_query` holds.

    Each component x counts as floor(scale * x), so scores are whole numbers
    and exact below 2^53. Rows whose id or vector is null, or whose vector has
    a component that is null or not finite, take no part; nor do vectors of
    another length than the query's. Rows that repeat id and vector count
    once, and a row never finds its own id. Ties go to the smaller id.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull() & fine & (F.size(vector) > 0))
    rows = rows.select(F.col(id_column).alias("id"), whole.alias("v"), is_query.alias("asks"), F.size(vector).alias("length")).dropDuplicates(["id", "v"])
    counts = rows.agg(F.count("*").alias("all"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0)).alias("asking")).first()
    q_blocks, d_blocks = max(1, -(-counts["asking"] // QUERIES)), max(1, -(-counts["all"] // VECTORS))
    block, every = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)), lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    asking = rows.where("asks").select("length", block(q_blocks).alias("q"), every(d_blocks).alias("d"), "id", "v")
    data = rows.select("length", every(q_blocks).alias("q"), block(d_blocks).alias("d"), "id", "v")

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        ids = right["id"].to_numpy()
        scores, found = search(np.stack(left["v"]), left["id"].to_numpy(), np.stack(right["v"]), ids, k)
        q, at = np.nonzero(found >= 0)
        return pd.DataFrame({"query_id": left["id"].to_numpy()[q], "vec_id": ids[found[q, at]], "score": scores[q, at].astype("int64")})

    keys = ["length", "q", "d"]
    found = asking.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
