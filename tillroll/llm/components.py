"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of `edges`, which has the long columns a and b.

    In each round every node moves to its smallest neighbour and the edges
    follow, until none is left. Node numbers must be hash-like: then a fixed
    share of the nodes goes in each round, so the rounds grow with the
    logarithm of the number of nodes. A node with very many edges costs one
    row a task, as the minimum is taken before rows are exchanged.
    """
    a, b = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges = stored(edges.where("a != b").select(a, b).distinct(), "components")
    roots = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        moves = stored(moves.select("node", F.least("node", "root").alias("root")), "components")
        at_a, at_b = (moves.select(F.col("node").alias(c), F.col("root").alias(f"to_{c}")) for c in "ab")
        moved = edges.join(at_a, "a").join(at_b, "b").where("to_a != to_b")
        edges = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "components")
        if roots is None:
            roots = moves
        else:
            step = moves.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else stored(roots, "components")
