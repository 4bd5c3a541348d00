"""Positions, top-k and global row numbers.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
That is fine for a handful of rows (a top-5 list), but not for ranking every
customer or numbering every sales row.  with_position numbers rows across
the cluster instead: it range-partitions by the sort key, sorts within each
partition, counts the rows of each partition (a table with one row per
partition, the only thing broadcast), and adds each partition's offset to
the row's index inside it.

The range-sorted rows are written, with their partition and index, as a
table in the cluster's shared folder before they are counted and numbered:
range bounds come from sampling, so both uses must read the very same
stored ids rather than recompute them.  The write also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first n rows by `order`, with their position 1..n.

    The sort key must be a total order (break ties by a unique column) so the
    result is deterministic.  Spark plans this as a distributed top-k
    (TakeOrderedAndProject); only the n winners meet in one task.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_groups(groups: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Position 1..n of aggregated groups of a small, bounded set (categories, months).

    The groups meet in one task, so use this only where the number of groups
    is bounded by the domain (a product catalogue's categories, the calendar's
    months), never for per-customer or per-order rows; with_position serves those.
    """
    return groups.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Every row with its 1-based position in the total order `order`.

    `order` must be a total order (unique sort key), which makes the
    positions deterministic.  No task ever holds more than one range of the
    data.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = stored(ranged.withColumn("_rid", F.monotonically_increasing_id()), "positions").withColumns(
        {
            "_part": F.shiftright(F.col("_rid"), _LOCAL_BITS),
            "_idx": F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    # One row per partition: its row count and the rows in all earlier ones.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_idx") + F.lit(1))
        .drop("_rid", "_part", "_idx", "_offset")
    )
