"""Seeded sampling, permutation and defect injection for test tables.

Randomness comes from a seeded hash of each row's identity, never from the
row's partition or arrival order, so a given seed picks the same rows on
any cluster layout.  Identical rows are distinct positions: copies are
numbered first (by counting them, which combines map-side), so each copy
gets its own hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import seeded_hash
from tillroll.operators.ranking import with_position
from tillroll.schemas import FILE_ORDER


#: When a batch lands in a table without rows: after the planted order dates.
FIRST_LANDING = "2023-10-01 00:00:00+00:00"


def numbered_copies(df: DataFrame, identity: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Every row once, with `_copy` numbering rows equal in `identity` (1, 2, ...).

    Rows equal in `identity` must be equal in every column, as copies of a
    file delivered twice are.
    """
    cols = df.columns
    grouped = df.groupBy(*identity).agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"), F.count(F.lit(1)).alias("_n")
    )
    return grouped.select(
        "_row.*", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy")
    )


def _draw_order(seed: int, identity: Sequence[str]) -> list[Column]:
    return [seeded_hash(seed, *identity, "_copy"), *[F.col(c) for c in identity], F.col("_copy")]


def sample_rows(df: DataFrame, n: int, seed: int, identity: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Exactly min(n, rows) rows drawn without replacement, values unchanged.

    Each row position is equally likely to be chosen, and the same seed, n
    and input give the same rows whatever the partitioning.  Positions alone
    are ranked; the chosen ones then fetch their rows.
    """
    counted = df.groupBy(*identity).agg(F.count(F.lit(1)).alias("_n"))
    positions = counted.select(*identity, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    drawn = with_position(positions, _draw_order(seed, identity), name="_draw").where(F.col("_draw") <= n)
    takes = drawn.groupBy(*identity).agg(F.count(F.lit(1)).cast("int").alias("_takes"))
    rows = df.join(takes, list(identity)).dropDuplicates(list(identity))
    return rows.withColumn("_take", F.explode(F.sequence(F.lit(1), F.col("_takes")))).select(*df.columns)


def shuffle_rows(df: DataFrame, seed: int, identity: Sequence[str] = FILE_ORDER, name: str = "seq") -> DataFrame:
    """Every row once, plus `seq`: a seeded permutation of 1..rows (a new file order)."""
    cols = df.columns
    numbered = numbered_copies(df, identity)
    ranked = with_position(numbered, _draw_order(seed, identity), name=name)
    return ranked.select(*cols, name)


def inject_duplicates(df: DataFrame, n: int, seed: int, identity: Sequence[str] = FILE_ORDER) -> DataFrame:
    """All rows, plus exact copies of min(n, rows) sampled rows."""
    return df.unionByName(sample_rows(df, n, seed, identity))


def inject_null_twins(
    df: DataFrame, column: str, n: int, seed: int, identity: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """All rows, plus copies of min(n, rows) sampled rows with `column` set to NULL."""
    dtype = df.schema[column].dataType
    twins = sample_rows(df, n, seed, identity).withColumn(column, F.lit(None).cast(dtype))
    return df.unionByName(twins)


def _pick(ids: DataFrame, key: str, draws: DataFrame, draw: Column, alias: str) -> DataFrame:
    """Attach to each draw the id at position pmod(draw, #ids) + 1 of the sorted ids."""
    ranked = with_position(ids.select(key).distinct(), [F.asc(key)], name="_pos")
    m = ids.select(key).distinct().select(F.count(F.lit(1))).scalar()
    picked = draws.withColumn("_pos", F.pmod(draw, m) + F.lit(1))
    return picked.join(ranked, "_pos", "left").drop("_pos").withColumnRenamed(key, alias)


def inject_invalid_orders(
    orders: DataFrame, customer_ids: DataFrame, product_ids: DataFrame, known: dict[str, DataFrame], n: int, seed: int
) -> DataFrame:
    """All order rows, plus n invalid orders 'ORD_BAD0000', 'ORD_BAD0001', ...

    They cycle through quantity '0', '-5', missing, and a valid quantity with
    customer and product ids that match no id in `known` (raw rows by source).  The first three kinds
    use ids drawn from `customer_ids` and `product_ids`.  The new rows form
    one batch after all existing ones, landed with the latest landing time; in
    an empty table they are batch 1, landed at `FIRST_LANDING`.
    """
    spark = orders.sparkSession
    last_batch = orders.select(F.coalesce(F.max("batch_id"), F.lit(0))).scalar()
    last_landed = orders.select(F.coalesce(F.max("landed_at"), F.lit(FIRST_LANDING).cast("timestamp"))).scalar()
    draws = spark.range(n).withColumnRenamed("id", "j")
    draws = _pick(customer_ids, "customer_id", draws, seeded_hash(seed, F.lit("customer"), "j"), "_cid")
    draws = _pick(product_ids, "product_id", draws, seeded_hash(seed, F.lit("product"), "j"), "_pid")
    # An id longer than the largest known id, with it as prefix, sorts after
    # every known id and so cannot equal any of them.
    unknown_c = F.concat(known["customers"].select(F.coalesce(F.max("customer_id"), F.lit("C"))).scalar(), F.lit("9"))
    unknown_p = F.concat(known["products"].select(F.coalesce(F.max("product_id"), F.lit("P"))).scalar(), F.lit("9"))
    kind = F.col("j") % 4
    bad = draws.select(
        F.format_string("ORD_BAD%04d", F.col("j")).alias("order_id"),
        F.when(kind == 3, unknown_c).otherwise(F.col("_cid")).alias("customer_id"),
        F.when(kind == 3, unknown_p).otherwise(F.col("_pid")).alias("product_id"),
        F.when(kind == 0, F.lit("0")).when(kind == 1, F.lit("-5")).when(kind == 3, F.lit("2")).alias("quantity"),
        F.element_at(
            F.array(F.lit("2023-06-01"), F.lit("2023-07-15"), F.lit("2023-08-20"), F.lit("2023-09-10")),
            (kind + 1).cast("int"),
        ).alias("order_date"),
        (last_batch + 1).alias("batch_id"),
        (F.col("j") + 2).alias("line_no"),
        last_landed.alias("landed_at"),
    )
    return orders.unionByName(bad.select(*orders.columns))
