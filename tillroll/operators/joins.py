"""Joins of the order fact to its dimensions.

Missing ids are NULL after cleaning, and a NULL order key matches the NULL
dimension key (dedup leaves at most one such dimension row, so nothing fans
out).  The joins therefore use null-safe equality, which Spark still plans as
a hash or sort-merge equi-join.

No broadcast is forced: Spark broadcasts a dimension only when its size,
estimated from file statistics or measured at runtime by adaptive execution,
is under spark.sql.autoBroadcastJoinThreshold, and otherwise uses a
sort-merge join whose skewed partitions (one customer may hold a large share
of all orders) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Many-to-one join of fact rows to a dimension on `key`, NULL matching NULL.

    With how='left', fact rows without a match are kept and `_has_<key>`
    tells which rows matched.
    """
    marker = f"_has_{key}"
    right = dim.withColumnRenamed(key, "_dim_key")
    if how == "left":
        right = right.withColumn(marker, F.lit(True))
    joined = fact.join(right, fact[key].eqNullSafe(F.col("_dim_key")), how).drop("_dim_key")
    if how == "left":
        joined = joined.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
    return joined


def parent_flags(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with `missing_customer` and `missing_product` flags.

    Only the dimension keys are joined, so the flags cost a key-only join.
    """
    c = customers.select("customer_id")
    p = products.select("product_id")
    flagged = join_dimension(join_dimension(orders, c, "customer_id", "left"), p, "product_id", "left")
    return flagged.withColumn("missing_customer", ~F.col("_has_customer_id")).withColumn(
        "missing_product", ~F.col("_has_product_id")
    ).drop("_has_customer_id", "_has_product_id")
