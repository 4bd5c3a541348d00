"""Data-quality audits: how many rows each cleaning rule removed, and which.

Counts come from the same reject reasons that drive cleaning, and are taken
from one aggregation per table rather than one action per counter.  Every
raw order row lands in exactly one bucket: duplicate, missing_quantity,
bad_date, non_positive, orphan, or loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import missing_to_null
from tillroll.operators.cleaning import (
    CUSTOMER_INPUT,
    customer_dimension,
    product_dimension,
    ORDER_INPUT,
    ORDER_RULES,
    PRODUCT_INPUT,
    checked_orders,
    customer_reject_reason,
    product_reject_reason,
)
from tillroll.operators.dedup import keep_first
from tillroll.operators.joins import parent_flags
from tillroll.plans.sales import CleanTables, clean_all
from tillroll.schemas import FILE_ORDER, META_COLUMNS, RAW_COLUMNS

#: Every reason a raw order row can miss the sales table, in rule order.
ORDER_REJECT_REASONS = ("duplicate", *ORDER_RULES, "orphan")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def dimension_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows removed and kept while cleaning customers and products.

    duplicates: rows after the first of their key; invalid: first rows then
    dropped (no name, or a price that is not a number); removed is their sum
    and kept = raw_rows - removed.
    """
    parts = []
    for source, key, cols, reason in (
        ("customers", "customer_id", CUSTOMER_INPUT, customer_reject_reason()),
        ("products", "product_id", PRODUCT_INPUT, product_reject_reason()),
    ):
        firsts = keep_first(raw[source].select(*cols), key, count_rows=True)
        parts.append(
            firsts.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw_rows"),
                F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("duplicates"),
                _count_if(reason.isNotNull()).alias("invalid"),
                _count_if(reason.isNull()).alias("kept"),
            ).select(
                F.lit(source).alias("source"),
                "raw_rows",
                "duplicates",
                "invalid",
                (F.col("duplicates") + F.col("invalid")).alias("removed"),
                "kept",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def order_audit(raw_orders: DataFrame) -> DataFrame:
    """Disjoint counts of raw orders dropped by each rule; the first failing rule wins.

    raw_rows = duplicates + missing_quantity + bad_date + non_positive + kept.
    """
    checked = checked_orders(keep_first(raw_orders.select(*ORDER_INPUT), "order_id", count_rows=True))
    reason = F.col("reject_reason")
    return checked.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("long").alias("duplicates"),
        *[_count_if(reason == r).alias(r) for r in ORDER_RULES],
        _count_if(reason.isNull()).alias("kept"),
    )


def orphan_order_rows(clean: CleanTables) -> DataFrame:
    """Valid orders whose customer or product did not survive cleaning."""
    flagged = parent_flags(clean.orders, clean.customers, clean.products)
    return flagged.where(F.col("missing_customer") | F.col("missing_product")).select(
        "order_id", "customer_id", "product_id", "missing_customer", "missing_product"
    )


def orphan_orders(clean: CleanTables) -> DataFrame:
    """Number of valid orders dropped by the dimension joins (each counted once)."""
    return orphan_order_rows(clean).agg(F.count(F.lit(1)).alias("orphans"))


def counted_firsts(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """First rows of each table with `_rows`, the raw rows of their key.

    The clean tables and the stage counts below are both derived from these,
    so one query plan deduplicates each table once.
    """
    return {
        "customers": keep_first(raw["customers"].select(*CUSTOMER_INPUT), "customer_id", count_rows=True),
        "products": keep_first(raw["products"].select(*PRODUCT_INPUT), "product_id", count_rows=True),
        "orders": checked_orders(keep_first(raw["orders"].select(*ORDER_INPUT), "order_id", count_rows=True)),
    }


def _order_stage_counts(firsts: dict[str, DataFrame]) -> DataFrame:
    """One row: raw, deduplicated, clean, orphaned and loaded order rows."""
    orders = firsts["orders"]
    counts = orders.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw"),
        F.count(F.lit(1)).alias("deduplicated"),
        _count_if(F.col("reject_reason").isNull()).alias("clean"),
    )
    customers = customer_dimension(firsts["customers"].drop("_rows"))
    products = product_dimension(firsts["products"].drop("_rows"))
    valid = orders.where(F.col("reject_reason").isNull())
    flagged = parent_flags(valid, customers, products)
    orphan = F.col("missing_customer") | F.col("missing_product")
    matched = flagged.agg(_count_if(orphan).alias("orphaned"), _count_if(~orphan).alias("loaded"))
    both = counts.unionByName(matched, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in ("raw", "deduplicated", "clean", "orphaned", "loaded")])


def load_funnel(raw: dict[str, DataFrame]) -> DataFrame:
    """Row counts per (source, stage) from raw rows to loaded sales rows.

    customers and products: raw, deduplicated, clean.  orders: raw,
    deduplicated, clean, orphaned, loaded, with clean = orphaned + loaded.
    """
    firsts = counted_firsts(raw)
    parts = []
    for source, reason in (("customers", customer_reject_reason()), ("products", product_reject_reason())):
        parts.append(
            firsts[source]
            .agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw"),
                F.count(F.lit(1)).alias("deduplicated"),
                _count_if(reason.isNull()).alias("clean"),
            )
            .withColumn("source", F.lit(source))
        )
    dims = reduce(DataFrame.unionByName, parts)
    dim_rows = dims.unpivot("source", ["raw", "deduplicated", "clean"], "stage", "n_rows")
    orders = _order_stage_counts(firsts).withColumn("source", F.lit("orders"))
    order_rows = orders.unpivot(
        "source", ["raw", "deduplicated", "clean", "orphaned", "loaded"], "stage", "n_rows"
    )
    return dim_rows.unionByName(order_rows).select("source", "stage", F.col("n_rows").cast("long"))


def retention_rate(raw: dict[str, DataFrame]) -> DataFrame:
    """Loaded orders as a share of unique raw orders (double; NULL if none)."""
    counts = _order_stage_counts(counted_firsts(raw))
    return counts.select(
        "deduplicated",
        "loaded",
        F.when(F.col("deduplicated") > 0, F.col("loaded").cast("double") / F.col("deduplicated")).alias("rate"),
    )


def tag_orders(raw_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every raw order row, values unchanged, with reject_reason (NULL = loaded).

    The first row of each order key is judged; the verdict joins the raw rows
    by file position, which no row shares but copies of a file delivered
    twice.  So orders without an id, however many, spread over all tasks.  Of
    several copies at a first position, one is judged and the rest, like all
    later rows of a key, are duplicates.
    """
    checked = checked_orders(keep_first(raw_orders.select(*ORDER_INPUT), "order_id"))
    valid = checked.where(F.col("reject_reason").isNull())
    orphan = F.when(F.col("missing_customer") | F.col("missing_product"), F.lit("orphan"))
    flagged = parent_flags(valid, customers, products).select(*FILE_ORDER, orphan.alias("_verdict"))
    invalid = checked.where(F.col("reject_reason").isNotNull()).select(*FILE_ORDER, F.col("reject_reason").alias("_verdict"))
    verdicts = invalid.unionByName(flagged).withColumn("_first", F.lit(True))
    copy = F.row_number().over(Window.partitionBy(*FILE_ORDER).orderBy(*FILE_ORDER))
    joined = raw_orders.withColumn("_copy", copy).join(verdicts, list(FILE_ORDER), "left")
    reason = F.when((F.col("_copy") > 1) | F.col("_first").isNull(), F.lit("duplicate")).otherwise(F.col("_verdict"))
    return joined.select(*RAW_COLUMNS["orders"], *META_COLUMNS, reason.alias("reject_reason"))


def rejected_orders(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw order row that does not reach the sales table, with the first
    rule it fails: duplicate, missing_quantity, bad_date, non_positive, orphan.
    """
    clean = clean_all(raw)
    tagged = tag_orders(raw["orders"], clean.customers, clean.products)
    return tagged.where(F.col("reject_reason").isNotNull())


def order_batch_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per landed order file: rows loaded and rows rejected by each reason.

    No row-level join is needed: a batch's duplicates are its raw rows minus
    the first rows it holds, and the other counts come from the first rows
    (one per order key) grouped by the batch they came from.
    """
    orders = raw["orders"]
    per_batch = orders.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("raw_rows")
    )
    clean = clean_all(raw)
    checked = checked_orders(keep_first(orders.select(*ORDER_INPUT), "order_id"))
    valid = checked.where(F.col("reject_reason").isNull())
    flagged = parent_flags(valid, clean.customers, clean.products).select(
        "batch_id",
        F.when(F.col("missing_customer") | F.col("missing_product"), F.lit("orphan")).alias("reject_reason"),
    )
    firsts = checked.where(F.col("reject_reason").isNotNull()).select("batch_id", "reject_reason").unionByName(flagged)
    reason = F.col("reject_reason")
    first_counts = firsts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_firsts"),
        *[_count_if(reason == r).alias(r) for r in (*ORDER_RULES, "orphan")],
        _count_if(reason.isNull()).alias("loaded"),
    )
    zero = F.lit(0).cast("long")
    joined = per_batch.join(first_counts, "batch_id", "left")
    return joined.select(
        "batch_id",
        "landed_at",
        "raw_rows",
        (F.col("raw_rows") - F.coalesce(F.col("_firsts"), zero)).alias("duplicates"),
        *[F.coalesce(F.col(r), zero).alias(r) for r in (*ORDER_RULES, "orphan")],
        F.coalesce(F.col("loaded"), zero).alias("loaded"),
    )


def order_id_conflicts(raw_orders: DataFrame) -> DataFrame:
    """Order ids delivered with at least two different contents, and the kept version.

    Content is (customer_id, product_id, quantity, order_date) as stored, NULL
    equal to NULL; identical re-sends alone are not a conflict.
    """
    content = F.struct("customer_id", "product_id", "quantity", "order_date")
    per_id = (
        raw_orders.where(missing_to_null("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(content).alias("n_versions"),
            F.min(F.struct(*[F.col(c) for c in ("batch_id", "line_no", "quantity", "order_date")])).alias("_first"),
        )
    )
    return per_id.where(F.col("n_versions") >= 2).select(
        "order_id",
        "n_rows",
        "n_versions",
        F.col("_first.quantity").alias("kept_quantity"),
        F.col("_first.order_date").alias("kept_order_date"),
    )
