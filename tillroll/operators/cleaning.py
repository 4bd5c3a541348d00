"""Validation of the deduplicated raw tables into clean dimensions and orders.

Deduplication always runs first: a key whose first row is invalid is lost,
even when a later row with the same key would pass.  Each rule is defined
once, as a reject reason, so that cleaning and the audits can never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    coerce_date,
    coerce_price,
    coerce_quantity,
    is_missing,
    missing_to_null,
    normalize_city,
)
from tillroll.operators.dedup import keep_first

#: Raw columns cleaning reads; only these travel through the deduplication.
CUSTOMER_INPUT = ("customer_id", "customer_name", "city", "signup_date", "batch_id", "line_no")
PRODUCT_INPUT = ("product_id", "product_name", "category", "price", "batch_id", "line_no")
ORDER_INPUT = ("order_id", "customer_id", "product_id", "quantity", "order_date", "batch_id", "line_no")

#: Order reject reasons in the order the rules apply; the first failing rule wins.
ORDER_RULES = ("missing_quantity", "bad_date", "non_positive")


def customer_reject_reason() -> Column:
    """'invalid' when a first customer row has no name, else NULL."""
    return F.when(is_missing("customer_name"), F.lit("invalid"))


def product_reject_reason() -> Column:
    """'invalid' when a first product row has no usable price, else NULL."""
    return F.when(coerce_price("price").isNull(), F.lit("invalid"))


def order_reject_reason(quantity: Column, order_date: Column) -> Column:
    """First failing order rule for parsed quantity and date, NULL when valid."""
    return (
        F.when(quantity.isNull(), F.lit("missing_quantity"))
        .when(order_date.isNull(), F.lit("bad_date"))
        .when(quantity <= 0, F.lit("non_positive"))
    )


def customer_dimension(first_rows: DataFrame) -> DataFrame:
    """Valid first customer rows, typed: the customer dimension."""
    return first_rows.where(customer_reject_reason().isNull()).select(
        missing_to_null("customer_id").alias("customer_id"),
        F.col("customer_name"),
        normalize_city("city").alias("city"),
        coerce_date("signup_date").alias("signup_date"),
    )


def product_dimension(first_rows: DataFrame) -> DataFrame:
    """Valid first product rows, typed: the product dimension."""
    price = coerce_price("price")
    return first_rows.where(product_reject_reason().isNull()).select(
        missing_to_null("product_id").alias("product_id"),
        missing_to_null("product_name").alias("product_name"),
        missing_to_null("category").alias("category"),
        price.alias("price"),
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """First row per customer id in file order, kept only if it has a name.

    customer_name stays as stored (untrimmed), city is normalized, and a bad
    signup date or city never drops the row.
    """
    return customer_dimension(keep_first(raw_customers.select(*CUSTOMER_INPUT), "customer_id"))


def clean_products(raw_products: DataFrame) -> DataFrame:
    """First row per product id in file order, kept only if its price is a number.

    Zero and negative prices stay; name and category are as stored.
    """
    return product_dimension(keep_first(raw_products.select(*PRODUCT_INPUT), "product_id"))


def checked_orders(first_rows: DataFrame) -> DataFrame:
    """First order rows with parsed ids, quantity and date, and their reject reason.

    Helper columns of the input (names starting with '_') and landed_at, when
    present, are carried along.
    """
    carried = [c for c in first_rows.columns if c.startswith("_") or c == "landed_at"]
    parsed = first_rows.select(
        missing_to_null("order_id").alias("order_id"),
        missing_to_null("customer_id").alias("customer_id"),
        missing_to_null("product_id").alias("product_id"),
        coerce_quantity("quantity").alias("quantity"),
        coerce_date("order_date").alias("order_date"),
        "batch_id",
        "line_no",
        *carried,
    )
    # Judged by the parsed columns, so that the rules don't parse each text again.
    reason = order_reject_reason(F.col("quantity"), F.col("order_date")).alias("reject_reason")
    return parsed.select(*[c for c in parsed.columns if c not in carried], reason, *carried)


def clean_orders(raw_orders: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """First row per order id, then drop missing quantities, bad dates and
    non-positive quantities, in that order.

    quantity is the parsed number, not yet truncated (2.7 and 0.5 stay);
    batch_id and line_no (and landed_at if asked for) locate the kept raw row.
    Only the columns cleaning needs travel through the deduplication.
    """
    cols = [*ORDER_INPUT, "landed_at"] if keep_landed_at else list(ORDER_INPUT)
    return (
        checked_orders(keep_first(raw_orders.select(*cols), "order_id"))
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason")
    )
