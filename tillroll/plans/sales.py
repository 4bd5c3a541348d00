"""The sales table: clean, deduplicate and join the three raw tables.

Plan shape: each raw table is scanned once with only the columns it needs;
each is reduced to one row per key by a map-side-combined aggregation; the
validated orders are then joined to the two dimensions (broadcast when a
dimension is proven small, otherwise a sort-merge join with skew splitting)
and projected to the 13 output columns in the same stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_amount, month_key, whole_units, year_key
from tillroll.operators.cleaning import clean_customers, clean_orders, clean_products
from tillroll.operators.joins import join_dimension, parent_flags


@dataclass(frozen=True)
class CleanTables:
    """The three cleaned inputs of the sales table."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def clean_all(raw: dict[str, DataFrame], keep_landed_at: bool = False) -> CleanTables:
    """Clean customers, products and orders from the raw landing tables."""
    return CleanTables(
        customers=clean_customers(raw["customers"]),
        products=clean_products(raw["products"]),
        orders=clean_orders(raw["orders"], keep_landed_at),
    )


def enrich(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Derive units, amount, month and year, and project the sales columns."""
    units = whole_units("quantity")
    return joined.select(
        "order_id",
        "order_date",
        month_key("order_date").alias("order_month"),
        year_key("order_date").alias("order_year"),
        "customer_id",
        "customer_name",
        "city",
        "product_id",
        "product_name",
        "category",
        units.alias("quantity"),
        "price",
        line_amount(units, "price").alias("total_amount"),
        *keep,
    )


def join_sales(clean: CleanTables, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inner-join clean orders to both dimensions and enrich them.

    `keep` carries extra order columns (such as batch_id) to the output.
    """
    joined = join_dimension(clean.orders, clean.customers, "customer_id")
    joined = join_dimension(joined, clean.products, "product_id")
    return enrich(joined, keep)


def sales_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """The 13-column sales table built from the three raw landing tables.

    One row per loaded order: deduplicated (first row per key in file order),
    validated, and joined to the customer and product that survived cleaning.
    quantity is truncated toward zero and total_amount = quantity * price.
    """
    return join_sales(clean_all(raw))
