"""Aggregations over the sales table.

All money sums are exact decimal sums, so results never depend on how the
data is partitioned.  Every groupBy is planned as a partial aggregation
before the shuffle, so a hot key (one customer holding a large share of the
orders) is combined map-side.  Rows with a NULL group key are left out of
grouped results but still count in the whole-table totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import AMOUNT_TYPE


def money_sum(c: Column | str = "total_amount") -> Column:
    """Exact decimal sum, typed decimal(38,2)."""
    return F.sum(c).cast(AMOUNT_TYPE)


def _not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def mean_amount(total: Column, rows: Column) -> Column:
    """Decimal total over a row count, as a double; NULL for no rows."""
    return F.when(rows > 0, total.cast("double") / rows.cast("double"))


def total_revenue(sales: DataFrame) -> DataFrame:
    """Sum of total_amount over every sales row; 0 when there are none."""
    return sales.agg(F.coalesce(money_sum(), F.lit(0).cast(AMOUNT_TYPE)).alias("total_revenue"))


def customer_spend(sales: DataFrame) -> DataFrame:
    """Total spend per customer; namesakes with different ids stay apart."""
    return (
        _not_null(sales, ["customer_id", "customer_name"])
        .groupBy("customer_id", "customer_name")
        .agg(money_sum().alias("total_amount"))
    )


def product_sales(sales: DataFrame) -> DataFrame:
    """Units sold and revenue per product id (many ids share a name)."""
    return (
        _not_null(sales, ["product_id", "product_name"])
        .groupBy("product_id", "product_name")
        .agg(F.sum("quantity").alias("units_sold"), money_sum().alias("revenue"))
    )


def category_totals(sales: DataFrame) -> DataFrame:
    """Revenue per non-null category; categories compare exactly."""
    return _not_null(sales, ["category"]).groupBy("category").agg(money_sum().alias("total_amount"))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month present in the data; no gap filling."""
    return _not_null(sales, ["order_month"]).groupBy("order_month").agg(money_sum().alias("total_amount"))


def average_order_value(sales: DataFrame) -> DataFrame:
    """Mean total_amount per sales row and the number of distinct order ids."""
    return sales.agg(
        mean_amount(F.sum("total_amount"), F.count(F.lit(1))).alias("avg_order_value"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def distinct_orders(sales: DataFrame) -> DataFrame:
    """Exact number of distinct non-null order ids."""
    return sales.agg(F.count_distinct("order_id").alias("n_orders"))


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Dashboard headline in one pass: revenue, orders, average, month span, years."""
    revenue = F.coalesce(money_sum(), F.lit(0).cast(AMOUNT_TYPE))
    rows = F.count(F.lit(1))
    return sales.agg(
        revenue.alias("total_revenue"),
        rows.alias("total_orders"),
        mean_amount(F.sum("total_amount"), rows).alias("avg_order_value"),
        F.min("order_month").alias("first_month"),
        F.max("order_month").alias("last_month"),
        F.count_distinct("order_year").alias("n_years"),
    )


def active_customers(sales: DataFrame) -> DataFrame:
    """Distinct customers with a loaded order and the distinct cities they live in."""
    return sales.agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("city").alias("n_cities"),
    )


def year_month_pivot(sales: DataFrame, years: Sequence[int] = (2021, 2022, 2023, 2024)) -> DataFrame:
    """Revenue by month of year, one column y<YEAR> per listed year.

    Every month number present in the data gets a row; a cell with no sales
    is NULL, and years not listed are ignored.
    """
    pivoted = (
        sales.groupBy(F.month("order_date").alias("month"))
        .pivot("order_year", list(years))
        .agg(money_sum())
    )
    return pivoted.select(
        F.col("month").cast("int").alias("month"),
        *[F.col(str(y)).cast(AMOUNT_TYPE).alias(f"y{y}") for y in years],
    )


def city_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, sales rows and distinct customers per normalized city."""
    return (
        _not_null(sales, ["city"])
        .groupBy("city")
        .agg(
            money_sum().alias("revenue"),
            F.count(F.lit(1)).alias("n_orders"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )


def category_month_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and sales rows per (category, month) with sales."""
    return (
        _not_null(sales, ["category"])
        .groupBy("category", "order_month")
        .agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("n_orders"))
    )


def customer_first_last_order(sales: DataFrame) -> DataFrame:
    """Per customer: first and last order date, number of orders and spend."""
    return (
        _not_null(sales, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("n_orders"),
            money_sum().alias("total_amount"),
        )
    )
