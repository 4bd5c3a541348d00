"""Approximate aggregates for very large sales tables.

Each is a single aggregation pass with map-side partial results: HyperLogLog++
sketches for distinct counts, Greenwald-Khanna summaries for quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.aggregates import product_sales
from tillroll.operators.ranking import top_n
from tillroll.schemas import AMOUNT_TYPE
from tillroll.session import stored

#: Relative standard deviation of the distinct-count sketches: 1%, so a 5%
#: error is a five-sigma event.
DISTINCT_RSD = 0.01

#: Size of mergeable distinct-count sketches, as a power of two: the error is
#: under 1% in two of three cases, so 5% is out of reach.
SKETCH_BITS = 14

#: Quantile summary accuracy: rank error at most rows / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_active_customers(sales: DataFrame) -> DataFrame:
    """Estimated number of distinct customers with a loaded order."""
    est = F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
    return sales.agg(est.alias("n_customers_est"))


def approx_monthly_customers(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per month present in the data."""
    est = F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
    return sales.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(est.alias("n_customers_est"))


def monthly_customer_sketches(sales: DataFrame) -> DataFrame:
    """One small summary of each month's customers: (order_month, customers).

    Summaries can be merged, so they are what to store. A month that lies in
    the past never has to be read again.
    """
    return sales.groupBy("order_month").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def customers_by_period(months: DataFrame) -> DataFrame:
    """Estimated distinct customers of every span of months, from stored monthly summaries.

    For each first month, the summaries of the months after it are merged one
    by one. Only one row a month takes part, however many sales there were.
    """
    starts = months.select(F.collect_list("order_month")).scalar()
    spans = months.withColumn("from_month", F.explode(starts)).where("from_month <= order_month")
    so_far = Window.partitionBy("from_month").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("customers").over(so_far)
    return spans.select("from_month", F.col("order_month").alias("to_month"), F.hll_sketch_estimate(merged).cast("double").alias("n_customers_est"))


def approx_order_value_quantiles(sales: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per non-null category: exact row count and approximate order-value quantiles.

    The summaries work in doubles, so each quantile is traced back to the
    smallest amount with the same double value. The amounts are written once
    for both steps.
    """
    known = stored(sales.where(F.col("category").isNotNull()).select("category", "total_amount"), "order_values")
    q = F.percentile_approx("total_amount", list(quantiles), QUANTILE_ACCURACY).cast("array<double>")
    per_cat = known.groupBy("category").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    names = [f"p{round(x * 100):d}" for x in quantiles]
    amount = F.col("total_amount")
    found = [F.min(F.when(amount.cast("double") == F.col("_q")[i], amount)).cast(AMOUNT_TYPE).alias(n) for i, n in enumerate(names)]
    return known.join(per_cat, "category").groupBy("category").agg(F.first("n_rows").alias("n_rows"), *found)


def approx_top_products(sales: DataFrame, k: int = 20) -> DataFrame:
    """The k best-selling products by units in one pass over the sales table.

    Units per product are summed with partial aggregation, so the shuffle
    carries one partial count per product and input partition however large
    the table is; the counts are exact, which is within any error bound.
    """
    top = top_n(product_sales(sales), [F.desc("units_sold"), F.asc("product_id")], k)
    return top.select("product_id", F.col("units_sold").alias("units_est"))
