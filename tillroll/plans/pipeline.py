"""The batch job: read the raw tables, build, store and verify the sales
table, then report the insights from what was stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import ORDER_RULES, customer_dimension, customer_reject_reason, product_dimension, product_reject_reason
from tillroll.plans.audit import counted_firsts, tag_orders
from tillroll.plans.insights import insights_report
from tillroll.plans.sales import CleanTables, clean_all, join_sales
from tillroll.session import setting, stored
from tillroll.sources.sales_store import read_sales, store_sales, verify_stored

#: A task sorts the part of a file that it reads by key. This bounds the part, and so the task's memory.
PART_BYTES = 32 * 1024 * 1024


@dataclass
class LoadResult:
    """Outcome of one full load."""

    sales: DataFrame
    insights: DataFrame | None
    rows: int
    drops: dict[str, dict[str, int]]


def drop_counts(firsts: dict[str, DataFrame]) -> dict[str, dict[str, int]]:
    """Raw rows of each source and how many each cleaning rule dropped, from the first rows of each key."""
    rules = {
        "customers": {"invalid": customer_reject_reason().isNotNull()},
        "products": {"invalid": product_reject_reason().isNotNull()},
        "orders": {rule: F.col("reject_reason") == rule for rule in ORDER_RULES},
    }
    counts = {}
    for source, dropped in rules.items():
        all_rows, extra = F.sum("_rows"), F.sum(F.col("_rows") - 1)
        zero = {"raw_rows": F.coalesce(all_rows, F.lit(0)), "duplicates": F.coalesce(extra, F.lit(0))}
        aggs = zero | {name: F.count_if(is_dropped) for name, is_dropped in dropped.items()}
        counts[source] = firsts[source].agg(*[c.alias(n) for n, c in aggs.items()]).first().asDict()
    return counts


def run_full_load(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    table_path: str,
    rejected_path: str | None = None,
    report: bool = True,
) -> LoadResult:
    """Build the sales table from raw tables, replace the stored table with it,
    check the stored row count, and return it with the insights report
    (computed from the stored table) and the drop counts; both are skipped
    with report=False.  Empty raw tables give an empty sales table.

    With `rejected_path`, every raw order row that did not reach the table is
    written there too, with the first rule it failed.
    """
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(PART_BYTES)):
        if report:  # the table and the drop counts both come from the first rows of each key
            firsts = {source: stored(df, "first_rows") for source, df in counted_firsts(raw).items()}
            orders = firsts["orders"].where(F.col("reject_reason").isNull()).drop("reject_reason", "_rows")
            clean = CleanTables(customer_dimension(firsts["customers"]), product_dimension(firsts["products"]), orders)
        else:
            clean = clean_all(raw)
        if rejected_path:  # both tables below read the dimensions
            clean = CleanTables(stored(clean.customers, "customers"), stored(clean.products, "products"), clean.orders)
        rows = store_sales(join_sales(clean), table_path)
    verify_stored(spark, table_path, rows)
    if rejected_path:
        tagged = tag_orders(raw["orders"], clean.customers, clean.products)
        tagged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(rejected_path)
    sales = read_sales(spark, table_path)
    return LoadResult(
        sales=sales,
        insights=insights_report(sales) if report else None,
        rows=rows,
        drops=drop_counts(firsts) if report else {},
    )
