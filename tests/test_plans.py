"""Shape of the physical plans: what a large cluster would run."""

from __future__ import annotations

from tillroll.plans.sales import sales_summary
from tillroll.sources.landing import read_raw_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_plan_is_native_and_pruned(spark, small_dir):
    plan = _plan(sales_summary(read_raw_tables(spark, small_dir)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for line in plan.split("\n"):
        if "raw_orders.parquet" in line and "ReadSchema" in line:
            assert "landed_at" not in line


def test_dedup_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(sales_summary(read_raw_tables(spark, small_dir)))
    assert plan.count("partial_min(struct(") >= 3


def test_no_single_partition_window_over_orders(spark, small_dir):
    from tillroll.jobs import sort_by_date

    plan = _plan(sort_by_date(spark, small_dir))
    assert "Window [row_number()" not in plan


def test_hot_missing_key_keeps_its_first_row(spark):
    from pyspark.sql import functions as F

    from tests.edge_tables import raw_frame
    from tillroll.operators.dedup import keep_first

    # Made-up orders: a third of them carry a missing id, spread over many files.
    rows = []
    for i in range(3000):
        order_id = ["", "NA", None][(i // 3) % 3] if i % 3 == 0 else f"O{i}"
        rows.append((order_id, "C1", "P1", "1.0", "2023-01-01"))
    df = raw_frame(spark, "orders", rows).repartition(12, "line_no")
    firsts = keep_first(df, "order_id")
    missing = firsts.where(F.col("order_id").isNull() | F.col("order_id").isin("", "NA")).collect()
    assert len(missing) == 1 and missing[0].line_no == 2
    assert firsts.count() == 1 + 2000
    assert "partial_min(struct(" in firsts._jdf.queryExecution().executedPlan().toString()
