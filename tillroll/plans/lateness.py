"""Late-arriving orders: rows that landed long after their order date.

Both views tie each sales row to the file its kept raw row came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import utc_day
from tillroll.operators.aggregates import money_sum
from tillroll.plans.sales import clean_all, join_sales
from tillroll.schemas import AMOUNT_TYPE

#: Days an order may land after its order date and still count as on time.
LATE_AFTER_DAYS = 30


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0).cast(AMOUNT_TYPE))


def late_orders(raw: dict[str, DataFrame], days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per month: sales rows, rows that landed more than `days` days after the
    order date (by UTC landing day), and their revenue.
    """
    sales = join_sales(clean_all(raw, keep_landed_at=True), keep=("landed_at",))
    late = F.datediff(utc_day("landed_at"), F.col("order_date")) > days
    return sales.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).cast("long").alias("n_late"),
        _zero_if_null(money_sum(F.when(late, F.col("total_amount")))).alias("late_amount"),
    )


def batch_watermarks(clean_orders: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per order batch: the watermark its rows are judged by.

    The watermark of batch b is the largest order date of valid orders in
    batches before b, minus `days`; the first batch has none.  The running
    maximum runs over one row per delivered file.
    """
    per_batch = clean_orders.groupBy("batch_id").agg(F.max("order_date").alias("_max_date"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "batch_id", F.date_sub(F.max("_max_date").over(earlier), days).alias("watermark")
    )


def watermarked_monthly_revenue(raw: dict[str, DataFrame], days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Monthly revenue that ignores rows older than their batch's watermark.

    late_rows counts the ignored rows; a month whose rows are all late still
    appears, with total 0.
    """
    clean = clean_all(raw)
    sales = join_sales(clean, keep=("batch_id",))
    marks = batch_watermarks(clean.orders, days)
    judged = sales.join(marks, "batch_id", "left")
    late = F.coalesce(F.col("order_date") < F.col("watermark"), F.lit(False))
    return judged.groupBy("order_month").agg(
        _zero_if_null(money_sum(F.when(~late, F.col("total_amount")))).alias("total_amount"),
        F.count_if(late).cast("long").alias("late_rows"),
    )
