"""The business insights of the sales table and the reports built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import aggregates as agg
from tillroll.operators.ranking import rank_groups, top_n, with_position
from tillroll.operators.shares import in_units, ratio_to_max, share_of_total, top_n_with_other
from tillroll.session import stored

#: Bar widths of the text report: categories and months.
CATEGORY_BAR_WIDTH = 20
MONTH_BAR_WIDTH = 25


def top_customers(sales: DataFrame, n: int = 5) -> DataFrame:
    """Insight 2: the n biggest spenders; ties by customer_id ascending."""
    spend = agg.customer_spend(sales)
    top = top_n(spend, [F.desc("total_amount"), F.asc("customer_id")], n)
    return top.select("position", "customer_id", "customer_name", "total_amount")


def customer_spend_rank(sales: DataFrame) -> DataFrame:
    """Every customer with its spend rank (1 = largest, ties by id)."""
    spend = agg.customer_spend(sales)
    return with_position(spend, [F.desc("total_amount"), F.asc("customer_id")])


def best_products(sales: DataFrame, n: int = 5, with_category: bool = False) -> DataFrame:
    """Insight 3: the n products with most units sold, with revenue.

    Ties by product_id ascending.  with_category adds the product's
    category, taken as an attribute (not a group key) so that a product
    without a category is still ranked.
    """
    if with_category:
        per_product = (
            sales.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
            .groupBy("product_id", "product_name")
            .agg(
                F.max("category").alias("category"),
                F.sum("quantity").alias("units_sold"),
                agg.money_sum().alias("revenue"),
            )
        )
        cols = ["position", "product_id", "product_name", "category", "units_sold", "revenue"]
    else:
        per_product = agg.product_sales(sales)
        cols = ["position", "product_id", "product_name", "units_sold", "revenue"]
    top = top_n(per_product, [F.desc("units_sold"), F.asc("product_id")], n)
    return top.select(*cols)


def category_revenue(sales: DataFrame) -> DataFrame:
    """Insight 4: revenue per non-null category with its position, largest first."""
    ranked = rank_groups(agg.category_totals(sales), [F.desc("total_amount"), F.asc("category")])
    return ranked.select("category", "total_amount", F.col("position").cast("int").alias("position"))


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Insight 5: revenue per month present, in time order."""
    return agg.monthly_trend(sales).orderBy("order_month")


def revenue_series(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Category and month revenue as (series, label, total_amount) frames."""
    groups = insight_groups(sales)
    series = lambda name, label: groups.where(F.col("grouping_set") == name).select(
        F.lit(name).alias("series"), F.col(label).alias("label"), F.col("revenue").alias("total_amount")
    )
    return series("category", "category"), series("month", "order_month")


def ratio_report(sales: DataFrame) -> DataFrame:
    """Category and month revenue relative to the largest of each, with bar lengths."""
    cats, months = revenue_series(sales)
    return ratio_to_max(cats, "total_amount", CATEGORY_BAR_WIDTH).unionByName(
        ratio_to_max(months, "total_amount", MONTH_BAR_WIDTH)
    )


def category_share(sales: DataFrame) -> DataFrame:
    """Each category's share of the revenue of all non-null categories."""
    return share_of_total(agg.category_totals(sales), "total_amount")


def top_categories_other(sales: DataFrame, n: int = 5) -> DataFrame:
    """Top n categories by revenue, the rest summed as 'Other'."""
    return top_n_with_other(category_revenue(sales), "category", "total_amount", n)


def revenue_in_millions(sales: DataFrame) -> DataFrame:
    """Category and month revenue in millions, for charts."""
    cats, months = revenue_series(sales)
    return cats.unionByName(months).select("series", "label", in_units("total_amount").alias("millions"))


#: Group sets of insight_groups, by name.
INSIGHT_SETS = {
    "customer": ("customer_id", "customer_name"),
    "product": ("product_id", "product_name"),
    "category": ("category",),
    "month": ("order_month",),
    "all": (),
}


def insight_groups(sales: DataFrame) -> DataFrame:
    """Revenue, units and rows per customer, product, category and month, and
    in total, from one pass over the sales table (GROUPING SETS).

    `grouping_set` names the set of each row; groups with a NULL key are
    dropped, as the insights leave them out.  The aggregate (one row per
    customer, product, category and month) is written to the shared folder
    and read back, so every insight reads it instead of passing over the
    sales table again.
    """
    keys = [c for cols in INSIGHT_SETS.values() for c in cols]
    grouped = sales.groupingSets([list(cols) for cols in INSIGHT_SETS.values()], *keys).agg(
        agg.money_sum().alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping_id(*keys).alias("_gid"),
    )
    name = None
    for set_name, cols in INSIGHT_SETS.items():
        gid = sum(1 << (len(keys) - 1 - keys.index(k)) for k in keys if k not in cols)
        name = F.when(F.col("_gid") == gid, F.lit(set_name)) if name is None else name.when(F.col("_gid") == gid, F.lit(set_name))
    named = grouped.withColumn("grouping_set", name).drop("_gid")
    keep = F.lit(False)
    for set_name, cols in INSIGHT_SETS.items():
        cond = F.col("grouping_set") == set_name
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        keep = keep | cond
    return stored(named.where(keep), "insight_groups")


def headline_leaders(sales: DataFrame) -> DataFrame:
    """Top customer, best product, top category and peak month as (metric, label, value)."""
    groups = insight_groups(sales)

    def leader(metric: str, set_name: str, label: str, value: str) -> DataFrame:
        rows = groups.where(F.col("grouping_set") == set_name)
        top = top_n(rows, [F.desc(value), F.asc(label)], 1)
        return top.select(
            F.lit(metric).alias("metric"), F.col(label).alias("label"), F.col(value).cast("double").alias("value")
        )

    return reduce(
        DataFrame.unionByName,
        [
            leader("top_customer", "customer", "customer_id", "revenue"),
            leader("best_product", "product", "product_id", "units"),
            leader("top_category", "category", "category", "revenue"),
            leader("peak_month", "month", "order_month", "revenue"),
        ],
    )


def insights_report(sales: DataFrame) -> DataFrame:
    """The six insights as one long table (insight, position, label, value).

    total_revenue and aov have one row with no label; top_customers and
    best_products their top five; cat_revenue every category by revenue and
    monthly every month in time order.  All six come from one grouping-sets
    aggregation of the sales table.
    """
    return report_of_groups(insight_groups(sales))


def merged_groups(*groups: DataFrame) -> DataFrame:
    """Groups of separate sales tables as if they were one table."""
    keys = ["grouping_set", *(c for cols in INSIGHT_SETS.values() for c in cols)]
    rows = reduce(DataFrame.unionByName, groups)
    return rows.groupBy(*keys).agg(
        agg.money_sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("n_rows").alias("n_rows")
    )


def report_of_groups(groups: DataFrame) -> DataFrame:
    """The six insights from the sums that insight_groups gives."""

    def of(set_name: str) -> DataFrame:
        return groups.where(F.col("grouping_set") == set_name)

    def rows(name: str, df: DataFrame, label: str | None, value) -> DataFrame:
        return df.select(
            F.lit(name).alias("insight"),
            F.col("position").cast("int").alias("position"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            (F.col(value) if isinstance(value, str) else value).cast("double").alias("value"),
        )

    # A global aggregate over the single whole-table group, so that an empty
    # table still reports revenue 0 and no average.
    whole = of("all").agg(
        F.coalesce(agg.money_sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
    ).withColumn("position", F.lit(1))
    parts = [
        rows("total_revenue", whole, None, "revenue"),
        rows("top_customers", top_n(of("customer"), [F.desc("revenue"), F.asc("customer_id")], 5), "customer_id", "revenue"),
        rows("best_products", top_n(of("product"), [F.desc("units"), F.asc("product_id")], 5), "product_id", "units"),
        rows("cat_revenue", rank_groups(of("category"), [F.desc("revenue"), F.asc("category")]), "category", "revenue"),
        rows("monthly", rank_groups(of("month"), [F.asc("order_month")]), "order_month", "revenue"),
        rows("aov", whole, None, agg.mean_amount(F.col("revenue"), F.col("n_rows"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and active customers per (first-order month, order month).

    A customer's cohort is the month of their first loaded order.  Orders are
    summed per customer and month first, so a customer with very many orders
    is a few rows by the time customers are looked at one by one.
    """
    known = sales.where(F.col("customer_id").isNotNull())
    months = known.groupBy("customer_id", "order_month").agg(agg.money_sum().alias("spent"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return months.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        agg.money_sum("spent").alias("revenue"), F.count(F.lit(1)).alias("n_customers")
    )


def spend_deciles(sales: DataFrame) -> DataFrame:
    """Customers split into ten spend bands, 1 = the top tenth by spend.

    Every customer gets a position by spend (largest first, ties by id) from
    the distributed ranking; band = floor((position - 1) * 10 / customers) + 1.
    """
    ranked = customer_spend_rank(sales)
    n = ranked.select(F.count(F.lit(1))).scalar()
    banded = ranked.withColumn("decile", (F.floor((F.col("position") - 1) * 10 / n) + 1).cast("int"))
    return banded.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n_customers"),
        agg.money_sum().alias("revenue"),
        F.min("total_amount").alias("min_spend"),
        F.max("total_amount").alias("max_spend"),
    )
