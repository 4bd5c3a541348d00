"""Ready-to-run jobs: each reads the raw landing tables of a folder and
returns one result as a DataFrame.

Every job takes (spark, folder), where `folder` holds raw_customers,
raw_products and raw_orders as Parquet.  Jobs that store tables write below
the cluster's shared folder (spark.checkpoint.dir), in a fresh folder per
call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import (
    coerce_date,
    coerce_price_value,
    coerce_quantity,
    normalize_city,
    normalize_missing,
)
from tillroll.operators import aggregates as agg
from tillroll.operators import approx
from tillroll.operators import sampling
from tillroll.operators.cleaning import clean_customers as _clean_customers
from tillroll.operators.cleaning import clean_orders as _clean_orders
from tillroll.operators.cleaning import clean_products as _clean_products
from tillroll.operators.dedup import keep_first
from tillroll.operators.ranking import with_position
from tillroll.plans import audit, insights, landing_generator, lateness, planning
from tillroll.plans.pipeline import run_full_load
from tillroll.plans.sales import clean_all, sales_summary
from tillroll.schemas import META_COLUMNS, RAW_COLUMNS, SALES_COLUMNS
from tillroll.session import run_dir, stored
from tillroll.sources import landing
from tillroll.sources.csv_files import read_csv_landing, read_sales_csv, write_sales_csv
from tillroll.sources.sales_store import read_sales, replace_sales_table

DEFAULT_SEED = 42

ORDER_COLUMNS = (*RAW_COLUMNS["orders"], *META_COLUMNS)


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return landing.read_raw_tables(spark, folder)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales_summary(_raw(spark, folder))


# -- sources ---------------------------------------------------------------------


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and data columns of each raw source."""
    return landing.source_counts(_raw(spark, folder))


def landing_rows_union(spark: SparkSession, folder: str) -> DataFrame:
    """File metadata of every raw row of the three tables, duplicates kept."""
    return landing.landing_rows_union(_raw(spark, folder))


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed more than once, per raw table."""
    return landing.replayed_batches(_raw(spark, folder))


def raw_na_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows with placeholder tokens turned into NULL."""
    return normalize_missing(landing.read_raw(spark, folder, "orders"), RAW_COLUMNS["orders"])


# -- column functions over distinct raw texts ---------------------------------------


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw quantity and price text with its numeric value (or NULL)."""
    q = landing.read_raw(spark, folder, "orders").select(F.col("quantity").alias("raw_text")).distinct()
    p = landing.read_raw(spark, folder, "products").select(F.col("price").alias("raw_text")).distinct()
    return q.select(F.lit("quantity").alias("source"), "raw_text", coerce_quantity("raw_text").alias("value")).unionByName(
        p.select(F.lit("price").alias("source"), "raw_text", coerce_price_value("raw_text").alias("value"))
    )


def coerce_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw order and signup date text with its date (or NULL)."""
    o = landing.read_raw(spark, folder, "orders").select(F.col("order_date").alias("raw_text")).distinct()
    c = landing.read_raw(spark, folder, "customers").select(F.col("signup_date").alias("raw_text")).distinct()
    return o.select(F.lit("order_date").alias("source"), "raw_text", coerce_date("raw_text").alias("value")).unionByName(
        c.select(F.lit("signup_date").alias("source"), "raw_text", coerce_date("raw_text").alias("value"))
    )


def normalized_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw city text, stripped and title-cased."""
    cities = landing.read_raw(spark, folder, "customers").select(F.col("city").alias("raw_text")).distinct()
    return cities.select("raw_text", normalize_city("raw_text").alias("city"))


# -- cleaning and the sales table -----------------------------------------------------


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """First raw row of each order id in file order, values unchanged."""
    return keep_first(landing.read_raw(spark, folder, "orders"), "order_id")


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The clean customer dimension."""
    return _clean_customers(landing.read_raw(spark, folder, "customers"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The clean product dimension."""
    return _clean_products(landing.read_raw(spark, folder, "products"))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, validated orders, before the dimension joins."""
    orders = _clean_orders(landing.read_raw(spark, folder, "orders"))
    return orders.select("order_id", "customer_id", "product_id", "quantity", "order_date", "batch_id", "line_no")


def sales_summary_build(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-column sales table."""
    return _sales(spark, folder)


def orphan_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders lost because their customer or product is unknown."""
    return audit.orphan_order_rows(clean_all(_raw(spark, folder)))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid orders dropped by the dimension joins."""
    return audit.orphan_orders(clean_all(_raw(spark, folder)))


def sort_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table with each row's position in date order."""
    order = [F.asc("order_date"), F.asc_nulls_last("order_id")]
    return with_position(_sales(spark, folder), order).select(*SALES_COLUMNS, "position")


# -- audits ------------------------------------------------------------------------


def dimension_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed and kept while cleaning customers and products."""
    return audit.dimension_audit(_raw(spark, folder))


def order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Disjoint counts of raw orders dropped by each cleaning rule."""
    return audit.order_audit(landing.read_raw(spark, folder, "orders"))


def load_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per source and stage, from raw to loaded."""
    return audit.load_funnel(_raw(spark, folder))


def retention_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of unique raw orders that end up loaded."""
    return audit.retention_rate(_raw(spark, folder))


def rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows that miss the sales table, with the first rule they fail."""
    return audit.rejected_orders(_raw(spark, folder))


def order_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed order file: rows loaded and rows rejected by each reason."""
    return audit.order_batch_audit(_raw(spark, folder))


def order_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids delivered with differing content, and the version kept."""
    return audit.order_id_conflicts(landing.read_raw(spark, folder, "orders"))


def late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: loaded orders that landed more than 30 days after their date."""
    return lateness.late_orders(_raw(spark, folder))


# -- insights -------------------------------------------------------------------------


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Insight 1: total revenue."""
    return agg.total_revenue(_sales(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Insight 2: the five biggest spenders."""
    return insights.top_customers(_sales(spark, folder))


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """Insight 3: the five products with most units sold."""
    return insights.best_products(_sales(spark, folder))


def best_products_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products with their category."""
    return insights.best_products(_sales(spark, folder), with_category=True)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Insight 4: revenue per category, ranked."""
    return insights.category_revenue(_sales(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Insight 5: revenue per month present."""
    return agg.monthly_trend(_sales(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Insight 6: mean value per sales row and distinct orders."""
    return agg.average_order_value(_sales(spark, folder))


def insights_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six insights as one long table."""
    return insights.insights_report(_sales(spark, folder))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend per customer."""
    return agg.customer_spend(_sales(spark, folder))


def customer_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer ranked by spend."""
    return insights.customer_spend_rank(_sales(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per product id."""
    return agg.product_sales(_sales(spark, folder))


def distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count of distinct order ids."""
    return agg.distinct_orders(_sales(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline figures."""
    return agg.kpi_summary(_sales(spark, folder))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a loaded order and their cities."""
    return agg.active_customers(_sales(spark, folder))


def year_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month of year, one column per year 2021 to 2024."""
    return agg.year_month_pivot(_sales(spark, folder))


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and customers per city."""
    return agg.city_revenue(_sales(spark, folder))


def category_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category and month."""
    return agg.category_month_revenue(_sales(spark, folder))


def customer_first_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last order date, orders and spend."""
    return agg.customer_first_last_order(_sales(spark, folder))


def ratio_to_max(spark: SparkSession, folder: str) -> DataFrame:
    """Category and month revenue relative to the largest, with bar lengths."""
    return insights.ratio_report(_sales(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of listed revenue."""
    return insights.category_share(_sales(spark, folder))


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and active customers per first-order month and order month."""
    return insights.cohort_revenue(_sales(spark, folder))


def spend_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in ten spend bands with their revenue."""
    return insights.spend_deciles(_sales(spark, folder))


def headline_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Top customer, best product, top category and peak month."""
    return insights.headline_leaders(_sales(spark, folder))


def top_categories_other(spark: SparkSession, folder: str) -> DataFrame:
    """Top five categories, the rest summed as Other."""
    return insights.top_categories_other(_sales(spark, folder))


def revenue_in_millions(spark: SparkSession, folder: str) -> DataFrame:
    """Category and monthly revenue in millions."""
    return insights.revenue_in_millions(_sales(spark, folder))


# -- planning ----------------------------------------------------------------------------


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue with its growth against the month and the year before."""
    return planning.monthly_growth(_sales(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer scored on recency, frequency and spend."""
    return planning.customer_rfm_scores(_sales(spark, folder))


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: how much revenue hangs on few customers, products or categories."""
    return planning.revenue_concentration(_sales(spark, folder))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units each product will sell next month, from its own trend."""
    return planning.product_demand_forecast(_sales(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, distinct, longest and most frequent values of each raw column."""
    return planning.raw_column_profile(_raw(spark, folder))


def recoverable_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Lost orders whose customer or product has a good row after all."""
    return planning.recoverable_orders(_raw(spark, folder))


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue as booked and at the price in force, for products whose price changed."""
    return planning.price_change_impact(_raw(spark, folder))


# -- approximate aggregates ---------------------------------------------------------------


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers with a loaded order."""
    return approx.approx_active_customers(_sales(spark, folder))


def approx_monthly_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return approx.approx_monthly_customers(_sales(spark, folder))


def customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers in every span of months, from stored monthly summaries."""
    months = stored(approx.monthly_customer_sketches(_sales(spark, folder)), "customer_sketches")
    return approx.customers_by_period(months)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order-value quantiles per category."""
    return approx.approx_order_value_quantiles(_sales(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best-selling products by units."""
    return approx.approx_top_products(_sales(spark, folder))


# -- stored table, SQL and CSV ---------------------------------------------------------------


def sales_etl_full_load(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Build, store and verify the sales table; return it as stored."""
    path = table_path or run_dir(spark, "sales_summary")
    return run_full_load(spark, _raw(spark, folder), path).sales


def rejected_orders_quarantine(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Load the sales table and return the quarantined order rows written beside it."""
    path = table_path or run_dir(spark, "sales_summary")
    run_full_load(spark, _raw(spark, folder), path, rejected_path=f"{path}_rejected", report=False)
    return spark.read.parquet(f"{path}_rejected").select(*ORDER_COLUMNS, "reject_reason")


def sales_for_year(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Load the sales table, then read one year of it (one partition)."""
    path = run_dir(spark, "sales_summary")
    run_full_load(spark, _raw(spark, folder), path, report=False)
    return read_sales(spark, path, year=year)


#: Ad hoc SQL on the stored table: the first ten rows by date.
FIRST_ROWS_BY_DATE_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY order_date, order_id NULLS LAST) AS INT) AS position
FROM (SELECT * FROM {table} ORDER BY order_date, order_id NULLS LAST LIMIT 10) first_rows
"""


def sales_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales table and run ad hoc SQL on it: its first ten rows by date."""
    replace_sales_table(_sales(spark, folder))
    return spark.sql(FIRST_ROWS_BY_DATE_SQL.format(table="sales_summary"))


def load_csv_files(spark: SparkSession, files: dict[str, str | list[str]], table: str = "sales_summary") -> DataFrame:
    """Load CSV files of customers, products and orders into the catalog table `table`, and return its rows.

    `files` names the files, folders or globs of each source.  They are taken
    in the order of their paths.  The table is replaced in one step; any session
    of the catalog can then query it by name.
    """
    raw = {source: read_csv_landing(spark, paths, RAW_COLUMNS[source]) for source, paths in files.items()}
    replace_sales_table(sales_summary(raw), table)
    return spark.sql(f"SELECT * FROM {table}")


def csv_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the sales table as headered CSV files and read them back typed."""
    target = path or run_dir(spark, "sales_csv")
    write_sales_csv(_sales(spark, folder), target)
    return read_sales_csv(spark, target)


# -- sampling and defect injection ------------------------------------------------------------


def sample_rows(spark: SparkSession, folder: str, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded sample of exactly n raw order rows."""
    return sampling.sample_rows(landing.read_raw(spark, folder, "orders"), n, seed)


def inject_duplicates(spark: SparkSession, folder: str, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw orders plus exact copies of n sampled rows."""
    return sampling.inject_duplicates(landing.read_raw(spark, folder, "orders"), n, seed)


def inject_null_twins(spark: SparkSession, folder: str, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw customers plus n nameless twins of sampled rows."""
    return sampling.inject_null_twins(landing.read_raw(spark, folder, "customers"), "customer_name", n, seed)


def inject_invalid_orders(spark: SparkSession, folder: str, n: int = 100, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw orders plus n invalid orders of four kinds."""
    raw = _raw(spark, folder)
    clean = clean_all(raw)
    return sampling.inject_invalid_orders(
        raw["orders"],
        clean.customers.where(F.col("customer_id").isNotNull()).select("customer_id"),
        clean.products.where(F.col("product_id").isNotNull()).select("product_id"),
        raw,
        n,
        seed,
    )


def shuffle_rows(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw orders with a seeded new file order `seq`."""
    return sampling.shuffle_rows(landing.read_raw(spark, folder, "orders"), seed)


def generate_raw_tables(spark: SparkSession, folder: str, factor: int = 3, seed: int = DEFAULT_SEED, target: str | None = None) -> DataFrame:
    """Raw tables `factor` times as large with planted defects, written to `target` and returned."""
    return landing_generator.generate_raw_tables(_raw(spark, folder), target or run_dir(spark, "raw_tables"), factor, seed)


def watermarked_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue ignoring rows older than their batch's watermark (batch form)."""
    return lateness.watermarked_monthly_revenue(_raw(spark, folder))

