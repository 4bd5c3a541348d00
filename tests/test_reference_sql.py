"""Each job against its reference SQL, on the smallest tables and the odd ones."""

from __future__ import annotations

import pytest

import tillroll.jobs as jobs
from tests.sql_compare import canon, duck
from tillroll.plans import audit_sql, insights_sql, planning_sql, sales_sql
from tillroll.sources import landing_sql

CASES = {
    "price_change_impact": (jobs.price_change_impact, planning_sql.PRICE_CHANGE_IMPACT_SQL),
    "dimension_audit": (jobs.dimension_audit, audit_sql.DIMENSION_AUDIT_SQL),
    "order_audit": (jobs.order_audit, audit_sql.ORDER_AUDIT_SQL),
    "load_funnel": (jobs.load_funnel, audit_sql.LOAD_FUNNEL_SQL),
    "retention_rate": (jobs.retention_rate, audit_sql.RETENTION_RATE_SQL),
    "customer_spend_rank": (jobs.customer_spend_rank, insights_sql.CUSTOMER_SPEND_RANK_SQL),
    "ratio_to_max": (jobs.ratio_to_max, insights_sql.RATIO_TO_MAX_SQL),
    "category_share": (jobs.category_share, insights_sql.CATEGORY_SHARE_SQL),
    "top_customers": (jobs.top_customers, insights_sql.TOP_CUSTOMERS_SQL),
    "best_products": (jobs.best_products, insights_sql.BEST_PRODUCTS_SQL),
    "best_products_detail": (jobs.best_products_detail, insights_sql.BEST_PRODUCTS_DETAIL_SQL),
    "dedup_keep_first": (jobs.dedup_keep_first, sales_sql.DEDUP_KEEP_FIRST_SQL),
    "clean_customers": (jobs.clean_customers, sales_sql.CLEAN_CUSTOMERS_SQL),
    "clean_products": (jobs.clean_products, sales_sql.CLEAN_PRODUCTS_SQL),
    "clean_orders": (jobs.clean_orders, sales_sql.CLEAN_ORDERS_SQL),
    "orphan_order_rows": (jobs.orphan_order_rows, audit_sql.ORPHAN_ORDER_ROWS_SQL),
    "orphan_orders": (jobs.orphan_orders, audit_sql.ORPHAN_ORDERS_SQL),
    "sales_first_rows": (jobs.sales_first_rows, insights_sql.SALES_FIRST_ROWS_SQL),
    "sales_for_year": (jobs.sales_for_year, insights_sql.SALES_FOR_YEAR_SQL),
    "sort_by_date": (jobs.sort_by_date, insights_sql.SORT_BY_DATE_SQL),
    "landing_rows_union": (jobs.landing_rows_union, landing_sql.LANDING_ROWS_UNION_SQL),
    "raw_na_normalization": (jobs.raw_na_normalization, sales_sql.RAW_NA_NORMALIZATION_SQL),
    "sales_summary_build": (jobs.sales_summary_build, sales_sql.SALES_SUMMARY_SQL),
    "sales_etl_full_load": (jobs.sales_etl_full_load, sales_sql.SALES_SUMMARY_SQL),
    "insights_report": (jobs.insights_report, insights_sql.INSIGHTS_REPORT_SQL),
    "rejected_orders_quarantine": (jobs.rejected_orders_quarantine, audit_sql.REJECTED_ORDERS_QUARANTINE_SQL),
    "source_counts": (jobs.source_counts, landing_sql.SOURCE_COUNTS_SQL),
    "csv_export": (jobs.csv_export, insights_sql.CSV_EXPORT_SQL),
    "headline_leaders": (jobs.headline_leaders, insights_sql.HEADLINE_LEADERS_SQL),
    "top_categories_other": (jobs.top_categories_other, insights_sql.TOP_CATEGORIES_OTHER_SQL),
    "revenue_in_millions": (jobs.revenue_in_millions, insights_sql.REVENUE_IN_MILLIONS_SQL),
    "coerce_numeric": (jobs.coerce_numeric, landing_sql.COERCE_NUMERIC_SQL),
    "coerce_date": (jobs.coerce_dates, landing_sql.COERCE_DATE_SQL),
    "normalize_city": (jobs.normalized_cities, landing_sql.NORMALIZE_CITY_SQL),
    "city_revenue": (jobs.city_revenue, insights_sql.CITY_REVENUE_SQL),
    "category_month_revenue": (jobs.category_month_revenue, insights_sql.CATEGORY_MONTH_REVENUE_SQL),
    "customer_first_last_order": (jobs.customer_first_last_order, insights_sql.CUSTOMER_FIRST_LAST_ORDER_SQL),
    "order_id_conflicts": (jobs.order_id_conflicts, audit_sql.ORDER_ID_CONFLICTS_SQL),
    "total_revenue": (jobs.total_revenue, insights_sql.TOTAL_REVENUE_SQL),
    "customer_spend": (jobs.customer_spend, insights_sql.CUSTOMER_SPEND_SQL),
    "product_sales": (jobs.product_sales, insights_sql.PRODUCT_SALES_SQL),
    "category_revenue": (jobs.category_revenue, insights_sql.CATEGORY_REVENUE_SQL),
    "monthly_trend": (jobs.monthly_trend, insights_sql.MONTHLY_TREND_SQL),
    "average_order_value": (jobs.average_order_value, insights_sql.AVERAGE_ORDER_VALUE_SQL),
    "distinct_orders": (jobs.distinct_orders, insights_sql.DISTINCT_ORDERS_SQL),
    "kpi_summary": (jobs.kpi_summary, insights_sql.KPI_SUMMARY_SQL),
    "active_customers": (jobs.active_customers, insights_sql.ACTIVE_CUSTOMERS_SQL),
    "year_month_pivot": (jobs.year_month_pivot, insights_sql.YEAR_MONTH_PIVOT_SQL),
    "watermarked_monthly_revenue": (jobs.watermarked_monthly_revenue, audit_sql.WATERMARKED_MONTHLY_REVENUE_SQL),
    "late_orders": (jobs.late_orders, insights_sql.LATE_ORDERS_SQL),
    "replayed_batches": (jobs.replayed_batches, landing_sql.REPLAYED_BATCHES_SQL),
    "order_batch_audit": (jobs.order_batch_audit, audit_sql.ORDER_BATCH_AUDIT_SQL),
    "cohort_revenue": (jobs.cohort_revenue, insights_sql.COHORT_REVENUE_SQL),
    "spend_deciles": (jobs.spend_deciles, insights_sql.SPEND_DECILES_SQL),
    "monthly_growth": (jobs.monthly_growth, planning_sql.MONTHLY_GROWTH_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, planning_sql.CUSTOMER_RFM_SCORES_SQL),
    "revenue_concentration": (jobs.revenue_concentration, planning_sql.REVENUE_CONCENTRATION_SQL),
    "product_demand_forecast": (jobs.product_demand_forecast, planning_sql.PRODUCT_DEMAND_FORECAST_SQL),
    "raw_column_profile": (jobs.raw_column_profile, planning_sql.RAW_COLUMN_PROFILE_SQL),
    "recoverable_orders": (jobs.recoverable_orders, planning_sql.RECOVERABLE_ORDERS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = canon(tuple(r) for r in job(spark, folder).collect())
    expected = canon(duck(folder).execute(sql).fetchall())
    assert got == expected
