"""Reference SQL (DuckDB dialect) for the insights over the sales table.

Each statement reads the raw tables (views raw_customers, raw_products,
raw_orders), rebuilds the sales table with SALES_SUMMARY_SQL and states one
result of plans/insights.py or operators/aggregates.py.
"""

from tillroll.plans.sales_sql import SALES_SUMMARY_SQL, SALES_WITH_POSITION_SQL

_S = f"WITH s AS ({SALES_SUMMARY_SQL})\n"
_MONEY = "CAST(SUM({0}) AS DECIMAL(38,2))"

_SPEND = f"""SELECT customer_id, customer_name, {_MONEY.format('total_amount')} AS total_amount
FROM s WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL GROUP BY customer_id, customer_name"""
_PRODUCTS = f"""SELECT product_id, product_name, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       {_MONEY.format('total_amount')} AS revenue
FROM s WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id, product_name"""
_CATEGORIES = f"""SELECT category, {_MONEY.format('total_amount')} AS total_amount
FROM s WHERE category IS NOT NULL GROUP BY category"""
_CATEGORY_RANK = f"""SELECT category, total_amount,
       CAST(row_number() OVER (ORDER BY total_amount DESC, category) AS INTEGER) AS position
FROM ({_CATEGORIES}) c"""
_MONTHS = f"""SELECT order_month, {_MONEY.format('total_amount')} AS total_amount
FROM s WHERE order_month IS NOT NULL GROUP BY order_month"""
_AVG = "CASE WHEN COUNT(*) > 0 THEN CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) END"

TOTAL_REVENUE_SQL = _S + "SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS total_revenue FROM s"

CUSTOMER_SPEND_SQL = _S + _SPEND

CUSTOMER_SPEND_RANK_SQL = _S + f"""SELECT customer_id, customer_name, total_amount,
       row_number() OVER (ORDER BY total_amount DESC, customer_id) AS position
FROM ({_SPEND}) c"""

TOP_CUSTOMERS_SQL = _S + f"""SELECT CAST(position AS INTEGER) AS position, customer_id, customer_name, total_amount
FROM (SELECT *, row_number() OVER (ORDER BY total_amount DESC, customer_id) AS position FROM ({_SPEND}) c) r
WHERE position <= 5"""

PRODUCT_SALES_SQL = _S + _PRODUCTS

BEST_PRODUCTS_SQL = _S + f"""SELECT CAST(position AS INTEGER) AS position, product_id, product_name, units_sold, revenue
FROM (SELECT *, row_number() OVER (ORDER BY units_sold DESC, product_id) AS position FROM ({_PRODUCTS}) p) r
WHERE position <= 5"""

BEST_PRODUCTS_DETAIL_SQL = _S + f"""SELECT CAST(position AS INTEGER) AS position, product_id, product_name, category,
       units_sold, revenue
FROM (SELECT *, row_number() OVER (ORDER BY units_sold DESC, product_id) AS position
      FROM (SELECT product_id, product_name, max(category) AS category, CAST(SUM(quantity) AS BIGINT) AS units_sold,
                   {_MONEY.format('total_amount')} AS revenue
            FROM s WHERE product_id IS NOT NULL AND product_name IS NOT NULL
            GROUP BY product_id, product_name) p) r
WHERE position <= 5"""

CATEGORY_REVENUE_SQL = _S + _CATEGORY_RANK

MONTHLY_TREND_SQL = _S + _MONTHS

AVERAGE_ORDER_VALUE_SQL = _S + f"SELECT {_AVG} AS avg_order_value, COUNT(DISTINCT order_id) AS total_orders FROM s"

DISTINCT_ORDERS_SQL = _S + "SELECT COUNT(DISTINCT order_id) AS n_orders FROM s"

KPI_SUMMARY_SQL = _S + f"""SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS total_revenue,
       COUNT(*) AS total_orders, {_AVG} AS avg_order_value,
       MIN(order_month) AS first_month, MAX(order_month) AS last_month,
       COUNT(DISTINCT order_year) AS n_years
FROM s"""

ACTIVE_CUSTOMERS_SQL = _S + "SELECT COUNT(DISTINCT customer_id) AS n_customers, COUNT(DISTINCT city) AS n_cities FROM s"

YEAR_MONTH_PIVOT_SQL = _S + "SELECT CAST(month(order_date) AS INTEGER) AS month, " + ", ".join(
    f"CAST(SUM(CASE WHEN order_year = {y} THEN total_amount END) AS DECIMAL(38,2)) AS y{y}" for y in (2021, 2022, 2023, 2024)
) + " FROM s GROUP BY month(order_date)"

CITY_REVENUE_SQL = _S + f"""SELECT city, {_MONEY.format('total_amount')} AS revenue, COUNT(*) AS n_orders,
       COUNT(DISTINCT customer_id) AS n_customers
FROM s WHERE city IS NOT NULL GROUP BY city"""

CATEGORY_MONTH_REVENUE_SQL = _S + f"""SELECT category, order_month, {_MONEY.format('total_amount')} AS revenue,
       COUNT(*) AS n_orders
FROM s WHERE category IS NOT NULL GROUP BY category, order_month"""

CUSTOMER_FIRST_LAST_ORDER_SQL = _S + f"""SELECT customer_id, MIN(order_date) AS first_order_date,
       MAX(order_date) AS last_order_date, COUNT(*) AS n_orders, {_MONEY.format('total_amount')} AS total_amount
FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_RATIO = "CASE WHEN max(total_amount) OVER () <> 0 THEN CAST(total_amount AS DOUBLE) / CAST(max(total_amount) OVER () AS DOUBLE) END"

RATIO_TO_MAX_SQL = _S + f"""SELECT series, label, total_amount, ratio, CAST(trunc(ratio * width) AS INTEGER) AS bar
FROM (SELECT 'category' AS series, category AS label, total_amount, {_RATIO} AS ratio, 20 AS width FROM ({_CATEGORIES}) c
      UNION ALL
      SELECT 'month', order_month, total_amount, {_RATIO}, 25 FROM ({_MONTHS}) m) r"""

CATEGORY_SHARE_SQL = _S + f"""SELECT category, total_amount,
       CASE WHEN sum(total_amount) OVER () <> 0
            THEN CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER () AS DOUBLE) END AS share
FROM ({_CATEGORIES}) c"""

TOP_CATEGORIES_OTHER_SQL = _S + f"""SELECT category, total_amount, position FROM ({_CATEGORY_RANK}) r WHERE position <= 5
UNION ALL
SELECT 'Other', {_MONEY.format('total_amount')}, 6 FROM ({_CATEGORY_RANK}) r WHERE position > 5 HAVING COUNT(*) > 0"""

REVENUE_IN_MILLIONS_SQL = _S + f"""SELECT 'category' AS series, category AS label, CAST(total_amount AS DOUBLE) / 1000000 AS millions
FROM ({_CATEGORIES}) c
UNION ALL
SELECT 'month', order_month, CAST(total_amount AS DOUBLE) / 1000000 FROM ({_MONTHS}) m"""

HEADLINE_LEADERS_SQL = _S + f"""SELECT * FROM (
  SELECT 'top_customer' AS metric, customer_id AS label, CAST(total_amount AS DOUBLE) AS value
  FROM ({_SPEND}) c ORDER BY total_amount DESC, customer_id LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'best_product', product_id, CAST(units_sold AS DOUBLE) FROM ({_PRODUCTS}) p
  ORDER BY units_sold DESC, product_id LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'top_category', category, CAST(total_amount AS DOUBLE) FROM ({_CATEGORIES}) g
  ORDER BY total_amount DESC, category LIMIT 1)
UNION ALL SELECT * FROM (
  SELECT 'peak_month', order_month, CAST(total_amount AS DOUBLE) FROM ({_MONTHS}) m
  ORDER BY total_amount DESC, order_month LIMIT 1)"""

INSIGHTS_REPORT_SQL = _S + f"""
SELECT 'total_revenue' AS insight, 1 AS position, CAST(NULL AS VARCHAR) AS label,
       CAST(COALESCE(SUM(total_amount), 0) AS DOUBLE) AS value FROM s
UNION ALL
SELECT 'top_customers', CAST(position AS INTEGER), customer_id, CAST(total_amount AS DOUBLE)
FROM (SELECT *, row_number() OVER (ORDER BY total_amount DESC, customer_id) AS position FROM ({_SPEND}) c) r WHERE position <= 5
UNION ALL
SELECT 'best_products', CAST(position AS INTEGER), product_id, CAST(units_sold AS DOUBLE)
FROM (SELECT *, row_number() OVER (ORDER BY units_sold DESC, product_id) AS position FROM ({_PRODUCTS}) p) r WHERE position <= 5
UNION ALL
SELECT 'cat_revenue', position, category, CAST(total_amount AS DOUBLE) FROM ({_CATEGORY_RANK}) g
UNION ALL
SELECT 'monthly', CAST(row_number() OVER (ORDER BY order_month) AS INTEGER), order_month, CAST(total_amount AS DOUBLE)
FROM ({_MONTHS}) m
UNION ALL
SELECT 'aov', 1, NULL, {_AVG} FROM s"""

SORT_BY_DATE_SQL = _S + "SELECT *, row_number() OVER (ORDER BY order_date, order_id NULLS LAST) AS position FROM s"

SALES_FIRST_ROWS_SQL = _S + """SELECT * FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY order_date, order_id NULLS LAST) AS INTEGER) AS position FROM s) r
WHERE position <= 10"""

SALES_FOR_YEAR_SQL = _S + "SELECT * FROM s WHERE order_year = 2023"

# CSV round trip: empty text reads back as NULL.
CSV_EXPORT_SQL = _S + """SELECT NULLIF(order_id, '') AS order_id, order_date, order_month, order_year,
       NULLIF(customer_id, '') AS customer_id, NULLIF(customer_name, '') AS customer_name, NULLIF(city, '') AS city,
       NULLIF(product_id, '') AS product_id, NULLIF(product_name, '') AS product_name,
       NULLIF(category, '') AS category, quantity, price, total_amount
FROM s"""

LATE_ORDERS_SQL = f"""WITH s AS ({SALES_WITH_POSITION_SQL}),
j AS (SELECT *, (CAST(timezone('UTC', landed_at) AS DATE) - order_date) > 30 AS late FROM s)
SELECT order_month, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE late) AS n_late,
       CAST(COALESCE(SUM(CASE WHEN late THEN total_amount END), 0) AS DECIMAL(38,2)) AS late_amount
FROM j GROUP BY order_month"""

COHORT_REVENUE_SQL = _S + f"""SELECT f.cohort_month, s.order_month, {_MONEY.format('s.total_amount')} AS revenue,
       COUNT(DISTINCT s.customer_id) AS n_customers
FROM s JOIN (SELECT customer_id, MIN(order_month) AS cohort_month FROM s
             WHERE customer_id IS NOT NULL GROUP BY customer_id) f ON s.customer_id = f.customer_id
GROUP BY f.cohort_month, s.order_month"""

SPEND_DECILES_SQL = _S + f"""SELECT CAST(floor((position - 1) * 10 / n) + 1 AS INTEGER) AS decile, COUNT(*) AS n_customers,
       {_MONEY.format('total_amount')} AS revenue, MIN(total_amount) AS min_spend, MAX(total_amount) AS max_spend
FROM (SELECT total_amount, row_number() OVER (ORDER BY total_amount DESC, customer_id) AS position,
             COUNT(*) OVER () AS n
      FROM ({_SPEND}) c) r
GROUP BY 1"""
