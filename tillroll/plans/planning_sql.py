"""Reference SQL (DuckDB dialect) for the reports of plans/planning.py."""

from tillroll.plans.audit_sql import ORPHAN_ORDER_ROWS_SQL
from tillroll.plans.sales_sql import _NA, CLEAN_ORDERS_SQL, NA_CUSTOMER_NAME_SQL, PRICE_SQL, SALES_SUMMARY_SQL
from tillroll.schemas import RAW_COLUMNS

_S = f"WITH s AS ({SALES_SUMMARY_SQL})"

MONTHLY_GROWTH_SQL = _S + """, m AS (
  SELECT unnest(generate_series(min(date_trunc('month', order_date)), max(date_trunc('month', order_date)), INTERVAL 1 MONTH)) AS d FROM s),
r AS (SELECT d, CAST(COALESCE((SELECT SUM(total_amount) FROM s WHERE order_month = strftime(d, '%Y-%m')), 0) AS DECIMAL(38,2)) AS revenue FROM m)
SELECT strftime(a.d, '%Y-%m') AS order_month, a.revenue,
       CASE WHEN b.revenue > 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS month_change,
       CASE WHEN c.revenue > 0 THEN CAST(a.revenue - c.revenue AS DOUBLE) / CAST(c.revenue AS DOUBLE) END AS year_change
FROM r a LEFT JOIN r b ON b.d = a.d - INTERVAL 1 MONTH LEFT JOIN r c ON c.d = a.d - INTERVAL 12 MONTH"""

CUSTOMER_RFM_SCORES_SQL = _S + """, c AS (
  SELECT customer_id, CAST((SELECT max(order_date) FROM s) - max(order_date) AS INTEGER) AS recency_days, COUNT(*) AS n_orders,
         CAST(SUM(total_amount) AS DECIMAL(38,2)) AS total_amount FROM s WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, recency_days, n_orders, total_amount,
       CAST(5 - (5 * (rank() OVER (ORDER BY recency_days) - 1)) // COUNT(*) OVER () AS INTEGER) AS r_score,
       CAST(5 - (5 * (rank() OVER (ORDER BY n_orders DESC) - 1)) // COUNT(*) OVER () AS INTEGER) AS f_score,
       CAST(5 - (5 * (rank() OVER (ORDER BY total_amount DESC) - 1)) // COUNT(*) OVER () AS INTEGER) AS m_score
FROM c"""

REVENUE_CONCENTRATION_SQL = _S + """, g AS (
  SELECT order_year, dimension, value, SUM(total_amount) AS amount
  FROM (SELECT order_year, 'customer' AS dimension, customer_id AS value, total_amount FROM s
        UNION ALL SELECT order_year, 'product', product_id, total_amount FROM s
        UNION ALL SELECT order_year, 'category', category, total_amount FROM s) u
  WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT *, SUM(amount) OVER w AS revenue, row_number() OVER (w ORDER BY amount DESC) AS place FROM g WINDOW w AS (PARTITION BY order_year, dimension)),
h AS (SELECT *, CASE WHEN revenue > 0 THEN CAST(amount AS DOUBLE) / CAST(revenue AS DOUBLE) END AS share FROM t)
SELECT order_year, dimension, COUNT(*) AS n_groups, CAST(max(revenue) AS DECIMAL(38,2)) AS revenue,
       max(share) AS top_share, SUM(share) FILTER (WHERE place <= 5) AS top5_share, SUM(share * share) AS hhi
FROM h GROUP BY order_year, dimension"""

PRODUCT_DEMAND_FORECAST_SQL = _S + """, m AS (SELECT order_year * 12 + month(order_date) AS month, * FROM s),
t AS (SELECT unnest(generate_series(min(month), max(month))) AS month, min(month) - 1 AS before, max(month) - min(month) + 1 AS months FROM m),
y AS (SELECT p.product_id, t.month - t.before AS t, months,
             COALESCE((SELECT SUM(quantity) FROM m WHERE m.product_id = p.product_id AND m.month = t.month), 0) AS units
      FROM (SELECT DISTINCT product_id FROM s WHERE product_id IS NOT NULL) p CROSS JOIN t)
SELECT product_id, CAST(SUM(units) AS BIGINT) AS units_sold,
       CASE WHEN max(months) = 1 THEN CAST(SUM(units) AS DOUBLE)
            ELSE greatest(0, regr_intercept(units, t) + regr_slope(units, t) * (max(months) + 1)) END AS forecast_units
FROM y GROUP BY product_id"""

_PROFILE = """SELECT '{source}' AS source, '{column}' AS column_name, (SELECT COUNT(*) FROM raw_{source}) AS n_rows,
  (SELECT COUNT(*) FROM raw_{source}) - COALESCE(SUM(n), 0) AS n_missing, COUNT(*) AS n_distinct, max(length(v)) AS max_length,
  first(v ORDER BY n DESC, v) AS top_value, COALESCE(max(n), 0) AS top_count
FROM (SELECT {value} AS v, COUNT(*) AS n FROM raw_{source} GROUP BY 1) g WHERE v IS NOT NULL"""

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    _PROFILE.format(source=source, column=c, value=_NA.format(c)) for source, columns in RAW_COLUMNS.items() for c in columns
)

RECOVERABLE_ORDERS_SQL = f"""
SELECT l.order_id, l.customer_id, l.product_id, l.missing_customer, l.missing_product, CAST(trunc(o.quantity) AS BIGINT) AS quantity, p.price,
       CAST(CAST(trunc(o.quantity) AS DECIMAL(19,0)) * p.price AS DECIMAL(38,2)) AS total_amount
FROM ({ORPHAN_ORDER_ROWS_SQL}) l
JOIN ({CLEAN_ORDERS_SQL}) o ON o.order_id IS NOT DISTINCT FROM l.order_id
JOIN (SELECT DISTINCT {_NA.format('customer_id')} AS id FROM raw_customers WHERE {NA_CUSTOMER_NAME_SQL} IS NOT NULL) c
  ON c.id IS NOT DISTINCT FROM l.customer_id
JOIN (SELECT {_NA.format('product_id')} AS id, first({PRICE_SQL} ORDER BY batch_id, line_no) AS price
      FROM raw_products WHERE {PRICE_SQL} IS NOT NULL GROUP BY 1) p ON p.id IS NOT DISTINCT FROM l.product_id
"""

PRICE_CHANGE_IMPACT_SQL = _S + f""", v AS (
  SELECT product_id, {PRICE_SQL} AS price, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, batch_id, line_no
  FROM raw_products WHERE {PRICE_SQL} IS NOT NULL),
d AS (SELECT s.*, COALESCE((SELECT last(v.price ORDER BY v.batch_id, v.line_no) FROM v WHERE v.product_id = s.product_id AND v.day <= s.order_date), s.price) AS dated FROM s)
SELECT d.product_id, n.n_prices, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS booked_amount,
       CAST(SUM(CAST(quantity AS DECIMAL(19,0)) * dated) AS DECIMAL(38,2)) AS dated_amount
FROM d JOIN (SELECT product_id, COUNT(DISTINCT price) AS n_prices FROM v GROUP BY 1) n ON n.product_id = d.product_id
WHERE n.n_prices >= 2 GROUP BY 1, 2"""
