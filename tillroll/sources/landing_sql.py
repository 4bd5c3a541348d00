"""Reference SQL (DuckDB dialect) for the landing-table inventories and the
per-text views of the column functions."""

from tillroll.plans.sales_sql import (
    CITY_SQL,
    ORDER_DATE_SQL,
    PRICE_VALUE_SQL,
    QUANTITY_SQL,
    SIGNUP_DATE_SQL,
)

SOURCE_COUNTS_SQL = """
SELECT 'customers' AS source, COUNT(*) AS n_rows, 4 AS n_columns FROM raw_customers
UNION ALL SELECT 'products', COUNT(*), 4 FROM raw_products
UNION ALL SELECT 'orders', COUNT(*), 5 FROM raw_orders
"""

LANDING_ROWS_UNION_SQL = """
SELECT 'customers' AS source, batch_id, line_no, landed_at FROM raw_customers
UNION ALL SELECT 'products', batch_id, line_no, landed_at FROM raw_products
UNION ALL SELECT 'orders', batch_id, line_no, landed_at FROM raw_orders
"""

REPLAYED_BATCHES_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, batch_id, COUNT(DISTINCT line_no) AS lines, COUNT(*) AS rows,
       max(landed_at) AS landed_at
FROM raw_{source} GROUP BY batch_id HAVING COUNT(*) > COUNT(DISTINCT line_no)"""
    for source in ("customers", "products", "orders")
)

COERCE_NUMERIC_SQL = f"""
SELECT 'quantity' AS source, quantity AS raw_text, {QUANTITY_SQL} AS value
FROM (SELECT DISTINCT quantity FROM raw_orders) q
UNION ALL
SELECT 'price', price, {PRICE_VALUE_SQL} FROM (SELECT DISTINCT price FROM raw_products) p
"""

COERCE_DATE_SQL = f"""
SELECT 'order_date' AS source, order_date AS raw_text, {ORDER_DATE_SQL} AS value
FROM (SELECT DISTINCT order_date FROM raw_orders) o
UNION ALL
SELECT 'signup_date', signup_date, {SIGNUP_DATE_SQL} FROM (SELECT DISTINCT signup_date FROM raw_customers) c
"""

NORMALIZE_CITY_SQL = f"SELECT city AS raw_text, {CITY_SQL} AS city FROM (SELECT DISTINCT city FROM raw_customers) c"
