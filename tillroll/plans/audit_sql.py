"""Reference SQL (DuckDB dialect) for the audits, orphans and lateness views."""

from tillroll.plans.sales_sql import (
    CHECKED_ORDERS_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PRODUCTS_SQL,
    NA_CUSTOMER_NAME_SQL,
    NA_ORDER_ID_SQL,
    PRICE_SQL,
    RANKED_CUSTOMERS_SQL,
    RANKED_ORDERS_SQL,
    RANKED_PRODUCTS_SQL,
    SALES_SUMMARY_SQL,
    SALES_WITH_POSITION_SQL,
    VALID_ORDERS_SQL,
)

DIMENSION_AUDIT_SQL = f"""
WITH c AS (SELECT COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE rn > 1) AS duplicates,
                  COUNT(*) FILTER (WHERE rn = 1 AND {NA_CUSTOMER_NAME_SQL} IS NULL) AS invalid
           FROM ({RANKED_CUSTOMERS_SQL}) r),
     p AS (SELECT COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE rn > 1) AS duplicates,
                  COUNT(*) FILTER (WHERE rn = 1 AND {PRICE_SQL} IS NULL) AS invalid
           FROM ({RANKED_PRODUCTS_SQL}) r)
SELECT 'customers' AS source, raw_rows, duplicates, invalid, duplicates + invalid AS removed,
       raw_rows - duplicates - invalid AS kept FROM c
UNION ALL
SELECT 'products', raw_rows, duplicates, invalid, duplicates + invalid, raw_rows - duplicates - invalid FROM p
"""

ORDER_AUDIT_SQL = f"""
SELECT (SELECT COUNT(*) FROM raw_orders) AS raw_rows,
       (SELECT COUNT(*) FROM raw_orders) - COUNT(*) AS duplicates,
       COUNT(*) FILTER (WHERE reject_reason = 'missing_quantity') AS missing_quantity,
       COUNT(*) FILTER (WHERE reject_reason = 'bad_date') AS bad_date,
       COUNT(*) FILTER (WHERE reject_reason = 'non_positive') AS non_positive,
       COUNT(*) FILTER (WHERE reject_reason IS NULL) AS kept
FROM ({CHECKED_ORDERS_SQL}) c
"""

# Valid orders with flags telling which parent did not survive cleaning.
_FLAGGED = f"""
SELECT o.*, c_found IS NULL AS missing_customer, p_found IS NULL AS missing_product
FROM ({VALID_ORDERS_SQL}) o
LEFT JOIN (SELECT customer_id, TRUE AS c_found FROM ({CLEAN_CUSTOMERS_SQL}) x) c
       ON o.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN (SELECT product_id, TRUE AS p_found FROM ({CLEAN_PRODUCTS_SQL}) y) p
       ON o.product_id IS NOT DISTINCT FROM p.product_id
"""
ORPHAN_ORDER_ROWS_SQL = f"""
SELECT order_id, customer_id, product_id, missing_customer, missing_product
FROM ({_FLAGGED}) f WHERE missing_customer OR missing_product
"""

ORPHAN_ORDERS_SQL = f"SELECT COUNT(*) AS orphans FROM ({ORPHAN_ORDER_ROWS_SQL}) o"

_STAGES = f"""
WITH rc AS ({RANKED_CUSTOMERS_SQL}), rp AS ({RANKED_PRODUCTS_SQL}), ro AS ({RANKED_ORDERS_SQL}),
     f AS ({_FLAGGED})
SELECT 'customers' AS source, 'raw' AS stage, COUNT(*) AS n_rows FROM rc
UNION ALL SELECT 'customers', 'deduplicated', COUNT(*) FILTER (WHERE rn = 1) FROM rc
UNION ALL SELECT 'customers', 'clean', (SELECT COUNT(*) FROM ({CLEAN_CUSTOMERS_SQL}) x)
UNION ALL SELECT 'products', 'raw', COUNT(*) FROM rp
UNION ALL SELECT 'products', 'deduplicated', COUNT(*) FILTER (WHERE rn = 1) FROM rp
UNION ALL SELECT 'products', 'clean', (SELECT COUNT(*) FROM ({CLEAN_PRODUCTS_SQL}) y)
UNION ALL SELECT 'orders', 'raw', COUNT(*) FROM ro
UNION ALL SELECT 'orders', 'deduplicated', COUNT(*) FILTER (WHERE rn = 1) FROM ro
UNION ALL SELECT 'orders', 'clean', (SELECT COUNT(*) FROM ({CLEAN_ORDERS_SQL}) z)
UNION ALL SELECT 'orders', 'orphaned', COUNT(*) FILTER (WHERE missing_customer OR missing_product) FROM f
UNION ALL SELECT 'orders', 'loaded', COUNT(*) FILTER (WHERE NOT (missing_customer OR missing_product)) FROM f
"""

LOAD_FUNNEL_SQL = f"SELECT source, stage, CAST(n_rows AS BIGINT) AS n_rows FROM ({_STAGES}) t"

RETENTION_RATE_SQL = f"""
WITH d AS (SELECT COUNT(*) AS n FROM ({RANKED_ORDERS_SQL}) r WHERE rn = 1),
     l AS (SELECT COUNT(*) AS n FROM ({SALES_SUMMARY_SQL}) s)
SELECT d.n AS deduplicated, l.n AS loaded, CASE WHEN d.n > 0 THEN CAST(l.n AS DOUBLE) / d.n END AS rate FROM d, l
"""

# Every raw order row with the first rule it fails; NULL for loaded rows.
_TAGGED = f"""
WITH ro AS ({RANKED_ORDERS_SQL}),
     f AS ({_FLAGGED})
SELECT ro.order_id, ro.customer_id, ro.product_id, ro.quantity, ro.order_date, ro.batch_id, ro.line_no, ro.landed_at,
       CASE WHEN ro.rn > 1 THEN 'duplicate'
            WHEN c.reject_reason IS NOT NULL THEN c.reject_reason
            WHEN f.missing_customer OR f.missing_product THEN 'orphan' END AS reject_reason
FROM ro
LEFT JOIN (SELECT * FROM ({CHECKED_ORDERS_SQL}) c0) c
       ON ro.rn = 1 AND c.batch_id = ro.batch_id AND c.line_no = ro.line_no
LEFT JOIN f ON ro.rn = 1 AND f.batch_id = ro.batch_id AND f.line_no = ro.line_no
"""

REJECTED_ORDERS_QUARANTINE_SQL = f"SELECT * FROM ({_TAGGED}) t WHERE reject_reason IS NOT NULL"

ORDER_BATCH_AUDIT_SQL = f"""
SELECT batch_id, max(landed_at) AS landed_at, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE reject_reason = 'duplicate') AS duplicates,
       COUNT(*) FILTER (WHERE reject_reason = 'missing_quantity') AS missing_quantity,
       COUNT(*) FILTER (WHERE reject_reason = 'bad_date') AS bad_date,
       COUNT(*) FILTER (WHERE reject_reason = 'non_positive') AS non_positive,
       COUNT(*) FILTER (WHERE reject_reason = 'orphan') AS orphan,
       COUNT(*) FILTER (WHERE reject_reason IS NULL) AS loaded
FROM ({_TAGGED}) t GROUP BY batch_id
"""

ORDER_ID_CONFLICTS_SQL = f"""
SELECT order_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT {{'c': customer_id, 'p': product_id, 'q': quantity, 'd': order_date}}) AS n_versions,
       first(quantity ORDER BY batch_id, line_no) AS kept_quantity,
       first(order_date ORDER BY batch_id, line_no) AS kept_order_date
FROM raw_orders WHERE {NA_ORDER_ID_SQL} IS NOT NULL
GROUP BY order_id
HAVING COUNT(DISTINCT {{'c': customer_id, 'p': product_id, 'q': quantity, 'd': order_date}}) >= 2
"""

WATERMARKED_MONTHLY_REVENUE_SQL = f"""
WITH s AS ({SALES_WITH_POSITION_SQL}),
     b AS (SELECT batch_id, max(order_date) AS max_date FROM ({VALID_ORDERS_SQL}) o GROUP BY batch_id),
     w AS (SELECT batch_id,
                  CAST(max(max_date) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 30 DAY AS DATE) AS watermark
           FROM b),
     j AS (SELECT s.*, COALESCE(s.order_date < w.watermark, FALSE) AS late FROM s LEFT JOIN w ON s.batch_id = w.batch_id)
SELECT order_month,
       CAST(COALESCE(SUM(CASE WHEN NOT late THEN total_amount END), 0) AS DECIMAL(38,2)) AS total_amount,
       COUNT(*) FILTER (WHERE late) AS late_rows
FROM j GROUP BY order_month
"""
