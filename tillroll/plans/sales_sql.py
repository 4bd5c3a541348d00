"""Reference SQL (DuckDB dialect) for the cleaning rules and the sales table.

These statements restate, in plain SQL over the raw tables registered as
views raw_customers, raw_products and raw_orders, what the Spark plans
compute.  Tests run them with DuckDB and compare the results row for row.
"""

from tillroll.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# Text with placeholder tokens turned into NULL; {0} is a column.
_NA = "(CASE WHEN {0} IN (" + _TOKENS + ") THEN NULL ELSE {0} END)"
# Text with white space of any kind stripped from both ends.
_STRIP = r"regexp_replace({0}, '^[\s\x{{0b}}\p{{Z}}\x{{1c}}-\x{{1f}}\x{{85}}]+|[\s\x{{0b}}\p{{Z}}\x{{1c}}-\x{{1f}}\x{{85}}]+$', '', 'g')"
_IS_NUMBER = r"regexp_full_match({s}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
# Quantity text to double: a number below 2^63 in magnitude, else NULL.
_QTY = (
    "(CASE WHEN {isnum} AND abs(TRY_CAST({s} AS DOUBLE)) < 9223372036854775808.0 "
    "THEN TRY_CAST({s} AS DOUBLE) END)"
)
# Price text to DECIMAL(18,2), rounded half away from zero.
_PRICE = "(CASE WHEN {isnum} THEN TRY_CAST({s} AS DECIMAL(18,2)) END)"
# Date text 'yyyy-M-d' naming a real day, else NULL.
_DATE = "(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(TRY_STRPTIME({0}, '%Y-%m-%d') AS DATE) END)"
# City stripped and title-cased: each run of letters capitalised.
_CITY = (
    "array_to_string(list_transform(regexp_extract_all({s}, '\\p{{L}}+|\\P{{L}}+'), "
    "lambda x: upper(x[1]) || lower(x[2:])), '')"
)


def _fill(template: str, column: str) -> str:
    s = _STRIP.format(column)
    return template.format(s=s, isnum=_IS_NUMBER.format(s=s))


QUANTITY_SQL = _fill(_QTY, "quantity")
PRICE_VALUE_SQL = _fill("(CASE WHEN {isnum} AND TRY_CAST({s} AS DECIMAL(18,2)) IS NOT NULL THEN TRY_CAST({s} AS DOUBLE) END)", "price")
PRICE_SQL = _fill(_PRICE, "price")
ORDER_DATE_SQL = _DATE.format("order_date")
SIGNUP_DATE_SQL = _DATE.format("signup_date")
CITY_SQL = _CITY.format(s=_STRIP.format(_NA.format("city")))
NA_CUSTOMER_NAME_SQL = _NA.format("customer_name")
NA_ORDER_ID_SQL = _NA.format("order_id")

# Raw rows ranked within their key in file order; rn = 1 is the kept row.
RANKED_CUSTOMERS_SQL = (
    "SELECT *, row_number() OVER (PARTITION BY " + _NA.format("customer_id") + " ORDER BY batch_id, line_no) AS rn "
    "FROM raw_customers"
)
RANKED_PRODUCTS_SQL = (
    "SELECT *, row_number() OVER (PARTITION BY " + _NA.format("product_id") + " ORDER BY batch_id, line_no) AS rn "
    "FROM raw_products"
)
RANKED_ORDERS_SQL = (
    "SELECT *, row_number() OVER (PARTITION BY " + _NA.format("order_id") + " ORDER BY batch_id, line_no) AS rn "
    "FROM raw_orders"
)

CLEAN_CUSTOMERS_SQL = f"""
SELECT {_NA.format('customer_id')} AS customer_id, customer_name,
       {CITY_SQL} AS city, {SIGNUP_DATE_SQL} AS signup_date
FROM ({RANKED_CUSTOMERS_SQL}) r
WHERE rn = 1 AND {_NA.format('customer_name')} IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT {_NA.format('product_id')} AS product_id, {_NA.format('product_name')} AS product_name,
       {_NA.format('category')} AS category, {PRICE_SQL} AS price
FROM ({RANKED_PRODUCTS_SQL}) r
WHERE rn = 1 AND {PRICE_SQL} IS NOT NULL
"""

# First order rows, parsed, with the first rule each one fails.
CHECKED_ORDERS_SQL = f"""
SELECT {_NA.format('order_id')} AS order_id, {_NA.format('customer_id')} AS customer_id,
       {_NA.format('product_id')} AS product_id, q AS quantity, d AS order_date, batch_id, line_no, landed_at,
       CASE WHEN q IS NULL THEN 'missing_quantity' WHEN d IS NULL THEN 'bad_date'
            WHEN q <= 0 THEN 'non_positive' END AS reject_reason
FROM (SELECT *, {QUANTITY_SQL} AS q, {ORDER_DATE_SQL} AS d FROM ({RANKED_ORDERS_SQL}) r WHERE rn = 1) f
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, order_date, batch_id, line_no
FROM ({CHECKED_ORDERS_SQL}) c WHERE reject_reason IS NULL
"""

VALID_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, order_date, batch_id, line_no, landed_at
FROM ({CHECKED_ORDERS_SQL}) c WHERE reject_reason IS NULL
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, order_date, batch_id, line_no, landed_at
FROM ({RANKED_ORDERS_SQL}) r WHERE rn = 1
"""

# The sales table with the kept row's batch_id, line_no and landed_at carried along.
SALES_WITH_POSITION_SQL = f"""
SELECT o.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       o.customer_id, c.customer_name, c.city, o.product_id, p.product_name, p.category,
       CAST(trunc(o.quantity) AS BIGINT) AS quantity, p.price,
       CAST(CAST(trunc(o.quantity) AS DECIMAL(19,0)) * p.price AS DECIMAL(38,2)) AS total_amount,
       o.batch_id, o.line_no, o.landed_at
FROM ({VALID_ORDERS_SQL}) o
JOIN ({CLEAN_CUSTOMERS_SQL}) c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN ({CLEAN_PRODUCTS_SQL}) p ON o.product_id IS NOT DISTINCT FROM p.product_id
"""

SALES_SUMMARY_SQL = f"""
SELECT order_id, order_date, order_month, order_year, customer_id, customer_name, city,
       product_id, product_name, category, quantity, price, total_amount
FROM ({SALES_WITH_POSITION_SQL}) s
"""

RAW_NA_NORMALIZATION_SQL = f"""
SELECT {_NA.format('order_id')} AS order_id, {_NA.format('customer_id')} AS customer_id,
       {_NA.format('product_id')} AS product_id, {_NA.format('quantity')} AS quantity,
       {_NA.format('order_date')} AS order_date, batch_id, line_no, landed_at
FROM raw_orders
"""
