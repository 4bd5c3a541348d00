"""Column layouts of the raw landing tables and of the sales table."""

from pyspark.sql import types as T

#: File metadata carried by every landed row.
META_COLUMNS = ("batch_id", "line_no", "landed_at")

#: File order: which of several rows with one key came first.
FILE_ORDER = ("batch_id", "line_no")

RAW_COLUMNS = {
    "customers": ("customer_id", "customer_name", "city", "signup_date"),
    "products": ("product_id", "product_name", "category", "price"),
    "orders": ("order_id", "customer_id", "product_id", "quantity", "order_date"),
}

#: Key column of each raw source.
RAW_KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id"}

#: Table name of each raw source inside a landing folder.
RAW_TABLES = {"customers": "raw_customers", "products": "raw_products", "orders": "raw_orders"}


def raw_schema(source: str) -> T.StructType:
    """Schema of a raw landing table: all data columns are text."""
    fields = [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[source]]
    fields += [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    return T.StructType(fields)


SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_month", T.StringType()),
        T.StructField("order_year", T.IntegerType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("total_amount", T.DecimalType(38, 2)),
    ]
)

SALES_COLUMNS = tuple(f.name for f in SALES_SCHEMA.fields)

PRICE_TYPE = T.DecimalType(18, 2)
AMOUNT_TYPE = T.DecimalType(38, 2)
