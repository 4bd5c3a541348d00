"""Raw landing tables of any size with planted defects, made from given ones.

Each valid first row of a raw table is taken `factor` times, with ids of its
own each time, so orders still find their customer and product. Then copies,
twins and late orders are planted in exact numbers. What is drawn depends on
a seeded hash of the row, never on partitions, so equal parameters give equal
rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import coerce_date, coerce_price, coerce_quantity, is_missing
from tillroll.functions.hashing import seeded_hash
from tillroll.operators.cleaning import customer_reject_reason, order_reject_reason, product_reject_reason
from tillroll.operators.dedup import keep_first
from tillroll.schemas import FILE_ORDER, META_COLUMNS, RAW_COLUMNS, RAW_KEYS
from tillroll.session import early_cleanup, stored
from tillroll.sources.landing import raw_table_path, read_raw

#: Rows of a customer or product file.
FILE_ROWS = 100_000

#: Rows are placed in 2 ** BUCKET_BITS buckets of about equal size, each sorted by one task.
BUCKET_BITS = 12

#: One in so many rows gets a copy, and one in as many a twin.
ONE_IN = 100
LATE_PERCENT = 3
MOST_LATE_DAYS = 400
LATE_FROM = 31  # days after the order date
COPY_AFTER = 7  # days after the first delivery of an order


def _valid(source: str) -> Column:
    reasons = {
        "customers": customer_reject_reason(),
        "products": product_reject_reason(),
        "orders": order_reject_reason(coerce_quantity("quantity"), coerce_date("order_date")),
    }
    return reasons[source].isNull()


def _placed_rows(rows: DataFrame, source: str, factor: int, seed: int) -> tuple[DataFrame, int]:
    """The valid first rows, `factor` times, with a random place `_at` from 1 on, and their number.

    Places follow the order of a hash. Its leading bits say in which bucket a
    row is, and the buckets' sizes are counted first, so rows are exchanged once.
    """
    key, order = RAW_KEYS[source], ["_hash", RAW_KEYS[source], "_time"]
    firsts = keep_first(rows.select(*RAW_COLUMNS[source], *FILE_ORDER), key).where(_valid(source))
    firsts = stored(firsts.select(*RAW_COLUMNS[source]), "test_rows")
    times = firsts.withColumn("_time", F.explode(F.sequence(F.lit(0), F.lit(factor - 1))))
    ids = {c: F.when(is_missing(c), F.col(c)).otherwise(F.concat_ws("_", c, "_time")) for c in RAW_COLUMNS[source] if c.endswith("_id")}
    drawn, drawn_hash = times.withColumns(ids), seeded_hash(seed, *RAW_COLUMNS[source], "_time")
    bucket = F.shiftright(drawn_hash, 64 - BUCKET_BITS)
    sizes = drawn.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # of a few thousand sizes
    starts = stored(sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))), "test_places")
    n = starts.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    # The hash is computed again after the exchange, as it would be a large part of the rows sent.
    spread = drawn.repartition(bucket).withColumns({"_hash": drawn_hash, "_bucket": bucket})
    numbered = spread.withColumn("_row", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))).drop("_hash")
    placed = numbered.join(F.broadcast(starts.drop("_size")), "_bucket").withColumn("_at", F.col("_row") + F.col("_start"))
    return placed.drop("_bucket", "_row", "_start"), n


def _at_noon(days: Column) -> Column:
    return F.timestamp_seconds(days.cast("long") * 86400 + 43200)


def _defect(source: str, n: int) -> Column:
    """The defect of the row at place `_at`: planted rows follow the n base rows, copies before twins."""
    at, planted = F.col("_at"), n // ONE_IN
    if source == "orders":
        return F.when(at > n, F.lit("copy")).when(at > n - n * LATE_PERCENT // 100, F.lit("late"))
    twin = F.lit("nameless" if source == "customers" else "repriced")
    return F.when(at > n + planted, twin).when(at > n, F.lit("copy"))


def _with_defects(base: DataFrame, source: str, n: int, seed: int) -> DataFrame:
    """The n base rows and the planted rows with their file, line and landing time."""
    planted = n // ONE_IN  # copies come from the first places, twins from the next
    most = planted if source == "orders" else 2 * planted
    own, again = F.array("_at"), F.array(F.col("_at"), F.col("_at") + n)
    rows = base.withColumn("_at", F.explode(F.when(F.col("_at") <= most, again).otherwise(own))).withColumn("defect", _defect(source, n))
    if source == "orders":
        draw = seeded_hash(seed, F.lit("landing"), "order_id", "_time")
        late = LATE_FROM + F.pmod(draw, F.lit(MOST_LATE_DAYS - LATE_FROM + 1))
        delay = F.when(F.col("defect") == "late", late).when(F.col("defect") == "copy", COPY_AFTER).otherwise(F.pmod(draw, F.lit(3)))
        rows = rows.withColumn("batch_id", F.unix_date(coerce_date("order_date")) + delay)
        landed = _at_noon(F.col("batch_id"))  # a file holds what landed on one day
    else:
        if source == "customers":
            rows = rows.withColumn("customer_name", F.when(F.col("defect").eqNullSafe("nameless"), None).otherwise(F.col("customer_name")))
        else:
            other = F.when(coerce_price("price") == 1, F.lit("2.00")).otherwise(F.lit("1.00"))
            rows = rows.withColumn("price", F.when(F.col("defect").eqNullSafe("repriced"), other).otherwise(F.col("price")))
        rows = rows.withColumn("batch_id", F.floor((F.col("_at") - 1) / FILE_ROWS) + 1)
        landed = _at_noon(F.unix_date(F.lit("2021-01-01").cast("date")) + F.col("batch_id"))
    return rows.select(
        *RAW_COLUMNS[source], F.col("batch_id").cast("long").alias("batch_id"),
        (F.col("_at") + 1).cast("long").alias("line_no"), landed.alias("landed_at"),
    )


def generate_raw_tables(raw: dict[str, DataFrame], folder: str, factor: int = 3, seed: int = 42) -> DataFrame:
    """Write customers, products and orders `factor` times as large to `folder`, and return their rows.

    Of n base rows, n / 100 get an exact copy ('copy') and as many a customer
    twin without a name ('nameless') or a product twin with another price
    ('repriced'), each from a different row. Three in a hundred orders land 31
    to 400 days after their date ('late'), all others within two days. Counts
    are rounded down. `source` and `defect` say what a row is; the written tables
    leave them out, so a load sees them as it would any delivery.

    Line numbers are unique in a whole table and leave gaps. An empty table
    stays empty.
    """
    if factor < 1:
        raise ValueError(f"factor must be 1 or more, not {factor}")
    parts = []
    for source, rows in raw.items():
        base, n = _placed_rows(rows, source, factor, seed)
        with early_cleanup(rows.sparkSession):
            _with_defects(base, source, n, seed).write.parquet(raw_table_path(folder, source))
        made = read_raw(rows.sparkSession, folder, source).withColumn("_at", F.col("line_no") - 1)  # a line tells its row's defect
        parts.append(made.select(F.lit(source).alias("source"), *RAW_COLUMNS[source], *META_COLUMNS, _defect(source, n).alias("defect")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = dict.fromkeys(c for source in raw for c in RAW_COLUMNS[source])
    return every.select("source", *columns, *META_COLUMNS, "defect")
