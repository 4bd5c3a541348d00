"""The stored sales table: Parquet, partitioned by order_year, or a table of the catalog.

A load replaces the whole table (static overwrite), so years or orders
absent from the input disappear and running a load twice leaves the same
table as running it once.  Queries on one year read one partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import SALES_COLUMNS, SALES_SCHEMA
from tillroll.session import run_dir, setting, stored


#: So many years a task writes side by side. It sorts its rows by year only if there are more.
YEARS_AT_ONCE = 16


def store_sales(sales: DataFrame, path: str, observation: Observation | None = None) -> int:
    """Overwrite the sales table at `path`; return the number of rows written.

    The row count is observed during the write itself, so no extra pass over
    the data is needed to know it.  Tasks keep a file open for each year, so
    they needn't hold all their rows to sort them by year first.
    """
    obs = observation or Observation("stored_sales")
    counted = sales.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("order_year")
    with setting(sales.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(YEARS_AT_ONCE)):
        writer.parquet(path)
    return int(obs.get["rows"])


def read_sales(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """The stored sales table, columns in their standard order.

    With `year`, only that order_year partition is read.
    """
    df = spark.read.schema(SALES_SCHEMA).parquet(path)
    if year is not None:
        df = df.where(F.col("order_year") == F.lit(int(year)))
    return df.select(*SALES_COLUMNS)


def verify_stored(spark: SparkSession, path: str, expected_rows: int) -> int:
    """Count the stored rows and fail unless they match what was written."""
    stored = read_sales(spark, path).count()
    if stored != expected_rows:
        raise RuntimeError(f"sales table at {path} holds {stored} rows, expected {expected_rows}")
    return stored


def replace_sales_table(sales: DataFrame, name: str = "sales_summary", folder: str | None = None) -> int:
    """Make `sales` the content of the catalog table `name`; return its number of rows.

    Any session of the same catalog can then query the table by its name. The
    rows go to a fresh folder below `folder`, by default in the cluster's
    shared folder, and are counted there. Only then does the table change
    its location, in one step. So a load that stops half way leaves the old
    rows in place, and queries never see a part of the new ones. Earlier
    versions stay on disk for queries that still read them.

    Files hold consecutive ranges of order dates, so a query over a few days
    skips most of them by their statistics.
    """
    spark = sales.sparkSession
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}" if folder else run_dir(spark, name)
    sales = stored(sales.select(*SALES_COLUMNS), name)  # range bounds are sampled first
    sales.repartitionByRange("order_date").sortWithinPartitions("order_date").write.parquet(path)
    rows, written = sales.count(), spark.read.schema(SALES_SCHEMA).parquet(path).count()
    if rows != written:
        raise RuntimeError(f"{path} holds {written} rows, expected {rows}")
    spark.catalog.dropTempView(name)  # it would hide the table from this session
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return rows
