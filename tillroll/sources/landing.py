"""Readers of the raw landing tables.

A landing table holds the rows of delivered files exactly as they arrived:
every data column is text, plus the file metadata batch_id, line_no and
landed_at.  Columns are always bound by name, never by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import union_all
from tillroll.schemas import META_COLUMNS, RAW_COLUMNS, RAW_TABLES, raw_schema


def raw_table_path(folder: str, source: str) -> str:
    """Location of a raw landing table (Parquet) inside a landing folder."""
    return f"{folder.rstrip('/')}/{RAW_TABLES[source]}.parquet"


def read_raw(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """One raw landing table ('customers', 'products' or 'orders'), by column name.

    The schema is given, so no file footer is read to infer it; Parquet
    binds columns by name.
    """
    df = spark.read.schema(raw_schema(source)).parquet(raw_table_path(folder, source))
    return df.select(*RAW_COLUMNS[source], *META_COLUMNS)


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw landing tables of a folder, keyed by source name."""
    return {source: read_raw(spark, folder, source) for source in RAW_COLUMNS}


def source_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and data columns of each raw source as extracted.

    n_columns leaves out the file metadata columns.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(source).alias("source"),
            "n_rows",
            F.lit(len([c for c in df.columns if c not in META_COLUMNS])).alias("n_columns"),
        )
        for source, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def landing_rows_union(raw: dict[str, DataFrame]) -> DataFrame:
    """File metadata of all raw rows in one inventory, duplicates kept."""
    return union_all(*[df.select(F.lit(source).alias("source"), *META_COLUMNS) for source, df in raw.items()])


def replayed_batches(raw: dict[str, DataFrame]) -> DataFrame:
    """Files that landed more than once: batches where a line occurs twice.

    lines counts distinct line numbers, rows all rows of the batch.
    """
    parts = []
    for source, df in raw.items():
        per_line = df.groupBy("batch_id", "line_no").agg(
            F.count(F.lit(1)).alias("copies"), F.max("landed_at").alias("landed_at")
        )
        parts.append(
            per_line.groupBy("batch_id")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum("copies").alias("rows"),
                F.max("copies").alias("max_copies"),
                F.max("landed_at").alias("landed_at"),
            )
            .where(F.col("max_copies") > 1)
            .select(F.lit(source).alias("source"), "batch_id", "lines", "rows", "landed_at")
        )
    return reduce(DataFrame.unionByName, parts)
