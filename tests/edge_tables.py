"""A hand-written set of raw tables exercising every cleaning rule.

Rows are in file order: one batch per table, line numbers from 2.  The
names, cities and ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_TABLES, raw_schema

LANDED = dt.datetime(2024, 3, 1, 12, 0, 0)

CUSTOMERS = [
    ("C1", "Ada", " port-town ", "2022-01-05"),
    ("C1", "", "x", "2022-01-05"),
    ("C2", "", "Hill", "2022-02-01"),
    ("C2", "Bo", "Hill", "2022-02-01"),
    ("C3", "Ada", "OLD CITY", "bad"),
    ("C4", "NA", "Hill", "2022-03-01"),
    ("", "Cy", "", "2022-04-01"),
    ("", "Di", "Hill", "2022-04-02"),
]

PRODUCTS = [
    ("P1", "Pan", "Kitchen", "10.50"),
    ("P1", "Pan", "Kitchen", "99.00"),
    ("P2", "Mat", "Sports", ""),
    ("P2", "Mat", "Sports", "5.00"),
    ("P3", "Pan", "", "4.00"),
    ("P4", "Cap", "Apparel", "abc"),
    ("P5", "", "Promo", "-1.00"),
]

ORDERS = [
    ("O1", "C1", "P1", "2.0", "2023-01-15"),
    ("O1", "C1", "P1", "9.0", "2023-01-15"),
    ("O2", "C3", "P3", "2.7", "2023-03-01"),
    ("O3", "C3", "P1", "0.5", "2023-03-01"),
    ("O4", "C1", "P1", "", "bad"),
    ("O5", "C1", "P1", "-5", "2023-02-30"),
    ("O6", "C1", "P1", "0", "2023-01-01"),
    ("O7", "C2", "P1", "1", "2023-01-01"),
    ("O8", "C1", "P2", "1", "2023-01-01"),
    ("O9", "C9", "P9", "1", "2023-01-01"),
    ("O10", "", "P1", "1", "2024-01-31"),
    ("O11", "C1", "P5", "3", "2024-02-29"),
]

EXPECTED_SALES = [
    ("O1", dt.date(2023, 1, 15), "2023-01", 2023, "C1", "Ada", "Port-Town", "P1", "Pan", "Kitchen", 2, Decimal("10.50"), Decimal("21.00")),
    ("O2", dt.date(2023, 3, 1), "2023-03", 2023, "C3", "Ada", "Old City", "P3", "Pan", None, 2, Decimal("4.00"), Decimal("8.00")),
    ("O3", dt.date(2023, 3, 1), "2023-03", 2023, "C3", "Ada", "Old City", "P1", "Pan", "Kitchen", 0, Decimal("10.50"), Decimal("0.00")),
    ("O10", dt.date(2024, 1, 31), "2024-01", 2024, None, "Cy", None, "P1", "Pan", "Kitchen", 1, Decimal("10.50"), Decimal("10.50")),
    ("O11", dt.date(2024, 2, 29), "2024-02", 2024, "C1", "Ada", "Port-Town", "P5", None, "Promo", 3, Decimal("-1.00"), Decimal("-3.00")),
]


def raw_frame(spark: SparkSession, source: str, rows: list[tuple], batch_id: int = 1, first_line: int = 2) -> DataFrame:
    """Raw rows of one source as one landed file."""
    full = [(*r, batch_id, first_line + i, LANDED) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, raw_schema(source))


def edge_raw(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "customers": raw_frame(spark, "customers", CUSTOMERS),
        "products": raw_frame(spark, "products", PRODUCTS),
        "orders": raw_frame(spark, "orders", ORDERS),
    }


def write_landing_folder(raw: dict[str, DataFrame], folder: str) -> str:
    """Write raw tables as a landing folder of single Parquet files."""
    import glob
    import os

    os.makedirs(folder, exist_ok=True)
    for source, df in raw.items():
        target = f"{folder}/{RAW_TABLES[source]}.parquet"
        tmp = f"{folder}/_{source}"
        df.coalesce(1).write.parquet(tmp)
        (part,) = glob.glob(f"{tmp}/part-*.parquet")
        shutil.copyfile(part, target)
    return folder
