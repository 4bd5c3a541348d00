"""Command line: run the full load and print the report.

    python -m tillroll <landing folder> <sales table path>
    python -m tillroll <customers.csv> <products.csv> <orders.csv> <sales table path>

Set spark.checkpoint.dir, e.g. in spark-defaults.conf, to a folder that all
executors share.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tillroll.plans.pipeline import run_full_load
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources.csv_files import read_csv_landing
from tillroll.sources.landing import read_raw_tables


def main(argv: list[str]) -> int:
    if len(argv) not in (2, 4):
        print(__doc__.strip(), file=sys.stderr)
        return 2
    *inputs, table_path = argv
    spark = SparkSession.builder.appName("tillroll-full-load").getOrCreate()
    if len(inputs) == 1:
        raw = read_raw_tables(spark, inputs[0])
    else:
        raw = {s: read_csv_landing(spark, path, cols) for (s, cols), path in zip(RAW_COLUMNS.items(), inputs)}
    result = run_full_load(spark, raw, table_path)
    print(f"stored {result.rows} sales rows at {table_path}")
    for source, counts in result.drops.items():
        print(source, ", ".join(f"{k}={v}" for k, v in counts.items()))
    result.insights.orderBy("insight", "position").show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
