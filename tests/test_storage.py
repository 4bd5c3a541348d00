"""The stored sales table, ad hoc SQL on it, and CSV files in and out."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.edge_tables import edge_raw
from tillroll.plans.pipeline import run_full_load
from tillroll.plans.sales import sales_summary
from tillroll.schemas import SALES_COLUMNS, SALES_SCHEMA
from tillroll.session import only_last_stored, run_dir, stored
from tillroll.sources import csv_files
from tillroll.sources.landing import read_raw_tables
from tillroll.sources.csv_files import read_csv_landing, read_sales_csv, write_sales_csv
from tillroll.sources.sales_store import read_sales, replace_sales_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_full_load_is_idempotent_and_replaces_old_years(spark):
    raw = edge_raw(spark)
    path = run_dir(spark, "test-load")
    first = run_full_load(spark, raw, path)
    assert first.rows == 5
    assert first.drops["orders"] == {
        "raw_rows": 12, "duplicates": 1, "missing_quantity": 1, "bad_date": 1, "non_positive": 1,
    }
    once = _rows(read_sales(spark, path))
    run_full_load(spark, raw, path)
    assert _rows(read_sales(spark, path)) == once
    assert read_sales(spark, path).columns == list(SALES_COLUMNS)
    only_2023 = dict(raw, orders=raw["orders"].where(F.col("order_date").startswith("2023")))
    run_full_load(spark, only_2023, path)
    years = {r.order_year for r in read_sales(spark, path).collect()}
    assert years == {2023}


def test_full_load_bounds_what_a_task_sorts(spark, monkeypatch):
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.maxConcurrentOutputFileWriters")
    before, seen = [spark.conf.get(k) for k in keys], {}
    writer = type(spark.range(1).write)
    write = writer.parquet

    def spied(self, path, *args, **kwargs):
        seen[path] = [int(spark.conf.get(k).rstrip("b")) for k in keys]
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", spied)
    path = run_dir(spark, "test-load")
    run_full_load(spark, edge_raw(spark), path)
    parts = [part for p, (part, _) in seen.items() if p == path or "/first_rows/" in p]
    assert len(parts) == 4 and max(parts) <= 32 * 1024 * 1024
    assert seen[path][1] > 1  # years are written side by side, not sorted first
    assert [spark.conf.get(k) for k in keys] == before


def test_year_read_prunes_partitions(spark):
    path = run_dir(spark, "test-year")
    run_full_load(spark, edge_raw(spark), path)
    df = read_sales(spark, path, year=2024)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert sorted(r.order_id for r in df.collect()) == ["O10", "O11"]


def test_insights_come_from_the_stored_table(spark):
    result = run_full_load(spark, edge_raw(spark), run_dir(spark, "test-insights"))
    report = {(r.insight, r.position): r.value for r in result.insights.collect()}
    assert report[("total_revenue", 1)] == 36.5


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with commas, quotes, line breaks and padding in text fields.
    rows = [
        ("A,1", dt.date(2023, 1, 2), "2023-01", 2023, "C1", 'Ann "Al" Lee', "  Port, Town ", "P1", "Pan\nLid", "Kit", 2, Decimal("1.50"), Decimal("3.00")),
        (None, dt.date(2023, 1, 3), "2023-01", 2023, None, "Bo", "", "P2", None, None, 0, Decimal("-1.00"), Decimal("0.00")),
    ]
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    path = run_dir(spark, "test-csv")
    write_sales_csv(df, path)
    header = spark.read.text(path).where(F.col("value").startswith("order_id")).first()[0]
    assert header == ",".join(SALES_COLUMNS)
    back = _rows(read_sales_csv(spark, path))
    expected = _rows(df.withColumn("city", F.when(F.col("city") != "", F.col("city"))))
    assert back == expected
    text = " ".join(r[0] for r in spark.read.text(path).collect())
    assert "1.50" in text and "-1.00" in text and '"Ann ""Al"" Lee"' in text


def test_csv_files_stay_small_enough_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "FILE_ROWS", 10)
    path = run_dir(spark, "test-csv")
    csv_files.write_csv(spark.range(25).coalesce(1), path)
    lines = spark.read.text(path).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in lines) == [6, 11, 11]  # with a header each


def test_csv_landing_reader_keeps_file_order(spark, tmp_path):
    # Two made-up landed files; the later file repeats a key with other content.
    first = tmp_path / "landing" / "a.csv"
    first.parent.mkdir()
    first.write_text('customer_id,customer_name,city,signup_date\nC1,Ada,"Port, Town",2022-01-05\nC2, Bo ,Hill,2022-02-01\n')
    second = tmp_path / "landing2" / "b.csv"
    second.parent.mkdir()
    second.write_text("city,customer_id,customer_name,signup_date\nHill,C1,Eve,2022-03-01\n")
    import os

    os.utime(first, (1_700_000_000, 1_700_000_000))
    os.utime(second, (1_700_000_100, 1_700_000_100))
    folders = [str(tmp_path / "landing"), str(tmp_path / "landing2")]
    raw = read_csv_landing(spark, folders, ["customer_id", "customer_name", "city", "signup_date"])
    from tillroll.operators.dedup import keep_first

    firsts = {r.customer_id: (r.customer_name, r.city) for r in keep_first(raw, "customer_id").collect()}
    assert firsts == {"C1": ("Ada", "Port, Town"), "C2": (" Bo ", "Hill")}


def test_sales_independent_of_input_partitioning(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    base = _rows(sales_summary(raw))
    shuffled = {k: v.repartition(7).sortWithinPartitions(F.rand(3)) for k, v in raw.items()}
    assert _rows(sales_summary(shuffled)) == base


def test_csv_records_keep_line_breaks_and_follow_their_header(spark, tmp_path):
    # Made-up files: quoted line breaks, commas and quotes, a further column, another column order.
    wanted = ["customer_id", "customer_name", "city", "signup_date"]
    (tmp_path / "a.csv").write_text('customer_id,customer_name,city,signup_date\nC1,"Ann\nLee","Port, ""Old"" Town",2022-01-05\nC2, Bo ,,\n')
    (tmp_path / "b.csv").write_text('city,note,signup_date,customer_name,customer_id\n"Hill\n\nTop",x,2022-03-01,Eve,C3\n')
    (tmp_path / "c.csv").write_text("customer_id,customer_name,city,signup_date\n")
    rows = {r.customer_id: tuple(r) for r in read_csv_landing(spark, str(tmp_path), wanted).drop("landed_at").collect()}
    assert rows == {
        "C1": ("C1", "Ann\nLee", 'Port, "Old" Town', "2022-01-05", 1, 2),
        "C2": ("C2", " Bo ", None, None, 1, 3),
        "C3": ("C3", "Eve", "Hill\n\nTop", "2022-03-01", 2, 2),
    }
    (tmp_path / "d.csv").write_text("customer_id,city\nC4,Hill\n")
    with pytest.raises(Exception, match="lacks the columns"):
        read_csv_landing(spark, str(tmp_path), wanted).collect()


def test_named_table_is_replaced_in_one_step(spark, monkeypatch):
    sales = sales_summary(edge_raw(spark))
    folder = run_dir(spark, "test-named")
    assert replace_sales_table(sales, "named_sales", folder) == 5
    other = spark.newSession()  # of the same catalog
    ask = "SELECT order_id FROM named_sales WHERE order_date < '2024-01-01'"
    assert {r.order_id for r in other.sql(ask).collect()} == {"O1", "O2", "O3"}
    broken = sales.withColumn("city", F.raise_error(F.lit("stopped half way")).cast("string"))
    with pytest.raises(Exception, match="stopped half way"):
        replace_sales_table(broken, "named_sales", folder)
    assert _rows(other.table("named_sales")) == _rows(sales)
    replace_sales_table(sales.where("order_id = 'O1'"), "named_sales", folder)
    spark.newSession().sql("REFRESH TABLE named_sales")
    assert [r.order_id for r in spark.newSession().sql("SELECT * FROM named_sales").collect()] == ["O1"]
    spark.sql("DROP TABLE named_sales")


def test_table_files_hold_ranges_of_dates(spark, small_dir):
    import glob

    import pyarrow.parquet as pq

    folder = run_dir(spark, "test-ranges")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges would share a file
    replace_sales_table(sales_summary(read_raw_tables(spark, small_dir)), "ranged_sales", folder)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spans = []
    for file in glob.glob(f"{folder.removeprefix('file:')}/*/*.parquet"):
        days = pq.read_table(file, columns=["order_date"])["order_date"].to_pylist()
        spans += [(min(days), max(days))] if days else []
    spans.sort()
    assert len(spans) > 4 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    spark.sql("DROP TABLE ranged_sales")


def test_stored_tables_leave_no_shuffle_files_and_only_the_last_stays(spark):
    def shuffle_files():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for d in folders for f in Path(d).glob("*/shuffle_*")}

    before = shuffle_files()
    with only_last_stored():
        first = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test-stored")
        last = stored(first.groupBy("count").agg(F.max("k").alias("k")), "test-stored")
    for _ in range(50):  # they are deleted in the background
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.1)
    assert not left
    assert [Path(unquote(urlparse(df.inputFiles()[0]).path)).exists() for df in (first, last)] == [False, True]
    assert {(r["count"], r["k"]) for r in last.collect()} == {(143, 5), (142, 6)}
