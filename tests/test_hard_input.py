"""Input that is empty, extreme or out of order. All rows are made up."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.edge_tables import edge_raw
from tillroll import jobs
from tillroll.functions import normalize_city
from tillroll.functions.dates import coerce_date
from tillroll.operators.approx import approx_order_value_quantiles
from tillroll.operators.sampling import inject_invalid_orders, sample_rows
from tillroll.plans.audit import rejected_orders
from tillroll.plans.pipeline import run_full_load
from tillroll.schemas import RAW_COLUMNS, raw_schema
from tillroll.session import run_dir, shared_dir
from tillroll.sources.csv_files import read_csv_landing


@pytest.mark.parametrize("empty", [["customers"], ["products"], ["orders"], ["customers", "products", "orders"]])
def test_full_load_without_rows_stores_an_empty_table(spark, empty):
    raw = edge_raw(spark)
    for source in empty:
        raw[source] = raw[source].limit(0)
    path = run_dir(spark, "test-empty")
    result = run_full_load(spark, raw, path, rejected_path=f"{path}_rejected")
    assert result.rows == 0 == result.sales.count()
    assert all(result.drops[s]["raw_rows"] == 0 for s in empty)
    assert spark.read.parquet(f"{path}_rejected").count() == raw["orders"].count()


def test_rejects_are_joined_by_position_not_by_order_id(spark):
    raw = edge_raw(spark)
    first = raw["orders"].first().asDict()
    rows = [tuple({**first, "order_id": None, "batch_id": 50 + i // 40, "line_no": 2 + i % 40}.values()) for i in range(200)]
    raw["orders"] = spark.createDataFrame([*rows, rows[0]], raw["orders"].schema)
    rejected = rejected_orders(raw)
    assert rejected.groupBy("reject_reason").count().collect() == [("duplicate", 200)]
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "[_k1" not in plan


def test_sample_takes_repeated_positions_as_often_as_they_come(spark):
    orders = edge_raw(spark)["orders"]
    twice = orders.unionByName(orders)
    n = orders.count()
    whole = sample_rows(twice, 2 * n, seed=3)
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, twice.collect()))
    some = sample_rows(twice, 7, seed=3)
    assert some.count() == 7
    assert sorted(map(repr, some.collect())) == sorted(map(repr, sample_rows(twice.repartition(5), 7, seed=3).collect()))


def test_unknown_ids_match_no_raw_id(spark):
    raw = edge_raw(spark)
    extra = spark.createDataFrame([("C99", None, None, None, 9, 2, None)], raw_schema("customers"))
    raw["customers"] = raw["customers"].unionByName(extra)
    ids = {s: raw[s].select(f"{s[:-1]}_id").where(F.col(f"{s[:-1]}_id").isNotNull()) for s in ("customers", "products")}
    bad = inject_invalid_orders(raw["orders"], ids["customers"].limit(1), ids["products"].limit(1), raw, 8, 1)
    used = bad.where("order_id in ('ORD_BAD0003', 'ORD_BAD0007')")
    assert used.join(ids["customers"], "customer_id").isEmpty() and used.join(ids["products"], "product_id").isEmpty()


def test_quantiles_of_very_large_amounts_are_stored_amounts(spark):
    amounts = [Decimal("9007199254740993.27"), Decimal("9007199254740995.31")]
    sales = spark.createDataFrame([("Kit", a) for a in amounts], "category string, total_amount decimal(38,2)")
    row = approx_order_value_quantiles(sales).first()
    assert {row.p50, row.p90, row.p99} <= set(amounts)


def test_city_names_ignore_case_and_stay_as_they_are(spark):
    names = ["KIRŞEHİR", "ßen", "ΟΔΟΣ", "οδοσ", "port-AUX-français", "o'neill"]
    once = spark.createDataFrame([(n,) for n in names], "c string").select("c", normalize_city("c").alias("a"))
    rows = once.select("c", "a", normalize_city("a").alias("b"), normalize_city(F.upper("c")).alias("u")).collect()
    assert all(r.a == r.b == r.u for r in rows)
    assert {r.c: r.a for r in rows}["port-AUX-français"] == "Port-Aux-Français"


def test_there_is_no_year_zero(spark):
    days = spark.createDataFrame([("0000-01-01",), ("0001-01-01",)], "d string").select(coerce_date("d").alias("d"))
    assert [str(r.d) for r in days.collect()] == ["None", "0001-01-01"]


def test_csv_files_load_into_a_table_that_sql_can_name(spark, tmp_path):
    import csv
    import os

    raw, files = edge_raw(spark), {}
    for source, columns in RAW_COLUMNS.items():
        files[source] = str(tmp_path / source)
        os.mkdir(files[source])
        for i, (batch,) in enumerate(raw[source].select("batch_id").distinct().orderBy("batch_id").collect()):
            rows = raw[source].where(F.col("batch_id") == batch).dropDuplicates(["line_no"]).orderBy("line_no")
            with open(f"{files[source]}/{i:04d}.csv", "w", newline="") as file:
                out = csv.writer(file)
                out.writerow(columns[::-1] if i % 2 else columns)
                out.writerows([r[c] for c in (columns[::-1] if i % 2 else columns)] for r in rows.collect())
            os.utime(f"{files[source]}/{i:04d}.csv", (1_700_000_000, 1_700_000_000))
    one_layout = {s: sorted(f"{p}/{f}" for f in os.listdir(p)) for s, p in files.items()}
    loaded = jobs.load_csv_files(spark, one_layout)
    assert sorted(r.order_id for r in loaded.collect()) == ["O1", "O10", "O11", "O2", "O3"]
    assert spark.sql("SELECT count(*) FROM sales_summary").first()[0] == 5
    landed = read_csv_landing(spark, one_layout["orders"], RAW_COLUMNS["orders"])
    assert landed.select("batch_id", "line_no").distinct().count() == landed.count()


def test_a_session_without_shared_folder_is_told_so():
    class Bare:
        conf = {}
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Bare)
