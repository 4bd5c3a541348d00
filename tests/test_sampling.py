"""Seeded sampling, permutation and defect injection."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.edge_tables import raw_frame
from tillroll.operators import sampling
from tillroll.operators.cleaning import clean_customers, clean_orders, clean_products
from tillroll.plans.landing_generator import generate_raw_tables
from tillroll.plans.sales import sales_summary
from tillroll.schemas import RAW_COLUMNS, raw_schema
from tillroll.session import run_dir
from tillroll.sources.landing import read_raw, read_raw_tables


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _orders_with_copies(spark):
    rows = [(f"O{i}", "C1", "P1", "1.0", "2023-01-01") for i in range(40)]
    df = raw_frame(spark, "orders", rows)
    return df.unionByName(df.where(F.col("line_no") < 10))  # a file delivered twice (made up)


def test_sample_is_exact_and_stable(spark):
    df = _orders_with_copies(spark)
    a = _multiset(sampling.sample_rows(df, 25, seed=7))
    b = _multiset(sampling.sample_rows(df.repartition(5), 25, seed=7))
    assert sum(a.values()) == 25 and a == b
    whole = _multiset(df)
    assert all(whole[k] >= n for k, n in a.items())
    assert sum(_multiset(sampling.sample_rows(df, 500, seed=7)).values()) == df.count()
    assert a != _multiset(sampling.sample_rows(df, 25, seed=8))


def test_shuffle_rows_is_a_permutation(spark):
    df = _orders_with_copies(spark)
    out = sampling.shuffle_rows(df, seed=3)
    seqs = sorted(r.seq for r in out.collect())
    assert seqs == list(range(1, df.count() + 1))
    assert _multiset(out.drop("seq")) == _multiset(df)


def test_inject_duplicates_and_twins(spark, small_dir):
    orders = read_raw(spark, small_dir, "orders")
    out = sampling.inject_duplicates(orders, 100, seed=5)
    assert out.count() == orders.count() + 100
    extra = _multiset(out) - _multiset(orders)
    assert sum(extra.values()) == 100
    customers = read_raw(spark, small_dir, "customers")
    twins = sampling.inject_null_twins(customers, "customer_name", 50, seed=5)
    added = _multiset(twins) - _multiset(customers)
    assert sum(added.values()) == 50 and all(k[1] is None for k in added)


def test_inject_invalid_orders(spark, small_dir):
    from tillroll.jobs import inject_invalid_orders

    raw_ids = {r[0] for r in read_raw(spark, small_dir, "customers").select("customer_id").collect()}
    out = inject_invalid_orders(spark, small_dir, n=9, seed=2)
    bad = {r.order_id: r for r in out.where(F.col("order_id").startswith("ORD_BAD")).collect()}
    assert sorted(bad) == [f"ORD_BAD{j:04d}" for j in range(9)]
    assert [bad[f"ORD_BAD{j:04d}"].quantity for j in range(4)] == ["0", "-5", None, "2"]
    assert bad["ORD_BAD0003"].customer_id not in raw_ids
    assert bad["ORD_BAD0000"].customer_id in raw_ids
    last = read_raw(spark, small_dir, "orders").agg(F.max("batch_id")).first()[0]
    assert {r.batch_id for r in bad.values()} == {last + 1}


@pytest.mark.parametrize("factor", [1, 4])
def test_generated_tables_hold_the_planted_defects(spark, small_dir, factor):
    raw, folder = read_raw_tables(spark, small_dir), run_dir(spark, "test-generated")
    rows = generate_raw_tables(raw, folder, factor, seed=3).collect()
    clean = {"customers": clean_customers(raw["customers"]), "products": clean_products(raw["products"]), "orders": clean_orders(raw["orders"])}
    written = read_raw_tables(spark, folder)
    for source, twin in (("customers", "nameless"), ("products", "repriced"), ("orders", "late")):
        mine = [r for r in rows if r.source == source]
        n, kinds = factor * clean[source].count(), Counter(r.defect for r in mine)
        added = {"copy": n // 100} | ({twin: n // 100} if twin != "late" else {})
        want = added | ({"late": 3 * n // 100} if twin == "late" else {})
        assert {k: v for k, v in kinds.items() if k} == {k: v for k, v in want.items() if v}
        assert len(mine) == n + sum(added.values()) == written[source].count()
        assert len({(r.batch_id, r.line_no) for r in mine}) == len(mine)
        landed = sorted({(r.batch_id, r.landed_at) for r in mine})
        assert len(landed) == len({b for b, _ in landed}) and [t for _, t in landed] == sorted(t for _, t in landed)
        data = [tuple(r[c] for c in RAW_COLUMNS[source]) for r in mine]
        base = Counter(d for d, r in zip(data, mine) if r.defect in (None, "late"))
        assert all(base[d] for d, r in zip(data, mine) if r.defect == "copy")
        key = RAW_COLUMNS[source][0]
        of = Counter(r[key] for r in mine if r.defect in added)
        assert max(of.values(), default=0) <= 1 and set(of) <= {r[key] for r in mine if r.defect in (None, "late")}
    for r in rows:
        if r.source == "orders" and r.defect != "copy":
            days = (r.landed_at.date() - dt.datetime.strptime(r.order_date, "%Y-%m-%d").date()).days
            assert 31 <= days <= 400 if r.defect == "late" else 0 <= days <= 2
    named = lambda tables: sales_summary(tables).where("order_id IS NOT NULL").count()
    assert named(written) == factor * named(raw)
    again = generate_raw_tables({s: df.repartition(5) for s, df in raw.items()}, run_dir(spark, "test-generated"), factor, seed=3)
    assert Counter(again.collect()) == Counter(rows)


def test_generated_and_planted_rows_of_empty_tables(spark):
    raw = {source: spark.createDataFrame([], raw_schema(source)) for source in RAW_COLUMNS}
    assert generate_raw_tables(raw, run_dir(spark, "test-generated")).collect() == []
    ids = spark.createDataFrame([("C1", "P1")], "customer_id string, product_id string")
    planted = sampling.inject_invalid_orders(raw["orders"], ids.select("customer_id"), ids.select("product_id"), raw, 4, 1).collect()
    assert {(r.batch_id, r.landed_at is None) for r in planted} == {(1, False)}


def test_generated_rows_are_stored_once(spark, small_dir):
    folder = run_dir(spark, "test-generated")
    made = generate_raw_tables(read_raw_tables(spark, small_dir), folder)
    assert made.inputFiles() and all(folder.removeprefix("file:") in file for file in made.inputFiles())
