"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll.operators import aggregates as agg
from tillroll.operators import approx
from tillroll.plans.sales import sales_summary
from tillroll.sources.landing import read_raw_tables


def test_bounds(spark, small_dir):
    s = sales_summary(read_raw_tables(spark, small_dir)).cache()
    exact = agg.active_customers(s).first().n_customers
    est = approx.approx_active_customers(s).first().n_customers_est
    assert abs(est - exact) <= 0.05 * exact

    exact_m = {r[0]: r[1] for r in s.groupBy("order_month").agg(F.count_distinct("customer_id")).collect()}
    est_m = {r[0]: r[1] for r in approx.approx_monthly_customers(s).collect()}
    assert set(est_m) == set(exact_m)
    assert all(abs(est_m[m] - exact_m[m]) <= 0.05 * exact_m[m] for m in exact_m)

    values = {}
    for r in s.where(F.col("category").isNotNull()).select("category", "total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_order_value_quantiles(s).collect():
        v = sorted(values[r.category])
        n = len(v)
        assert r.n_rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            target = math.ceil(q * n)
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)

    units = {r.product_id: r.units_sold for r in agg.product_sales(s).collect()}
    total = sum(units.values())
    t = sorted(units.values(), reverse=True)[19] if len(units) >= 20 else 0
    got = {r.product_id: r.units_est for r in approx.approx_top_products(s).collect()}
    assert len(got) <= 20
    assert all(p in got for p, u in units.items() if u > t + 0.01 * total)
    assert all(abs(got[p] - units[p]) <= 0.01 * total for p in got)
    s.unpersist()


def test_customers_of_every_span_of_months(spark):
    rows = [(f"C{i % 4000}", f"2023-{1 + i % 5:02d}") for i in range(10_000)] + [(None, "2023-06")]
    sales = spark.createDataFrame(rows, "customer_id string, order_month string")
    found = {(r.from_month, r.to_month): r.n_customers_est for r in approx.customers_by_period(approx.monthly_customer_sketches(sales)).collect()}
    months = sorted({m for _, m in rows})
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in found.items():
        assert abs(estimate - len({c for c, m in rows if c and a <= m <= b})) <= 0.05 * estimate
    assert found["2023-06", "2023-06"] == 0
