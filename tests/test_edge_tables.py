"""Every cleaning rule, audit and insight on the hand-written edge tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.edge_tables import EXPECTED_SALES, edge_raw
from tillroll.operators import aggregates as agg
from tillroll.plans import audit, insights
from tillroll.plans.sales import clean_all, sales_summary


@pytest.fixture(scope="module")
def raw(spark):
    return edge_raw(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_rows(raw):
    got = sorted(rows(sales_summary(raw)), key=lambda r: int(r[0][1:]))
    assert got == EXPECTED_SALES


def test_dimension_audit(raw):
    got = {r[0]: r[1:] for r in rows(audit.dimension_audit(raw))}
    assert got == {"customers": (8, 3, 2, 5, 3), "products": (7, 2, 2, 4, 3)}


def test_order_audit(raw):
    assert rows(audit.order_audit(raw["orders"])) == [(12, 1, 1, 1, 1, 8)]


def test_orphans(raw):
    clean = clean_all(raw)
    got = sorted(rows(audit.orphan_order_rows(clean)))
    assert got == [("O7", "C2", "P1", True, False), ("O8", "C1", "P2", False, True), ("O9", "C9", "P9", True, True)]
    assert rows(audit.orphan_orders(clean)) == [(3,)]


def test_load_funnel_balances(raw):
    got = {(s, st): n for s, st, n in rows(audit.load_funnel(raw))}
    assert got[("orders", "raw")] == 12
    assert got[("orders", "deduplicated")] == 11
    assert got[("orders", "clean")] == got[("orders", "orphaned")] + got[("orders", "loaded")] == 8
    assert got[("orders", "loaded")] == 5
    assert got[("customers", "clean")] == 3 and got[("products", "clean")] == 3


def test_quarantine_and_batch_audit(raw):
    clean = clean_all(raw)
    tagged = audit.tag_orders(raw["orders"], clean.customers, clean.products)
    reasons = {}
    for r in tagged.collect():
        reasons.setdefault(r.reject_reason, []).append(r.order_id)
    assert sorted(reasons[None]) == ["O1", "O10", "O11", "O2", "O3"]
    assert reasons["duplicate"] == ["O1"]
    assert reasons["missing_quantity"] == ["O4"]
    assert reasons["bad_date"] == ["O5"]
    assert reasons["non_positive"] == ["O6"]
    assert sorted(reasons["orphan"]) == ["O7", "O8", "O9"]
    batch = audit.order_batch_audit(raw).first()
    assert (batch.raw_rows, batch.duplicates, batch.orphan, batch.loaded) == (12, 1, 3, 5)


def test_insights(raw):
    s = sales_summary(raw)
    assert rows(agg.total_revenue(s)) == [(Decimal("36.50"),)]
    avg = agg.average_order_value(s).first()
    assert avg.avg_order_value == pytest.approx(7.30) and avg.total_orders == 5
    assert rows(insights.top_customers(s)) == [(1, "C1", "Ada", Decimal("18.00")), (2, "C3", "Ada", Decimal("8.00"))]
    assert rows(insights.best_products(s)) == [
        (1, "P1", "Pan", 3, Decimal("31.50")),
        (2, "P3", "Pan", 2, Decimal("8.00")),
    ]
    assert rows(insights.category_revenue(s).orderBy("position")) == [
        ("Kitchen", Decimal("31.50"), 1),
        ("Promo", Decimal("-3.00"), 2),
    ]
    assert rows(insights.monthly_trend(s)) == [
        ("2023-01", Decimal("21.00")),
        ("2023-03", Decimal("8.00")),
        ("2024-01", Decimal("10.50")),
        ("2024-02", Decimal("-3.00")),
    ]


def test_best_products_detail_keeps_null_category(raw):
    s = sales_summary(raw)
    got = rows(insights.best_products(s, with_category=True))
    assert got[1] == (2, "P3", "Pan", None, 2, Decimal("8.00"))


def test_ratio_and_share(raw):
    s = sales_summary(raw)
    ratios = {(r.series, r.label): (r.ratio, r.bar) for r in insights.ratio_report(s).collect()}
    assert ratios[("category", "Promo")] == (pytest.approx(-3 / 31.5), int(-3 / 31.5 * 20))
    assert ratios[("month", "2023-03")] == (pytest.approx(8 / 21), int(8 / 21 * 25))
    shares = {r.category: r.share for r in insights.category_share(s).collect()}
    assert shares["Kitchen"] == pytest.approx(31.5 / 28.5)
    assert sum(shares.values()) == pytest.approx(1.0)


def test_empty_input(spark, raw):
    empty = {k: v.where(F.lit(False)) for k, v in raw.items()}
    s = sales_summary(empty)
    assert rows(agg.total_revenue(s)) == [(Decimal("0.00"),)]
    assert rows(agg.average_order_value(s)) == [(None, 0)]
    assert rows(insights.top_customers(s)) == []
    kpi = agg.kpi_summary(s).first()
    assert (kpi.total_revenue, kpi.total_orders, kpi.avg_order_value) == (Decimal("0.00"), 0, None)
    report = {(r.insight, r.position): r.value for r in insights.insights_report(s).collect()}
    assert report == {("total_revenue", 1): 0.0, ("aov", 1): None}


def test_ties_break_by_id(spark):
    from tests.edge_tables import raw_frame

    customers = [(f"C{i}", f"N{i}", "Town", "2022-01-01") for i in range(6, 0, -1)]
    products = [("P1", "Pan", "Kitchen", "1.00")]
    orders = [(f"O{i}", f"C{i}", "P1", "1", "2023-01-01") for i in range(1, 7)]
    raw = {
        "customers": raw_frame(spark, "customers", customers),
        "products": raw_frame(spark, "products", products),
        "orders": raw_frame(spark, "orders", orders),
    }
    top = rows(insights.top_customers(sales_summary(raw)))
    assert [r[:2] for r in top] == [(1, "C1"), (2, "C2"), (3, "C3"), (4, "C4"), (5, "C5")]


def test_top_categories_other(spark):
    from tests.edge_tables import raw_frame

    products = [(f"P{i}", "Item", f"Cat{i}", f"{i}.00") for i in range(1, 9)] + [("P9", "Item", "Other", "100.00")]
    customers = [("C1", "Ann", "Town", "2022-01-01")]
    orders = [(f"O{i}", "C1", f"P{i}", "1", "2023-01-01") for i in range(1, 10)]
    raw = {
        "customers": raw_frame(spark, "customers", customers),
        "products": raw_frame(spark, "products", products),
        "orders": raw_frame(spark, "orders", orders),
    }
    got = sorted(rows(insights.top_categories_other(sales_summary(raw))), key=lambda r: r[2])
    assert got == [
        ("Other", Decimal("100.00"), 1),
        ("Cat8", Decimal("8.00"), 2),
        ("Cat7", Decimal("7.00"), 3),
        ("Cat6", Decimal("6.00"), 4),
        ("Cat5", Decimal("5.00"), 5),
        ("Other", Decimal("10.00"), 6),
    ]
