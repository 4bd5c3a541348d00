"""Planning reports on small hand-made sales tables and on empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.plans import planning
from tillroll.plans.sales import sales_summary
from tillroll.schemas import RAW_TABLES, SALES_SCHEMA, raw_schema


def sale(order, day, customer, product, units, amount):
    date = dt.date.fromisoformat(day)
    return (order, date, day[:7], date.year, customer, "Ada", "Hill", product, "Pen", "Desk", units, Decimal("1.00"), Decimal(amount))


def test_months_without_sales_and_equal_customers(spark):
    rows = [sale("1", "2023-01-05", "C1", "P1", 1, "10.00"), sale("2", "2023-03-01", "C2", "P1", 3, "10.00"), sale("3", "2024-01-09", None, "P2", 2, "15.00")]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    growth = {r.order_month: r for r in planning.monthly_growth(sales).collect()}
    assert len(growth) == 13
    assert growth["2023-02"].month_change == -1.0 and growth["2023-03"].month_change is None
    assert growth["2024-01"].year_change == 0.5
    scores = {r.customer_id: r for r in planning.customer_rfm_scores(sales).collect()}
    assert set(scores) == {"C1", "C2"}
    assert [scores[c].m_score for c in ("C1", "C2")] == [5, 5]
    assert [scores[c].r_score for c in ("C1", "C2")] == [3, 5]


def test_empty_tables(spark):
    raw = {source: spark.createDataFrame([], raw_schema(source)) for source in RAW_TABLES}
    sales = sales_summary(raw)
    for report in (planning.monthly_growth, planning.customer_rfm_scores, planning.revenue_concentration, planning.product_demand_forecast):
        assert report(sales).collect() == []
    assert planning.recoverable_orders(raw).collect() == []
    profile = planning.raw_column_profile(raw).collect()
    assert len(profile) == 13
    assert all(r.n_rows == r.n_distinct == r.top_count == 0 and r.top_value is None for r in profile)


def test_price_in_force_for_a_product_with_most_orders_and_many_prices(spark):
    start = dt.datetime(2023, 1, 1, 12)
    price = lambda i: f"{10 + i * 7 % 31}.00"
    landing = lambda i: start + dt.timedelta(days=3 * i // 2)  # often two prices a day, the later one counts
    products = [("P1", "Pen", "Desk", price(i), i, 2, landing(i)) for i in range(60)] + [("P1", "Pen", "Desk", "abc", 60, 2, start), ("P2", "Cup", "Desk", "5.00", 1, 3, start)]
    orders = [(f"O{i}", "C1", "P1" if i % 9 else "P2", str(1 + i % 4), str((start + dt.timedelta(days=i % 110 - 5)).date()), 1, i, start) for i in range(900)]
    raw = {
        "customers": spark.createDataFrame([("C1", "Ada", "Hill", None, 1, 2, start)], raw_schema("customers")),
        "products": spark.createDataFrame(products, raw_schema("products")),
        "orders": spark.createDataFrame(orders, raw_schema("orders")),
    }
    booked = dated = Decimal(0)
    for _, _, product, units, day, *_ in orders:
        if product == "P1":
            landed = [price(i) for i in range(60) if str(landing(i).date()) <= day]
            booked += int(units) * Decimal(price(0))
            dated += int(units) * Decimal((landed or [price(0)])[-1])
    n_prices = len({price(i) for i in range(60)})
    assert [tuple(r) for r in planning.price_change_impact(raw).collect()] == [("P1", n_prices, booked, dated)]
