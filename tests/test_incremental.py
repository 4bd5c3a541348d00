"""Incremental loads equal a full rebuild however batches are grouped,
stopped or delivered twice; the landing stream does the same."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import aggregates as agg
from tillroll.operators.cleaning import clean_customers, clean_products
from tillroll.operators.dedup import keep_first
from tillroll.plans import incremental
from tillroll.plans.audit import order_audit
from tillroll.plans.incremental import IncrementalStore, batch_cuts
from tillroll.plans.insights import insights_report
from tillroll.plans.lateness import watermarked_monthly_revenue
from tillroll.plans.sales import sales_summary
from tillroll.session import run_dir
from tillroll.sources.landing import read_raw_tables
from tillroll.streaming.landing import landing_folder, start_landing_stream


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_raw_tables(spark, small_dir)


def _views(raw, runs):
    cuts = {s: batch_cuts(df, runs) for s, df in raw.items()}
    views = []
    for i in range(runs):
        views.append({s: df if i >= len(cuts[s]) else df.where(F.col("batch_id") <= cuts[s][i]) for s, df in raw.items()})
    return views


@pytest.mark.parametrize("runs", [1, 4])
def test_runs_equal_full_rebuild(spark, raw, runs):
    store = IncrementalStore(spark, run_dir(spark, "test-incremental"))
    for view in _views(raw, runs):
        store.apply(view)
    assert _bag(store.sales()) == _bag(sales_summary(raw))
    assert _bag(store.customers()) == _bag(clean_customers(raw["customers"]))
    assert _bag(store.products()) == _bag(clean_products(raw["products"]))
    assert _bag(store.monthly_revenue()) == _bag(agg.monthly_trend(sales_summary(raw)))
    assert _bag(store.order_audit()) == _bag(order_audit(raw["orders"]))
    assert _bag(store.watermarked_monthly_revenue()) == _bag(watermarked_monthly_revenue(raw))


def test_a_run_parses_its_orders_once(spark, raw, monkeypatch):
    plans, join_sales = [], incremental.join_sales

    def spied(clean, keep):
        plans.append(clean.orders._jdf.queryExecution().optimizedPlan().toString())
        return join_sales(clean, keep)

    monkeypatch.setattr(incremental, "join_sales", spied)
    IncrementalStore(spark, run_dir(spark, "test-parsing")).apply(raw)
    assert len(plans) == 1 and "[0-9]{4}-" not in plans[0]  # the pattern of dates


def test_rerun_and_stopped_run_change_nothing(spark, raw):
    store = IncrementalStore(spark, run_dir(spark, "test-restart"))
    first, second = _views(raw, 2)
    store.apply(first)
    # A run that stopped half way: first rows written, never committed.
    epoch = max(e for e, _ in store.committed()) + 1
    store._write(store._new_first_rows("orders", second["orders"], store.committed()), "orders", epoch, "stopped")
    assert store.apply(first) is not None
    store.apply(second)
    store.apply(second)
    assert _bag(store.sales()) == _bag(sales_summary(raw))


def test_batch_delivered_again_later(spark, raw):
    store = IncrementalStore(spark, run_dir(spark, "test-redelivery"))
    store.apply(raw)
    again = {s: df.where(F.col("batch_id") == df.agg(F.min("batch_id")).first()[0]) for s, df in raw.items()}
    store.apply(again, skip_applied=False)
    assert _bag(store.sales()) == _bag(sales_summary(raw))


def test_landing_stream_in_waves(spark, raw):
    base = run_dir(spark, "test-stream")
    landing, root, checkpoint = f"{base}/landing", f"{base}/store", f"{base}/checkpoint"
    views = _views(raw, 3)
    previous = None
    for view in views:
        for source, df in view.items():
            new = df if previous is None else df.join(previous[source].select("batch_id").distinct(), "batch_id", "left_anti")
            new.write.mode("append").parquet(landing_folder(landing, source))
        start_landing_stream(spark, landing, root, checkpoint).awaitTermination()
        previous = view
    store = IncrementalStore(spark, root)
    assert len(store.committed()) == 3
    assert _bag(store.first_rows("orders").drop("_k1", "_k0")) == _bag(keep_first(raw["orders"], "order_id"))
    assert _bag(store.monthly_revenue()) == _bag(agg.monthly_trend(sales_summary(raw)))
    assert _bag(store.order_audit()) == _bag(order_audit(raw["orders"]))
    start_landing_stream(spark, landing, root, checkpoint).awaitTermination()
    assert len(store.committed()) == 3


def test_dedup_stream_takes_replays_and_sets_older_batches_aside(spark, raw):
    base = run_dir(spark, "test-dedup-stream")
    landing, root, checkpoint = f"{base}/landing", f"{base}/store", f"{base}/checkpoint"
    orders = raw["orders"]
    first, last = orders.agg(F.min("batch_id"), F.max("batch_id")).first()

    def land(rows):
        rows.write.mode("append").parquet(landing_folder(landing, "orders"))
        start_landing_stream(spark, landing, root, checkpoint, sources=["orders"], sales=False).awaitTermination()

    land(orders.where((F.col("batch_id") > first) & (F.col("batch_id") < last)))
    land(orders.where(F.col("batch_id") == last))
    land(orders.where(F.col("batch_id") == last))  # delivered a second time
    kept = IncrementalStore(spark, root).first_rows("orders").drop("_k1", "_k0")
    assert _bag(kept) == _bag(keep_first(orders.where(F.col("batch_id") > first), "order_id"))
    land(orders.where(F.col("batch_id") == first))  # set aside; the stream goes on
    store = IncrementalStore(spark, root)
    assert _bag(store.late_rows("orders")) == _bag(orders.where(F.col("batch_id") == first))
    assert _bag(store.first_rows("orders").drop("_k1", "_k0")) == _bag(kept)


def test_insights_stay_current_without_past_sales(spark, raw, monkeypatch):
    root = run_dir(spark, "test-insights")
    views = _views(raw, 3)
    store = IncrementalStore(spark, root, insights=True)
    # Orders run ahead of their customers and products, which the last run brings.
    store.apply({"orders": views[1]["orders"], "products": views[0]["products"]})
    assert {r.insight for r in store.insights().collect()} == {"total_revenue", "aov"}
    stopped = IncrementalStore(spark, root, insights=True)
    monkeypatch.setattr(stopped, "_audit_delta", lambda *a: 1 / 0)  # fails half way, before the commit
    with pytest.raises(ZeroDivisionError):
        stopped.apply(views[1])
    monkeypatch.setattr(IncrementalStore, "sales", lambda *a: 1 / 0)  # past sales are never read
    for view in (views[1], views[1], raw):
        store.apply(view)
    assert _bag(store.insights()) == _bag(insights_report(sales_summary(raw)))


def test_many_runs_are_merged_and_lose_nothing(spark, raw, monkeypatch):
    monkeypatch.setattr(incremental, "MERGED_RUNS", 2)
    store = IncrementalStore(spark, run_dir(spark, "test-merge"), insights=True)
    views = _views(raw, 6)
    # Orders run ahead of their customers and products, so many wait for later runs.
    for i, view in enumerate(views):
        behind = views[max(0, i - 2)]
        store.apply({"orders": view["orders"], "customers": behind["customers"], "products": behind["products"]})
    assert store.pending().count() > 0
    store.apply(raw)
    assert len(store.committed()) <= 4 and store.committed()[-1][0] == 6
    assert _bag(store.sales()) == _bag(sales_summary(raw))
    assert _bag(store.order_audit()) == _bag(order_audit(raw["orders"]))
    assert _bag(store.watermarked_monthly_revenue()) == _bag(watermarked_monthly_revenue(raw))
    assert _bag(store.insights()) == _bag(insights_report(sales_summary(raw)))
    waiting = store.pending().select("order_id")
    assert waiting.join(store.sales().select("order_id"), "order_id").isEmpty()
    assert waiting.count() + store.sales().count() == store.order_audit().first().kept


def test_a_small_run_reads_a_small_part_of_the_known_keys(spark, raw):
    store = IncrementalStore(spark, run_dir(spark, "test-buckets"))
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.setInt("parquet.page.row.count.limit", 500)  # a small history in as many pages as a long one has
    try:
        row = raw["orders"].limit(1)
        history = spark.range(200_000).crossJoin(row).withColumns({"order_id": F.concat(F.lit("H"), "id"), "line_no": F.col("id") + 2})
        store.apply({"orders": history}, sales=False)
    finally:
        hadoop.unset("parquet.page.row.count.limit")
    seen = store._seen_keys("orders", [7, 900], store.committed())
    n_found = len(seen.collect())
    scan = seen._jdf.queryExecution().executedPlan().collectLeaves().head()
    n_read = scan.metrics().apply("numOutputRows").value()
    assert 0 < n_found <= n_read < 0.1 * 200_000
    new = row.withColumns({"order_id": F.lit("new"), "batch_id": F.col("batch_id") + 1}).unionByName(
        history.where("id = 5").select(*row.columns).withColumn("batch_id", F.col("batch_id") + 1)
    )
    store.apply({"orders": new}, sales=False)
    assert store.first_rows("orders").count() == 200_001
