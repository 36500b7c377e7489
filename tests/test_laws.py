"""Laws the jobs state, checked over the smallest landed tables."""

import os

import pytest

from pyspark.sql import functions as F
from salesmart.operators import conform as C
from salesmart.operators import history as H
from salesmart.operators import metrics as M
from salesmart.plans import analytics, checks, history, silver
from salesmart.sources import raw


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merges_and_incremental_refresh_equal_full_rebuilds(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    orders = C.conform_orders(raw.order_log(spark, source))
    customers = C.conform_customers(raw.customer_log(spark, source))
    assert _rows(history.upsert_orders_job(spark, source)) == _rows(orders)
    assert _rows(history.upsert_customers_job(spark, source)) == _rows(customers)
    assert _rows(history.incremental_daily_sales_job(spark, source)) == _rows(M.daily_sales(orders))
    assert _rows(history.incremental_customer_ltv_job(spark, source)) == _rows(M.customer_ltv(customers, orders))
    assert _rows(history.orders_as_of_job(spark, source, "2026-06-01 00:00:00")) == _rows(orders)
    assert history.orders_as_of_job(spark, source, "2025-01-01 00:00:00").count() == 0
    for cutoff in ("2025-08-01 00:00:00", "2025-12-27 12:00:00"):
        assert _rows(history.upsert_orders_job(spark, source, cutoff)) == _rows(orders)


def test_replay_ends_in_the_conformed_state(spark, sf_small):
    summary = history.replay_batches_job(spark, sf_small).orderBy("load_date").collect()
    orders = C.conform_orders(raw.order_log(spark, sf_small))
    total = orders.agg(F.sum(F.round(F.col("revenue") * 100).cast("long"))).first()[0]
    assert summary[-1].orders == orders.count()
    assert round(summary[-1].total_revenue * 100) == total
    assert sum(r.inserted for r in summary) == orders.count()


def test_change_history_current_rows_match_conformed_customers(spark, sf_small):
    hist = H.customer_change_history(raw.customer_log(spark, sf_small)).where("is_current")
    cols = ["customer_id", "name", "email", "region", "signup_date"]
    assert _rows(hist.select(*cols)) == _rows(C.conform_customers(raw.customer_log(spark, sf_small)).select(*cols))


def test_channels_and_regions_add_up_to_daily_sales(spark, sf_small):
    daily = {r.order_date: (r.total_orders, r.total_revenue) for r in M.daily_sales(C.conform_orders(raw.order_log(spark, sf_small))).collect()}
    store = {r.order_date: (r.total_orders, r.total_revenue) for r in analytics.daily_sales_by_channel_job(spark, sf_small).where("channel = 'store'").collect()}
    assert store == daily
    by_region = analytics.daily_sales_by_region_job(spark, sf_small).groupBy("order_date").agg(
        F.sum("total_orders").alias("o"), F.sum(F.round(F.col("total_revenue") * 100)).alias("c")
    )
    assert {r.order_date: (r.o, r.c / 100) for r in by_region.collect()} == daily
    assert analytics.orphan_revenue_reconciliation_job(spark, sf_small).first().balanced


def test_gate_report_passes_and_strict_suite_reports_failures(spark, sf_small):
    report = checks.quality_gate_report_job(spark, sf_small)
    assert report.count() == 9 and all(r.passed for r in report.collect())
    strict = {(r.dataset, r.check, r.target): r.passed for r in checks.strict_quality_suite_job(spark, sf_small).collect()}
    assert len(strict) == 10 and strict[("orders", "reconcile", "rows")]


def test_layer_runs_report_each_step(spark, sf_small):
    steps = {r.step: r.status for r in silver.silver_layer_run_job(spark, sf_small).collect()}
    assert steps == {"conform_orders": "passed", "conform_customers": "passed"}
