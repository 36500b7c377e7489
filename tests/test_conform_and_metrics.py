from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from salesmart.operators import conform as C
from salesmart.operators import marts as K
from salesmart.operators import metrics as M
from salesmart.operators import quality as Q
from tests import fixtures


def test_revenue_is_quantity_times_price(spark):
    rows = [("1", "1", "1", "2", "10.0", "2026-01-01", fixtures.BATCH1, "f"), ("2", "1", "1", "3", "5.0", "2026-01-01", fixtures.BATCH1, "f")]
    got = {r.order_id: r.revenue for r in C.conform_orders(fixtures.order_log(spark, rows)).collect()}
    assert got == {1: 20.0, 2: 15.0}


def test_latest_load_wins_and_ties_break_deterministically(spark):
    t1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2026, 2, 1, tzinfo=timezone.utc)
    rows = [
        ("1", "1", "1", "1", "10.00", "2026-01-01", t1, "a.csv"),
        ("1", "1", "1", "2", "10.00", "2026-01-01", t2, "b.csv"),
        ("2", "1", "3", "1", "10.00", "2026-01-01", t1, "a.csv"),
        ("2", "1", "4", "1", "10.00", "2026-01-01", t1, "a.csv"),
        ("2", "1", None, "9", "10.00", "2026-01-01", t1, "a.csv"),
        (" 3 ", "1", "1", "1", "10.00", "2026-01-01", t1, "a.csv"),
        ("3.0", "1", "1", "1", "11.00", "2026-01-01", t1, "a.csv"),
    ]
    got = {r.order_id: r for r in C.conform_orders(fixtures.order_log(spark, rows)).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].quantity == 2 and got[1]._source_file == "b.csv"
    assert got[2].product_id == 4  # greatest product id, NULL last
    assert got[3].unit_price == 11.0  # same key after parsing; greater price wins


def test_edge_fixture_daily_sales_and_fact(spark):
    orders = C.conform_orders(fixtures.order_log(spark))
    assert orders.count() == 7
    fact = K.daily_sales_fact(K.staged_daily_sales(M.daily_sales(orders)))
    got = {r.sales_date: tuple(r)[1:] for r in fact.collect()}
    assert got == {
        date(2026, 1, 1): (2, 7000.0, 3500.0, 2, 7000.0),
        date(2026, 1, 2): (3, 999.99, 500.0, 2, 4000.0),
        date(2026, 1, 10): (2, 50.0, 25.0, 1, 2683.33),
    }


def test_edge_fixture_lifetime_value_and_tiers(spark):
    orders = C.conform_orders(fixtures.order_log(spark))
    customers = C.conform_customers(fixtures.customer_log(spark))
    dim = K.customer_dimension(M.customer_ltv(customers, orders))
    got = {r.customer_id: (r.lifetime_value, r.total_orders, r.ltv_tier) for r in dim.collect()}
    assert got == {
        1: (5000.0, 1, "Platinum"),
        2: (2000.0, 1, "Gold"),
        3: (500.0, 1, "Silver"),
        4: (499.99, 2, "Bronze"),
        5: (0.0, 0, "Bronze"),
    }
    ltv = {r.customer_id: r.last_order_date for r in M.customer_ltv(customers, orders).collect()}
    assert ltv[5] is None and ltv[4] == date(2026, 1, 2)


def test_edge_fixture_fails_the_null_share_gate(spark):
    orders = C.conform_orders(fixtures.order_log(spark))
    report = {r.target: r for r in Q.null_share(orders, ["order_id", "customer_id", "revenue"], "orders", 5.0).collect()}
    assert report["order_id"].passed
    assert not report["customer_id"].passed and report["customer_id"].observed == pytest.approx(100 / 7)
    assert not report["revenue"].passed


def test_orphan_revenue_balances(spark):
    orders = C.conform_orders(fixtures.order_log(spark))
    customers = C.conform_customers(fixtures.customer_log(spark))
    row = M.orphan_revenue_reconciliation(M.daily_sales(orders), M.customer_ltv(customers, orders), orders, customers).first()
    assert (row.daily_revenue, row.ltv_revenue, row.orphan_revenue, row.balanced) == (8049.99, 7999.99, 50.0, True)


def test_region_and_category_groups_add_up(spark):
    orders = C.conform_orders(fixtures.order_log(spark))
    customers = C.conform_customers(fixtures.customer_log(spark))
    by_region = M.daily_sales_by_region(orders, customers)
    daily = {r.order_date: (r.total_orders, r.total_revenue) for r in M.daily_sales(orders).collect()}
    summed = by_region.groupBy("order_date").agg(F.sum("total_orders"), F.sum("total_revenue")).collect()
    assert {r[0]: (r[1], round(r[2], 2)) for r in summed} == daily
    unknown = {(r.order_date, r.unique_customers) for r in by_region.where(F.col("region").isNull()).collect()}
    assert unknown == {(date(2026, 1, 10), 1)}


def test_days_without_sales_and_gap_lengths(spark):
    orders = C.conform_orders(fixtures.order_log(spark))
    got = sorted((r.missing_date, r.gap_days) for r in M.days_without_sales(orders).collect())
    assert got == [(date(2026, 1, d), 7) for d in range(3, 10)]


def test_top_products_ranks_ties_by_smaller_id(spark):
    t = fixtures.BATCH1
    rows = [(str(i), "1", str(p), "1", "10.00", "2026-01-01", t, "f") for i, p in enumerate([5, 3, 3, 5, 9], start=1)]
    products = spark.createDataFrame([(3, "Three", "Apparel")], "product_id long, product_name string, category string")
    got = [tuple(r) for r in M.top_products_by_revenue(C.conform_orders(fixtures.order_log(spark, rows)), products, k=2).collect()]
    assert got == [(1, 3, "Three", "Apparel", 20.0, 2), (2, 5, None, None, 20.0, 2)]
