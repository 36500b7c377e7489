from datetime import datetime, timezone

from pyspark.sql import functions as F

from salesmart.operators import changes as X
from salesmart.operators import conform as C
from salesmart.operators import history as H
from salesmart.plans.history import refresh_customer_ltv, refresh_daily_sales
from salesmart.operators import metrics as M
from tests import fixtures


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_equals_full_rebuild_for_every_cutoff(spark):
    log = fixtures.order_log(spark)
    full = _rows(C.conform_orders(log))
    for cutoff in ["2026-01-11 00:00:00", "2026-01-11 02:00:00", "2026-01-12 00:00:00", "2026-01-13 00:00:00"]:
        current = C.conform_orders(X.loaded_before(log, cutoff))
        changes = C.conform_orders(X.loaded_from(log, cutoff))
        merged = X.upsert(current, changes, ["order_id"])
        assert _rows(merged) == full
        assert _rows(X.upsert(merged, changes, ["order_id"])) == full


def test_incremental_daily_and_ltv_equal_full(spark):
    log = fixtures.order_log(spark)
    customers_log = fixtures.customer_log(spark)
    cutoff = "2026-01-12 00:00:00"
    orders = C.conform_orders(X.loaded_before(log, cutoff))
    changes = C.conform_orders(X.loaded_from(log, cutoff))
    previous = M.daily_sales(orders)
    assert _rows(refresh_daily_sales(previous, orders, changes)) == _rows(M.daily_sales(C.conform_orders(log)))
    customers = C.conform_customers(X.loaded_before(customers_log, cutoff))
    ltv = refresh_customer_ltv(
        M.customer_ltv(customers, orders), customers, orders,
        C.conform_customers(X.loaded_from(customers_log, cutoff)), changes,
    )
    assert _rows(ltv) == _rows(M.customer_ltv(C.conform_customers(customers_log), C.conform_orders(log)))


def test_delete_and_update_laws(spark):
    orders = C.conform_orders(fixtures.order_log(spark))
    cond = F.col("quantity") <= 1
    kept = X.delete_where(orders, cond)
    gone = X.deleted_rows(orders, cond)
    assert _rows(kept.unionByName(gone)) == _rows(orders)
    assert 5 in {r.order_id for r in kept.collect()}  # NULL quantity keeps its row
    assert _rows(X.delete_where(kept, cond)) == _rows(kept)
    upd = X.update_where(orders, F.col("unit_price") >= 500, {"unit_price": F.lit(None), "revenue": F.lit(None)})
    assert upd.count() == orders.count()
    assert _rows(X.update_where(upd, F.col("unit_price") >= 500, {"unit_price": F.lit(None)})) == _rows(upd)
    assert {r.order_id for r in upd.where(F.col("unit_price").isNull()).collect()} == {1, 2, 3}


def test_as_of_before_first_load_is_empty(spark):
    log = fixtures.order_log(spark)
    assert C.conform_orders(X.loaded_by(log, "2026-01-01 00:00:00")).count() == 0
    assert C.conform_orders(X.loaded_by(log, "2026-01-11 02:00:00")).where("order_id = 1").first().quantity == 1


def test_change_history_versions(spark):
    t = [datetime(2026, 1, d, tzinfo=timezone.utc) for d in (1, 2, 3, 4)]
    rows = [
        ("1", "Ann", "a@x.test", "North", "2025-01-01", t[0], "f1"),
        ("1", "Ann", "a@x.test", "North", "2025-01-01", t[1], "f2"),
        ("1", "Ann", "a@x.test", "South", "2025-01-01", t[2], "f3"),
        ("1", "Ann", "a@x.test", None, "2025-01-01", t[3], "f4"),
        ("1", "Zed", "a@x.test", None, "2025-01-01", t[3], "f4"),
        ("x", "Bad", None, None, None, t[0], "f1"),
    ]
    hist = H.customer_change_history(fixtures.customer_log(spark, rows)).orderBy("valid_from").collect()
    assert [(r.region, r.name, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current) for r in hist] == [
        ("North", "Ann", 1, 3, False),
        ("South", "Ann", 3, 4, False),
        (None, "Zed", 4, None, True),
    ]


def test_replay_matches_as_of_each_day(spark):
    log = fixtures.order_log(spark)
    versions = H.daily_versions(log)
    summary = {r.load_date: r for r in H.replay_summary(log, versions).collect()}
    for day, r in summary.items():
        state = C.conform_orders(log.where(F.to_date("_ingested_at") <= F.lit(day)))
        assert r.orders == state.count()
    last = summary[max(summary)]
    assert (last.inserted, last.replaced, last.total_revenue) == (0, 1, 8049.99)
