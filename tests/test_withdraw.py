"""Withdrawing loads.  The tables are the landed ones; nothing is made up here but the day."""

import pytest

from salesmart.operators import conform as C
from salesmart.operators import metrics as M
from salesmart.plans.steps import new_store
from salesmart.plans.withdraw import OrderTables, conform_history
from salesmart.sources import raw
from tests import fixtures


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("day", ["2025-12-01"])
def test_withdrawn_loads_leave_and_come_back(spark, sf_small, day):
    log = raw.order_log(spark, sf_small)
    rest = log.where(f"to_date(_ingested_at) != '{day}'")
    tables = OrderTables(new_store(spark, "test_withdraw"), log)
    whole, without = M.daily_sales(C.conform_orders(log)), M.daily_sales(C.conform_orders(rest))
    was, is_ = ({r.order_date: (r.total_orders, r.total_revenue) for r in df.collect()} for df in (whole, without))
    expected = {d: (was.get(d, (0, None)), is_.get(d, (0, None))) for d in was.keys() | is_.keys() if was.get(d, (0, None)) != is_.get(d, (0, None))}

    changes = tables.withdraw(day).collect()
    assert {r.order_date: ((r.orders_before, r.revenue_before), (r.orders_after, r.revenue_after)) for r in changes} == expected and expected
    assert _rows(tables.history.read()) == _rows(rest)
    assert tables.withdrawn.read().count() == log.count() - rest.count()
    assert _rows(tables.orders.read()) == _rows(C.conform_orders(rest)) and _rows(tables.daily.read()) == _rows(without)
    assert tables.withdraw(day).collect() == []

    assert len(tables.restore(day).collect()) == len(expected)
    assert _rows(tables.history.read()) == _rows(log) and tables.withdrawn.read().isEmpty()
    assert _rows(tables.orders.read()) == _rows(C.conform_orders(log)) and _rows(tables.daily.read()) == _rows(whole)


def test_tasks_that_read_the_history_sort_nothing(spark):
    plan = conform_history(fixtures.order_log(spark))._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning(order_id", 1)
    assert "Sort" in above and "Sort" not in below and "Exchange" not in below
