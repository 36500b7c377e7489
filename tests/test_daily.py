"""The daily run on a kept store.  All files, customers and orders here are made up for the tests."""

import os
from datetime import date, datetime, timezone

import pytest

from salesmart import daily as command
from salesmart.operators import changes as X
from salesmart.plans.daily import refresh_day
from salesmart.sources import raw

HEADERS = {"orders": raw.ORDER_COLUMNS, "customers": raw.CUSTOMER_COLUMNS, "products": raw.PRODUCT_COLUMNS}


def _land(root, feed, day, *lines, columns=None):
    folder = f"{root}/landing/{feed}/{day:02d}"
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{feed}_{day}.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join([",".join(columns or HEADERS[feed]), *lines]) + "\n")
    when = datetime(2025, 7, day, 2, tzinfo=timezone.utc).timestamp()
    os.utime(path, (when, when))


@pytest.fixture()
def landed(scratch):
    _land(scratch, "orders", 1, "1,1,1,1,10.00,2025-06-30", "2,2,1,1,20.00,2025-06-30")
    _land(scratch, "customers", 1, "1,Ada,a@example.test,North,2025-01-01", "2,Bo,b@example.test,South,2025-01-01")
    _land(scratch, "products", 1, "1,Boot,Footwear,10.00")
    _land(scratch, "orders", 2, "2,2,1,3,20.00,2025-06-30", "3,2,1,1,5.00,2025-07-01")
    _land(scratch, "customers", 2, "3,Cy,c@example.test,East,2025-07-01")
    return scratch


def _run(spark, root, day):
    report = refresh_day(spark, f"{root}/landing", f"{root}/store", date(2025, 7, day))
    return {r.table_name: tuple(r)[1:] for r in report.collect()}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_the_command_runs_a_day(spark, landed, capsys):
    assert command.main([f"{landed}/landing", f"{landed}/store", "--day", "2025-07-01"]) == 0
    assert "customer_dimension" in capsys.readouterr().out


def test_table_changes_count_null_keys_and_null_values(spark):
    before = spark.createDataFrame([(None, 1, None), (1, None, "a"), (2, 2, "b"), (3, 3, "c")], "k long, x long, y string")
    after = spark.createDataFrame([(None, 1, None), (1, 1, None), (2, 2, "b"), (4, 3, "c")], "k long, x long, y string")
    assert tuple(X.table_changes(before, after, ["k"]).first()) == (4, 4, 1, 1, 1)
