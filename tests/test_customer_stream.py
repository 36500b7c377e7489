"""Customer change history as a stream.  All customers here are made up for the tests."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from salesmart.operators import history as H
from salesmart.streaming.customers import customer_history_log
from tests.fixtures import CUSTOMER_LOG_SCHEMA

START = datetime(2025, 7, 1, 2, tzinfo=timezone.utc)


def _loads(n):
    r = random.Random(2)
    loads = []
    for i in range(n):
        when, rows = START + timedelta(days=i, microseconds=i), []
        for _ in range(12):
            key = r.choice(["1", " 2 ", "3.0", "4", "5", None, "", "x9"])
            name, region = r.choice(["Ada", "ada", "Zoë", "", None]), r.choice(["North", "South", None])
            rows.append((key, name, None, region, r.choice(["2025-01-01", "2025-02-30", None]), when, f"customers_{i}.csv"))
        loads.append(rows)
    return loads


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("customers")
    for i, rows in enumerate(_loads(9)):
        spark.createDataFrame(rows, CUSTOMER_LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/load={i}")
        for file in (folder / f"load={i}").glob("*.parquet"):
            os.utime(file, (rows[0][5].timestamp(), rows[0][5].timestamp()))
    return str(folder)


def _history(spark, loads):
    log = spark.createDataFrame([row for rows in loads for row in rows], CUSTOMER_LOG_SCHEMA)
    return sorted(map(tuple, H.customer_change_history(log).collect()), key=repr)


def test_a_replayed_micro_batch_replaces_what_it_wrote(spark, scratch):
    history = customer_history_log(spark, f"{scratch}/history")
    row = (1, "Ada", START, None, True)
    schema = "customer_id long, name string, valid_from timestamp, valid_to timestamp, is_current boolean"
    for _ in range(2):
        history.append(spark.createDataFrame([row], schema), 0)
    history.append(spark.createDataFrame([(1, "Ada", START, START + timedelta(days=1), False)], schema), 1)
    assert history.changes().count() == 2
    assert [(r.valid_to is None, r.is_current) for r in history.read().collect()] == [(False, False)]
