"""Streaming jobs over landed files.  The files, orders and times written here are made up for the tests."""

import json
import os
from datetime import datetime, timezone

import pytest
from salesmart.operators.watermark import windowed_counts_replay
from salesmart.operators.web import accepted_web_orders, split_web_lines
from salesmart.streaming import jobs

COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts")


def _land(folder, i, name, text, when):
    d = os.path.join(folder, f"{i:05d}")
    os.makedirs(d, exist_ok=True)
    path = os.path.join(d, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (when.timestamp(), when.timestamp()))
    return path


def _day(d, h=2):
    return datetime(2025, 7, d, h, tzinfo=timezone.utc)


def _fail(*_):
    raise AssertionError("a micro-batch must not reduce all stored orders again")


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_run_takes_no_more_micro_batches_than_it_may(spark, scratch):
    landing = f"{scratch}/landing"
    for i in range(2):
        _land(landing, i, f"web_{i}.json", f'{{"order_id": {i + 1}}}\n', _day(i + 1))
    for done in (1, 2):
        jobs.json_order_stream(spark, landing, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1, max_batches=1)
        assert spark.read.parquet(f"{scratch}/out/web_orders").count() == done


def test_watermarked_stream_matches_replay(spark, scratch):
    landing = f"{scratch}/landing"
    loads = [
        ["2025-07-10T00:30:00Z", "2025-07-10T03:10:00Z"],
        ["2025-07-12T02:00:00Z", "not json", ""],
        ["2025-07-10T00:45:00Z", "2025-07-10T05:00:00Z"],
        ["2025-07-11T23:59:00Z", "2025-07-10T00:50:00Z"],
    ]
    rows = []
    for i, stamps in enumerate(loads):
        lines = []
        for j, ts in enumerate(stamps):
            if ts.startswith("2025"):
                lines.append(json.dumps({"order_id": 900000000001 + i * 10 + j, "quantity": "2", "unit_price": 10.5, "order_ts": ts, "channel": "web"}))
            else:
                lines.append(ts)
        when = _day(i + 1)
        _land(landing, i, f"web_{i}.json", "\n".join(lines) + "\n", when)
        rows += [(line, when, f"web_{i}.json") for line in lines]
    out = f"{scratch}/out"
    jobs.hourly_web_orders(spark, landing, out, f"{scratch}/ck", max_batches=2)
    jobs.hourly_web_orders(spark, landing, out, f"{scratch}/ck")
    streamed = sorted(tuple(r) for r in jobs.latest_window_values(spark, out).collect())
    lines = spark.createDataFrame(rows, "value string, _ingested_at timestamp, _source_file string")
    replayed = sorted(tuple(r) for r in windowed_counts_replay(accepted_web_orders(lines)).collect())
    assert streamed == replayed
    assert (datetime(2025, 7, 10, 0, 0), datetime(2025, 7, 10, 1, 0), 1, 21.0) in replayed
    accepted, rejected = split_web_lines(lines)
    assert accepted.count() == 7 and {r.reason for r in rejected.collect()} == {"invalid_json", "empty_line"}
