"""The web-order JSON feed.  Every line here is made up for the tests, odd on purpose."""

from datetime import datetime, timezone

from salesmart.operators.web import split_web_lines

T = datetime(2025, 7, 1, 6, tzinfo=timezone.utc)

LINES = [
    '{"order_id": 900000000001, "customer_id": 101, "product_id": 5, "quantity": 2, "unit_price": 50.60, "order_ts": "2025-07-01T05:00:00Z", "channel": "web", "meta": {"device": "ios"}}',
    '{"order_id": "900000000002", "customer_id": "102", "product_id": "6", "quantity": "1", "unit_price": "10.00", "order_ts": "2025-07-01 05:30:00"}',
    '{"order_id": 900000000003, "customer_id": null, "product_id": 7, "unit_price": 12.5, "order_ts": "2025-07-01T05:45:00Z", "coupon": "SAVE10"}',
    '{"order_id": 900000000004, "customer_id": 1, "product_id": 8, "quantity": 1, "unit_price": "n/a", "order_ts": "2025-13-01T00:00:00Z"}',
    '{"order_id": 900000000005, "customer_id": 1',
    "{}",
    "not json",
    "",
    '[{"order_id": 900000000006}]',
    '{"order_id": null, "customer_id": 1}',
]


def test_accepted_lines_are_typed_and_bad_lines_quarantined(spark):
    df = spark.createDataFrame([(v, T, "web_orders_test.json") for v in LINES], "value string, _ingested_at timestamp, _source_file string")
    accepted, rejected = split_web_lines(df)
    got = {r.order_id: r for r in accepted.collect()}
    assert sorted(got) == [900000000001, 900000000002, 900000000003, 900000000004]
    first = got[900000000001]
    assert (first.customer_id, first.product_id, first.quantity, first.unit_price, first.order_ts) == (
        101, 5, 2, 50.6, datetime(2025, 7, 1, 5, 0))
    assert got[900000000002].order_ts == datetime(2025, 7, 1, 5, 30) and got[900000000002].customer_id == 102
    assert got[900000000003].customer_id is None and got[900000000003].quantity is None
    assert got[900000000004].unit_price is None and got[900000000004].order_ts is None
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == sorted(["invalid_json", "order_id_missing_or_invalid", "invalid_json", "empty_line", "invalid_json", "order_id_missing_or_invalid"])
    assert all(r._source_file == "web_orders_test.json" for r in rejected.collect())


def test_numbers_stay_exact_and_invalid_json_is_quarantined(spark):
    good = [
        '{"order_id": 900000000001.0, "unit_price": 12345678.90}',
        ' {"order_id": 900000000002, "unit_price": 0.0005} ',
    ]
    bad = [
        '{"order_id": 1} and more',
        '{"order_id": 1}] more',
        '{"order_id": 1}, {"order_id": 2}',
        '{"order_id": 1}, "end"',
        "{'order_id': 1}",
        '{"order_id": 1, "unit_price": NaN}',
    ]
    df = spark.createDataFrame([(v, T, "web_orders_test.json") for v in good + bad], "value string, _ingested_at timestamp, _source_file string")
    accepted, rejected = split_web_lines(df)
    assert sorted((r.order_id, float(r.unit_price)) for r in accepted.collect()) == [(900000000001, 12345678.9), (900000000002, 0.0005)]
    assert sorted((r.value, r.reason) for r in rejected.collect()) == sorted((v, "invalid_json") for v in bad)
