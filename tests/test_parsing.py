from datetime import datetime, timezone

from pyspark.sql import functions as F

from salesmart.functions import parsing as P
from salesmart.functions.timeutil import utc_date, utc_timestamp


def _one(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_long_accepts_signs_blanks_and_fractions(spark):
    values = [" 5000000761 ", "5000014243.0", "+3", "-1", "-1.9", "1.5", None, "", "guest", "ORD-1",
              "99999999999999999999", "9223372036854775807", "1,000", "1.", ".5", "\t42\n"]
    assert _one(spark, values, P.parse_long) == [
        5000000761, 5000014243, 3, -1, -1, 1, None, None, None, None,
        None, 9223372036854775807, None, None, None, 42,
    ]


def test_parse_int_rejects_overflow(spark):
    values = ["3", " 3", "2.0", "1.5", "x", "ten", "-1", "0", "3000000000", "2147483647"]
    assert _one(spark, values, P.parse_int) == [3, 3, 2, 1, None, None, -1, 0, None, 2147483647]


def test_parse_decimal_only_plain_numbers(spark):
    values = ["12.5", "-12.50", "0.00", "NaN", "Infinity", "n/a", "USD 30", "1,299.00", " 10.25 ", "+7", "1e3", None]
    assert _one(spark, values, P.parse_decimal) == [12.5, -12.5, 0.0, None, None, None, None, None, 10.25, 7.0, None, None]


def test_parse_timestamp_shapes_and_invalid_values(spark):
    values = [
        "2025-07-26 17:33:59", "2025-07-26T17:33:59", "2025-07-26", "2025-1-5 3:4:5", "2025-07-26 17:33:59.25",
        "0000-00-00 00:00:00", "2025-13-01 10:00:00", "2024-02-30 00:00:00", "2025-07-26 24:00:00",
        "16/11/2025 19:12", "yesterday", "", None, "2025-07-26 17:33", " 2025-07-26 01:02:03 ", "2025-07-26T17:33:59Z",
    ]
    got = _one(spark, values, P.parse_timestamp)

    def utc(*a):
        return datetime(*a, tzinfo=timezone.utc).replace(tzinfo=None)

    assert got == [
        utc(2025, 7, 26, 17, 33, 59), utc(2025, 7, 26, 17, 33, 59), utc(2025, 7, 26), utc(2025, 1, 5, 3, 4, 5),
        utc(2025, 7, 26, 17, 33, 59, 250000), None, None, None, None, None, None, None, None, None,
        utc(2025, 7, 26, 1, 2, 3), None,
    ]


def test_parse_timestamp_utc_suffix_for_web_feed(spark):
    got = _one(spark, ["2025-07-23T21:06:55Z", "2025-07-23 21:06:55", "2025-07-23T21:06:55ZZ"],
               lambda c: P.parse_timestamp(c, allow_utc_suffix=True))
    assert got == [datetime(2025, 7, 23, 21, 6, 55), datetime(2025, 7, 23, 21, 6, 55), None]


def test_timestamp_parsing_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-07-26 23:30:00",)], "v string")
        row = df.select(F.unix_micros(P.parse_timestamp("v")).alias("us"), utc_date(P.parse_timestamp("v")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["us"] == int(datetime(2025, 7, 26, 23, 30, tzinfo=timezone.utc).timestamp()) * 1_000_000
    assert str(row["d"]) == "2025-07-26"


def test_signup_dates(spark):
    values = ["2024-06-01", "2023-1-5", "2024-06-01 00:00:00", "31/12/2024", "2024-02-30", "0000-00-00", "", None]
    got = [str(v) if v else None for v in _one(spark, values, P.parse_date_text)]
    assert got == ["2024-06-01", "2023-01-05", "2024-06-01", None, None, None, None, None]


def test_utc_timestamp_literal(spark):
    row = spark.range(1).select(F.unix_micros(utc_timestamp("2025-12-21 00:00:00")).alias("us")).first()
    assert row["us"] == int(datetime(2025, 12, 21, tzinfo=timezone.utc).timestamp()) * 1_000_000


def test_blank_to_null_keeps_white_space(spark):
    assert _one(spark, ["", " ", "a", None], P.blank_to_null) == [None, " ", "a", None]


def test_whole_numbers_in_odd_spellings_are_read_like_plain_ones(spark):
    values = ["007", "-0", "+12", "12 ", "\x0112", "12\x00", "1_0", "٣", "-9223372036854775808", "0"]
    assert _one(spark, values, P.parse_long) == [7, 0, 12, 12, None, None, None, None, -9223372036854775808, 0]
