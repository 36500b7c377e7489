"""Column-level building blocks: lenient parsing, exact money and UTC time helpers."""

from salesmart.functions.money import (
    cents,
    cents_to_amount,
    half_up_mean,
    half_up_mean_amount,
)
from salesmart.functions.parsing import (
    blank_to_null,
    parse_date_text,
    parse_decimal,
    parse_int,
    parse_long,
    parse_timestamp,
    trim_ws,
)
from salesmart.functions.timeutil import hours_between, utc_date, utc_timestamp

__all__ = [
    "blank_to_null",
    "cents",
    "cents_to_amount",
    "half_up_mean",
    "half_up_mean_amount",
    "hours_between",
    "parse_date_text",
    "parse_decimal",
    "parse_int",
    "parse_long",
    "parse_timestamp",
    "trim_ws",
    "utc_date",
    "utc_timestamp",
]
