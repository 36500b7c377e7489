"""The web-order feed: JSON lines parsed with a declared schema.

Each line is parsed once, by strict JSON rules; numbers and strings are both
read as text, digit for digit, and then typed with the same lenient rules as the
CSV feed.  A line is accepted when it is one whole object and its ``order_id``
parses; empty lines, invalid JSON (text after the object and repeated keys
included), non-objects and lines without a usable ``order_id`` are quarantined
with their file and load time.
Unknown fields (``channel``, ``meta``, ``coupon`` ...) are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import (
    parse_decimal,
    parse_int,
    parse_long,
    parse_timestamp,
)

WEB_FIELDS = ("order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts")
WEB_SCHEMA = f"struct<{', '.join(f'{f}: string' for f in WEB_FIELDS)}>"
WEB_ORDER_COLUMNS = (*WEB_FIELDS, "_ingested_at", "_source_file")
QUARANTINE_COLUMNS = ("value", "_ingested_at", "_source_file", "reason")


def parse_web_lines(order_json: DataFrame) -> DataFrame:
    """Every line with its parsed (text) fields, typed fields and an ``_accepted`` flag."""
    # The parser ignores what follows a complete value, so each line is put into a list with an end mark.
    listed = order_json.select(
        "value",
        "_ingested_at",
        "_source_file",
        F.try_parse_json(F.concat(F.lit("["), "value", F.lit(',"end"]'))).alias("_v"),
    )
    one_value = (F.try_variant_get("_v", "$[1]", "string") == "end") & F.try_variant_get("_v", "$[2]", "variant").isNull()
    parsed = listed.select(
        "value",
        "_ingested_at",
        "_source_file",
        F.when(one_value, F.try_variant_get("_v", "$[0]", WEB_SCHEMA)).alias("_j"),
    )
    typed = parsed.select(
        "value",
        parse_long("_j.order_id").alias("order_id"),
        parse_long("_j.customer_id").alias("customer_id"),
        parse_long("_j.product_id").alias("product_id"),
        parse_int("_j.quantity").alias("quantity"),
        parse_decimal("_j.unit_price").alias("unit_price"),
        parse_timestamp("_j.order_ts", allow_utc_suffix=True).alias("order_ts"),
        "_ingested_at",
        "_source_file",
        F.col("_j").isNull().alias("_invalid"),
    )
    return typed.withColumn("_accepted", F.col("order_id").isNotNull())


def _reason() -> F.Column:
    v = F.col("value")
    return (
        F.when(v.isNull() | (F.trim(v) == ""), F.lit("empty_line"))
        .when(F.col("_invalid"), F.lit("invalid_json"))
        .otherwise(F.lit("order_id_missing_or_invalid"))
    )


def accepted_web_orders(order_json: DataFrame) -> DataFrame:
    """Typed web orders, one per accepted line (repeated lines kept)."""
    return parse_web_lines(order_json).where(F.col("_accepted")).select(*WEB_ORDER_COLUMNS)


def quarantined_web_lines(order_json: DataFrame) -> DataFrame:
    """Unusable lines with their file, load time and a reason code."""
    return (
        parse_web_lines(order_json)
        .where(~F.col("_accepted"))
        .select("value", "_ingested_at", "_source_file", _reason().alias("reason"))
    )


def split_web_lines(order_json: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted orders, quarantined lines)."""
    return split_parsed_lines(parse_web_lines(order_json))


def split_parsed_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted orders, quarantined lines) of the lines that :func:`parse_web_lines` returned."""
    accepted = parsed.where(F.col("_accepted")).select(*WEB_ORDER_COLUMNS)
    rejected = parsed.where(~F.col("_accepted")).select(
        "value", "_ingested_at", "_source_file", _reason().alias("reason")
    )
    return accepted, rejected
