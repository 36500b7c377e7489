"""Silver layer: type the landed history and keep the latest version per key.

Rows are parsed with the lenient helpers of :mod:`salesmart.functions`,
rows without a key are dropped, and one row per key survives: the one from
the latest load, with a fixed total order on the remaining columns so that
ties inside one load are resolved the same way on every run and partitioning.

``latest_per_key`` is a ``row_number() == 1`` filter over a window
partitioned by the key; Catalyst turns it into a ``WindowGroupLimit`` that
keeps one row per key on the map side too, so a key with many versions does
not send all of them through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.parsing import (
    parse_date_text,
    parse_decimal,
    parse_int,
    parse_long,
    parse_timestamp,
)
from salesmart.functions.timeutil import utc_date

CONFORMED_ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts",
    "_ingested_at", "_source_file", "order_date", "revenue",
)
CONFORMED_CUSTOMER_COLUMNS = (
    "customer_id", "name", "email", "region", "signup_date", "_ingested_at", "_source_file",
)
CONFORMED_PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "base_price", "_ingested_at", "_source_file",
)

# Tie-break order after the load time, each greatest first with NULLs last.
ORDER_TIE_BREAK = ("product_id", "quantity", "unit_price", "customer_id", "order_ts")
CUSTOMER_TIE_BREAK = ("name", "email", "region", "signup_date")
PRODUCT_TIE_BREAK = ("product_name", "category", "base_price")


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Latest load first, then the given columns greatest first, NULLs last.

    The source file name closes the order, so that even rows equal in every
    typed column resolve the same way on every run.
    """
    ordered = ["_ingested_at", *columns, "_source_file"]
    return [F.col(c).desc_nulls_last() for c in ordered]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (one row per distinct key)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def parse_orders(order_log: DataFrame, allow_utc_suffix: bool = False) -> DataFrame:
    """Typed order lines, one per input row, with order date and revenue."""
    typed = order_log.select(
        parse_long("order_id").alias("order_id"),
        parse_long("customer_id").alias("customer_id"),
        parse_long("product_id").alias("product_id"),
        parse_int("quantity").alias("quantity"),
        parse_decimal("unit_price").alias("unit_price"),
        parse_timestamp("order_ts", allow_utc_suffix).alias("order_ts"),
        "_ingested_at",
        "_source_file",
    )
    return with_order_derivations(typed)


def with_order_derivations(typed: DataFrame) -> DataFrame:
    """Add ``order_date`` (UTC date of ``order_ts``) and ``revenue`` (quantity x price)."""
    return typed.withColumns(
        {
            "order_date": utc_date("order_ts"),
            "revenue": F.col("quantity") * F.col("unit_price"),
        }
    )


def reduce_orders(parsed: DataFrame, tie_break: Sequence[str] = ORDER_TIE_BREAK) -> DataFrame:
    """Drop keyless rows and keep the latest version of each order."""
    keyed = parsed.where(F.col("order_id").isNotNull())
    return latest_per_key(keyed, ["order_id"], newest_first(tie_break)).select(*parsed.columns)


def conform_orders(order_log: DataFrame) -> DataFrame:
    """Conformed orders: one typed row per order id, its latest version."""
    return reduce_orders(parse_orders(order_log)).select(*CONFORMED_ORDER_COLUMNS)


def parse_customers(customer_log: DataFrame) -> DataFrame:
    """Typed customer records; name, email and region pass through untouched."""
    return customer_log.select(
        parse_long("customer_id").alias("customer_id"),
        "name",
        "email",
        "region",
        parse_date_text("signup_date").alias("signup_date"),
        "_ingested_at",
        "_source_file",
    )


def conform_customers(customer_log: DataFrame) -> DataFrame:
    """Conformed customers: the latest record per customer id."""
    keyed = parse_customers(customer_log).where(F.col("customer_id").isNotNull())
    return latest_per_key(keyed, ["customer_id"], newest_first(CUSTOMER_TIE_BREAK)).select(
        *CONFORMED_CUSTOMER_COLUMNS
    )


def parse_products(product_log: DataFrame) -> DataFrame:
    """Typed catalogue records; name and category pass through untouched."""
    return product_log.select(
        parse_long("product_id").alias("product_id"),
        "product_name",
        "category",
        parse_decimal("base_price").alias("base_price"),
        "_ingested_at",
        "_source_file",
    )


def conform_products(product_log: DataFrame) -> DataFrame:
    """Conformed catalogue: the latest record per product id."""
    keyed = parse_products(product_log).where(F.col("product_id").isNotNull())
    return latest_per_key(keyed, ["product_id"], newest_first(PRODUCT_TIE_BREAK)).select(
        *CONFORMED_PRODUCT_COLUMNS
    )
