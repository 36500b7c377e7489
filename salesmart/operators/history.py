"""Audits and histories derived from the landed loads.

All of these are shuffles on a business key or a load, with per-key windows
that stay small (a key's versions), plus aggregates over loads or days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import cents, cents_to_amount
from salesmart.functions.parsing import (
    parse_decimal,
    parse_int,
    parse_long,
    parse_timestamp,
    trim_ws,
)
from salesmart.functions.timeutil import hours_between, utc_date
from salesmart.operators import conform as C

VERSION_COLUMNS = ("customer_id", "product_id", "quantity", "unit_price", "order_ts")
CUSTOMER_ATTRIBUTES = ("name", "email", "region", "signup_date")


def _same(columns: Sequence[str], other: str) -> Column:
    """NULL-safe equality of the given columns with their ``<other>`` counterparts."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{other}{c}"))
    return cond


def change_history(
    parsed: DataFrame,
    key: str,
    attributes: Sequence[str],
    tie_break: Sequence[str],
) -> DataFrame:
    """One row per distinct version of each key, with its validity interval.

    Per key, loads are taken in time order, and of several rows in one load
    only the one the tie rule picks counts.  A row that differs from the
    previous counted row (exact text, NULL equal to NULL) starts a version;
    an equal row extends it.
    """
    keyed = parsed.where(F.col(key).isNotNull())
    per_load = C.latest_per_key(keyed, [key, "_ingested_at"], C.newest_first(tie_break))
    by_time = Window.partitionBy(key).orderBy("_ingested_at")
    lagged = per_load.select(
        key, *attributes, "_ingested_at",
        *[F.lag(c).over(by_time).alias(f"_prev_{c}") for c in attributes],
        F.row_number().over(by_time).alias("_seq"),
    )
    starts = lagged.where((F.col("_seq") == 1) | ~_same(attributes, "_prev_"))
    versions = starts.select(
        key, *attributes,
        F.col("_ingested_at").alias("valid_from"),
        F.lead("_ingested_at").over(Window.partitionBy(key).orderBy("_ingested_at")).alias("valid_to"),
    )
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def customer_versions(parsed: DataFrame) -> DataFrame:
    """The change history of typed customer records."""
    return change_history(parsed, "customer_id", CUSTOMER_ATTRIBUTES, C.CUSTOMER_TIE_BREAK)


def customer_change_history(customer_log: DataFrame) -> DataFrame:
    return customer_versions(C.parse_customers(customer_log))


def product_change_history(product_log: DataFrame) -> DataFrame:
    attrs = ("product_name", "category", "base_price")
    return change_history(C.parse_products(product_log), "product_id", attrs, C.PRODUCT_TIE_BREAK)


def duplicate_versions(order_log: DataFrame) -> DataFrame:
    """Orders that arrived more than once, and whether their parsed content changed."""
    parsed = C.parse_orders(order_log).where(F.col("order_id").isNotNull())
    return (
        parsed.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_ingested_at").alias("loads"),
            F.count_distinct(F.struct(*VERSION_COLUMNS)).alias("distinct_versions"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("rows") > 1)
        .withColumn("changed", F.col("distinct_versions") > 1)
    )


def late_arriving_orders(order_log: DataFrame, max_lateness_hours: float = 48.0) -> DataFrame:
    """Conformed orders whose first arrival came more than ``max_lateness_hours`` after the order time."""
    parsed = C.parse_orders(order_log)
    first = (
        parsed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("_ingested_at").alias("first_ingested_at"))
    )
    orders = C.reduce_orders(parsed).where(F.col("order_ts").isNotNull()).select("order_id", "order_ts", "order_date")
    lateness = hours_between(F.col("first_ingested_at"), F.col("order_ts"))
    return (
        orders.join(first, "order_id")
        .withColumn("lateness_hours", lateness)
        .where(F.col("lateness_hours") > F.lit(float(max_lateness_hours)))
        .select("order_id", "order_ts", "order_date", "first_ingested_at", "lateness_hours")
    )


def load_summary(log: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    """Per load of one landed table: rows, exact duplicates, keys and whether it is a retry."""
    key = columns[0]
    per_key = log.groupBy("_source_file", "_ingested_at", key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*columns)).alias("distinct_rows"),
    )
    per_load = per_key.groupBy("_source_file", "_ingested_at").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(key).alias("distinct_keys"),
        F.sum(F.when(F.col(key).isNull(), F.col("rows")).otherwise(0)).alias("null_keys"),
    )
    earlier = Window.partitionBy("_source_file").orderBy("_ingested_at")
    return per_load.select(
        F.lit(source).alias("source"),
        F.col("_source_file").alias("source_file"),
        F.col("_ingested_at").alias("ingested_at"),
        "rows",
        "distinct_rows",
        "distinct_keys",
        "null_keys",
        F.lag("_ingested_at").over(earlier).alias("previous_ingested_at"),
    ).withColumn("retry", F.col("previous_ingested_at").isNotNull())


# Parser used for each order source column when profiling.
ORDER_PARSERS = {
    "order_id": parse_long,
    "customer_id": parse_long,
    "product_id": parse_long,
    "quantity": parse_int,
    "unit_price": parse_decimal,
    "order_ts": parse_timestamp,
}


def column_profile(log: DataFrame, parsers: dict) -> DataFrame:
    """Per source column: NULLs, blanks, unparsable texts, distinct texts, least and greatest text.

    The columns are unpivoted into (column, text) pairs and first reduced to
    one row per distinct pair with its count (a hash aggregate that combines
    map-side); blank and unparsable are properties of the text, so every
    statistic then comes from the much smaller distinct pairs.
    """
    pairs = log.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in parsers])).alias("p")
    ).select("p.*")
    distinct_pairs = pairs.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("_n"))
    parsed_null = F.lit(False)
    for c, parser in parsers.items():
        parsed_null = F.when(F.col("column_name") == c, parser(F.col("text")).isNull()).otherwise(parsed_null)
    flagged = distinct_pairs.select(
        "column_name",
        "text",
        "_n",
        (trim_ws("text") == "").alias("_blank"),
        parsed_null.alias("_unparsed"),
    )
    return flagged.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("_n"))), F.lit(0)).alias("null_values"),
        F.coalesce(F.sum(F.when(F.col("_blank"), F.col("_n"))), F.lit(0)).alias("blank_values"),
        F.coalesce(
            F.sum(F.when(F.col("text").isNotNull() & ~F.col("_blank") & F.col("_unparsed"), F.col("_n"))), F.lit(0)
        ).alias("unparsable_values"),
        F.count("text").alias("distinct_values"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
    ).select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_values").cast("bigint").alias("null_values"),
        F.col("blank_values").cast("bigint").alias("blank_values"),
        F.col("unparsable_values").cast("bigint").alias("unparsable_values"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        "min_text",
        "max_text",
    )


def quarantine_reasons(order_log: DataFrame) -> DataFrame:
    """Raw order lines that conform would drop or whose fields fail to parse, with reasons."""
    reasons = []
    key_blank = F.col("order_id").isNull() | (trim_ws("order_id") == "")
    reasons.append(F.when(key_blank, F.lit("order_id_missing")))
    for c, parser in ORDER_PARSERS.items():
        non_blank = F.col(c).isNotNull() & (trim_ws(c) != "")
        reasons.append(F.when(non_blank & parser(F.col(c)).isNull(), F.lit(f"{c}_invalid")))
    found = F.array_sort(F.array_distinct(F.filter(F.array(*reasons), lambda r: r.isNotNull())))
    return order_log.withColumn("reasons", found).where(F.size("reasons") > 0)


def daily_versions(order_log: DataFrame) -> DataFrame:
    """Each order's reduced version per landing day, with the previous day's version.

    The rows needed to replay the order history day by day: per (order, day)
    the conform rule picks one row, and a window per order links it to the
    version it replaces.
    """
    parsed = C.parse_orders(order_log).withColumn("load_date", utc_date("_ingested_at"))
    keyed = parsed.where(F.col("order_id").isNotNull())
    per_day = C.latest_per_key(keyed, ["order_id", "load_date"], C.newest_first(C.ORDER_TIE_BREAK))
    by_day = Window.partitionBy("order_id").orderBy("load_date")
    return per_day.select(
        "order_id",
        "load_date",
        cents("revenue").alias("_cents"),
        F.lag(cents("revenue")).over(by_day).alias("_prev_cents"),
        F.lag("load_date").over(by_day).alias("_prev_day"),
        F.lead("load_date").over(by_day).alias("valid_to_day"),
        *[F.col(c) for c in C.CONFORMED_ORDER_COLUMNS if c not in ("order_id",)],
    )


def replay_summary(order_log: DataFrame, versions: DataFrame) -> DataFrame:
    """State figures after each landing day, from the per-day versions.

    Each version changes the state's order count, revenue cents and count of
    priced orders by a delta; running sums over the (few) landing days give
    the state after every day.
    """
    deltas = versions.select(
        "load_date",
        F.col("_prev_day").isNull().cast("int").alias("_inserted"),
        F.col("_prev_day").isNotNull().cast("int").alias("_replaced"),
        (F.coalesce("_cents", F.lit(0)) - F.coalesce("_prev_cents", F.lit(0))).alias("_d_cents"),
        (F.col("_cents").isNotNull().cast("int") - F.col("_prev_cents").isNotNull().cast("int")).alias("_d_priced"),
    )
    per_day = deltas.groupBy("load_date").agg(
        F.sum("_inserted").alias("inserted"),
        F.sum("_replaced").alias("replaced"),
        F.sum("_d_cents").alias("_d_cents"),
        F.sum("_d_priced").alias("_d_priced"),
    )
    days = order_log.select(utc_date("_ingested_at").alias("load_date")).distinct()
    running = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(per_day, "load_date", "left").na.fill(0, ["inserted", "replaced", "_d_cents", "_d_priced"])
    state = filled.select(
        "load_date",
        F.sum("inserted").over(running).cast("bigint").alias("orders"),
        F.sum("_d_cents").over(running).alias("_cents"),
        F.sum("_d_priced").over(running).alias("_priced"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("replaced").cast("bigint").alias("replaced"),
    )
    return state.select(
        "load_date",
        "orders",
        F.when(F.col("_priced") > 0, cents_to_amount("_cents")).alias("total_revenue"),
        "inserted",
        "replaced",
    )
