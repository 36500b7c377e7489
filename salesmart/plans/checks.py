"""Data-quality jobs over the landed and conformed tables.

Each job returns its report; the gate jobs also raise one
:class:`~salesmart.operators.quality.DataQualityError` naming every failed
check when asked to enforce.  Reports are built from fused aggregates, so a
job scans each checked table once per kind of check.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.timeutil import utc_date
from salesmart.operators import conform as C
from salesmart.operators import metrics as M
from salesmart.operators import quality as Q
from salesmart.plans.silver import NULL_LIMIT_PCT, ORDER_GATED_COLUMNS
from salesmart.plans.steps import materialize, new_store
from salesmart.sources import raw

AS_OF = "2025-12-28 12:00:00"
MAX_AGE_HOURS = 24.0
RECONCILE_LIMIT_PCT = 20.0
ORDER_BOUNDS = {"quantity": (1.0, 5.0), "unit_price": (10.0, 500.0)}
POSITIVE_COLUMNS = ("quantity", "unit_price", "revenue")
# Accepted categorical values.
REGIONS = ("North", "South", "East", "West")
CATEGORIES = ("Apparel", "Footwear", "Accessories", "Equipment")
# Types a clean order file would give, per column.
ORDER_LOG_EXPECTED_TYPES = (
    ("order_id", "bigint"),
    ("customer_id", "bigint"),
    ("product_id", "bigint"),
    ("quantity", "int"),
    ("unit_price", "double"),
    ("order_ts", "timestamp"),
    ("_ingested_at", "timestamp"),
    ("_source_file", "string"),
)


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: raw.read_table(spark, source_dir, name) for name in raw.SOURCE_COLUMNS}


def check_not_empty_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each raw table; an empty table fails."""
    return Q.row_counts(_raw_tables(spark, source_dir))


def check_null_share_job(spark: SparkSession, source_dir: str, limit_pct: float = 5.0) -> DataFrame:
    """NULL share of every column of the raw order history and of conformed orders."""
    log = raw.order_log(spark, source_dir)
    orders = C.conform_orders(log)
    return Q.null_counts(log, log.columns, "order_log", limit_pct).unionByName(
        Q.null_counts(orders, orders.columns, "orders", limit_pct)
    )


def check_unique_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows over distinct key tuples for raw and conformed tables."""
    log = raw.order_log(spark, source_dir)
    customers_log = raw.customer_log(spark, source_dir)
    return Q.union_all(
        [
            Q.key_counts(log, ["order_id"], "order_log"),
            Q.key_counts(log, ["order_id", "_ingested_at"], "order_log"),
            Q.key_counts(customers_log, ["customer_id"], "customer_log"),
            Q.key_counts(raw.product_log(spark, source_dir), ["product_id"], "product_log"),
            Q.key_counts(C.conform_orders(log), ["order_id"], "orders"),
            Q.key_counts(C.conform_customers(customers_log), ["customer_id"], "customers"),
        ]
    )


def check_expected_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected column names missing from each raw table."""
    return Q.missing_columns(spark, _raw_tables(spark, source_dir), raw.SOURCE_COLUMNS)


def check_schema_types_job(spark: SparkSession, source_dir: str, enforce: bool = False) -> DataFrame:
    """Names and types of the raw order history against those of a clean file.

    With ``enforce`` the load fails when any column is not as expected.
    """
    report = Q.schema_differences(spark, raw.order_log(spark, source_dir), ORDER_LOG_EXPECTED_TYPES)
    if enforce and (wrong := [r["column_name"] for r in report.where("status != 'ok'").collect()]):  # one row per column
        raise Q.DataQualityError([f"order_log.schema({c})" for c in wrong])
    return report


def check_value_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed order quantities and prices outside inclusive bounds."""
    orders = C.conform_orders(raw.order_log(spark, source_dir))
    return Q.value_range(orders, ORDER_BOUNDS, "orders")


def check_positive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed order rows with zero or negative quantity, price or revenue."""
    orders = C.conform_orders(raw.order_log(spark, source_dir))
    return Q.positive(orders, POSITIVE_COLUMNS, "orders")


def check_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions of conformed customers and categories of conformed products outside their lists."""
    customers = C.conform_customers(raw.customer_log(spark, source_dir))
    products = C.conform_products(raw.product_log(spark, source_dir))
    return Q.accepted_values(customers, "region", REGIONS, "customers").unionByName(
        Q.accepted_values(products, "category", CATEGORIES, "products")
    )


def check_orphan_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed orders whose customer or product is missing from the conformed parents."""
    store = new_store(spark, "check_orphan_keys")
    orders = materialize(store, C.conform_orders(raw.order_log(spark, source_dir)), "orders")
    customers = C.conform_customers(raw.customer_log(spark, source_dir))
    products = C.conform_products(raw.product_log(spark, source_dir))
    return Q.orphans(orders, "customer_id", customers, "customer_id", "customers").unionByName(
        Q.orphans(orders, "product_id", products, "product_id", "products")
    )


def check_freshness_job(
    spark: SparkSession, source_dir: str, as_of: str | datetime = AS_OF, max_age_hours: float = MAX_AGE_HOURS
) -> DataFrame:
    """Newest load time of each feed and newest conformed order time against a maximum age."""
    tables = _raw_tables(spark, source_dir)
    parts = [Q.freshness(df, "_ingested_at", name, as_of, max_age_hours) for name, df in tables.items()]
    orders = C.conform_orders(tables[raw.ORDER_LOG])
    parts.append(Q.freshness(orders, "order_ts", "orders", as_of, max_age_hours))
    return Q.union_all(parts)


def row_count_variance(order_log: DataFrame, threshold_pct: float = RECONCILE_LIMIT_PCT) -> DataFrame:
    """Conformed row counts before and after each landing day, and their change.

    Conformed orders hold one row per parsed order id seen so far, so the
    count after day d is the number of order ids whose first load fell on or
    before d: one aggregation per order id, then a running sum over the
    (few) landing days.
    """
    parsed = C.parse_orders(order_log)
    days = order_log.select(utc_date("_ingested_at").alias("load_date")).distinct()
    first = (
        parsed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(utc_date("_ingested_at")).alias("load_date"))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    running = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    per_day = days.join(first, "load_date", "left").withColumn(
        "target_rows", F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint")
    )
    per_day = per_day.withColumn("source_rows", (F.col("target_rows") - F.coalesce("_new", F.lit(0))).cast("bigint"))
    pct = F.when(
        F.col("source_rows") != 0,
        F.abs(F.col("source_rows") - F.col("target_rows")).cast("double") / F.col("source_rows").cast("double") * 100.0,
    )
    return per_day.select(
        "load_date",
        "source_rows",
        "target_rows",
        pct.alias("variance_pct"),
        F.lit(float(threshold_pct)).alias("threshold_pct"),
        ((F.col("source_rows") > 0) & (pct <= F.lit(float(threshold_pct)))).alias("passed"),
    )


def check_row_count_variance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day change of the conformed order count against a 20 percent limit."""
    return row_count_variance(raw.order_log(spark, source_dir))


def refresh_gates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gate a refresh runs, as one report.

    Conformed orders feed three gates, so they are written once to the run
    folder and the gates read that copy.
    """
    tables = _raw_tables(spark, source_dir)
    store = new_store(spark, "quality_gate_report")
    orders = materialize(store, C.conform_orders(tables[raw.ORDER_LOG]), "orders")
    customers = C.conform_customers(tables[raw.CUSTOMER_LOG])
    return Q.union_all(
        [
            Q.not_empty(tables[raw.ORDER_LOG], "order_log"),
            Q.not_empty(tables[raw.CUSTOMER_LOG], "customer_log"),
            Q.not_empty(tables[raw.PRODUCT_LOG], "product_log"),
            Q.null_share(orders, ORDER_GATED_COLUMNS, "orders", NULL_LIMIT_PCT),
            Q.unique(orders, ["order_id"], "orders"),
            Q.unique(customers, ["customer_id"], "customers"),
            Q.not_empty(M.daily_sales(orders), "daily_sales"),
        ]
    )


def _collected(spark: SparkSession, report: DataFrame) -> tuple[DataFrame, list]:
    rows = report.collect()
    return spark.createDataFrame(rows, Q.REPORT_SCHEMA), rows


def quality_gate_report_job(spark: SparkSession, source_dir: str, enforce: bool = True) -> DataFrame:
    """Evaluate all refresh gates, report every result, then fail once if any failed."""
    report, rows = _collected(spark, refresh_gates(spark, source_dir))
    failed = [f"{r['dataset']}.{r['check']}({r['target']})" for r in rows if not r["passed"]]
    if enforce and failed:
        raise Q.DataQualityError(failed)
    return report


def strict_suite(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    order_log: DataFrame,
    as_of: str | datetime = AS_OF,
) -> DataFrame:
    """Ranges, positives, accepted values, orphans, freshness and reconciliation in one report."""

    def as_report(df: DataFrame, dataset: str, check: str, target_col: str, observed: str) -> DataFrame:
        return df.select(
            F.lit(dataset).alias("dataset"),
            F.lit(check).alias("check"),
            F.col(target_col).alias("target"),
            F.col(observed).cast("double").alias("observed"),
            F.lit(0.0).alias("threshold"),
            (F.col(observed) <= 0).alias("passed"),
        )

    fresh = Q.freshness(orders, "_ingested_at", "orders", as_of, MAX_AGE_HOURS).select(
        "dataset",
        F.lit("freshness").alias("check"),
        F.col("column_name").alias("target"),
        F.col("age_hours").alias("observed"),
        F.col("max_age_hours").alias("threshold"),
        "passed",
    )
    counts = (
        order_log.select(F.lit(1).alias("_src"), F.lit(0).alias("_tgt"))
        .unionByName(orders.select(F.lit(0).alias("_src"), F.lit(1).alias("_tgt")))
        .agg(F.sum("_src").cast("bigint").alias("_src"), F.sum("_tgt").cast("bigint").alias("_tgt"))
        .na.fill(0)
    )
    reconcile = counts.select(F.inline(F.array(Q.reconcile(F.col("_src"), F.col("_tgt"), "orders", RECONCILE_LIMIT_PCT))))
    return Q.union_all(
        [
            as_report(Q.value_range(orders, ORDER_BOUNDS, "orders"), "orders", "range", "column_name", "bad_rows"),
            as_report(Q.positive(orders, ("quantity", "unit_price"), "orders"), "orders", "positive", "column_name", "bad_rows"),
            as_report(Q.accepted_values(customers, "region", REGIONS, "customers"), "customers", "accepted_values", "column_name", "bad_rows"),
            as_report(Q.accepted_values(products, "category", CATEGORIES, "products"), "products", "accepted_values", "column_name", "bad_rows"),
            as_report(Q.orphans(orders, "customer_id", customers, "customer_id", "customers"), "orders", "orphans", "child_column", "orphan_rows"),
            as_report(Q.orphans(orders, "product_id", products, "product_id", "products"), "orders", "orphans", "child_column", "orphan_rows"),
            fresh,
            reconcile,
        ]
    )


def strict_quality_suite_job(spark: SparkSession, source_dir: str, enforce: bool = False) -> DataFrame:
    """Opt-in strict checks on conformed orders, customers and products.

    All checks are evaluated and reported together; with ``enforce`` the job
    then raises once, naming every failed check.
    """
    log = raw.order_log(spark, source_dir)
    store = new_store(spark, "strict_quality_suite")
    report = strict_suite(
        materialize(store, C.conform_orders(log), "orders"),
        materialize(store, C.conform_customers(raw.customer_log(spark, source_dir)), "customers"),
        C.conform_products(raw.product_log(spark, source_dir)),
        log,
    )
    collected, rows = _collected(spark, report)
    failed = [f"{r['dataset']}.{r['check']}({r['target']})" for r in rows if not r["passed"]]
    if enforce and failed:
        raise Q.DataQualityError(failed)
    return collected
