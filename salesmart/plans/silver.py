"""Silver jobs: conformed orders, customers and products, web orders and all channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import conform as C
from salesmart.operators import quality as Q
from salesmart.operators.web import split_web_lines
from salesmart.plans.steps import (
    FAILED,
    StepResult,
    gated_step,
    new_store,
    require,
    skipped,
    step_report,
)
from salesmart.sources import raw
from salesmart.sources.store import TableStore

NULL_LIMIT_PCT = 5.0
ORDER_GATED_COLUMNS = ("order_id", "customer_id", "revenue")


def order_gates(dataset: str = "orders"):
    """NULL share of key, customer and revenue within 5 percent; unique order ids."""

    def gates(staged: DataFrame) -> DataFrame:
        return Q.null_share_and_unique(staged, ORDER_GATED_COLUMNS, "order_id", dataset, NULL_LIMIT_PCT)

    return gates


def key_gate(key: str, dataset: str):
    def gates(staged: DataFrame) -> DataFrame:
        return Q.unique(staged, [key], dataset)

    return gates


def build_orders(store: TableStore, order_history: DataFrame) -> StepResult:
    """Conform the order history, gate it and publish it as ``orders``."""
    rows = C.conform_orders(order_history)
    return gated_step(store, "conform_orders", "orders", rows, order_gates())


def build_customers(store: TableStore, customer_history: DataFrame) -> StepResult:
    """Conform the customer history, gate it and publish it as ``customers``."""
    rows = C.conform_customers(customer_history)
    return gated_step(store, "conform_customers", "customers", rows, key_gate("customer_id", "customers"))


def build_products(store: TableStore, product_history: DataFrame) -> StepResult:
    """Conform the product history, gate it and publish it as ``products``."""
    rows = C.conform_products(product_history)
    return gated_step(store, "conform_products", "products", rows, key_gate("product_id", "products"))


def conform_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, deduplicate, gate and publish the conformed orders table."""
    store = new_store(spark, "conform_orders")
    require(build_orders(store, raw.order_log(spark, source_dir)))
    return store.read("orders")


def conform_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, deduplicate, gate and publish the conformed customers table."""
    store = new_store(spark, "conform_customers")
    require(build_customers(store, raw.customer_log(spark, source_dir)))
    return store.read("customers")


def conform_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, deduplicate, gate and publish the conformed product catalogue."""
    store = new_store(spark, "conform_products")
    require(build_products(store, raw.product_log(spark, source_dir)))
    return store.read("products")


def silver_layer_run(store: TableStore, order_history: DataFrame, customer_history: DataFrame) -> list[StepResult]:
    """Conformed orders then customers; a failed step skips the later one."""
    results = [build_orders(store, order_history)]
    if results[-1].status == FAILED:
        results.append(skipped("conform_customers"))
    else:
        results.append(build_customers(store, customer_history))
    return results


def silver_layer_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the conform layer and report each step's status and row count."""
    store = new_store(spark, "silver_layer_run")
    results = silver_layer_run(store, raw.order_log(spark, source_dir), raw.customer_log(spark, source_dir))
    return step_report(spark, results)


def web_orders(spark: SparkSession, store: TableStore, source_dir: str) -> tuple[str, str]:
    """Append accepted web orders to the web-order history and bad lines to a quarantine."""
    accepted, rejected = split_web_lines(raw.order_json(spark, source_dir))
    history = f"{store.root}/web_order_history"
    quarantine = f"{store.root}/web_order_quarantine"
    accepted.write.mode("append").parquet(history)
    rejected.write.mode("append").parquet(quarantine)
    return history, quarantine


def ingest_orders_json_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the web JSON lines, quarantine unusable ones, append typed orders."""
    store = new_store(spark, "ingest_orders_json")
    history, _ = web_orders(spark, store, source_dir)
    return spark.read.parquet(history)


def all_channel_rows(store_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Store and web order lines reduced to one row per order id, with channel."""
    store_rows = C.parse_orders(store_lines).withColumn("channel", F.lit("store"))
    web_rows = C.with_order_derivations(web_lines).withColumn("channel", F.lit("web"))
    both = store_rows.unionByName(web_rows)
    return C.reduce_orders(both, (*C.ORDER_TIE_BREAK, "channel")).select(*C.CONFORMED_ORDER_COLUMNS, "channel")


def conform_all_channels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed orders over the store CSV feed and the web JSON feed."""
    store = new_store(spark, "conform_all_channels")
    history, _ = web_orders(spark, store, source_dir)
    rows = all_channel_rows(raw.order_log(spark, source_dir), spark.read.parquet(history))
    require(gated_step(store, "conform_all_channels", "orders_all_channels", rows, order_gates()))
    return store.read("orders_all_channels")
