"""Gold jobs: daily sales and customer lifetime value, each gated and published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import conform as C
from salesmart.operators import metrics as M
from salesmart.operators import quality as Q
from salesmart.plans import silver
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


def conformed_orders(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Published conformed orders when the store has them, else computed from the history."""
    if store is not None and store.current_path("orders"):
        return store.read("orders")
    return C.conform_orders(raw.order_log(spark, source_dir))


def conformed_customers(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    if store is not None and store.current_path("customers"):
        return store.read("customers")
    return C.conform_customers(raw.customer_log(spark, source_dir))


def conformed_products(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    if store is not None and store.current_path("products"):
        return store.read("products")
    return C.conform_products(raw.product_log(spark, source_dir))


def daily_gate(staged: DataFrame) -> DataFrame:
    return Q.not_empty(staged, "daily_sales")


def build_daily_sales(store: TableStore, orders: DataFrame) -> StepResult:
    rows = M.daily_sales(orders).select(*M.DAILY_SALES_COLUMNS)
    return gated_step(store, "daily_sales", "daily_sales", rows, daily_gate)


def build_customer_ltv(store: TableStore, customers: DataFrame, orders: DataFrame) -> StepResult:
    rows = M.customer_ltv(customers, orders).select(*M.CUSTOMER_LTV_COLUMNS)
    return gated_step(store, "customer_ltv", "customer_ltv", rows)


def daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPIs from conformed orders, gated on not being empty, then published."""
    store = new_store(spark, "daily_sales")
    require(build_daily_sales(store, conformed_orders(spark, source_dir)))
    return store.read("daily_sales")


def customer_ltv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime value per conformed customer, published."""
    store = new_store(spark, "customer_ltv")
    customers = conformed_customers(spark, source_dir)
    require(build_customer_ltv(store, customers, conformed_orders(spark, source_dir)))
    return store.read("customer_ltv")


def gold_layer_run(store: TableStore) -> list[StepResult]:
    """Daily sales then customer lifetime value from the published conformed tables."""
    orders = store.read("orders")
    results = [build_daily_sales(store, orders)]
    if results[-1].status == FAILED:
        results.append(skipped("customer_ltv"))
    else:
        results.append(build_customer_ltv(store, store.read("customers"), orders))
    return results


def gold_layer_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform first (unreported), then run and report the aggregate layer."""
    store = new_store(spark, "gold_layer_run")
    silver.silver_layer_run(store, raw.order_log(spark, source_dir), raw.customer_log(spark, source_dir))
    return step_report(spark, gold_layer_run(store))
