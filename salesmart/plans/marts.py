"""Mart jobs: build each model, test it, publish only models whose tests pass.

The staging model is published as a temporary view that later models read;
the fact and dimension models are stored tables.  Models are tested on their
staged copy, and a model needing a failed or skipped model is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import marts as K
from salesmart.operators import metrics as M
from salesmart.plans import gold
from salesmart.plans.steps import FAILED, PASSED, SKIPPED, materialize, new_store
from salesmart.sources.store import TableStore

STAGED, FACT, DIMENSION = "staged_daily_sales", "daily_sales_fact", "customer_dimension"


@dataclass
class ModelResult:
    model: str
    status: str
    rows_out: int | None = None
    failed_tests: list[str] = field(default_factory=list)
    rows: DataFrame | None = None
    tests: DataFrame | None = None


def build_model(store: TableStore, model: str, df: DataFrame, tests, as_view: bool = False) -> ModelResult:
    """Stage a model, run its column tests, publish it only when all pass."""
    path = store.stage(df, model)
    staged = store.read_staged(path)
    test_rows = K.column_tests(staged, model, tests)
    count = staged.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit("*").alias("column_name"), F.lit("_rows").alias("test"), "failures", F.lit(True).alias("passed")
    )
    collected = count.unionByName(test_rows).collect()
    rows_out = next(r["failures"] for r in collected if r["test"] == "_rows")
    collected = [r for r in collected if r["test"] != "_rows"]
    failed = sorted(f"{r['column_name']}:{r['test']}" for r in collected if not r["passed"])
    test_rows = staged.sparkSession.createDataFrame(collected, test_rows.schema)
    if not failed:
        store.publish(model, path)
        if as_view:
            staged.createOrReplaceTempView(model)
    status = FAILED if failed else PASSED
    return ModelResult(model, status, rows_out, failed, staged, test_rows)


def build_marts(store: TableStore, daily: DataFrame, ltv: DataFrame) -> list[ModelResult]:
    """Staged daily sales, then the fact (needs staging), then the customer dimension."""
    staged = build_model(store, STAGED, K.staged_daily_sales(daily), K.STAGED_TESTS, as_view=True)
    if staged.status == PASSED:
        fact = build_model(store, FACT, K.daily_sales_fact(staged.rows), K.FACT_TESTS)
    else:
        fact = ModelResult(FACT, SKIPPED)
    dimension = build_model(store, DIMENSION, K.customer_dimension(ltv), K.DIMENSION_TESTS)
    return [staged, fact, dimension]


def _inputs(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily sales and customer lifetime value; with a store, conformed orders are written once for both."""
    orders = gold.conformed_orders(spark, source_dir)
    if store is not None:
        orders = materialize(store, orders, "orders")
    customers = gold.conformed_customers(spark, source_dir)
    return M.daily_sales(orders), M.customer_ltv(customers, orders)


def staged_daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging model's rows; it is published as a view only if its tests pass."""
    store = new_store(spark, STAGED)
    daily, _ = _inputs(spark, source_dir)
    return build_model(store, STAGED, K.staged_daily_sales(daily), K.STAGED_TESTS, as_view=True).rows


def daily_sales_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact model over the staged rows (whatever their tests say), tested and published."""
    store = new_store(spark, FACT)
    daily, _ = _inputs(spark, source_dir)
    staged = K.staged_daily_sales(daily)
    return build_model(store, FACT, K.daily_sales_fact(staged), K.FACT_TESTS).rows


def customer_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with value tiers, tested and published."""
    store = new_store(spark, DIMENSION)
    _, ltv = _inputs(spark, source_dir)
    return build_model(store, DIMENSION, K.customer_dimension(ltv), K.DIMENSION_TESTS).rows


def mart_tests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing counts of the declared column tests of all three marts."""
    store = new_store(spark, "mart_tests")
    daily, ltv = _inputs(spark, source_dir, store)
    staged = build_model(store, STAGED, K.staged_daily_sales(daily), K.STAGED_TESTS)
    fact = build_model(store, FACT, K.daily_sales_fact(staged.rows), K.FACT_TESTS)
    dimension = build_model(store, DIMENSION, K.customer_dimension(ltv), K.DIMENSION_TESTS)
    return staged.tests.unionByName(fact.tests).unionByName(dimension.tests)


MART_BUILD_SCHEMA = "model string, status string, rows_out bigint, failed_tests array<string>"


def mart_build_report(spark: SparkSession, results: list[ModelResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.model, r.status, r.rows_out, r.failed_tests) for r in results], MART_BUILD_SCHEMA
    )


def mart_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, test and publish the marts from the aggregate tables; report per model."""
    store = new_store(spark, "mart_build")
    orders = materialize(store, gold.conformed_orders(spark, source_dir), "orders")
    customers = gold.conformed_customers(spark, source_dir)
    daily = store.save(M.daily_sales(orders), "daily_sales")
    ltv = store.save(M.customer_ltv(customers, orders), "customer_ltv")
    return mart_build_report(spark, build_marts(store, daily, ltv))
