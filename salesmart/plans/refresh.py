"""End-to-end refresh: landed files to marts in one application.

Steps run in order; each layer's table is written only after its gates
pass.  A failed step writes nothing, earlier outputs stay, and only the
steps that need its output are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import marts as K
from salesmart.plans import bronze, gold, marts, silver
from salesmart.plans.steps import FAILED, PASSED, StepResult, skipped
from salesmart.sources import landing
from salesmart.sources.store import TableStore

INGEST_STEPS = {"orders": "ingest_orders", "customers": "ingest_customers", "products": "ingest_products"}


def _ingest_step(spark: SparkSession, source: str, batches: Sequence[landing.Batch], history: str) -> StepResult:
    results = landing.ingest(spark, batches, bronze.SOURCE_COLUMNS[source], history, all_or_none=True)
    status = PASSED if results and all(r.accepted for r in results) else FAILED
    appended = sum(r.rows for r in results) if status == PASSED else 0
    return StepResult(INGEST_STEPS[source], status, appended, [f"{r.batch.file_name}: {r.reason}" for r in results if not r.accepted], history)


def _model_step(result: marts.ModelResult) -> StepResult:
    return StepResult(result.model, result.status, result.rows_out, result.failed_tests)


def full_refresh(spark: SparkSession, batches: dict[str, Sequence[landing.Batch]], store: TableStore) -> list[StepResult]:
    """Ingest every landed load, conform, aggregate and build the marts; one result per step."""
    steps: dict[str, StepResult] = {}
    histories = {source: f"{store.root}/history_{source}" for source in bronze.SOURCE_ORDER}
    for source in bronze.SOURCE_ORDER:
        steps[INGEST_STEPS[source]] = _ingest_step(spark, source, batches.get(source, ()), histories[source])

    def ok(*names: str) -> bool:
        return all(steps[n].status == PASSED for n in names)

    def history(source: str) -> DataFrame:
        return landing.read_history(spark, histories[source], bronze.SOURCE_COLUMNS[source])

    steps["conform_orders"] = (
        silver.build_orders(store, history("orders")) if ok("ingest_orders") else skipped("conform_orders")
    )
    steps["conform_customers"] = (
        silver.build_customers(store, history("customers")) if ok("ingest_customers") else skipped("conform_customers")
    )
    steps["daily_sales"] = (
        gold.build_daily_sales(store, store.read("orders")) if ok("conform_orders") else skipped("daily_sales")
    )
    steps["customer_ltv"] = (
        gold.build_customer_ltv(store, store.read("customers"), store.read("orders"))
        if ok("conform_orders", "conform_customers")
        else skipped("customer_ltv")
    )
    if ok("daily_sales"):
        staged = marts.build_model(store, marts.STAGED, K.staged_daily_sales(store.read("daily_sales")), K.STAGED_TESTS, as_view=True)
        steps[marts.STAGED] = _model_step(staged)
    else:
        steps[marts.STAGED] = skipped(marts.STAGED)
    if ok(marts.STAGED):
        fact = marts.build_model(store, marts.FACT, K.daily_sales_fact(store.read(marts.STAGED)), K.FACT_TESTS)
        steps[marts.FACT] = _model_step(fact)
    else:
        steps[marts.FACT] = skipped(marts.FACT)
    if ok("customer_ltv"):
        dimension = marts.build_model(store, marts.DIMENSION, K.customer_dimension(store.read("customer_ltv")), K.DIMENSION_TESTS)
        steps[marts.DIMENSION] = _model_step(dimension)
    else:
        steps[marts.DIMENSION] = skipped(marts.DIMENSION)
    return list(steps.values())


