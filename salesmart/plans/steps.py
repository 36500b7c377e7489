"""Gated steps: write a table version, audit it, publish it only if it passes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.quality import DataQualityError
from salesmart.session import run_folder
from salesmart.sources.store import TableStore

PASSED, FAILED, SKIPPED = "passed", "failed", "skipped"
STEP_SCHEMA = "step string, status string, rows_out bigint"


@dataclass
class StepResult:
    step: str
    status: str
    rows_out: int | None = None
    failed: list[str] = field(default_factory=list)
    path: str | None = None

    def row(self) -> tuple:
        return (self.step, self.status, self.rows_out)


def new_store(spark: SparkSession, job: str) -> TableStore:
    """A store in a fresh run folder below the shared working folder."""
    return TableStore(spark, run_folder(spark, job))


def gated_step(
    store: TableStore,
    step: str,
    table: str,
    df: DataFrame,
    gates: Callable[[DataFrame], DataFrame] | None = None,
    publish: bool = True,
) -> StepResult:
    """Write ``df`` as a staged version of ``table``, gate it, then publish it.

    Gates run on the staged copy (a cheap, column-pruned re-read) rather than
    recomputing ``df``.  A failed gate leaves the staged version unpublished,
    so the current version of the table is untouched.
    """
    path = store.stage(df, table)
    staged = store.read_staged(path)
    count = staged.agg(F.count(F.lit(1)).cast("double").alias("observed")).select(
        F.lit("_rows").alias("dataset"),
        F.lit("rows").alias("check"),
        F.lit("*").alias("target"),
        "observed",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(True).alias("passed"),
    )
    report = count.unionByName(gates(staged)) if gates is not None else count
    rows = report.collect()
    rows_out = int(next(r["observed"] for r in rows if r["dataset"] == "_rows"))
    failed = [f"{r['dataset']}.{r['check']}({r['target']})" for r in rows if not r["passed"]]
    if failed:
        return StepResult(step, FAILED, rows_out, failed, path)
    if publish:
        store.publish(table, path)
    return StepResult(step, PASSED, rows_out, [], path)


def materialize(store: TableStore, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the run folder and read it back.

    For a table that a job uses several times: column pruning gives each use
    a different plan, so Spark cannot share the work between them.  Writing
    the table also cuts its lineage, so a lost executor costs a re-read, not
    a recomputation.
    """
    return store.read_staged(store.stage(df, name))


def require(result: StepResult) -> StepResult:
    """Raise when a step failed its gates."""
    if result.status == FAILED:
        raise DataQualityError(result.failed)
    return result


def skipped(step: str) -> StepResult:
    return StepResult(step, SKIPPED)


def step_report(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in results], STEP_SCHEMA)
