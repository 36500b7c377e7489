"""Bronze jobs: daily landing runs over landed CSV files.

A landing run covers one or more landing days.  Within a day the sources are
ingested in a fixed order (orders, customers, products); a load without data
rows, or with the wrong columns, fails the run for that day, appends nothing
itself, and stops the day's later sources.  Gates for every file of the run
are evaluated in one distributed pass per source; the day-by-day decisions
are then made on the small per-file results, and each source's accepted
files are appended in one write.  Each file is parsed once, into a staging
copy that the gates and the append both read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timezone

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import landing, raw

SOURCE_ORDER = ("orders", "customers", "products")
SOURCE_COLUMNS = {
    "orders": raw.ORDER_COLUMNS,
    "customers": raw.CUSTOMER_COLUMNS,
    "products": raw.PRODUCT_COLUMNS,
}
LOAD_REPORT_SCHEMA = "source string, source_file string, ingested_at timestamp, rows_appended bigint"


@dataclass(frozen=True)
class LoadOutcome:
    source: str
    batch: landing.Batch
    rows_appended: int
    accepted: bool


def landing_day(batch: landing.Batch):
    """The UTC date a batch landed on."""
    ts = batch.batch_time
    ts = ts if ts.tzinfo is not None else ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).date()


def landing_runs(
    spark: SparkSession,
    batches: dict[str, Sequence[landing.Batch]],
    histories: dict[str, str],
) -> list[LoadOutcome]:
    """Run the landing days covered by ``batches`` in order; append accepted loads.

    Returns one outcome per load that was attempted: accepted loads with the
    rows they appended, the failing load with 0.  Loads after a failure on
    the same day are not attempted and get no outcome.
    """
    checked = {}
    staged = {}
    for source in SOURCE_ORDER:
        ordered = sorted(batches.get(source, ()), key=lambda b: b.batch_time)
        if not ordered:
            checked[source] = []
            continue
        staged[source] = landing.stage_batches(
            spark, ordered, SOURCE_COLUMNS[source], landing.staging_folder(histories[source])
        )
        checked[source] = landing.check_batches(spark, ordered, SOURCE_COLUMNS[source], staged[source])
    days = sorted({landing_day(r.batch) for results in checked.values() for r in results})
    outcomes: list[LoadOutcome] = []
    for day in days:
        stopped = False
        for source in SOURCE_ORDER:
            for result in checked[source]:
                if stopped or landing_day(result.batch) != day:
                    continue
                if result.accepted:
                    outcomes.append(LoadOutcome(source, result.batch, result.rows, True))
                else:
                    outcomes.append(LoadOutcome(source, result.batch, 0, False))
                    stopped = True
    for source in SOURCE_ORDER:
        accepted = [o.batch for o in outcomes if o.source == source and o.accepted]
        if accepted:
            landing.append_batches(staged[source], accepted, histories[source])
        if source in staged:
            landing.discard_staging(staged[source])
    return outcomes


def load_report(spark: SparkSession, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    rows = [
        (o.source, o.batch.file_name, o.batch.batch_time, o.rows_appended)
        for o in outcomes
    ]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)
