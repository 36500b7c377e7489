"""Customer change history kept by a stream.

A micro-batch is compared with the versions that are open: equal records change
nothing, a different one closes the open version and opens another.  Only those
changes are written.  The open versions are read from the history itself, and
only those of the customers in the micro-batch are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import conform as C
from salesmart.operators import history as H
from salesmart.sources.batch_log import BatchLog
from salesmart.streaming.sources import run_available


def customer_versions(changes: DataFrame) -> DataFrame:
    """The history: a version is written when it opens and again when it closes, and then the closed row counts."""
    return C.latest_per_key(changes, ["customer_id", "valid_from"], [F.col("valid_to").desc_nulls_last()])


def customer_history_log(spark: SparkSession, path: str) -> BatchLog:
    """The history table below ``path``; ``read()`` gives it as of the last finished micro-batch."""
    return BatchLog(spark, path, customer_versions)


def version_changes(records: DataFrame, history: DataFrame | None) -> DataFrame:
    """Versions that new customer records close and open; ``history`` has all rows written before.

    The open version counts as a record of its customer at the time it opened, so the
    rules of the change history decide what follows it.
    """
    if history is None:
        return H.customer_versions(records)
    touched = history.where("valid_to is null").join(records.select("customer_id"), "customer_id", "left_semi")
    newest = C.latest_per_key(touched, ["customer_id"], [F.col("valid_from").desc()])
    opened = newest.select(*H.CUSTOMER_ATTRIBUTES, "customer_id", F.col("valid_from").alias("_ingested_at"), F.lit("").alias("_source_file"))
    versions = H.customer_versions(records.unionByName(opened))
    first_load = records.agg(F.unix_micros(F.min("_ingested_at"))).first()[0]
    return versions.where(F.col("valid_to").isNotNull() | (F.unix_micros("valid_from") >= F.lit(first_load)))


def customer_change_stream(records: DataFrame, history: BatchLog, checkpoint: str, max_batches: int | None = None) -> None:
    """Close and open validity intervals as customer records arrive.

    ``records`` is a stream of landed customer rows in load order.  All rows with one
    ``_ingested_at`` must come in the same micro-batch.  After each micro-batch ``history``
    equals the change history over all loads so far: ``customer_id``, ``name``, ``email``,
    ``region``, ``signup_date``, ``valid_from``, ``valid_to``, ``is_current``.  A stopped run goes
    on from ``checkpoint``; a repeated micro-batch replaces what it wrote.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = history.stage(C.parse_customers(batch).where(F.col("customer_id").isNotNull()), batch_id)
        history.append(version_changes(new, history.changes(before=batch_id)), batch_id)

    run_available(records.writeStream, checkpoint, max_batches, each_batch=merge)
