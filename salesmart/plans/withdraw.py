"""Take back faulty order loads after the fact, and put them back if they were fine after all.

The order history keeps every version of an order, so nothing is rebuilt: only the
orders that a load touched are conformed again, from the loads that remain, and
only the days they fall on are summed again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import conform as C
from salesmart.operators import metrics as M
from salesmart.operators import quality as Q
from salesmart.plans.gold import daily_gate
from salesmart.plans.history import BY_DATE, BY_MONTH, null_safe_keys_join, sales_of_dates, stored_table
from salesmart.plans.silver import order_gates
from salesmart.plans.steps import materialize, new_store
from salesmart.sources import raw
from salesmart.sources.file_list import FileListTable
from salesmart.sources.store import TableStore

FAULTY_DAY = "2025-12-01"
LOAD = ("_source_file", "_ingested_at")
_LANDED = "date_from_unix_date(cast(floor(unix_micros(_ingested_at) / 86400000000) as int))"
BY_LOAD_DAY = {"_landed": _LANDED}


def conform_history(history: DataFrame) -> DataFrame:
    """Conformed orders of a whole history, sorted only after the shuffle.

    Files of one load compress well, so a task that reads them gets very many rows.
    It just passes these on; what a task sorts is one shuffle partition.
    """
    return C.reduce_orders(C.parse_orders(history).repartition("order_id")).select(*C.CONFORMED_ORDER_COLUMNS)


class OrderTables:
    """The stored order history, the loads withdrawn from it, conformed orders and daily sales."""

    def __init__(self, store: TableStore, order_log: DataFrame):
        self.store = store
        self.history = stored_table(f"{store.root}/history", order_log, BY_LOAD_DAY)
        self.withdrawn = FileListTable(store.spark, f"{store.root}/withdrawn", self.history.schema)
        self.orders = stored_table(f"{store.root}/orders", conform_history(self.history.read()), BY_MONTH)
        self.daily = stored_table(f"{store.root}/daily_sales", M.daily_sales(self.orders.read()).select(*M.DAILY_SALES_COLUMNS), BY_DATE)

    def withdraw(self, day: str | date) -> DataFrame:
        """Move all loads that landed on ``day`` (UTC) out of the history; returns how daily sales change."""
        return self._move(self.history, self.withdrawn, day)

    def restore(self, day: str | date) -> DataFrame:
        """Put withdrawn loads back with their old load times."""
        return self._move(self.withdrawn, self.history, day)

    def _move(self, source: FileListTable, target: FileListTable, day: str | date) -> DataFrame:
        """A stopped move can be run again: the rows are in ``target`` before they leave ``source``."""
        moved = materialize(self.store, source.read().where(F.expr(_LANDED) == F.lit(str(day)).cast("date")), "moved_rows")
        loads = moved.select(*LOAD).distinct()
        remaining = self.history.read().join(loads, list(LOAD), "left_anti")
        if target is self.history:
            remaining = remaining.unionByName(moved)
        touched = materialize(self.store, C.parse_orders(moved).select("order_id").where("order_id is not null").distinct(), "touched_orders")
        latest = materialize(self.store, C.reduce_orders(C.parse_orders(remaining).join(touched, "order_id", "left_semi")).select(*C.CONFORMED_ORDER_COLUMNS), "latest_orders")
        replaced = self.orders.read().join(touched, "order_id", "left_semi")
        dates = materialize(self.store, latest.select("order_date").unionByName(replaced.select("order_date")).distinct(), "touched_dates")
        before = materialize(self.store, null_safe_keys_join(self.daily.read(), dates, "order_date", "left_semi"), "sales_before")
        after: list[DataFrame] = []

        def gates(orders: DataFrame) -> None:
            """Both tables pass before either is replaced."""
            after.append(materialize(self.store, sales_of_dates(orders, dates), "sales_after"))
            Q.enforce(order_gates()(orders))
            Q.enforce(daily_gate(M.daily_sales(orders.limit(1))))

        target.replace_rows(loads, moved, BY_LOAD_DAY)
        self.orders.replace_rows(touched, latest, BY_MONTH, gates)
        self.daily.replace_rows(dates, after[0], BY_DATE)
        source.replace_rows(loads, moved.limit(0), BY_LOAD_DAY)
        return sales_differences(before, after[0])


def sales_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates (NULL is one) whose order count or revenue differs between two versions of daily sales."""
    a, b = after.alias("a"), before.alias("b")
    both = b.join(a, F.col("a.order_date").eqNullSafe(F.col("b.order_date")), "full")
    rows = both.select(
        F.coalesce("b.order_date", "a.order_date").alias("order_date"),
        F.coalesce("b.total_orders", F.lit(0)).alias("orders_before"),
        F.coalesce("a.total_orders", F.lit(0)).alias("orders_after"),
        F.col("b.total_revenue").alias("revenue_before"),
        F.col("a.total_revenue").alias("revenue_after"),
    )
    return rows.where((F.col("orders_before") != F.col("orders_after")) | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after")))


def withdraw_bad_loads_job(spark: SparkSession, source_dir: str, day: str | date = FAULTY_DAY) -> DataFrame:
    """Withdraw the order loads that landed on ``day`` and report the daily sales that change."""
    return OrderTables(new_store(spark, "withdraw_bad_loads"), raw.order_log(spark, source_dir)).withdraw(day)
