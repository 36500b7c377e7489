"""The scheduled daily run: one day's landed files through every stored layer.

All layers live in one kept store.  Each table is built from the stored tables
before it, written as a new version and made current only after its gates pass,
so other jobs can read every layer at any time.  A table that fails keeps its
rows, and so do the tables built on it; the rest of the run goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import changes as X
from salesmart.operators import conform as C
from salesmart.operators import marts as K
from salesmart.operators import metrics as M
from salesmart.plans import gold, silver
from salesmart.sources import landing, raw
from salesmart.sources.store import TableStore

REPORT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, inserted bigint, removed bigint, changed bigint"
#: Landed feeds in the order in which they are taken in, with their history table and columns.
FEEDS = {
    "orders": ("ingest_orders_history", raw.ORDER_COLUMNS),
    "customers": ("ingest_customers_history", raw.CUSTOMER_COLUMNS),
    "products": ("ingest_products_history", raw.PRODUCT_COLUMNS),
}


@dataclass(frozen=True)
class Table:
    """A stored table: what it is built from, its key, and what must hold before it becomes current."""

    name: str
    needs: tuple[str, ...]
    key: str
    build: Callable[..., DataFrame]
    gates: Callable[[DataFrame], DataFrame] | None = None
    merges: bool = False  # ``build`` also takes the stored rows, and only new rows of the history it needs
    mart: bool = False


def _merge(conform: Callable[[DataFrame], DataFrame], key: str, tie_break: Sequence[str]) -> Callable[..., DataFrame]:
    """Conform newly landed rows and keep the latest version per key of those and the stored ones."""

    def build(landed: DataFrame, stored: DataFrame | None) -> DataFrame:
        new = conform(landed)
        return new if stored is None else C.latest_per_key(stored.unionByName(new), [key], C.newest_first(tie_break)).select(*new.columns)

    return build


def _dimension_gates(staged: DataFrame) -> DataFrame:
    return K.column_tests(staged, "customer_dimension", K.DIMENSION_TESTS)


TABLES = (
    Table("conform_orders", ("ingest_orders_history",), "order_id", _merge(C.conform_orders, "order_id", C.ORDER_TIE_BREAK), silver.order_gates(), merges=True),
    Table("conform_customers", ("ingest_customers_history",), "customer_id", _merge(C.conform_customers, "customer_id", C.CUSTOMER_TIE_BREAK), silver.key_gate("customer_id", "customers"), merges=True),
    Table("conform_products", ("ingest_products_history",), "product_id", _merge(C.conform_products, "product_id", C.PRODUCT_TIE_BREAK), silver.key_gate("product_id", "products"), merges=True),
    Table("daily_sales", ("conform_orders",), "order_date", M.daily_sales, gold.daily_gate),
    Table("customer_ltv", ("conform_customers", "conform_orders"), "customer_id", M.customer_ltv),
    Table("customer_dimension", ("customer_ltv",), "customer_id", K.customer_dimension, _dimension_gates, mart=True),
)


class DailyRefresh:
    """One run over ``store``; ``report`` has one row per table that exists, in the order of the layers."""

    def __init__(self, store: TableStore, database: str | None = None):
        self.store, self.spark, self.database = store, store.spark, database
        self.report: list[tuple] = []
        self.held: set[str] = set()  # failed, or built on a table that did
        self.first_load: dict[str, int] = {}

    def history_path(self, name: str) -> str:
        return f"{self.store.root}/{name}"

    def history(self, name: str) -> DataFrame:
        columns = next(columns for table, columns in FEEDS.values() if table == name)
        return landing.read_history(self.spark, self.history_path(name), columns)

    def take_in(self, name: str, columns: Sequence[str], batches: Sequence[landing.Batch]) -> None:
        """Append the day's files of one feed, all or none."""
        before, appended = self.history(name).count() if self.store.current_path(name) else 0, 0
        if batches:
            results = landing.ingest(self.spark, batches, columns, self.history_path(name), all_or_none=True)
            if all(r.accepted for r in results):
                appended = sum(r.rows for r in results)
                self.first_load[name] = min((b.batch_time - landing.EPOCH) // timedelta(microseconds=1) for b in batches)
                self.store.publish(name, self.history_path(name), grown=True)
            else:
                self.held.add(name)
        if before or appended:
            self.report.append((name, before, before + appended, appended, 0, 0))

    def _new_rows(self, name: str, stored: DataFrame | None) -> DataFrame:
        """Rows of a history that the stored table may lack: those of this run, and of earlier ones that failed."""
        rows = self.history(name)
        if stored is None:
            return rows
        last = stored.agg(F.unix_micros(F.max("_ingested_at"))).first()[0]
        since = min(self.first_load.get(name, last), last) if last is not None else None
        return rows if since is None else rows.where(F.col("_ingested_at") >= F.timestamp_micros(F.lit(since)))

    def _is_current(self, table: Table) -> bool:
        """Whether no table that this one is built from is newer, or one of them doesn't exist yet."""
        newest = [self.store.current_version(need) for need in table.needs]
        return not all(newest) or max(newest) < self.store.current_version(table.name)

    def refresh(self, table: Table) -> None:
        """Bring one table up to date from the stored tables it needs."""
        path = self.store.current_path(table.name)
        before = after = self.store.read_staged(path) if path else None
        if self.held & set(table.needs):
            self.held.add(table.name)
        elif not self._is_current(table):
            if table.merges:
                rows = table.build(self._new_rows(table.needs[0], before), before)
            else:
                rows = table.build(*[self.store.read(need) for need in table.needs])
            staged_path = self.store.stage(rows, table.name)
            staged = self.store.read_staged(staged_path)
            if table.gates is None or table.gates(staged).where(~F.col("passed")).isEmpty():
                after = staged
            else:
                self.held.add(table.name)
        if after is None:
            return
        counts = X.table_changes(before if before is not None else after.limit(0), after, [table.key]).first()
        self.report.append((table.name, *counts))
        if after is not before and (before is None or counts.inserted or counts.removed or counts.changed):
            self.store.publish(table.name, staged_path)
        if table.mart:
            self.store.name_in_catalog(table.name, self.database)

    def run(self, batches: dict[str, Sequence[landing.Batch]]) -> DataFrame:
        """Take in the landed files of each feed, then refresh all tables."""
        for feed, (name, columns) in FEEDS.items():
            self.take_in(name, columns, batches.get(feed, ()))
        for table in TABLES:
            self.refresh(table)
        return self.spark.createDataFrame(self.report, REPORT_SCHEMA)


def refresh_day(spark: SparkSession, landing_dir: str, store_dir: str, day: date | None = None, database: str | None = None) -> DataFrame:
    """Take in the files that landed on ``day`` (UTC, today if not given) and refresh the store.

    ``landing_dir`` has a folder of CSV files per feed: ``orders``, ``customers``, ``products``.
    The first run on an empty store takes in all files up to that day.  Returns one row per
    table with its rows before and after, and how many keys were inserted, removed or changed.
    Running a day again appends its files again and leaves all other tables as they are.
    """
    day = day or datetime.now(timezone.utc).date()
    store = TableStore(spark, store_dir)
    empty = all(store.current_path(name) is None for name, _ in FEEDS.values())
    landed = {feed: landing.landed_batches(spark, f"{landing_dir.rstrip('/')}/{feed}") for feed in FEEDS}
    wanted = {feed: [b for b in batches if b.batch_time.date() == day or (empty and b.batch_time.date() < day)] for feed, batches in landed.items()}
    return DailyRefresh(store, database).run(wanted)
