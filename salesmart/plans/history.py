"""Jobs over the load history: merges, time travel, change histories, audits, incremental refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import changes as X
from salesmart.operators import conform as C
from salesmart.operators import history as H
from salesmart.operators import marts as K
from salesmart.operators import metrics as M
from salesmart.operators import quality as Q
from salesmart.plans.silver import key_gate, order_gates
from salesmart.plans.steps import gated_step, materialize, new_store, require
from salesmart.sources import raw
from salesmart.sources.file_list import FileListTable

#: SQL expressions that decide which rows of a stored table share a file.
BY_MONTH = {"_month": "trunc(order_date, 'month')"}
BY_DATE = {"_date": "order_date"}

CUTOFF = "2025-12-21 00:00:00"
AS_OF = "2025-10-01 00:00:00"


# ------------------------------------------------------------------ merges

def stored_table(path: str, rows: DataFrame, layout: dict[str, str]) -> FileListTable:
    """``rows`` as a new table below ``path`` of which single files can be replaced."""
    table = FileListTable(rows.sparkSession, path, ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes))
    table.change(table.write_by(rows, layout))
    return table


def upsert_orders_job(spark: SparkSession, source_dir: str, cutoff: str | datetime = CUTOFF) -> DataFrame:
    """Merge the newest order loads into the conformed state instead of rebuilding it.

    The state from the loads before the cutoff is stored by order month.  Only files
    with replaced orders are written anew, next to the old ones; the state with them is
    gated, and then they take the place of the old ones in one step.
    """
    store = new_store(spark, "upsert_orders")
    log = raw.order_log(spark, source_dir)
    orders = stored_table(f"{store.root}/orders", C.conform_orders(X.loaded_before(log, cutoff)), BY_MONTH)
    changes = materialize(store, C.conform_orders(X.loaded_from(log, cutoff)), "changes")
    orders.replace_rows(changes.select("order_id"), changes, BY_MONTH, lambda rows: Q.enforce(order_gates()(rows)))
    return orders.read()


def upsert_customers_job(spark: SparkSession, source_dir: str, cutoff: str | datetime = CUTOFF) -> DataFrame:
    """Merge the newest customer change loads into the conformed customers state."""
    store = new_store(spark, "upsert_customers")
    log = raw.customer_log(spark, source_dir)
    store.publish("customers", store.stage(C.conform_customers(X.loaded_before(log, cutoff)), "customers"))
    changes = C.conform_customers(X.loaded_from(log, cutoff))
    merged = X.upsert(store.read("customers"), changes, ["customer_id"])
    require(gated_step(store, "upsert_customers", "customers", merged, key_gate("customer_id", "customers")))
    return store.read("customers")


def _replace_orders(spark: SparkSession, source_dir: str, job: str, change) -> DataFrame:
    store = new_store(spark, job)
    store.publish("orders", store.stage(C.conform_orders(raw.order_log(spark, source_dir)), "orders"))
    updated = change(store.read("orders"))
    require(gated_step(store, job, "orders", updated))
    return store.read("orders")


def delete_orders_where_job(
    spark: SparkSession, source_dir: str, condition: Column | None = None
) -> DataFrame:
    """Delete conformed orders matching a condition (default: quantity <= 0)."""
    cond = condition if condition is not None else F.col("quantity") <= 0
    return _replace_orders(spark, source_dir, "delete_orders_where", lambda df: X.delete_where(df, cond))


def update_orders_where_job(
    spark: SparkSession,
    source_dir: str,
    condition: Column | None = None,
    assignments: dict[str, Column] | None = None,
) -> DataFrame:
    """Update conformed orders matching a condition (default: blank negative prices and their revenue)."""
    cond = condition if condition is not None else F.col("unit_price") < 0
    values = assignments if assignments is not None else {"unit_price": F.lit(None), "revenue": F.lit(None)}
    return _replace_orders(spark, source_dir, "update_orders_where", lambda df: X.update_where(df, cond, values))


# ------------------------------------------------------------- time travel

def orders_as_of_job(spark: SparkSession, source_dir: str, moment: str | datetime = AS_OF) -> DataFrame:
    """Conformed orders as they stood at ``moment``: only loads ingested by then."""
    return C.conform_orders(X.loaded_by(raw.order_log(spark, source_dir), moment))


def customers_as_of_job(spark: SparkSession, source_dir: str, moment: str | datetime = AS_OF) -> DataFrame:
    """Conformed customers as they stood at ``moment``."""
    return C.conform_customers(X.loaded_by(raw.customer_log(spark, source_dir), moment))


def daily_sales_as_of_job(spark: SparkSession, source_dir: str, moment: str | datetime = AS_OF) -> DataFrame:
    """Daily KPIs as they stood at ``moment``."""
    return M.daily_sales(orders_as_of_job(spark, source_dir, moment))


def customer_dimension_as_of_job(spark: SparkSession, source_dir: str, moment: str | datetime = AS_OF) -> DataFrame:
    """The customer dimension with value tiers as it stood at ``moment``."""
    orders = orders_as_of_job(spark, source_dir, moment)
    customers = customers_as_of_job(spark, source_dir, moment)
    return K.customer_dimension(M.customer_ltv(customers, orders))


# --------------------------------------------------------- change history

def customer_change_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct version of each customer, with its validity interval; published."""
    store = new_store(spark, "customer_change_history")
    return store.save(H.customer_change_history(raw.customer_log(spark, source_dir)), "customer_history")


def product_change_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct version of each product, with its validity interval."""
    return H.product_change_history(raw.product_log(spark, source_dir))


# ------------------------------------------------------------------ audits

def duplicate_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that arrived more than once and whether their content changed."""
    return H.duplicate_versions(raw.order_log(spark, source_dir))


def late_arriving_orders_job(spark: SparkSession, source_dir: str, max_lateness_hours: float = 48.0) -> DataFrame:
    """Orders first loaded more than ``max_lateness_hours`` after their order time."""
    return H.late_arriving_orders(raw.order_log(spark, source_dir), max_lateness_hours)


def batch_load_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-load audit of the three landing histories."""
    parts = [
        H.load_summary(raw.order_log(spark, source_dir), "orders", raw.ORDER_COLUMNS),
        H.load_summary(raw.customer_log(spark, source_dir), "customers", raw.CUSTOMER_COLUMNS),
        H.load_summary(raw.product_log(spark, source_dir), "products", raw.PRODUCT_COLUMNS),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def raw_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, blanks, unparsable texts and distinct values per raw order column."""
    return H.column_profile(raw.order_log(spark, source_dir), H.ORDER_PARSERS)


def quarantine_bad_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines conform would drop or cannot parse, written to a quarantine table."""
    store = new_store(spark, "quarantine_bad_orders")
    return store.save(H.quarantine_reasons(raw.order_log(spark, source_dir)), "order_quarantine")


# ------------------------------------------------------ incremental refresh

def null_safe_keys_join(left: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    k = keys.select(F.col(column).alias("_k"))
    return left.join(k, left[column].eqNullSafe(k["_k"]), how).drop("_k")


def affected_dates(current_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Dates of changed orders and of the versions that they replace, NULL included."""
    replaced = current_orders.join(changes.select("order_id"), "order_id", "left_semi")
    return changes.select("order_date").unionByName(replaced.select("order_date")).distinct()


def sales_of_dates(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily sales of some dates only."""
    return M.daily_sales(null_safe_keys_join(orders, dates, "order_date", "left_semi")).select(*M.DAILY_SALES_COLUMNS)


def refresh_daily_sales(previous: DataFrame, current_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily sales after merging ``changes`` into ``current_orders``; unaffected dates keep their rows."""
    affected = affected_dates(current_orders, changes)
    recomputed = sales_of_dates(X.upsert(current_orders, changes, ["order_id"]), affected)
    kept = null_safe_keys_join(previous, affected, "order_date", "left_anti")
    return kept.unionByName(recomputed.select(*previous.columns))


def incremental_daily_sales_job(spark: SparkSession, source_dir: str, cutoff: str | datetime = CUTOFF) -> DataFrame:
    """Refresh daily sales after new loads by recomputing and rewriting only the affected dates."""
    store = new_store(spark, "incremental_daily_sales")
    log = raw.order_log(spark, source_dir)
    orders = store.save(C.conform_orders(X.loaded_before(log, cutoff)), "orders")
    daily = stored_table(f"{store.root}/daily_sales", M.daily_sales(orders).select(*M.DAILY_SALES_COLUMNS), BY_DATE)
    changes = materialize(store, C.conform_orders(X.loaded_from(log, cutoff)), "changes")
    affected = materialize(store, affected_dates(orders, changes), "affected_dates")
    daily.replace_rows(affected, sales_of_dates(X.upsert(orders, changes, ["order_id"]), affected), BY_DATE)
    return daily.read()


def refresh_customer_ltv(
    previous: DataFrame,
    current_customers: DataFrame,
    current_orders: DataFrame,
    customer_changes: DataFrame,
    order_changes: DataFrame,
) -> DataFrame:
    """Customer lifetime value after merging changes, recomputing only affected customers.

    Affected: customers with a new or changed record, customers named by a
    changed order, and customers a changed order moved away from.
    """
    moved_from = current_orders.join(order_changes.select("order_id"), "order_id", "left_semi")
    affected = (
        customer_changes.select("customer_id")
        .unionByName(order_changes.select("customer_id"))
        .unionByName(moved_from.select("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    customers = X.upsert(current_customers, customer_changes, ["customer_id"])
    orders = X.upsert(current_orders, order_changes, ["order_id"])
    recomputed = M.customer_ltv(
        customers.join(affected, "customer_id", "left_semi"),
        orders.join(affected, "customer_id", "left_semi"),
    )
    kept = previous.join(affected, "customer_id", "left_anti")
    return kept.unionByName(recomputed.select(*previous.columns))


def incremental_customer_ltv_job(spark: SparkSession, source_dir: str, cutoff: str | datetime = CUTOFF) -> DataFrame:
    """Refresh customer lifetime value after new loads by recomputing only affected customers."""
    store = new_store(spark, "incremental_customer_ltv")
    order_log = raw.order_log(spark, source_dir)
    customer_log = raw.customer_log(spark, source_dir)
    orders = store.save(C.conform_orders(X.loaded_before(order_log, cutoff)), "orders")
    customers = store.save(C.conform_customers(X.loaded_before(customer_log, cutoff)), "customers")
    previous = store.save(M.customer_ltv(customers, orders).select(*M.CUSTOMER_LTV_COLUMNS), "customer_ltv")
    refreshed = refresh_customer_ltv(
        previous,
        customers,
        orders,
        C.conform_customers(X.loaded_from(customer_log, cutoff)),
        C.conform_orders(X.loaded_from(order_log, cutoff)),
    )
    return store.save(refreshed, "customer_ltv")


# ------------------------------------------------------------------ replay

def replay_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the order history day by day and report the state after every day.

    The per-day versions are stored with their validity in landing days, so
    the conformed state after any day is a readable snapshot:
    ``load_date <= d AND (valid_to_day IS NULL OR valid_to_day > d)``.
    """
    store = new_store(spark, "replay_batches")
    log = raw.order_log(spark, source_dir)
    versions = store.save(H.daily_versions(log), "order_versions")
    return H.replay_summary(log, versions)


def snapshot_after(versions: DataFrame, day) -> DataFrame:
    """The conformed orders state after landing day ``day`` from stored versions."""
    d = F.lit(day).cast("date")
    live = (F.col("load_date") <= d) & (F.col("valid_to_day").isNull() | (F.col("valid_to_day") > d))
    return versions.where(live).select(*C.CONFORMED_ORDER_COLUMNS)
