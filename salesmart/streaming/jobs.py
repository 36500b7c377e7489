"""Streaming ingest, conform, daily sales, JSON intake, per-load checks and hourly web counts.

Merging jobs use ``foreachBatch``: each micro-batch is reduced with the
conform rules and appended to a log of changes, from which readers take the
latest version per order.  A micro-batch replayed after a restart replaces its
own changes, so the table stays exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.money import cents, cents_to_amount
from salesmart.operators import conform as C
from salesmart.operators import metrics as M
from salesmart.operators import quality as Q
from salesmart.operators.web import parse_web_lines, split_parsed_lines, split_web_lines
from salesmart.plans.silver import NULL_LIMIT_PCT, ORDER_GATED_COLUMNS
from salesmart.sources import raw
from salesmart.sources.batch_log import BatchLog
from salesmart.sources.store import TableStore
from salesmart.streaming.sources import landed_csv_stream, landed_lines_stream, run_available


def ingest_order_files(
    spark: SparkSession,
    landing_dir: str,
    history_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Append landed order files to the order history, each file exactly once.

    The file sink records committed files in its own log, so readers of
    ``history_path`` only see whole micro-batches.
    """
    rows = landed_csv_stream(spark, landing_dir, raw.ORDER_COLUMNS, max_files_per_trigger)
    writer = rows.writeStream.format("parquet").option("path", history_path).outputMode("append")
    run_available(writer, checkpoint, max_batches)


def latest_orders(rows: DataFrame) -> DataFrame:
    """One row per order: the latest version under the conform order."""
    return C.latest_per_key(rows, ["order_id"], C.newest_first(C.ORDER_TIE_BREAK))


def order_moves(changes: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Order versions that ``changes`` bring into the table of latest versions (``move`` 1) or take out of it (-1).

    ``earlier`` has all versions written before of the same orders.
    """
    rows = changes.withColumn("_old", F.lit(0))
    if earlier is not None:
        rows = rows.unionByName(earlier.withColumn("_old", F.lit(1)))
    newest = Window.partitionBy("order_id").orderBy(*C.newest_first(C.ORDER_TIE_BREAK))
    is_latest = F.row_number().over(newest) == 1
    newest_old = F.sum("_old").over(newest.rowsBetween(Window.unboundedPreceding, 0)) == 1
    was_latest = (F.col("_old") == 1) & newest_old
    return rows.withColumn("move", is_latest.cast("int") - was_latest.cast("int")).where("move <> 0").drop("_old")


def add_to_totals(totals: BatchLog, sums: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
    """The totals per key after micro-batch ``batch_id``: those after the one before it, plus ``sums``."""
    if batch_id > 0:
        sums = sums.unionByName(totals.staged(batch_id - 1))
    added = [F.sum(c).cast(kind).alias(c) for c, kind in sums.dtypes if c not in keys]
    return totals.stage(sums.groupBy(*keys).agg(*added), batch_id)


def conform_order_stream(
    spark: SparkSession,
    landing_dir: str,
    state: BatchLog,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Keep the conformed orders table current as order files land.

    Each micro-batch is reduced with the conform rules and staged.  The gates
    run on the table as it would stand with these rows; only then do readers
    see them.  What the gates count is kept as totals, to which a micro-batch
    adds only the versions that it brings and replaces.
    """
    totals = BatchLog(spark, f"{state.path}-totals", latest_orders)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = state.stage(C.reduce_orders(C.parse_orders(batch)).select(*C.CONFORMED_ORDER_COLUMNS), batch_id)
        moves = order_moves(changes, state.changes_of(changes.select("order_id"), before=batch_id))
        nulls = [F.sum(F.when(F.col(c).isNull(), F.col("move")).otherwise(0)).alias(f"null_{c}") for c in ORDER_GATED_COLUMNS]
        counted = add_to_totals(totals, moves.agg(F.sum("move").alias("rows"), *nulls), [], batch_id)
        report = Q.union_all(
            [
                Q.null_share_of_totals(counted, ORDER_GATED_COLUMNS, "orders", NULL_LIMIT_PCT),
                Q.unique(changes, ["order_id"], "orders"),
            ]
        )
        Q.enforce(report)
        state.accept(batch_id)

    rows = landed_csv_stream(spark, landing_dir, raw.ORDER_COLUMNS, max_files_per_trigger)
    run_available(rows.writeStream, checkpoint, max_batches, each_batch=merge)


def daily_sales_stream(
    spark: SparkSession,
    landing_dir: str,
    state: BatchLog,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Keep daily sales current: each micro-batch adds what it changes to the totals of each day.

    An order that comes again is taken off its old day and added to its new one.
    For the distinct customers of a day, the number of orders per day and customer is
    kept in the same way.  Only versions of the same orders, and counts of the same
    days and customers, are looked up in earlier micro-batches, so a replay finds the
    same ones.  The daily table (one row per day) is written as a new version.
    """
    customers = BatchLog(spark, f"{state.path}-customers", latest_orders)
    totals = BatchLog(spark, f"{state.path}-totals", latest_orders)

    def merge(batch: DataFrame, batch_id: int) -> None:
        changes = state.stage(C.reduce_orders(C.parse_orders(batch)).select(*C.CONFORMED_ORDER_COLUMNS), batch_id)
        moves = order_moves(changes, state.changes_of(changes.select("order_id"), before=batch_id))
        moved = customers.stage(M.moved_sales(moves), batch_id)
        sums = M.moved_days(moved, customers.changes_of(moved.select("order_date", "customer_id"), before=batch_id))
        days = add_to_totals(totals, sums, ["order_date"], batch_id)
        state.accept(batch_id)
        customers.accept(batch_id)
        store.publish("daily_sales", store.stage(M.daily_sales_of_totals(days), "daily_sales"))

    rows = landed_csv_stream(spark, landing_dir, raw.ORDER_COLUMNS, max_files_per_trigger)
    run_available(rows.writeStream, checkpoint, max_batches, each_batch=merge)


def json_order_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Parse web-order lines as files land; append typed orders and quarantine bad lines.

    Each micro-batch writes into a folder named by its batch id (replaced if
    the batch is replayed), so a restart never duplicates rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_web_lines(batch).persist()  # both writes read it
        accepted, rejected = split_parsed_lines(parsed)
        accepted.write.mode("overwrite").parquet(f"{out_dir}/web_orders/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        parsed.unpersist()

    lines = landed_lines_stream(spark, landing_dir, max_files_per_trigger)
    run_available(lines.writeStream, checkpoint, max_batches, each_batch=write)


LOAD_CHECK_SCHEMA = (
    "source_file string, ingested_at timestamp, rows bigint, order_id_null_pct double, "
    "customer_id_null_pct double, revenue_null_pct double, passed boolean"
)


def load_checks(parsed: DataFrame, limit_pct: float = NULL_LIMIT_PCT) -> DataFrame:
    """Per load: rows and NULL shares of key, customer and revenue, and whether all are within the limit."""
    rows = F.count(F.lit(1))

    def pct(c: str):
        return (F.count_if(F.col(c).isNull()).cast("double") / rows.cast("double") * 100.0).alias(f"{c}_null_pct")

    agg = parsed.groupBy("_source_file", "_ingested_at").agg(
        rows.alias("rows"), pct("order_id"), pct("customer_id"), pct("revenue")
    )
    ok = (F.col("rows") > 0) & (F.col("order_id_null_pct") <= limit_pct) & (F.col("customer_id_null_pct") <= limit_pct) & (F.col("revenue_null_pct") <= limit_pct)
    return agg.select(
        F.col("_source_file").alias("source_file"),
        F.col("_ingested_at").alias("ingested_at"),
        "rows",
        "order_id_null_pct",
        "customer_id_null_pct",
        "revenue_null_pct",
        ok.alias("passed"),
    )


def checked_order_stream(
    spark: SparkSession,
    landing_dir: str,
    state: BatchLog,
    reports: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> None:
    """Gate every arriving load; merge passing loads into conformed orders, hold back failing ones.

    Per-load reports are written to ``reports``, one folder per micro-batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = C.parse_orders(batch)
        folder = f"{reports}/batch={batch_id}"
        load_checks(parsed).write.mode("overwrite").parquet(folder)
        passed = spark.read.parquet(folder).where("passed").select(
            F.col("source_file").alias("_source_file"), F.col("ingested_at").alias("_ingested_at")
        )
        good = parsed.join(passed, ["_source_file", "_ingested_at"], "left_semi")
        state.append(C.reduce_orders(good).select(*C.CONFORMED_ORDER_COLUMNS), batch_id)

    rows = landed_csv_stream(spark, landing_dir, raw.ORDER_COLUMNS, max_files_per_trigger)
    run_available(rows.writeStream, checkpoint, max_batches, each_batch=merge)


SINGLE_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"
HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, orders bigint, revenue double"


def hourly_web_orders(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    watermark: str = "48 hours",
    max_batches: int | None = None,
) -> None:
    """Event-time hourly web-order counts and revenue, dropping events behind the watermark.

    One micro-batch per landed file.  Window state is kept only until the
    watermark passes the window's end; updated windows are merged into the
    result table after every micro-batch.

    Late rows are dropped against the watermark of the current micro-batch.
    Spark's default for chained stateful operators filters late rows with the
    previous micro-batch's watermark instead, which lets a row behind the
    current watermark reopen a window that was already closed; this query has
    a single stateful operator, so it runs with that option off.
    """
    lines = landed_lines_stream(spark, landing_dir, max_files_per_trigger=1)
    accepted, _ = split_web_lines(lines)
    hourly = (
        accepted.where(F.col("order_ts").isNotNull())
        .withWatermark("order_ts", watermark)
        .groupBy(F.window("order_ts", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(cents(F.col("quantity") * F.col("unit_price"))).alias("_cents"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "orders",
            cents_to_amount("_cents").alias("revenue"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id:010d}")

    run_available(
        hourly.writeStream.outputMode("update"),
        checkpoint,
        max_batches,
        query_conf={SINGLE_WATERMARK: "false"},
        spark=spark,
        each_batch=upsert,
    )


def latest_window_values(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final hourly table: for each window the values from its last update."""
    updates = spark.read.parquet(f"{out_dir}/updates").withColumn("_batch", F.col("batch").cast("long"))
    return C.latest_per_key(updates, ["window_start"], [F.col("_batch").desc()]).select(
        "window_start", "window_end", "orders", "revenue"
    )


