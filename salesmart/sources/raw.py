"""Access to the raw landed histories, one Parquet table per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LOG = "order_log"
CUSTOMER_LOG = "customer_log"
PRODUCT_LOG = "product_log"
ORDER_JSON = "order_json"

# Source columns of each feed, in file order (the audit columns follow them).
ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "unit_price", "order_ts")
CUSTOMER_COLUMNS = ("customer_id", "name", "email", "region", "signup_date")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "base_price")
JSON_COLUMNS = ("value",)
AUDIT_COLUMNS = ("_ingested_at", "_source_file")

SOURCE_COLUMNS = {
    ORDER_LOG: ORDER_COLUMNS,
    CUSTOMER_LOG: CUSTOMER_COLUMNS,
    PRODUCT_LOG: PRODUCT_COLUMNS,
    ORDER_JSON: JSON_COLUMNS,
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def order_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ORDER_LOG)


def customer_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CUSTOMER_LOG)


def product_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, PRODUCT_LOG)


def order_json(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, ORDER_JSON)
