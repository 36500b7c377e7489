"""Sales analytics jobs over the conformed tables (read-only reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import approx as A
from salesmart.operators import conform as C
from salesmart.operators import marts as K
from salesmart.operators import metrics as M
from salesmart.operators.history import product_change_history
from salesmart.operators.watermark import windowed_counts_replay
from salesmart.operators.web import accepted_web_orders
from salesmart.plans.silver import all_channel_rows
from salesmart.plans.steps import materialize, new_store
from salesmart.sources import raw


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.conform_orders(raw.order_log(spark, source_dir))


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.conform_customers(raw.customer_log(spark, source_dir))


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.conform_products(raw.product_log(spark, source_dir))


def daily_sales_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders, revenue and customers per customer region (NULL for unknown customers)."""
    return M.daily_sales_by_region(_orders(spark, source_dir), _customers(spark, source_dir))


def daily_sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders, units and revenue per product category (NULL for unknown products)."""
    return M.daily_sales_by_category(_orders(spark, source_dir), _products(spark, source_dir))


def daily_sales_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily KPIs per sales channel over the store and web feeds."""
    orders = all_channel_rows(raw.order_log(spark, source_dir), accepted_web_orders(raw.order_json(spark, source_dir)))
    return M.daily_sales_by_channel(orders)


def monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPIs per calendar month of order date."""
    return M.monthly_sales(_orders(spark, source_dir))


def tier_counts_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and lifetime value per (region, value tier)."""
    ltv = M.customer_ltv(_customers(spark, source_dir), _orders(spark, source_dir))
    return M.tier_counts_by_region(K.customer_dimension(ltv))


def orphan_revenue_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue = lifetime value + revenue of orders without a known customer."""
    store = new_store(spark, "orphan_revenue_reconciliation")
    orders = materialize(store, _orders(spark, source_dir), "orders")
    customers = materialize(store, _customers(spark, source_dir), "customers")
    return M.orphan_revenue_reconciliation(
        M.daily_sales(orders), M.customer_ltv(customers, orders), orders, customers
    )


def region_moving_average_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-row trailing mean of daily revenue within each customer region."""
    by_region = M.daily_sales_by_region(_orders(spark, source_dir), _customers(spark, source_dir))
    return M.trailing_mean(by_region, "total_revenue", "order_date", partition=["region"]).select(
        "order_date", "region", "total_revenue", "revenue_7d_moving_avg"
    )


def top_customers_by_value_job(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, ranked."""
    ltv = M.customer_ltv(_customers(spark, source_dir), _orders(spark, source_dir))
    return M.top_customers_by_value(ltv, k)


def top_products_by_revenue_job(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` products with the highest revenue, ranked, with catalogue name and category."""
    return M.top_products_by_revenue(_orders(spark, source_dir), _products(spark, source_dir), k)


def signup_after_first_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose signup date is later than their first conformed order."""
    return M.signup_after_first_order(_customers(spark, source_dir), _orders(spark, source_dir))


def days_without_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dates without any order between the first and last order date."""
    return M.days_without_sales(_orders(spark, source_dir))


def approx_daily_unique_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per order date."""
    return A.approx_daily_unique_customers(_orders(spark, source_dir))


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of order revenue per order date."""
    return A.approx_order_value_quantiles(_orders(spark, source_dir))


def approx_distinct_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values per source column of the raw order history."""
    return A.approx_distinct_profile(raw.order_log(spark, source_dir), raw.ORDER_COLUMNS)


def skewed_customer_keys_job(spark: SparkSession, source_dir: str, min_share_pct: float = 1.0) -> DataFrame:
    """Customer keys holding at least 1 percent of conformed orders.

    The orders are read twice (total, then per-key counts), so they are
    written once to the run folder first.
    """
    store = new_store(spark, "skewed_customer_keys")
    orders = materialize(store, _orders(spark, source_dir).select("customer_id"), "order_customers")
    return A.hot_keys(orders, "customer_id", min_share_pct)





def hourly_web_orders_replay_job(spark: SparkSession, source_dir: str, delay_hours: float = 48.0) -> DataFrame:
    """Hourly web-order counts and revenue with a 48-hour watermark, from the load history."""
    return windowed_counts_replay(accepted_web_orders(raw.order_json(spark, source_dir)), delay_hours=delay_hours)


def order_price_vs_catalogue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: order prices against the catalogue list price in force at order time."""
    return M.price_vs_catalogue(_orders(spark, source_dir), product_change_history(raw.product_log(spark, source_dir)))


def monthly_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first order, and how many order again in each later month."""
    return M.monthly_cohort_retention(_orders(spark, source_dir))
