"""Jobs for marketing and restocking: products bought together, customer scores, demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import customers as B
from salesmart.operators import forecast as P
from salesmart.operators import metrics as M
from salesmart.plans import gold
from salesmart.plans.steps import materialize, new_store

FIRST_FORECAST_DAY = "2025-11-30"


def product_affinity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than chance."""
    store = new_store(spark, "product_affinity")
    return B.product_affinity(materialize(store, B.baskets(gold.conformed_orders(spark, source_dir)), "baskets"))


def customer_rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores from 1 to 5 per customer for how recently, how often and for how much they bought."""
    store = new_store(spark, "customer_rfm_scores")
    ltv = M.customer_ltv(gold.conformed_customers(spark, source_dir), gold.conformed_orders(spark, source_dir))
    return B.rfm_scores(materialize(store, ltv, "customer_ltv"), lambda df: materialize(store, df, "value_ranges"))


def product_demand_forecast_job(spark: SparkSession, source_dir: str, first_day: str = FIRST_FORECAST_DAY) -> DataFrame:
    """Forecast of daily units per product for four weeks, beside what was then sold."""
    store = new_store(spark, "product_demand_forecast")
    units = materialize(store, P.daily_units(gold.conformed_orders(spark, source_dir)), "daily_units")
    return P.demand_forecast(units, first_day)
