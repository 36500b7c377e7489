"""Demand forecast per product from past orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that count as recent, and how many days of the long-run mean they are blended with.
RECENT_DAYS, PRIOR_DAYS = 56, 112


def daily_units(orders: DataFrame) -> DataFrame:
    """Units per product and day; days on which a product has orders only."""
    dated = orders.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy("product_id", "order_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def demand_forecast(units: DataFrame, first_day: str, days: int = 28) -> DataFrame:
    """Expected units per product and day from ``first_day`` on, beside what was then sold.

    A product's level is its mean over recent days, drawn towards its long-run mean, as
    most products sell too little for recent days alone.  The level is scaled by how busy
    the weekday usually is over all products.  Only days before ``first_day`` are used.
    ``actual_units`` is NULL after the last day with orders.
    """
    start = F.lit(first_day).cast("date")
    span = units.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).withColumn("n_days", F.datediff(start, "first"))
    past = units.where(F.col("order_date") < start).join(F.broadcast(span))

    recent = F.sum(F.when(F.col("order_date") >= F.date_sub(start, RECENT_DAYS), F.col("units")).otherwise(0))
    sold = past.groupBy("product_id").agg(F.sum("units").alias("total"), recent.alias("recent"), F.first("n_days").alias("n_days"), F.first("last").alias("last"))
    n_recent = F.least(F.col("n_days"), F.lit(RECENT_DAYS))
    level = (F.col("recent") + F.lit(PRIOR_DAYS) * F.col("total") / F.col("n_days")) / (n_recent + PRIOR_DAYS)

    calendar = span.where("n_days > 0").select(F.explode(F.sequence(F.col("first"), F.date_sub(start, 1))).alias("order_date"))
    by_day = calendar.join(past.groupBy("order_date").agg(F.sum("units").alias("units")), "order_date", "left")
    by_weekday = by_day.groupBy(F.weekday("order_date").alias("weekday")).agg(F.avg(F.coalesce("units", F.lit(0))).alias("busy"))
    usual = by_weekday.agg(F.avg("busy").alias("usual"))
    factors = by_weekday.join(F.broadcast(usual)).select("weekday", F.when(F.col("usual") > 0, F.greatest(F.lit(0.0), F.col("busy") / F.col("usual"))).otherwise(1.0).alias("factor"))

    ahead = F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("sales_date")
    rows = sold.select("product_id", "last", F.greatest(F.lit(0.0), level).alias("level"), ahead).withColumn("weekday", F.weekday("sales_date"))
    then = units.select("product_id", F.col("order_date").alias("sales_date"), "units")
    rows = rows.join(F.broadcast(factors), "weekday", "left").join(then, ["product_id", "sales_date"], "left")
    actual = F.when(F.col("sales_date") <= F.col("last"), F.coalesce("units", F.lit(0))).cast("bigint")
    return rows.select("product_id", "sales_date", (F.col("level") * F.coalesce("factor", F.lit(1.0))).alias("forecast_units"), actual.alias("actual_units"))
