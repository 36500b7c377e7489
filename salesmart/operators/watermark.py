"""Event-time windows with a watermark, recomputed from the load history.

The streaming job :func:`salesmart.streaming.jobs.hourly_web_orders` runs one
micro-batch per load; the watermark in force for a load is the greatest event
time seen in all earlier loads minus the delay, and a row whose window ends at
or before it is dropped.  Because that rule depends only on the order of the
loads, the same result can be recomputed in one batch job, which is how a
backfill or an audit of the streaming output is done:

1. per load, the greatest event time (one small row per load);
2. a running maximum over the loads in arrival order gives each load's
   watermark (a window over the few load rows);
3. rows are joined to their load's watermark, late rows dropped, and the
   rest aggregated per event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import cents, cents_to_amount


def windowed_counts_replay(
    rows: DataFrame,
    event_time: str = "order_ts",
    window: str = "1 hour",
    delay_hours: float = 48.0,
) -> DataFrame:
    """Per event-time window: kept rows and revenue, as the watermarked stream computes them."""
    timed = rows.where(F.col(event_time).isNotNull())
    loads = timed.groupBy("_ingested_at").agg(F.max(event_time).alias("_max_ts"))
    earlier = Window.orderBy("_ingested_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = loads.select(
        "_ingested_at",
        (F.max("_max_ts").over(earlier) - F.expr(f"INTERVAL {int(delay_hours * 3600)} SECONDS")).alias("_watermark"),
    )
    windowed = timed.join(marks, "_ingested_at").withColumn("_w", F.window(event_time, window))
    kept = windowed.where(F.col("_watermark").isNull() | (F.col("_w.end") > F.col("_watermark")))
    return kept.groupBy("_w").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(cents(F.col("quantity") * F.col("unit_price"))).alias("_cents"),
    ).select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        "orders",
        cents_to_amount("_cents").alias("revenue"),
    )
