"""Gold layer and sales analytics over conformed orders.

Money is summed exactly over integer cents (:mod:`salesmart.functions.money`).
Because conformed orders hold one row per ``order_id`` (a gated
post-condition of the silver layer), the number of distinct orders in a group
equals its row count; using ``count`` instead of ``count(DISTINCT)`` keeps the
aggregate a single partial/final hash aggregation without an ``Expand``.

Joins to customers or products follow an aggregate-first shape: orders are
first reduced per (group, customer) or (group, product), which collapses hot
keys such as the guest-checkout account map-side, and only then joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import cents, cents_to_amount, half_up_mean_amount
from salesmart.operators.asof import as_of_join

DAILY_SALES_COLUMNS = ("order_date", "total_orders", "total_revenue", "avg_order_value", "unique_customers")
CUSTOMER_LTV_COLUMNS = (
    "customer_id", "name", "email", "region", "signup_date", "_ingested_at", "_source_file",
    "lifetime_value", "total_orders", "last_order_date",
)


def _revenue_aggregates() -> list:
    rc = cents("revenue")
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(rc).alias("_cents"),
        F.count(rc).alias("_priced"),
    ]


def daily_sales(orders: DataFrame) -> DataFrame:
    """Daily KPIs: orders, revenue, mean order value and distinct customers per order date."""
    return (
        orders.groupBy("order_date")
        .agg(*_revenue_aggregates(), F.count_distinct("customer_id").alias("unique_customers"))
        .select(
            "order_date",
            "total_orders",
            cents_to_amount("_cents").alias("total_revenue"),
            half_up_mean_amount(F.col("_cents"), F.col("_priced")).alias("avg_order_value"),
            "unique_customers",
        )
    )


def moved_sales(moves: DataFrame) -> DataFrame:
    """What order versions that come (``move`` 1) or go (-1) add to each day and customer."""
    value = cents("revenue")
    return moves.groupBy("order_date", "customer_id").agg(
        F.sum("move").alias("orders"),
        F.coalesce(F.sum(F.col("move") * value), F.lit(0)).alias("cents"),
        F.sum(F.when(value.isNotNull(), F.col("move")).otherwise(0)).alias("priced"),
    )


def moved_days(moved: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """What ``moved`` sales add to each day, distinct customers included.

    ``earlier`` has what was added before for the same days and customers.
    """
    before = F.lit(0).cast("bigint").alias("before")
    rows = moved.select("order_date", "customer_id", "orders", "cents", "priced", before)
    if earlier is not None:
        none = [F.lit(0).cast(moved.schema[c].dataType).alias(c) for c in ("orders", "cents", "priced")]
        rows = rows.unionByName(earlier.select("order_date", "customer_id", *none, F.col("orders").alias("before")))
    sums = [F.sum(c).alias(c) for c in ("orders", "cents", "priced")]
    pairs = rows.groupBy("order_date", "customer_id").agg(*sums, F.sum("before").alias("before"))
    buys, bought = F.col("before") + F.col("orders") > 0, F.col("before") > 0
    customers = F.when(F.col("customer_id").isNotNull(), buys.cast("int") - bought.cast("int")).otherwise(0)
    return pairs.groupBy("order_date").agg(*sums, F.sum(customers).alias("customers"))


def daily_sales_of_totals(days: DataFrame) -> DataFrame:
    """:func:`daily_sales` from the added-up results of :func:`moved_days`."""
    return days.where("orders > 0").select(
        "order_date",
        F.col("orders").alias("total_orders"),
        F.when(F.col("priced") > 0, cents_to_amount("cents")).alias("total_revenue"),
        half_up_mean_amount(F.col("cents"), F.col("priced")).alias("avg_order_value"),
        F.col("customers").alias("unique_customers"),
    )


def customer_order_totals(orders: DataFrame) -> DataFrame:
    """Per customer: revenue cents, order count and last order date."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(cents("revenue")).alias("_cents"),
            F.count(F.lit(1)).alias("_orders"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime value per conformed customer; customers without orders get 0."""
    totals = customer_order_totals(orders)
    return customers.join(totals, "customer_id", "left").select(
        *customers.columns,
        F.coalesce(cents_to_amount("_cents"), F.lit(0.0)).alias("lifetime_value"),
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "last_order_date",
    )


def _grouped_sales(orders: DataFrame, keys: list[str], with_mean: bool) -> DataFrame:
    agg = orders.groupBy(*keys).agg(
        *_revenue_aggregates(), F.count_distinct("customer_id").alias("unique_customers")
    )
    cols = [*keys, "total_orders", cents_to_amount("_cents").alias("total_revenue")]
    if with_mean:
        cols.append(half_up_mean_amount(F.col("_cents"), F.col("_priced")).alias("avg_order_value"))
    cols.append("unique_customers")
    return agg.select(*cols)


def daily_sales_by_channel(orders: DataFrame) -> DataFrame:
    """Daily KPIs per sales channel (orders carry a ``channel`` column)."""
    return _grouped_sales(orders, ["order_date", "channel"], with_mean=True)


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Monthly KPIs with distinct customers and active days per calendar month."""
    return (
        orders.withColumn("month_start", F.trunc("order_date", "month"))
        .groupBy("month_start")
        .agg(
            *_revenue_aggregates(),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.size(F.collect_set("order_date")).cast("bigint").alias("active_days"),  # 31 at most
        )
        .select(
            "month_start",
            "total_orders",
            cents_to_amount("_cents").alias("total_revenue"),
            half_up_mean_amount(F.col("_cents"), F.col("_priced")).alias("avg_order_value"),
            "unique_customers",
            "active_days",
        )
    )


def _per_day_and_key(orders: DataFrame, key: str, extra: list | None = None) -> DataFrame:
    """Orders reduced to one row per (order_date, key) before any join."""
    return orders.groupBy("order_date", key).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(cents("revenue")).alias("_cents"),
        *(extra or []),
    )


def daily_sales_by_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily orders, revenue and distinct customers per customer region.

    Orders of NULL or unknown customers fall under a NULL region.  Orders are
    pre-aggregated per (day, customer) before the join, so a hot customer key
    contributes at most one row per day to the join.
    """
    per_customer = _per_day_and_key(orders, "customer_id")
    regions = customers.select("customer_id", "region")
    joined = per_customer.join(regions, "customer_id", "left")
    return (
        joined.groupBy("order_date", "region")
        .agg(
            F.sum("_orders").alias("total_orders"),
            F.sum("_cents").alias("_cents"),
            F.count("customer_id").alias("unique_customers"),
        )
        .select(
            "order_date",
            "region",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            cents_to_amount("_cents").alias("total_revenue"),
            F.col("unique_customers").cast("bigint").alias("unique_customers"),
        )
    )


def daily_sales_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Daily orders, units and revenue per product category (NULL for unknown products)."""
    per_product = _per_day_and_key(orders, "product_id", [F.sum("quantity").alias("_units")])
    categories = products.select("product_id", "category")
    joined = per_product.join(categories, "product_id", "left")
    return (
        joined.groupBy("order_date", "category")
        .agg(
            F.sum("_orders").alias("total_orders"),
            F.sum("_units").alias("units"),
            F.sum("_cents").alias("_cents"),
        )
        .select(
            "order_date",
            "category",
            F.col("total_orders").cast("bigint").alias("total_orders"),
            F.col("units").cast("bigint").alias("units"),
            cents_to_amount("_cents").alias("total_revenue"),
        )
    )


def trailing_mean(
    df: DataFrame,
    value: str,
    order: str,
    partition: list[str] | None = None,
    rows: int = 7,
    name: str = "revenue_7d_moving_avg",
) -> DataFrame:
    """Mean of ``value`` over the current and ``rows - 1`` preceding rows.

    Rows, not calendar days: gaps are not filled.  NULL order values sort last.
    The mean is exact over cents and rounded half away from zero to 2 decimals.
    Without a partition the frame spans the whole table (one row per day, so
    it stays small); pass ``partition`` for wider inputs.
    """
    window = (
        Window.partitionBy(*(partition or []))
        .orderBy(F.col(order).asc_nulls_last())
        .rowsBetween(-(rows - 1), 0)
    )
    value_cents = cents(value)
    total = F.sum(value_cents).over(window)
    n = F.count(value_cents).over(window)
    return df.withColumn(name, half_up_mean_amount(total, n))


def tier_counts_by_region(dimension: DataFrame) -> DataFrame:
    """Customers and lifetime value per (region, value tier)."""
    return (
        dimension.groupBy("region", "ltv_tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(cents("lifetime_value")).alias("_cents"),
            F.sum("total_orders").alias("_orders"),
        )
        .select(
            "region",
            "ltv_tier",
            "customers",
            cents_to_amount("_cents").alias("total_lifetime_value"),
            # avg_orders: orders are whole numbers, so cents arithmetic on x100 is exact
            half_up_mean_amount(F.col("_orders") * 100, F.col("customers")).alias("avg_orders"),
        )
    )


def top_customers_by_value(ltv: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the greatest lifetime value, ties to the smaller id."""
    top = ltv.select("customer_id", "name", "region", "lifetime_value", "total_orders").orderBy(
        F.col("lifetime_value").desc(), F.col("customer_id").asc()
    ).limit(k)
    ranked = Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(ranked).alias("rank"),
        "customer_id", "name", "region", "lifetime_value", "total_orders",
    )


def top_products_by_revenue(orders: DataFrame, products: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` products with the greatest revenue, with catalogue name and category."""
    per_product = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum(cents("revenue")), F.lit(0)).alias("_cents"), F.count(F.lit(1)).alias("total_orders"))
    )
    top = per_product.orderBy(F.col("_cents").desc(), F.col("product_id").asc()).limit(k)
    ranked = Window.orderBy(F.col("_cents").desc(), F.col("product_id").asc())
    names = products.select("product_id", "product_name", "category")
    return (
        top.join(names, "product_id", "left")
        .select(
            F.row_number().over(ranked).alias("rank"),
            "product_id",
            "product_name",
            "category",
            cents_to_amount("_cents").alias("total_revenue"),
            "total_orders",
        )
    )


def orphan_revenue_reconciliation(daily: DataFrame, ltv: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Daily revenue must equal lifetime value plus revenue of orders without a known customer.

    The three cent totals are stacked as rows and folded by one aggregate.
    """
    spent = orders.groupBy("customer_id").agg(F.sum(cents("revenue")).alias("_c"))  # one row for the guest account too
    orphans = spent.join(customers.select("customer_id"), "customer_id", "left_anti")
    parts = (
        daily.select(F.lit("daily").alias("_part"), cents("total_revenue").alias("_c"))
        .unionByName(ltv.select(F.lit("ltv").alias("_part"), cents("lifetime_value").alias("_c")))
        .unionByName(orphans.select(F.lit("orphan").alias("_part"), "_c"))
    )

    def total(part: str):
        return F.coalesce(F.sum(F.when(F.col("_part") == part, F.col("_c"))), F.lit(0))

    folded = parts.agg(total("daily").alias("daily_c"), total("ltv").alias("ltv_c"), total("orphan").alias("orphan_c"))
    diff = F.col("daily_c") - F.col("ltv_c") - F.col("orphan_c")
    return folded.select(
        cents_to_amount("daily_c").alias("daily_revenue"),
        cents_to_amount("ltv_c").alias("ltv_revenue"),
        cents_to_amount("orphan_c").alias("orphan_revenue"),
        cents_to_amount(diff).alias("difference"),
        (diff == 0).alias("balanced"),
    )


def signup_after_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers whose signup date is later than their first order date."""
    first = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order_date"))
    )
    return (
        customers.select("customer_id", "signup_date")
        .join(first, "customer_id")
        .where(F.col("first_order_date") < F.col("signup_date"))
        .select(
            "customer_id",
            "signup_date",
            "first_order_date",
            F.datediff("signup_date", "first_order_date").alias("days_early"),
        )
    )


def days_without_sales(orders: DataFrame) -> DataFrame:
    """Calendar dates between the first and last order date with no order.

    Built from the distinct order dates alone (at most one row per day): the
    gap after each sales day is expanded into its missing dates.
    """
    days = orders.where(F.col("order_date").isNotNull()).select("order_date").distinct()
    following = Window.orderBy("order_date")
    gaps = days.withColumn("_next", F.lead("order_date").over(following)).where(
        F.datediff("_next", "order_date") > 1
    )
    return gaps.select(
        F.explode(F.sequence(F.date_add("order_date", 1), F.date_sub("_next", 1))).alias("missing_date"),
        (F.datediff("_next", "order_date") - 1).cast("int").alias("gap_days"),
    )


def price_vs_catalogue(orders: DataFrame, product_versions: DataFrame) -> DataFrame:
    """Per product: order prices against the list price in force when each order was placed.

    ``product_versions`` is the catalogue's change history.  Orders are
    first reduced per (product, order time, unit price), so a popular
    product contributes one row per distinct price and moment to the join.
    """
    reduced = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "order_ts", "unit_price")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    versions = product_versions.select("product_id", "base_price", "valid_from", "valid_to")
    priced = as_of_join(reduced, versions, "product_id", "order_ts")
    has_both = F.col("unit_price").isNotNull() & F.col("v_base_price").isNotNull()
    n = F.col("_orders")
    agg = priced.groupBy("product_id").agg(
        F.sum(n).alias("orders"),
        F.sum(F.when(has_both, n)).alias("_compared"),
        F.sum(F.when(has_both, n * cents("unit_price"))).alias("_price_c"),
        F.sum(F.when(has_both, n * cents("v_base_price"))).alias("_list_c"),
        F.sum(F.when(has_both & (cents("unit_price") < cents("v_base_price")), n)).alias("_below"),
    )
    compared = F.coalesce(F.col("_compared"), F.lit(0))
    return agg.select(
        "product_id",
        F.col("orders").cast("bigint").alias("orders"),
        compared.cast("bigint").alias("orders_with_list_price"),
        half_up_mean_amount(F.col("_price_c"), compared).alias("avg_unit_price"),
        half_up_mean_amount(F.col("_list_c"), compared).alias("avg_list_price"),
        F.coalesce(F.col("_below"), F.lit(0)).cast("bigint").alias("below_list_orders"),
        F.when(compared > 0, F.coalesce(F.col("_below"), F.lit(0)) / compared * 100.0).alias("below_list_pct"),
    )


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first order (cohort) and how many order again in each later month.

    Orders are reduced to one row per (customer, month) first; the guest
    account or any other hot customer is then a single row per month.
    """
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("activity_month"))
        .distinct()
    )
    first = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    counts = (
        active.join(first, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since_first"),
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers") * 100.0).alias("retention_pct"),
    )
