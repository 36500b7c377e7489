"""Mart models: staged daily sales, the daily fact and the customer dimension.

Each model is a pure function of its input rows; :func:`column_tests` runs
the declared column tests (``not_null``, ``unique``, ``accepted_values``) of
a model as one aggregate and returns a failing count per test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import cents
from salesmart.operators.metrics import trailing_mean

# Value tiers, first match wins: lower bound in cents and tier name.
LTV_TIERS = ((500_000, "Platinum"), (200_000, "Gold"), (50_000, "Silver"))
DEFAULT_TIER = "Bronze"
TIER_NAMES = ("Platinum", "Gold", "Silver", "Bronze")


def ltv_tier(value: Column) -> Column:
    """Tier of a lifetime value, compared exactly in cents; NULL and negatives are Bronze."""
    value_cents = cents(value)
    expr = None
    for bound, name in LTV_TIERS:
        cond = value_cents >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_TIER))


def staged_daily_sales(daily: DataFrame) -> DataFrame:
    """Rename the date to ``sales_date`` and narrow counts to 32-bit integers."""
    return daily.select(
        F.col("order_date").alias("sales_date"),
        F.col("total_orders").cast("int").alias("total_orders"),
        "total_revenue",
        "avg_order_value",
        F.col("unique_customers").cast("int").alias("unique_customers"),
    )


def daily_sales_fact(staged: DataFrame) -> DataFrame:
    """Staged rows plus the trailing seven-row mean of revenue (NULL date last)."""
    return trailing_mean(staged, "total_revenue", "sales_date")


def customer_dimension(ltv: DataFrame) -> DataFrame:
    """Customer attributes with lifetime value, 32-bit order count and value tier."""
    return ltv.select(
        "customer_id",
        "name",
        "email",
        "region",
        "signup_date",
        "lifetime_value",
        F.col("total_orders").cast("int").alias("total_orders"),
        ltv_tier(F.col("lifetime_value")).alias("ltv_tier"),
    )


# (column, test, accepted values) declared per model.
STAGED_TESTS = (("sales_date", "not_null", None), ("sales_date", "unique", None), ("total_revenue", "not_null", None))
FACT_TESTS = STAGED_TESTS
DIMENSION_TESTS = (
    ("customer_id", "not_null", None),
    ("customer_id", "unique", None),
    ("ltv_tier", "accepted_values", TIER_NAMES),
)


def column_tests(df: DataFrame, model: str, tests: Sequence[tuple[str, str, Sequence[str] | None]]) -> DataFrame:
    """Failing counts per declared test: (model, column_name, test, failures, passed).

    ``not_null`` counts NULL rows; ``unique`` counts distinct non-NULL values
    that occur more than once; ``accepted_values`` counts distinct non-NULL
    values outside the list.  An empty model passes every test.
    """
    parts = []
    for column, test, accepted in tests:
        if test == "not_null":
            failures = df.agg(F.count_if(F.col(column).isNull()).alias("failures"))
        elif test == "unique":
            failures = (
                df.where(F.col(column).isNotNull())
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.count_if(F.col("_n") > 1).alias("failures"))
            )
        elif test == "accepted_values":
            failures = (
                df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
                .select(column)
                .distinct()
                .agg(F.count(F.lit(1)).alias("failures"))
            )
        else:
            raise ValueError(f"unknown column test {test!r}")
        parts.append(
            failures.select(
                F.lit(model).alias("model"),
                F.lit(column).alias("column_name"),
                F.lit(test).alias("test"),
                F.col("failures").cast("bigint").alias("failures"),
                (F.col("failures") == 0).alias("passed"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
