"""The Spark jobs against independent DuckDB formulations over the landed tables."""

import os

import duckdb
import pytest

from salesmart.plans import analytics, checks, customers, duckdb_sql, gold, history, marts, silver

CASES = [
    ("conform_orders", duckdb_sql.CONFORMED_ORDERS_SQL, silver.conform_orders_job),
    ("conform_customers", duckdb_sql.CONFORMED_CUSTOMERS_SQL, silver.conform_customers_job),
    ("conform_products", duckdb_sql.CONFORMED_PRODUCTS_SQL, silver.conform_products_job),
    ("daily_sales", duckdb_sql.DAILY_SALES_SQL, gold.daily_sales_job),
    ("customer_ltv", duckdb_sql.CUSTOMER_LTV_SQL, gold.customer_ltv_job),
    ("staged_daily_sales", duckdb_sql.STAGED_DAILY_SALES_SQL, marts.staged_daily_sales_job),
    ("daily_sales_fact", duckdb_sql.DAILY_SALES_FACT_SQL, marts.daily_sales_fact_job),
    ("customer_dimension", duckdb_sql.CUSTOMER_DIMENSION_SQL, marts.customer_dimension_job),
    ("orders_as_of", duckdb_sql.ORDERS_AS_OF_SQL, history.orders_as_of_job),
    ("customers_as_of", duckdb_sql.CUSTOMERS_AS_OF_SQL, history.customers_as_of_job),
    ("daily_sales_as_of", duckdb_sql.DAILY_SALES_AS_OF_SQL, history.daily_sales_as_of_job),
    ("monthly_sales", duckdb_sql.MONTHLY_SALES_SQL, analytics.monthly_sales_job),
    ("daily_sales_by_region", duckdb_sql.DAILY_SALES_BY_REGION_SQL, analytics.daily_sales_by_region_job),
    ("daily_sales_by_category", duckdb_sql.DAILY_SALES_BY_CATEGORY_SQL, analytics.daily_sales_by_category_job),
    ("top_products_by_revenue", duckdb_sql.TOP_PRODUCTS_BY_REVENUE_SQL, analytics.top_products_by_revenue_job),
    ("top_customers_by_value", duckdb_sql.TOP_CUSTOMERS_BY_VALUE_SQL, analytics.top_customers_by_value_job),
    ("tier_counts_by_region", duckdb_sql.TIER_COUNTS_BY_REGION_SQL, analytics.tier_counts_by_region_job),
    ("signup_after_first_order", duckdb_sql.SIGNUP_AFTER_FIRST_ORDER_SQL, analytics.signup_after_first_order_job),
    ("check_not_empty", duckdb_sql.CHECK_NOT_EMPTY_SQL, checks.check_not_empty_job),
    ("duplicate_versions", duckdb_sql.DUPLICATE_VERSIONS_SQL, history.duplicate_versions_job),
    ("late_arriving_orders", duckdb_sql.LATE_ARRIVING_ORDERS_SQL, history.late_arriving_orders_job),
    ("product_affinity", duckdb_sql.PRODUCT_AFFINITY_SQL, customers.product_affinity_job),
    ("customer_rfm_scores", duckdb_sql.CUSTOMER_RFM_SCORES_SQL, customers.customer_rfm_scores_job),
]


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = round(v, 6)
        elif getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='America/New_York'")
    for name in ("order_log", "customer_log", "product_log", "order_json"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, tables, name, sql, job):
    folder, con = tables
    expected = sorted((_norm(r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((_norm(r) for r in job(spark, folder).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
