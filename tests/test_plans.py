"""Physical-plan properties of the main jobs."""

from salesmart.operators import conform as C
from salesmart.operators import metrics as M
from salesmart.operators import quality as Q
from tests import fixtures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_on_the_hot_path(spark):
    orders = C.conform_orders(fixtures.order_log(spark))
    customers = C.conform_customers(fixtures.customer_log(spark))
    for df in (orders, M.daily_sales(orders), M.customer_ltv(customers, orders), M.daily_sales_by_region(orders, customers)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_version_is_limited_before_and_after_the_shuffle(spark):
    plan = _plan(C.conform_orders(fixtures.order_log(spark)))
    assert plan.count("WindowGroupLimit") == 2
    assert "Partial" in plan and "Final" in plan


def test_fused_row_checks_scan_once(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1, None, 2.0), (2, 3, None)], "a long, b long, c double").write.parquet(path)
    df = spark.read.parquet(path)
    plan = _plan(Q.null_counts(df, ["a", "b", "c"], "t", 5.0))
    assert plan.count("FileScan") == 1


def test_daily_sales_reads_only_the_columns_it_needs(spark, scratch):
    path = f"{scratch}/orders"
    C.conform_orders(fixtures.order_log(spark)).write.parquet(path)
    plan = _plan(M.daily_sales(spark.read.parquet(path)))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    schema = scan[scan.index("ReadSchema"):]
    for needed in ("order_date", "customer_id", "revenue"):
        assert needed in schema
    for unused in ("product_id", "quantity", "unit_price", "order_ts", "_source_file"):
        assert unused not in schema
