
import pytest

from salesmart.operators import marts as K
from salesmart.operators import quality as Q


def test_unique_counts_surplus_rows_with_null_keys_equal(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "k long")
    row = Q.key_counts(df, ["k"], "t").first()
    assert (row.rows, row.distinct_keys, row.surplus, row.passed) == (5, 2, 3, False)
    tests = K.column_tests(df, "m", [("k", "unique", None), ("k", "not_null", None)]).collect()
    assert [(r.test, r.failures) for r in tests] == [("unique", 1), ("not_null", 2)]


def test_null_share_limit_is_inclusive_and_empty_fails(spark):
    one = spark.createDataFrame([(None,)] + [(1,)] * 19, "c long")
    two = spark.createDataFrame([(None,)] * 2 + [(1,)] * 18, "c long")
    empty = spark.createDataFrame([], "c long")
    assert Q.null_counts(one, ["c"], "t", 5.0).first().passed
    assert not Q.null_counts(two, ["c"], "t", 5.0).first().passed
    row = Q.null_counts(empty, ["c"], "t", 5.0).first()
    assert row.null_pct is None and not row.passed


def test_range_and_positive_treat_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,), (float("nan"),), (0.0,), (5.01,)], "v double")
    assert Q.value_range(df, {"v": (1.0, 5.0)}, "t").first().bad_rows == 3
    assert Q.positive(df, ["v"], "t").first().bad_rows == 1


def test_accepted_values_exact_and_null_in_list_ignored(spark):
    df = spark.createDataFrame([("North",), ("north",), (" West",), ("",), (None,), ("north",)], "r string")
    row = Q.accepted_values(df, "r", ["North", "West", None], "customers").first()
    assert row.bad_rows == 4 and row.bad_values == ["", " West", "north"] and not row.passed
    empty = Q.accepted_values(spark.createDataFrame([], "r string"), "r", ["North"], "c").first()
    assert empty.bad_rows == 0 and empty.bad_values == [] and empty.passed


def test_orphans_count_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (7,)], "k long")
    parent = spark.createDataFrame([(1,), (3,)], "k long")
    row = Q.orphans(child, "k", parent, "k", "parents").first()
    assert (row.orphan_rows, row.distinct_orphan_keys, row.passed) == (4, 2, False)


def test_freshness_and_reconcile(spark):
    df = spark.createDataFrame([("2025-12-27 12:00:00",), ("2025-12-29 00:00:00",)], "s string").selectExpr("cast(s as timestamp) as ts")
    row = Q.freshness(df, "ts", "t", "2025-12-28 12:00:00", 24.0).first()
    assert row.age_hours == -12.0 and row.passed
    empty = Q.freshness(spark.createDataFrame([], "ts timestamp"), "ts", "t", "2025-12-28 12:00:00", 24.0).first()
    assert not empty.passed
    counts = spark.createDataFrame([(100, 80), (100, 79), (100, 121), (0, 0)], "s long, t long")
    import pyspark.sql.functions as F

    got = [r[0] for r in counts.select(Q.reconcile(F.col("s"), F.col("t"), "o", 20.0).alias("r")).select("r.passed").collect()]
    assert got == [True, False, False, False]


def test_enforce_names_every_failed_check(spark):
    df = spark.createDataFrame([(None,), (None,)], "c long")
    report = Q.union_all([Q.not_empty(spark.createDataFrame([], "c long"), "empty"), Q.null_share(df, ["c"], "nulls", 5.0)])
    with pytest.raises(Q.DataQualityError) as err:
        Q.enforce(report)
    assert err.value.failed == ["empty.not_empty(*)", "nulls.null_share(c)"]


def test_schema_checks(spark):
    df = spark.createDataFrame([("1", 2)], "a string, b int")
    rows = {r.column_name: r for r in Q.schema_differences(spark, df, [("a", "bigint"), ("b", "int"), ("c", "string")]).collect()}
    assert rows["a"].status == "type_mismatch" and rows["b"].status == "ok" and rows["c"].status == "missing"
    missing = Q.missing_columns(spark, {"t": df}, {"t": ["a", "B", "c"]}).first()
    assert missing.missing == ["B", "c"] and not missing.passed


def test_tiers_are_exact_on_cents(spark):
    df = spark.createDataFrame([(5000.0,), (4999.99,), (2000.0,), (500.0,), (499.99,), (None,), (-1.0,)], "v double")
    got = [r[0] for r in df.select(K.ltv_tier(df["v"])).collect()]
    assert got == ["Platinum", "Gold", "Gold", "Silver", "Bronze", "Bronze", "Bronze"]


def test_fused_order_gates_equal_the_separate_checks(spark):
    from salesmart.operators import conform as C
    from tests import fixtures

    cases = [
        C.conform_orders(fixtures.order_log(spark)),
        spark.createDataFrame([(1, None, 2.0), (1, 3, None), (None, 3, 1.0), (None, None, None)], "order_id long, customer_id long, revenue double"),
        spark.createDataFrame([], "order_id long, customer_id long, revenue double"),
    ]
    cols = ["order_id", "customer_id", "revenue"]
    for df in cases:
        fused = sorted(tuple(r) for r in Q.null_share_and_unique(df, cols, "order_id", "orders", 5.0).collect())
        separate = sorted(tuple(r) for r in Q.union_all([Q.null_share(df, cols, "orders", 5.0), Q.unique(df, ["order_id"], "orders")]).collect())
        assert fused == separate
