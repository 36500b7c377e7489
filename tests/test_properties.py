"""Properties over generated inputs; every value is made up for the tests."""

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.money import half_up_mean
from salesmart.operators import conform as C
from tests import fixtures

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_half_up_mean_equals_decimal_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "c long, n long")
    got = [r[0] for r in df.select(half_up_mean(F.col("c"), F.col("n"))).collect()]
    want = [int((Decimal(c) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for c, n in pairs]
    assert got == want


BASE = datetime(2026, 1, 1, tzinfo=timezone.utc)
order_rows = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", " 2 ", "2.0", "3", "x", None]),
        st.sampled_from(["1", "2", None]),
        st.sampled_from(["1", "2", None, "SKU?"]),
        st.sampled_from(["1", "2", "0", None]),
        st.sampled_from(["10.00", "9.99", None]),
        st.sampled_from(["2026-01-01", "2026-01-02 10:00:00", None]),
        st.integers(0, 3).map(lambda d: BASE + timedelta(days=d)),
        st.sampled_from(["a.csv", "b.csv"]),
    ),
    max_size=25,
)


@FAST
@given(order_rows, st.integers(1, 5))
def test_dedupe_is_idempotent_and_ignores_partitioning(spark, rows, parts):
    log = fixtures.order_log(spark, rows)
    once = sorted(map(tuple, C.conform_orders(log).collect()), key=repr)
    shuffled = sorted(map(tuple, C.conform_orders(log.repartition(parts)).collect()), key=repr)
    assert once == shuffled
    conformed = C.conform_orders(log)
    again = C.reduce_orders(conformed).select(*C.CONFORMED_ORDER_COLUMNS)
    assert sorted(map(tuple, again.collect()), key=repr) == once
    assert len({r[0] for r in once}) == len(once)
