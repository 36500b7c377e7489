"""Affinity, scores and forecast on small tables.  All orders here are made up for the tests."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.operators import customers as B
from salesmart.operators import forecast as P
from salesmart.plans import gold
from salesmart.plans.customers import product_demand_forecast_job


@pytest.mark.parametrize("slice_size", [1, 3, 64])
def test_large_baskets_give_the_same_pairs_in_slices(spark, slice_size):
    r = random.Random(slice_size)
    bought = {(c, p) for c in range(6) for p in r.sample(range(40), r.choice([1, 2, 7, 30]))}
    expected = Counter(pair for c in range(6) for pair in combinations(sorted(p for d, p in bought if d == c), 2))
    got = B.product_pairs(spark.createDataFrame(sorted(bought), "customer_id long, product_id long"), slice_size).collect()
    assert {(r.product_a, r.product_b): r.customers_both for r in got} == expected


def test_baskets_leave_out_returns_guests_and_unknown_products(spark):
    rows = [(1, 5, 1), (2, 5, 1), (2, 5, 3), (2, 6, 0), (2, None, 1), (None, 5, 1), (3, 7, None), (4, 9, 1)]
    orders = spark.createDataFrame(rows, "customer_id long, product_id long, quantity int")
    assert sorted(map(tuple, B.baskets(orders).collect())) == [(2, 5), (4, 9)]


@pytest.mark.parametrize("values", [[5], [1, 2], [7] * 9, [1, 1, 1, 2, 3, 3, 9, 9, 9, 9, 9], list(range(23)), [-3, -3, 0, 4, 4, 4, 4, 4, 4, 4]])
def test_cuts_give_the_rank_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    cuts = B.group_cuts(df, {"v": F.col("v"), "minus": -F.col("v")}, 5, lambda x: x.sparkSession.createDataFrame(x.collect(), x.schema))
    for name, all_values in (("v", values), ("minus", [-v for v in values])):
        for v in all_values:
            assert 1 + sum(c < v for c in cuts[name]) == 1 + 5 * sum(x < v for x in all_values) // len(all_values)


def _units(spark, later):
    r, first, rows = random.Random(1), date(2025, 7, 7), []
    for day in range(140):
        when = first + timedelta(days=day)
        rows += [(1, when, r.randint(8, 12) * (3 if when.weekday() == 5 else 1)), (2, when, 1)] if day < 112 or later else []
    rows += [(3, first + timedelta(days=120), 4)] if later else []  # sold only after the forecast was made
    return spark.createDataFrame(rows, "product_id long, order_date date, units long")


def test_forecast_follows_weekdays_and_ignores_the_future(spark):
    start = "2025-10-27"
    seen = P.demand_forecast(_units(spark, True), start).collect()
    blind = P.demand_forecast(_units(spark, False), start).collect()
    key = lambda rows: sorted((r.product_id, r.sales_date, round(r.forecast_units, 9)) for r in rows)
    assert key(seen) == key(blind) and {r.product_id for r in seen} == {1, 2} and len(seen) == 56
    assert all(r.actual_units is None for r in blind) and all(r.actual_units is not None for r in seen)
    ones = [r for r in seen if r.product_id == 1]
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in ones)
    mean = sum(r.actual_units for r in ones) / 28
    assert error < 0.2 * sum((mean - r.actual_units) ** 2 for r in ones)


def test_forecast_beats_the_plain_mean_on_landed_orders(spark, sf_medium):
    rows = product_demand_forecast_job(spark, sf_medium)
    assert rows.where("forecast_units < 0 or isnan(forecast_units)").isEmpty()
    units = P.daily_units(gold.conformed_orders(spark, sf_medium))
    n_days = (date(2025, 11, 30) - units.agg(F.min("order_date")).first()[0]).days
    means = units.where("order_date < '2025-11-30'").groupBy("product_id").agg((F.sum("units") / n_days).alias("mean"))
    errors = rows.join(means, "product_id").agg(F.sum((F.col("forecast_units") - F.col("actual_units")) ** 2), F.sum((F.col("mean") - F.col("actual_units")) ** 2)).first()
    assert errors[0] <= 1.05 * errors[1]
