from pyspark.sql import functions as F

from salesmart.functions.money import cents, cents_to_amount, half_up_mean, half_up_mean_amount


def test_half_up_mean_rounds_away_from_zero(spark):
    rows = [(5, 2), (-5, 2), (4, 3), (5, 3), (0, 4), (7, 0), (None, 3), (2, 4), (-2, 4)]
    df = spark.createDataFrame(rows, "c long, n long")
    got = [r[0] for r in df.select(half_up_mean(F.col("c"), F.col("n"))).collect()]
    assert got == [3, -3, 1, 2, 0, None, None, 1, -1]


def test_cents_round_trip(spark):
    df = spark.createDataFrame([(441.24,), (0.1 + 0.2,), (None,), (-12.5,)], "a double")
    got = [tuple(r) for r in df.select(cents("a"), cents_to_amount(cents("a"))).collect()]
    assert got == [(44124, 441.24), (30, 0.3), (None, None), (-1250, -12.5)]


def test_half_up_mean_amount(spark):
    df = spark.createDataFrame([(100001, 2)], "c long, n long")
    assert df.select(half_up_mean_amount(F.col("c"), F.col("n"))).first()[0] == 500.01
