"""Customer behaviour: what is bought together, scores for campaigns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import cents

GUEST_CUSTOMER = 1
#: Products per slice of a basket; a larger basket becomes pairs of slices.
BASKET_SLICE = 64


def baskets(orders: DataFrame, guest: int = GUEST_CUSTOMER) -> DataFrame:
    """Distinct (``customer_id``, ``product_id``) of real purchases; the guest account, shared by many people, is left out."""
    bought = orders.where((F.col("quantity") > 0) & (F.col("customer_id") != guest) & F.col("product_id").isNotNull())
    return bought.select("customer_id", "product_id").distinct()


def product_pairs(bought: DataFrame, slice_size: int = BASKET_SLICE) -> DataFrame:
    """``product_a`` < ``product_b`` and ``customers_both``, for pairs with a common customer.

    A basket holds each product of the catalogue once at most.  Large ones are cut into
    slices, and the pairs of slices are dealt out anew, so no task builds all pairs of a
    customer.  Pairs are counted before they are shuffled.
    """
    basket = bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")).where(F.size("products") > 1)
    small = basket.where(F.size("products") <= slice_size).select(F.col("products").alias("left"), F.col("products").alias("right"))

    starts = F.sequence(F.lit(1), F.size("products"), F.lit(slice_size))
    large = basket.where(F.size("products") > slice_size).select("customer_id", "products", F.explode(starts).alias("i"))
    large = large.select("customer_id", "products", "i", F.explode(F.sequence(F.col("i"), F.size("products"), F.lit(slice_size))).alias("j"))
    cut = lambda start: F.slice("products", F.col(start), slice_size)
    large = large.select("customer_id", "i", "j", cut("i").alias("left"), cut("j").alias("right")).repartition("customer_id", "i", "j")

    slices = small.unionByName(large.select("left", "right"))
    pairs = F.transform("left", lambda a: F.transform(F.filter("right", lambda b: b > a), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    return slices.select(F.inline(F.flatten(pairs))).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_both"))


def product_affinity(bought: DataFrame) -> DataFrame:
    """How many customers bought both products of a pair, and how much more often than chance (``lift``)."""
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.agg(F.count_distinct("customer_id").alias("everyone"))
    both = product_pairs(bought)
    for side in ("a", "b"):
        both = both.join(buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("buyers").alias(f"customers_{side}")), f"product_{side}")
    lift = F.col("customers_both").cast("double") * F.col("everyone") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return both.join(F.broadcast(everyone)).select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))


def group_cuts(df: DataFrame, measures: dict[str, Column], groups: int, materialize: Callable[[DataFrame], DataFrame]) -> dict[str, list[int]]:
    """Exact values that cut the rows of ``df`` into ``groups`` parts, per measure.

    A row with value v belongs to part 1 + floor(groups * k / N), where k of the N rows have
    a smaller value; that is one more than the number of cuts below v.  Measures are
    non-null whole numbers.  Equal values are counted, then sorted into ranges; ranks follow
    from the sizes of the ranges before and a running count within each, so no task sees all rows.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("bigint").alias("value")) for name, value in measures.items()])
    values = df.select(F.inline(pairs)).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = materialize(values.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))

    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    sizes = ranges.groupBy("measure", "part").agg(F.sum("n").alias("size"))
    starts = sizes.select("measure", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"), F.sum("size").over(Window.partitionBy("measure")).alias("total"))
    running = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    placed = ranges.withColumn("upto", running).join(starts, ["measure", "part"]).withColumn("upto", F.col("start") + F.col("upto"))
    ends = F.transform(F.sequence(F.lit(1), F.lit(groups - 1)), lambda g: F.ceil(g * F.col("total") / groups).cast("bigint"))
    cuts = placed.select("measure", "value", F.size(F.filter(ends, lambda e: (e <= F.col("upto")) & (e > F.col("upto") - F.col("n")))).alias("times")).where("times > 0")
    found: dict[str, list[int]] = {name: [] for name in measures}
    for row in cuts.collect():  # at most groups - 1 per measure
        found[row.measure] += [row.value] * row.times
    return found


def rfm_scores(ltv: DataFrame, materialize: Callable[[DataFrame], DataFrame], groups: int = 5) -> DataFrame:
    """Scores from 1 to ``groups`` for how recently, how often and for how much customers with orders bought."""
    buyers = ltv.where("total_orders > 0")
    measures = {
        "recency_score": F.coalesce(F.unix_date("last_order_date"), F.lit(-(1 << 31))),
        "frequency_score": F.col("total_orders"),
        "monetary_score": cents("lifetime_value"),
    }
    cuts = group_cuts(buyers, measures, groups, materialize)
    score = lambda name: (F.lit(1) + sum((F.when(measures[name] > cut, 1).otherwise(0) for cut in cuts[name]), F.lit(0))).cast("int").alias(name)
    return buyers.select("customer_id", "last_order_date", "total_orders", "lifetime_value", *[score(name) for name in measures])
