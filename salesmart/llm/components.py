"""Groups of linked items, found without comparing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (columns ``a``, ``b``).

    Alternates two steps until nothing changes: hand every larger neighbour
    of a node to the node's smallest neighbour, then do the same for the
    smaller neighbours.  Both are a grouped minimum and a join, so a node with
    very many links is pre-aggregated and its join partition can be split.
    Returns ``id``, ``component``; ids without a link to another id are absent.
    """
    edges = staged(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    seen = None
    while True:
        print_of_edges = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if print_of_edges == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = print_of_edges
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(smaller.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "links")


def crowded_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of ``buckets`` (``key``, ``id``) whose key has several ids, with its lowest and highest."""
    ends = buckets.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    return staged(buckets.join(ends, "key").distinct(), "buckets")


def link_buckets(
    crowded: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    features: DataFrame,
    near: Callable[[str, str], Column],
) -> DataFrame:
    """Links that join up everything that confirmed pairs within buckets join up.

    ``crowded`` comes from :func:`crowded_buckets`: ids that share a key may be
    linked.  ``features`` has ``id`` and columns that ``near`` compares cheaply (it
    gets the prefixes of their names on both sides).  ``confirm`` takes pairs ``a``, ``b`` and
    keeps the true links.

    First every item is compared with the smallest and the largest id of its
    buckets only.  Then just the pairs whose items are still in different
    groups are compared, all of them.  A dense group of n items thus costs
    about n comparisons, and no link between groups is lost.
    """
    def side(items: DataFrame, name: str, also: tuple[str, ...] = ()) -> DataFrame:
        return items.select(F.col("id").alias(name), *also, *[F.col(c).alias(f"{name}_{c}") for c in features.columns if c != "id"])

    spokes = crowded.select("id", F.explode(F.array("low", "high")).alias("end")).where("id != end")
    spokes = spokes.select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b")).distinct()
    spokes = staged(spokes.join(side(features, "a"), "a").join(side(features, "b"), "b").where(near("a_", "b_")).select("a", "b"), "pairs")
    links = staged(confirm(spokes), "links")

    groups = connected_components(links)
    labelled = crowded.select("key", "id").join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("g"))
    split = labelled.groupBy("key").agg(F.min("g").alias("g1"), F.max("g").alias("g2")).where("g1 != g2").select("key")
    open_items = staged(labelled.join(split, "key").join(features, "id"), "buckets")
    a = side(open_items.withColumnRenamed("g", "ga"), "a", ("key", "ga"))
    b = side(open_items.withColumnRenamed("g", "gb"), "b", ("key", "gb"))
    rest = a.join(b, "key").where((F.col("a") < F.col("b")) & (F.col("ga") != F.col("gb")) & near("a_", "b_"))
    rest = staged(rest.select("a", "b").distinct().join(spokes, ["a", "b"], "left_anti"), "pairs")
    return links.unionByName(confirm(rest))
