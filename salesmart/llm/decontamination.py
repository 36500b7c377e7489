"""Benchmark decontamination: find runs of benchmark words in training texts.

Every benchmark item is cut into windows of 13 words (a shorter item is one
window).  The hashes of all windows go to every task as one set, and only windows
of the texts that are found in the set leave the scan.  Their words are then
compared with the benchmark's, so a hash collision cannot count as a hit.  A
benchmark with more windows than a set may hold is looked up in several scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import LOWER, UPPER, read_table, staged

WINDOW = 13
#: Anything but ASCII digits, lower-case letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Hashes that one set holds at most, about 100 MB in every executor.
SET_SIZE = 2_000_000
#: Texts are scanned in pieces of so many windows, as every window found carries the words of its piece along.
PIECE = 256
_WINDOWS = "array<struct<at:int,size:int,h:bigint>>"
_SPANS = "array<struct<start:int,end:int>>"


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def _windows(hashes: str, size: int) -> Column:
    """Start and hash of every window of ``size`` words, from the hashes of the words."""
    starts = F.sequence(F.lit(1), F.size(hashes) - size + 1)
    each = F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), F.xxhash64(F.slice(hashes, i, size)).alias("h")))
    return F.when(F.size(hashes) >= size, each).otherwise(F.array().cast(_WINDOWS))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of a benchmark: ``size``, ``h``, ``window`` (its words), ``items``."""
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    items = items.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    whole = F.array(F.struct(F.lit(1).alias("at"), F.size("words").alias("size"), F.xxhash64("hashes").alias("h")))
    items = items.select("item_id", "words", F.explode(F.when(F.size("words") < WINDOW, whole).otherwise(_windows("hashes", WINDOW))).alias("w"))
    window = F.slice("words", F.col("w.at"), F.col("w.size"))
    return items.groupBy("w.size", "w.h", window.alias("window")).agg(F.collect_set("item_id").alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, set_size: int = SET_SIZE) -> DataFrame:
    """How much of every text is made of benchmark windows.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``n_words``;
    ``n_hit``, words inside any occurrence of a window; ``items``, the sorted
    ids, as text, of the items whose windows occur; ``spans``, the hit stretches
    as first word (from 0) and word after the last; ``contaminated``, true when
    hits make up a twentieth of the words or more.  Null and empty texts have no
    words and are clean; so is everything when the benchmark is empty.
    """
    windows = staged(benchmark_windows(benchmark), "benchmark")
    counts = windows.groupBy("size").count().collect()  # at most WINDOW rows
    sets = -(-sum(r["count"] for r in counts) // set_size)
    found = F.concat(*[_windows("hashes", r["size"]) for r in sorted(counts)]) if counts else F.array().cast(_WINDOWS)
    docs = docs.select("doc_id", F.xxhash64("text").alias("t"), _words("text").alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PIECE))
    pieces = docs.select("doc_id", "t", F.posexplode(F.transform(starts, lambda i: F.slice("words", i + 1, PIECE + WINDOW - 1))).alias("piece", "words"))
    pieces = pieces.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    scanned = pieces.select("doc_id", "t", "piece", "words", F.inline(found))
    hits = scanned.where(F.lit(False))
    for i in range(sets):
        known = windows.where(F.pmod("h", F.lit(sets)) == i).select("h").distinct()
        hits = hits.unionByName(scanned.join(F.broadcast(known), "h", "left_semi").select(*scanned.columns))
    hits = hits.select("doc_id", "t", (F.col("piece") * PIECE + F.col("at")).alias("at"), "size", "h", F.slice("words", F.col("at"), F.col("size")).alias("window"))
    hits = staged(hits, "hits").join(windows, ["size", "h", "window"])
    hits = hits.select("doc_id", "t", (F.col("at") - 1).alias("start"), (F.col("at") - 1 + F.col("size")).alias("end"), "items")

    # A span begins where no earlier hit reaches; all hits up to the next beginning belong to it.
    text = Window.partitionBy("doc_id", "t").orderBy("start", "end")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    hits = hits.withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    hits = hits.withColumn("span", F.sum("begins").over(text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = hits.groupBy("doc_id", "t", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.flatten(F.collect_set("items")).alias("items"))
    hit = spans.groupBy("doc_id", "t").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items"))).cast("array<string>")).alias("items"),
    )

    sized = docs.select("doc_id", "t", F.size("words").cast("bigint").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.t") == F.col("r.t"))
    joined = sized.join(hit.alias("r"), same, "left").select(
        "d.doc_id",
        "n_words",
        F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
    )
    return joined.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contamination_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark contamination of every document, with its items as one digest."""
    found = contamination(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), items.alias("items_sha256"), "contaminated")
