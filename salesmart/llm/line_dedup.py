"""Line deduplication: a segment-partition edit join.

Two lines match when they hold the same numbers and at most two edits (a character
put in, left out or changed) turn one into the other.  A line is cut into three
segments, one more than the edits allowed, so a matching line holds at least one
of them unchanged and nearly in place.  Each line is therefore indexed by its
segments and looked up by the few substrings that can equal a segment of a line
up to two characters shorter.  Candidates are verified by a banded edit distance
that keeps a whole band of the distance table in the bits of one number per
error count.

Matches don't chain: going through the lines in order of first appearance, a line
is a *model* unless it matches an earlier model, and only lines that match a
model can be removed.  A model's first appearance always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import WORD, read_table, staged
from salesmart.llm.components import crowded_buckets

EDITS = 2
#: Shorter lines match only when equal, since two edits would change too much of them,
#: and go only together with the longer line before them.
MIN_CHARS = 20
#: Frequent letters; their counts tell most lines apart that only share a segment.
_COUNTED = "etaoinsr"
#: Times that lines are compared with the first line of their buckets before all open pairs are.
_PIVOT_ROUNDS = 2


def _segment_keys(line: str, digits: str) -> Column:
    """Keys of a line's own segments and of its substrings that may equal a shorter line's segment, all with its numbers."""
    parts, keys = EDITS + 1, []
    for shorter in range(EDITS + 1):
        length = F.length(line) - shorter
        base = F.floor(length / parts).cast("int")
        longer = length - base * parts  # so many segments at the end have one more character
        for i in range(parts):
            extra = F.greatest(F.lit(0), F.lit(i - parts) + longer)
            start, size = base * i + extra + 1, base + (F.lit(i) >= F.lit(parts) - longer).cast("int")
            for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + (EDITS - i)) + 1):
                keys.append(F.xxhash64(digits, length, F.lit(i), F.substring(line, start + shift, size)))
    return F.array(*keys)


def within_edits(a: str, b: str) -> Column:
    """True if at most EDITS edits turn array of characters ``a`` into ``b``.

    Bit d + EDITS of number k is set when the characters of ``a`` so far match
    those of ``b`` up to d places further, with at most k edits.
    """
    band = (1 << (2 * EDITS + 1)) - 1
    start = F.struct(*[F.lit((((1 << (k + 1)) - 1) << EDITS) & band).alias(f"r{k}") for k in range(EDITS + 1)])

    def equal(i: Column) -> Column:
        """Bits of the places around ``i`` where ``b`` has the character of ``a`` at ``i``."""
        at = lambda d: F.coalesce(F.get(a, i) == F.get(b, i + d), F.lit(False)).cast("int")
        return sum((at(d) * (1 << (d + EDITS)) for d in range(-EDITS, EDITS + 1)), F.lit(0))

    def advance(state: Column, mask: Column) -> Column:
        new = [state["r0"].bitwiseAND(mask)]
        for k in range(1, EDITS + 1):
            fewer = state[f"r{k - 1}"]
            put_in = F.shiftleft(new[-1], 1).bitwiseAND(F.lit(band))
            new.append(state[f"r{k}"].bitwiseAND(mask).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)).bitwiseOR(put_in))
        return F.struct(*[r.alias(f"r{k}") for k, r in enumerate(new)])

    masks = F.transform(F.sequence(F.lit(0), F.size(a) - 1), equal)
    last = F.aggregate(masks, start, advance, lambda state: state[f"r{EDITS}"])
    gap = F.size(b) - F.size(a)
    return (F.abs(gap) <= EDITS) & (last.bitwiseAND(F.pow(F.lit(2), gap + EDITS).cast("int")) != 0)


def _close(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose lines are at most EDITS edits apart."""
    x = lines.select(F.col("id").alias("a"), F.split("line", "").alias("x"))
    y = lines.select(F.col("id").alias("b"), F.split("line", "").alias("y"))
    return pairs.join(x, "a").join(y, "b").where(within_edits("x", "y")).drop("x", "y")


def _alike(a: str, b: str) -> Column:
    """False if letter counts and lengths show that two lines are more than EDITS edits apart."""
    gaps = [F.abs(F.get(a, F.lit(i)) - F.get(b, F.lit(i))) for i in range(len(_COUNTED) + 1)]
    return (gaps[0] <= EDITS) & (sum(gaps[1:], F.lit(0)) <= 2 * EDITS)


def line_models(lines: DataFrame) -> DataFrame:
    """The model of every line that matches an earlier one: ``id`` (hash of the line) and ``model`` (hash of its model).

    ``lines`` has ``line`` and ``place``, a sortable value that no other line shares.
    """
    lines = lines.where(F.length("line") >= MIN_CHARS).groupBy(F.xxhash64("line").alias("id")).agg(F.min("place").alias("place"), F.first("line").alias("line"))
    lines = staged(lines.withColumn("digits", F.xxhash64(F.trim(F.regexp_replace("line", r"\P{Nd}+", " ")))), "lines")
    open_rows = crowded_buckets(lines.select(F.explode(_segment_keys("line", "digits")).alias("key"), "id"))
    counts = F.array(F.length("line"), *[F.length("line") - F.length(F.translate("line", c, "")) for c in _COUNTED])
    some = staged(lines.join(open_rows.select("id").distinct(), "id", "left_semi").withColumn("counts", counts), "lines")
    open_rows = staged(open_rows.select("key", "id").join(some.select("id", "place", "counts"), "id"), "buckets")

    # A line that comes first in all its buckets has no earlier match, so it is a model.
    matched = []
    for _ in range(_PIVOT_ROUNDS):
        firsts = open_rows.groupBy("key").agg(F.min(F.struct("place", "id", "counts")).alias("first"))
        led = staged(open_rows.join(firsts, "key").select("id", "counts", "first"), "buckets")
        models = led.groupBy("id").agg(F.min(F.col("first.id") == F.col("id")).alias("leads")).where("leads").select("id")
        pairs = led.where((F.col("first.id") != F.col("id")) & _alike("first.counts", "counts")).select(F.col("first.id").alias("a"), F.col("id").alias("b")).distinct()
        pairs = staged(pairs.join(models.withColumnRenamed("id", "a"), "a", "left_semi"), "pairs")
        matched.append(staged(_close(pairs, some).groupBy("b").agg(F.min("a").alias("model")).withColumnRenamed("b", "id"), "matched"))
        settled = models.unionByName(matched[-1].select("id"))
        open_rows = staged(open_rows.join(settled, "id", "left_anti"), "buckets")

    later = open_rows.select("key", F.col("id").alias("b"), F.col("place").alias("q"), F.col("counts").alias("m"))
    pairs = open_rows.withColumnRenamed("id", "a").join(later, "key").where((F.col("place") < F.col("q")) & _alike("counts", "m"))
    links = staged(_close(staged(pairs.select("a", "b").distinct(), "pairs"), some), "links")
    while not links.isEmpty():  # every time, the lines without an earlier match left are models
        models = links.select("a").distinct().join(links.select(F.col("b").alias("a")), "a", "left_anti")
        matched.append(staged(links.join(models, "a").groupBy(F.col("b").alias("id")).agg(F.min("a").alias("model")), "matched"))
        gone = matched[-1].select("id")
        links = links.join(gone.withColumnRenamed("id", "b"), "b", "left_anti").join(gone.withColumnRenamed("id", "a"), "a", "left_anti")
        links = staged(links.select("a", "b"), "links")
    found = matched[0]
    for more in matched[1:]:
        found = found.unionByName(more)
    return found


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Drop repeated lines from every text and keep all columns of ``docs``.

    A line of 20 characters or more goes if a matching line stands earlier in the
    same text, or in an earlier text (by ``doc_id``) that differs from this one in
    other lines.  What it matches stays: it is at most two edits away and has the
    same numbers.  A shorter line goes only as part of a repeated passage: the last
    longer line before it goes, and the same short line follows its match at the
    same distance.  Texts made of the same lines are copies and are treated alike,
    so they stay whole for a document-level step.  Blank lines always stay; null
    texts stay null.  Adds ``n_lines_removed``, and replaces a column of that name.
    """
    docs = docs.drop("n_lines_removed")
    key = F.xxhash64("doc_id", F.lit("\n"), "text")
    placed = docs.select("doc_id", key.alias("t"), F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(WORD))
    models = line_models(placed.select("line", F.struct("doc_id", "t", "at").alias("place")))
    placed = placed.select("doc_id", "t", "at", F.xxhash64("line").alias("id"), (F.length("line") >= MIN_CHARS).alias("long")).join(models, "id", "left")
    placed = placed.withColumn("class", F.coalesce("model", "id"))

    so_far = Window.partitionBy("t").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.last(F.when(F.col("long"), F.struct("class", "at")), ignorenulls=True).over(so_far)
    placed = placed.withColumn("before", before)
    follows = F.xxhash64("before.class", F.col("at") - F.col("before.at"), "class")
    placed = placed.select("doc_id", "t", "at", F.col("before").isNotNull().alias("may_go"), F.when(F.col("long"), F.col("class")).otherwise(follows).alias("class"))
    placed = placed.groupBy("doc_id", "t", "may_go", "class").agg(F.array_sort(F.collect_set("at")).alias("places"))
    placed = staged(placed, "places")

    both = [F.bit_xor(F.xxhash64("class", F.lit(seed))) for seed in range(2)]
    contents = placed.groupBy("t").agg(F.xxhash64(F.count("class"), *both).alias("content"))
    placed = staged(placed.join(contents, "t").where("may_go"), "contents")
    ends = [F.min("content").alias("low"), F.max("content").alias("high"), F.min(F.struct("doc_id", "t", "content")).alias("first")]
    shared = placed.groupBy("class").agg(*ends).where("low != high").select("class", F.col("first.content").alias("keeper"))

    elsewhere = placed.join(shared, "class").where("content != keeper").select("t", F.slice("places", 1, 1).alias("places"))
    repeated = placed.where(F.size("places") > 1).select("t", F.expr("slice(places, 2, size(places) - 1)").alias("places"))
    removed = repeated.unionByName(elsewhere).groupBy("t").agg(F.flatten(F.collect_list("places")).alias("gone"))

    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), key.alias("t")).join(removed, "t", "left")
    # The one-element array holds the cut text, so that it is cut once and not once per line.
    stay = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i))
    left = F.array_join(F.get(F.transform(F.array(F.split("d.text", "\n")), stay), F.lit(0)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("d.text")).otherwise(left).alias("text")
    columns = [text if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_removed"))


def dedup_lines_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    return dedup_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
