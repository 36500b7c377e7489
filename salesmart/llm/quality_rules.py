"""Quality rules: base counts, then the distance of a text's histograms to its language's.

A text gets two histograms: classes of its characters, and how often it uses
very common words.  The reference of a language is the mean histogram of all
its texts that pass the base rules.  A text is rejected when the Jensen-Shannon
distance of either histogram to the reference is too large.  Texts too short
for a stable histogram are judged by the base rules alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, staged

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
#: Character classes that make up the histogram, besides all other characters.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"\x20\x09-\x0D", r".,;:'", r"!?", SYMBOLS)
#: Very common words of English, German, French and Spanish.
COMMON_WORDS = tuple("the of and to in is that for der die und das ist zu le les des et est que la de en el los un y".split())


def _count_of(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("bigint")


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts and histograms of every text (columns ``doc_id``, ``lang``, ``text``)."""
    text = F.col("text")
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("*", F.array_remove(F.split("text", SPACE), "").alias("words"))
    words = F.col("words")
    window = lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i"))
    windows = F.when(F.size("words") >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("words") - 3), window)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = F.filter(F.transform("words", F.lower), lambda word: word.isin(*COMMON_WORDS))
    counted = docs.select(
        "doc_id",
        "lang",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("bigint").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        F.length("text").cast("bigint").alias("n_chars"),
        F.array(*[_count_of(text, c) for c in CHARACTER_CLASSES]).alias("characters"),
        lines.alias("lines"),
        common.alias("common"),
        windows.alias("windows"),
    )
    windows = F.col("windows")
    equal = lambda w, other: F.coalesce(other["h"] == w["h"], F.lit(False))
    again = F.filter(windows, lambda w, i: F.when(i > 0, equal(w, F.get(windows, i - 1))).otherwise(F.lit(False)) | equal(w, F.get(windows, i + 1)))
    counted = counted.select(
        "*",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.sort_array(F.transform(again, lambda w: w["i"])).alias("again"),
        F.array(*[(F.size("common") - F.size(F.array_remove("common", w))).cast("bigint") for w in COMMON_WORDS]).alias("usage"),
    )
    covered = F.aggregate(
        F.coalesce("again", F.array().cast("array<int>")),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n"), (i + 3).alias("end")),
        lambda s: s["n"].cast("bigint"),
    )
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"),
        _shares("characters", "n_chars").alias("characters"), _shares("usage", "n_words").alias("usage"),
    )


def _shares(counts: str, total: str) -> Column:
    """Counts as shares of a total, with the share of everything else last."""
    whole = F.greatest(F.col(total), F.lit(1))
    shares = F.transform(counts, lambda n: n / whole)
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda s, x: s + x))))


def _mean(histogram: str, bins: int) -> Column:
    return F.array(*[F.avg(F.col(histogram)[i]) for i in range(bins)])


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 (equal) to 1 (disjoint)."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2))


def quality_rules(docs: DataFrame, max_character_distance: float = 0.2, max_word_distance: float = 0.28, min_words: int = 100) -> DataFrame:
    """Judge every text; ``kept`` is false for those that break a rule.

    Null and empty texts have no words and fail the base rules.  A missing
    language counts as a language of its own.  The two distances are null where
    a text has fewer than ``min_words`` words or its language has no reference.
    One row comes back per row of ``docs``, other columns are ignored.
    """
    counted = staged(text_counts(docs), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    references = counted.where("not base_failed").groupBy("lang").agg(
        _mean("characters", len(CHARACTER_CLASSES) + 1).alias("usual_characters"), _mean("usage", len(COMMON_WORDS) + 1).alias("usual_usage")
    )
    judged = counted.join(references, "lang", "left")
    long_enough = F.col("n_words") >= min_words
    judged = judged.select(
        "*",
        F.when(long_enough, _distance(F.col("characters"), F.col("usual_characters"))).alias("character_distance"),
        F.when(long_enough, _distance(F.col("usage"), F.col("usual_usage"))).alias("word_distance"),
    )
    close = lambda c, most: F.coalesce(F.col(c) <= most, F.lit(True))
    kept = ~F.col("base_failed") & close("character_distance", max_character_distance) & close("word_distance", max_word_distance)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "character_distance", "word_distance"
    )


def quality_rules_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rule counts and verdict of every document."""
    return quality_rules(read_table(spark, source_dir, "documents"))
