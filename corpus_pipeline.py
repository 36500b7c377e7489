"""From raw documents to token ids: rules, line and document duplicates, benchmark text, encoding.

Every stage takes all rows that the one before it kept.  ``run`` writes each
result to the shared working folder and reads it back for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import WORD, read_table, staged
from salesmart.llm.decontamination import contamination
from salesmart.llm.line_dedup import dedup_lines
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.piece_encoding import encode_pieces
from salesmart.llm.quality_rules import quality_rules

#: Texts that lose repeated lines must keep as many words as the quality rules ask of a text.
MIN_WORDS = 50


def _row_key() -> Column:
    """A key for all that a verdict on a row depends on; ids may be missing or stand for several texts."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit("")))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of each row in place of its id."""
    return docs.withColumn("doc_id", _row_key())


def _without(docs: DataFrame, verdicts: DataFrame, bad: str) -> DataFrame:
    """``docs`` without the rows that are bad; ``verdicts`` are those on the keyed rows."""
    gone = verdicts.where(bad).select(F.col("doc_id").alias("key"))
    return docs.withColumn("key", _row_key()).join(gone, "key", "left_anti").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, quality_rules(_keyed(docs)), "not kept")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated lines inside documents and across them, and documents of which too few words are left."""
    left = dedup_lines(docs)
    whole = (F.col("n_lines_removed") == 0) | (F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))) >= MIN_WORDS)
    return left.where(whole).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id."""
    rows = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")  # a row without an id stays only if no other has one
    kept = rows.select("doc_id", "key").join(groups, "key").groupBy("component_id").agg(F.min(order).alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    return _without(docs, contamination(_keyed(docs), read_table(spark, sf_dir, "benchmark")), "contaminated")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left into piece ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
