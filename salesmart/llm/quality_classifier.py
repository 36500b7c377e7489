"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each text is summed up by a few transformed statistics.  Per class, their mean
and covariance come from all labelled training texts in one aggregation; each
covariance is shrunk towards its diagonal.  The score compares the two normal
densities, through the Mahalanobis distance that the inverse Cholesky factor of
the covariance gives, computed as ordinary column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, staged

SPACE = r"[\x20\x09-\x0D]+"
STATISTICS = ("symbols", "capitals", "shouts", "distinct", "bars", "digits", "word_length", "lines", "length")


def text_statistics(docs: DataFrame) -> DataFrame:
    """The statistics of every text as the array ``x``; null texts count as empty."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", "text", F.array_remove(F.split("text", SPACE), "").alias("words"))
    n = F.size("words") + 1.0
    share = lambda characters: F.log(0.01 + F.length(F.regexp_replace("text", f"[^{characters}]+", "")) / n)
    distinct = F.size(F.array_distinct("words")) + 1.0
    values = {
        "symbols": share(r"#*$%&<>"),
        "capitals": share(r"\p{Lu}"),
        "shouts": share("!?"),
        "distinct": F.log(distinct / n) / F.log(n + 2.0),
        "bars": share("|"),
        "digits": share(r"\p{Nd}"),
        "word_length": F.log((F.length("text") + 1.0) / n),
        "lines": share(r"\n"),
        "length": F.log(n),
    }
    return docs.select("doc_id", F.array(*[values[s].cast("double") for s in STATISTICS]).alias("x"))


@dataclass
class NormalClass:
    """One class: its mean, inverse Cholesky factor and log weight."""

    mean: np.ndarray
    factor: np.ndarray
    constant: float

    def log_density(self, x: str) -> Column:
        centred = [F.col(x)[i] - float(m) for i, m in enumerate(self.mean)]
        rows = [sum((float(v) * c for v, c in zip(row[: i + 1], centred)), F.lit(0.0)) for i, row in enumerate(self.factor)]
        return F.lit(self.constant) - sum((r * r for r in rows), F.lit(0.0)) / 2


def fit(examples: DataFrame, shrinkage: float = 0.1) -> dict[int, NormalClass]:
    """Fit one normal density per label from ``x`` and ``label`` (0 or 1) of all rows."""
    d = len(STATISTICS)
    pairs = list(combinations_with_replacement(range(d), 2))
    sums = [F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(d)] + [F.avg(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i, j in pairs]
    rows = {r["label"]: r for r in examples.where("label in (0, 1)").groupBy("label").agg(F.count("*").alias("n"), *sums).collect()}
    total, classes = sum(r["n"] for r in rows.values()), {}
    for label, r in rows.items():
        mean, cov = np.array([r[f"m{i}"] for i in range(d)]), np.zeros((d, d))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] - mean[i] * mean[j]
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 0.01 * np.eye(d)
        factor = np.linalg.inv(np.linalg.cholesky(cov))
        classes[label] = NormalClass(mean, factor, float(np.log(np.diag(factor)).sum() + np.log(r["n"] / total)))
    return classes


def score(rows: DataFrame, classes: dict[int, NormalClass]) -> Column:
    """Probability of label 1; without examples of both labels, the label that there is, or one half."""
    if len(classes) < 2:
        return F.lit(float(next(iter(classes), 0.5)))
    gap = classes[1].log_density("x") - classes[0].log_density("x")
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), gap))))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every text from 0 to 1; higher means that good quality is likelier.

    ``labels`` has ``doc_id`` and ``label``; null labels are ignored.  Rows for which
    ``held_out`` (over ``doc_id``) is true are never learned from.  Returns
    ``doc_id``, ``held_out`` and ``score``, one row per row of ``docs``.
    """
    rows = staged(text_statistics(docs).withColumn("held_out", held_out), "statistics")
    examples = rows.where("not held_out").join(labels.select("doc_id", "label"), "doc_id")
    return rows.select("doc_id", "held_out", score(rows, fit(examples)).alias("score"))


def quality_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_scores(read_table(spark, source_dir, "documents"), labels, held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
