"""Toxicity: a support vector machine on a subsequence string kernel.

The kernel compares two strings by the three-letter subsequences they share; a
gap inside a subsequence lowers its weight but doesn't break the match, so an
insult with letters put in between still resembles the plain one.  Landmark
strings (Nystroem's method) turn the kernel into a short vector on which a
linear machine is trained.

Labels belong to whole texts, but a text is toxic because of a few strings in
it.  Strings that are much more frequent in toxic than in clean texts stand for
the toxic class, strings of clean texts for the other.  A sentence or text is
then judged by its most toxic strings.  As the kernel is a sum over
subsequences, the trained machine is folded into one weight per subsequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, staged

DECAY, MAX_STEP, WIDTH = 0.5, 3, 10
LETTERS = 64  # code 0 pads, 1 marks the start of a word; rare letters share codes
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPELLED = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){3,}(?!\S)")
_CACHE_WORDS = 500_000
_STEPS = [(i, j, DECAY ** (i + j - 2)) for i in range(1, MAX_STEP + 1) for j in range(1, MAX_STEP + 1)]


def words_of(text: str | None) -> set[str]:
    """Distinct space-separated words, and words spelled out letter by letter."""
    text = text or ""
    return set(text.split()).union(_NOT_LETTERS.sub("", m) for m in _SPELLED.findall(text))


def clean(word: str) -> str:
    return _NOT_LETTERS.sub("", word.lower())


def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes in rows of equal width, long strings as overlapping rows; and each row's string."""
    rows, owner = [], []
    for i, s in enumerate(strings):
        codes = [1, *((ord(c) - 97 if "a" <= c <= "z" else 26 + ord(c) % (LETTERS - 28)) + 2 for c in s)]
        for at in range(0, max(1, len(codes) - WIDTH // 2), WIDTH // 2):
            part = codes[at : at + WIDTH]
            rows.append(part + [0] * (WIDTH - len(part)))
            owner.append(i)
    return np.array(rows, np.int64).reshape(-1, WIDTH), np.array(owner, np.int64)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index and weight of the subsequences in each row, one step pattern at a time."""
    for i, j, weight in _STEPS:
        a, b, c = codes[:, : WIDTH - i - j], codes[:, i : WIDTH - j], codes[:, i + j :]
        yield (a * LETTERS + b) * LETTERS + c, weight * (c > 0)


def _features(codes: np.ndarray) -> np.ndarray:
    out = np.zeros((len(codes), LETTERS**3), np.float32)
    for index, weight in _subsequences(codes):
        for k in range(index.shape[1]):
            out[np.arange(len(codes)), index[:, k]] += weight[:, k]
    out /= np.maximum(1e-9, np.sqrt(np.einsum("ij,ij->i", out, out)))[:, None]
    return out


def _in_parts(codes: np.ndarray, rows: int = 64) -> Iterator[np.ndarray]:
    """Few rows at a time: each takes a megabyte once its subsequences are spread out."""
    return (codes[i : i + rows] for i in range(0, len(codes), rows))


@dataclass
class ToxicityModel:
    """Weights per subsequence, and how a text's evidence becomes a probability."""

    weights: np.ndarray | None = None
    bias: float = 0.0
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(4))
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def decisions(self, strings: list[str]) -> np.ndarray:
        """The machine's value for each string: the highest of its parts, above 0 if toxic."""
        codes, owner = encode(strings)
        value, norm = np.zeros(len(codes)), np.zeros(len(codes))
        for index, weight in _subsequences(codes):
            value += (self.weights[index] * weight).sum(axis=1)
            norm += (weight * weight).sum(axis=1)
        out = np.full(len(strings), -9.0)
        np.maximum.at(out, owner, value / np.sqrt(np.maximum(norm, 1e-9)) + self.bias)
        return out

    def evidence(self, text: str | None) -> tuple[float, float, float]:
        """Highest value of a text's words, how many are toxic, and log of the number of words."""
        words = words_of(text)
        if not words or self.weights is None:
            return -2.0, 0.0, 0.0
        new = words.difference(self.known)
        if new:
            if len(self.known) > _CACHE_WORDS:
                self.known.clear()
                new = words
            new = list(new)
            letters = [clean(w) for w in new]
            self.known.update((w, v if s else -2.0) for w, s, v in zip(new, letters, self.decisions(letters).tolist()))
        values = np.fromiter(map(self.known.__getitem__, words), float, len(words))
        return max(-2.0, min(2.0, values.max())), float(np.log1p((values > 0).sum())), float(np.log1p(len(words)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.calibration[0] + evidence @ self.calibration[1:], -30, 30)))


def train_machine(toxic: list[str], other: list[str], landmarks: int = 200, cost: float = 100.0) -> ToxicityModel:
    """Train on strings of both classes; toxic ones are also learned with a letter put in."""
    random = np.random.default_rng(0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    put_in = [w[:i] + letters[random.integers(26)] + w[i:] for w in toxic for i in random.integers(1, max(2, len(w)), 2)]
    positive, _ = encode([w[: WIDTH - 1] for w in [*toxic, *put_in]])
    negative, _ = encode([w[: WIDTH - 1] for w in other])
    half = landmarks // 2
    marks = _features(np.concatenate([positive[:half], negative[:half]]))
    kernel = marks @ marks.T
    values, vectors = np.linalg.eigh(kernel.astype(float))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    x = np.concatenate([_features(part) @ marks.T for part in _in_parts(np.concatenate([positive, negative]))]) @ root
    x, y = np.column_stack([x, np.ones(len(x))]), np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    share = np.where(y > 0, len(y) / (2 * len(positive)), len(y) / (2 * len(negative))) * cost / len(y) * 100
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        active = y * (x @ w) < 1
        a, s = x[active], share[active]
        new = np.linalg.solve(np.eye(len(w)) + (a * s[:, None]).T @ a, (a * s[:, None]).T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return ToxicityModel(weights=((root @ w[:-1]).astype(np.float32) @ marks).astype(np.float64), bias=float(w[-1]))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for label, part in batch.groupby("label"):
            found = [p for text in part["text"] for p in {p for w in map(clean, words_of(text)) if w for p in (w[:5], w[:6], w[:WIDTH])}]
            if found:
                yield pd.DataFrame({"piece": np.array(found, object), "toxic": int(label), "other": 1 - int(label)})


def _piece_decisions(model: ToxicityModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(value=model.decisions(batch["piece"].tolist()))

    return run


def fit(examples: DataFrame) -> ToxicityModel:
    """Train on labelled texts (``label`` 0 or 1, ``text``); bound their number beforehand."""
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    rate = (n_toxic + 0.5) / (n_toxic + n_other + 1)
    prior = np.array([np.log(rate / (1 - rate)), 0, 0, 0])
    counts = examples.mapInPandas(_pieces, "piece string, toxic int, other int").groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    counts = staged(counts, "pieces")
    lift = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("other") + 0.5) / (n_other + 1)))
    strong = counts.where("toxic >= 3").withColumn("lift", lift).where(F.col("lift") > 2).orderBy((F.col("toxic") * F.col("lift")).desc(), "piece")
    toxic = [r["piece"] for r in strong.limit(400).collect()]
    usual = counts.where("other > 0").where(lift < 1)
    other = [r["piece"] for part in (usual.orderBy(F.xxhash64("piece")).limit(4000), usual.orderBy(F.desc("other"), "piece").limit(2000)) for r in part.collect()]
    if not toxic or not other:
        return ToxicityModel(calibration=prior)
    mistaken = usual.select("piece").mapInPandas(_piece_decisions(train_machine(toxic, other)), "piece string, value double")
    other += [r["piece"] for r in mistaken.orderBy(F.desc("value"), "piece").limit(4000).collect()]
    model = train_machine(toxic, other)
    rows = examples.select(F.col("label").alias("doc_id"), "text").mapInPandas(_evidence(model), "doc_id bigint, evidence array<double>").toPandas()
    x, y = np.column_stack([np.ones(len(rows)), np.stack(rows["evidence"].to_numpy())]), rows["doc_id"].to_numpy(float)
    w = prior
    for _ in range(25):  # Newton steps of a slightly regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4), x.T @ (y - p) - 0.1 * w)
    model.calibration = w
    model.known = {}
    return model


def _evidence(model: ToxicityModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "evidence": [list(model.evidence(t)) for t in batch["text"]]})

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, max_texts: int = 4000) -> DataFrame:
    """Score every text from 0 to 1; higher means likelier toxic.

    Learns from up to ``max_texts`` labelled texts per class (``labels``: ``doc_id``,
    ``label``), never from rows where ``held_out`` (over ``doc_id``) is true.
    Without toxic examples the score is their share.  Null and empty texts get
    the score of a text without evidence.  One row comes back per row of
    ``docs``: ``doc_id``, ``held_out``, ``score``.
    """
    usable = labels.where(~held_out).select("doc_id", "label")
    some = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts) for k in (0, 1)]
    examples = docs.select("doc_id", "text").join(F.broadcast(some[0].unionByName(some[1])), "doc_id").select("label", "text")
    model = fit(staged(examples.repartition(16), "examples"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            evidence = np.array([model.evidence(t) for t in batch["text"]], float).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": model.probability(evidence)})

    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInPandas(run, "doc_id bigint, held_out boolean, score double")


def toxicity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity_scores(read_table(spark, source_dir, "documents"), labels, held_out)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
