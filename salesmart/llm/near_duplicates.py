"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on full shingle sets.

A document's set holds its distinct word shingles.  Its signature has 64 slots
of 15 bits, each from one hash order's smallest shingle, so two slots agree
with a probability equal to the similarity of the sets.  All pairs of
signatures that differ in at most ``MAX_DIFFERENT`` slots share, by the
pigeonhole principle, one of 14 chunks with at most one different slot; each
chunk is therefore indexed once per slot left out.  At a similarity of exactly
0.8 a pair differs in more than 27 of 64 slots about once in 100,000 pairs.
Pairs found are then compared on their whole sets, so no false link remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, staged
from salesmart.llm.components import connected_components, crowded_buckets, link_buckets

SLOTS, SLOT_BITS, CHUNKS = 64, 15, 14
MAX_DIFFERENT = 2 * CHUNKS - 1
LANES = 4  # slots in one long
SKETCHES = 8

_U = np.uint64
_BLOCK = 1 << 18
_random = np.random.default_rng(20240607)
_BASE = int(_random.integers(1 << 62)) * 2 + 1
_SHINGLE_FACTORS = _random.integers(1 << 62, size=64, dtype=_U) * _U(2) + _U(1)
_ORDERS = _random.integers(1 << 62, size=SLOTS, dtype=_U) * _U(2) + _U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK + 1, base, _U)
    factors[0] = 1
    return np.cumprod(factors, dtype=_U)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, ASCII letters in lower case; long texts go block by block."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    found, at = [], 0
    while at < len(data):
        block = data[at : at + _BLOCK]
        space = _SPACE[block]
        if at + _BLOCK < len(data) and not space[-1]:
            cut = np.flatnonzero(space)
            if len(cut):  # a word goes on in the next block
                block, space = block[: cut[-1] + 1], space[: cut[-1] + 1]
            else:  # one very long word: hash it on its own
                rest = data[at:]
                stop = next((i + int(np.argmax(s)) for i in range(0, len(rest), _BLOCK) if (s := _SPACE[rest[i : i + _BLOCK]]).any()), len(rest))
                parts = [int(((rest[i : min(i + _BLOCK, stop)] + _U(1)) * _POWERS[: min(_BLOCK, stop - i)]).sum(dtype=_U)) for i in range(0, stop, _BLOCK)]
                found.append(np.array([reduce(lambda h, p: (h * _BASE + p + 1) % (1 << 64), parts, 0)], _U))
                at += stop
                continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
        sums = np.concatenate([np.zeros(1, _U), np.cumsum((block + _U(1)) * _POWERS[: len(block)], dtype=_U)])
        starts, ends = edges[::2], edges[1::2]
        found.append((sums[ends] - sums[starts]) * _INVERSES[starts])
        at += len(block)
    return _mix(np.concatenate(found)) if found else np.zeros(0, _U)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles; a shorter text is one shingle."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    factors = _SHINGLE_FACTORS[:width]
    if len(words) < width:
        return _mix(np.array([(words * factors[: len(words)]).sum(dtype=_U) + _U(len(words))], _U))
    return np.unique(_mix(sum(words[i : len(words) - width + 1 + i] * factors[i] for i in range(width))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 64 slots of a non-empty set."""
    low = np.full(SLOTS, np.iinfo(_U).max, _U)
    for at in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[at : at + 2048, None] * _ORDERS).min(axis=0))
    return _mix(low) >> _U(64 - SLOT_BITS)


def _pack(slots: np.ndarray) -> np.ndarray:
    lanes = slots.reshape(-1, LANES) << (np.arange(LANES, dtype=_U) * _U(SLOT_BITS))
    return np.bitwise_or.reduce(lanes, axis=1).astype(np.int64)


def _packed_both(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots = signature(shingles)
    return _pack(slots), _sketches(slots)


def chunk_keys(packed: np.ndarray) -> np.ndarray:
    """For signatures in rows: one key per chunk and slot left out of it."""
    shifts = np.arange(LANES, dtype=_U) * _U(SLOT_BITS)
    slots = ((packed.astype(_U)[:, :, None] >> shifts) & _U((1 << SLOT_BITS) - 1)).reshape(len(packed), SLOTS)
    keys = []
    for chunk in np.array_split(np.arange(SLOTS), CHUNKS):
        parts = _mix(slots[:, chunk] + (chunk.astype(_U) << _U(32)))
        whole = parts.sum(axis=1, dtype=_U)
        keys += [_mix(whole - parts[:, i] + _U(chunk[i])) for i in range(len(chunk))]
    return np.stack(keys, axis=1).astype(np.int64)


def _describe(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, width)
                rows.append((doc_id, len(s), int(s.sum(dtype=_U).astype(np.int64)), int(np.bitwise_xor.reduce(s * _U(_BASE)).astype(np.int64)) if len(s) else 0, *(_packed_both(s) if len(s) else (None, None))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum", "xor", "slots", "sketch"])

    return run


def _bucket_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            keys = chunk_keys(np.stack(batch["slots"].to_numpy()))
            yield pd.DataFrame({"key": keys.ravel(), "id": np.repeat(batch["id"].to_numpy(), keys.shape[1])})


def _sketches(slots: np.ndarray) -> np.ndarray:
    """Six bits of each slot, nine slots to a long with a spare bit each, for counting differences."""
    lanes = np.zeros(SKETCHES * 9, _U)
    lanes[:SLOTS] = slots & _U(63)
    return np.bitwise_or.reduce(lanes.reshape(-1, 9) << (np.arange(9, dtype=_U) * _U(7)), axis=1).astype(np.int64)


def _signatures_near(a: str, b: str) -> Column:
    """False only where more than MAX_DIFFERENT slots differ; counts nine slots at a time."""
    ones, spare = sum(63 << (7 * i) for i in range(9)), sum(64 << (7 * i) for i in range(9))
    different = lambda i: F.bit_count((F.col(f"{a}s{i}").bitwiseXOR(F.col(f"{b}s{i}")) + F.lit(ones)).bitwiseAND(F.lit(spare)))
    return reduce(lambda n, m: n + m, map(different, range(SKETCHES))) <= MAX_DIFFERENT


def _confirm(docs: DataFrame, width: int, percent: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first = None, None
        for batch in batches:
            keep = []
            for a, x, y in zip(batch["a"], batch["x"], batch["y"]):
                if (a, x) != last:
                    last, first = (a, x), shingle_set(x, width)
                other = shingle_set(y, width)
                shared = len(np.intersect1d(first, other, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= percent * (len(first) + len(other) - shared))
            yield batch.loc[keep, ["a", "b"]]

    def confirm(pairs: DataFrame) -> DataFrame:
        x = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("x"))
        y = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("y"))
        return pairs.join(y, "b").join(x, "a").select("a", "b", "x", "y").mapInPandas(check, "a bigint, b bigint").distinct()

    return confirm


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that
    links reach) and ``kept`` (true for that smallest id).  Null, empty and blank
    texts have no shingles and are linked with nothing.  Rows that share an id
    count as one document; a null id is never linked and its row is kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    described = docs.mapInPandas(_describe(width), "doc_id bigint, n_shingles bigint, sum bigint, xor bigint, slots array<bigint>, sketch array<bigint>")
    described = staged(described, "signatures")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    copies = ["n_shingles", "sum", "xor"]
    sets = staged(filled.groupBy(*copies).agg(F.min("doc_id").alias("id"), F.first("slots").alias("slots"), F.first("sketch").alias("sketch")), "sets")
    same = filled.join(sets.drop("slots", "sketch"), copies).where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b"))

    buckets = sets.select("id", "slots").mapInPandas(_bucket_rows, "key bigint, id bigint")
    sketches = sets.select("id", F.col("n_shingles").alias("n"), *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCHES)])
    # Sets whose sizes differ too much can't be similar enough, whatever they share.
    sizes_near = lambda a, b: F.least(f"{a}n", f"{b}n") * 100 >= F.greatest(f"{a}n", f"{b}n") * percent
    near = lambda a, b: sizes_near(a, b) & _signatures_near(a, b)
    links = link_buckets(crowded_buckets(buckets), _confirm(docs, width, percent), sketches, near)
    groups = connected_components(links.unionByName(same)).withColumnRenamed("id", "doc_id")
    component = F.coalesce("component", "doc_id")
    return described.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_duplicates_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(read_table(spark, source_dir, "documents"), width=4)
