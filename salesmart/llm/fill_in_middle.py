"""Fill-in-the-middle training texts: cut a text in three and put its middle last.

Cuts fall between words.  Where a word ends is looked up in a learned index: the
end offsets of all words of a text are close to a few straight lines, so the
index keeps those lines and, in one byte per word, how far each true offset is
from its line.  A lookup reads one line and one correction and is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Largest distance of an offset from its line; corrections fit into a signed byte.
MAX_ERROR = 126
_LOOK_AHEAD = 1024
_SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def unit_offsets(text: str) -> np.ndarray:
    """0 and the end, in code points, of every unit: a word with the white space before it, or white space that ends the text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(1, np.int64)
    space = (points == 0x20) | (points - np.uint32(0x09) <= 4)
    return np.concatenate([[0], np.flatnonzero(space[1:] & ~space[:-1]) + 1, [len(points)]])


class RankIndex:
    """Offsets by rank, kept as straight lines and one-byte corrections."""

    def __init__(self, offsets: np.ndarray):
        starts, bases, slopes, at = [], [], [], 0
        while at < len(offsets):
            size, slope = self._line(offsets, at)
            starts.append(at)
            bases.append(offsets[at])
            slopes.append(slope)
            at += size
        self.starts, self.bases, self.slopes = np.array(starts), np.array(bases), np.array(slopes)
        self.corrections = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _line(offsets: np.ndarray, first: int) -> tuple[int, float]:
        """How many offsets from ``first`` on one line covers, and its slope.

        Every further offset narrows the slopes that stay within the error; the
        line ends where none is left.
        """
        size, low, high = 1, 0.0, np.inf
        while first + size < len(offsets):
            some = offsets[first + size : first + size + _LOOK_AHEAD] - offsets[first]
            steps = np.arange(size, size + len(some))
            lows = np.maximum(low, np.maximum.accumulate((some - MAX_ERROR) / steps))
            highs = np.minimum(high, np.minimum.accumulate((some + MAX_ERROR) / steps))
            fitting = len(some) if lows[-1] <= highs[-1] else int(np.argmax(lows > highs))
            if fitting:
                size, low, high = size + fitting, lows[fitting - 1], highs[fitting - 1]
            if fitting < len(some):
                break
        return size, 0.0 if size == 1 else (low + high) / 2

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, "right") - 1
        return self.bases[line] + np.rint(self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)

    def __getitem__(self, rank: int) -> int:
        return int(self._predict(np.array([rank]))[0] + self.corrections[rank])


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on nothing but the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, draws: list[int], percent: int, suffix_first_percent: int) -> tuple:
    """Number of units, form, lengths of prefix and middle, and the output for one text."""
    offsets = unit_offsets(text)
    n = len(offsets) - 1
    if not text or draws[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    index = RankIndex(offsets)
    first, second = sorted(index[draw % (n + 1)] for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, PREFIX_FIRST, first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts of ``docs`` (``doc_id``, ``text``) for fill-in-the-middle training.

    Returns one row per row of ``docs``: ``doc_id``; ``n``, the units of the text;
    ``form``; ``prefix_chars`` and ``middle_chars``, null for plain texts; and ``output``.
    Of the rearranged texts ``suffix_first_percent`` start with the suffix.  Null texts
    count as empty.  Empty texts and those that hold a mark stay plain.  The choice
    depends on the id alone, so repeated rows come out equal; rows without an id share one choice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows.append((doc_id, *rearrange(text.as_py() or "", _draws(seed, doc_id), percent, suffix_first_percent)))
            names = [c.split()[0] for c in _SCHEMA.split(", ")]
            kinds = [pa.string() if c.endswith("string") else pa.int64() for c in _SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _SCHEMA)


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from an output and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(F.col(form) == PREFIX_FIRST, F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2))))
        .when(F.col(form) == SUFFIX_FIRST, F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1))))
        .otherwise(F.col(output))
    )


def fill_in_middle_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange all documents; digests of every output and of the text restored from it."""
    done = fill_in_middle(read_table(spark, source_dir, "documents"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
