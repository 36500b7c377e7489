"""Vector codes: replace each part of a vector by the number of its nearest codebook entry.

Most entries can't be the nearest one anywhere near a given place.  Each part is
therefore put into a cell of a coarse grid.  An entry is out of the race in a
whole cell if its least distance to the cell exceeds another entry's greatest.
The entries left are remembered per cell, and only their distances are computed.
All arithmetic is on integers, so results don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table, staged

SCALE = 4096
CELL = 512  # width of a grid cell, in integer steps
_CACHED_CELLS = 200_000
_NEVER = np.iinfo(np.int64).max


class NearestEntry:
    """Nearest entries of one part's codebook, with the contenders of each grid cell remembered."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _contenders(self, cells: np.ndarray) -> np.ndarray:
        """For grid cells in rows: the entries that are nearest somewhere in the cell, at least in a tie."""
        low, high = (cells * CELL)[:, None, :], (cells * CELL + CELL - 1)[:, None, :]
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (the lower one in a tie) and squared distance, for points in rows."""
        cells = np.ascontiguousarray(points // CELL)
        keys = cells.view(np.dtype((np.void, cells.dtype.itemsize * cells.shape[1]))).ravel()
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        names = [keys[i].tobytes() for i in first]
        new = [i for i, name in enumerate(names) if name not in self.cells]
        if len(self.cells) + len(new) > _CACHED_CELLS:
            self.cells.clear()
            new = list(range(len(names)))
        if new:
            self.cells.update(zip([names[i] for i in new], self._contenders(cells[first[new]])))
        open_ = np.stack([self.cells[name] for name in names])[place.ravel()]
        row, entry = np.nonzero(open_)
        distance = np.full(open_.shape, _NEVER)
        distance[row, entry] = ((points[row] - self.entries[entry]) ** 2).sum(axis=1)
        nearest = distance.argmin(axis=1)
        return nearest, distance[np.arange(len(points)), nearest]


def _bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """Start and end of each part; widths differ by one at most."""
    ends = np.cumsum([len(p) for p in np.array_split(np.arange(width), parts)]).tolist()
    return list(zip([0, *ends[:-1]], ends))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(codebooks: list[np.ndarray], width: int):
    """Per part, entry and place: sum and count of what the entry is nearest to, once per task."""
    bounds = _bounds(width, len(codebooks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(c) for c in codebooks]
        sums, counts = [np.zeros_like(c) for c in codebooks], [np.zeros(len(c), np.int64) for c in codebooks]
        for batch in batches:
            points = _matrix(batch["v"], width)
            for part, (start, end) in enumerate(bounds):
                nearest, _ = search[part](points[:, start:end])
                np.add.at(sums[part], nearest, points[:, start:end])
                counts[part] += np.bincount(nearest, minlength=len(counts[part]))
        rows = [(p, e, n, sums[p][e].tolist()) for p in range(len(sums)) for e, n in enumerate(counts[p].tolist()) if n]
        if rows:
            part, entry, n, total = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(n, pa.int64()), pa.array(total, pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return run


def _codes(codebooks: list[np.ndarray], width: int):
    bounds = _bounds(width, len(codebooks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntry(c) for c in codebooks]
        for batch in batches:
            points = _matrix(batch["v"], width)
            found = [search[part](points[:, start:end]) for part, (start, end) in enumerate(bounds)]
            codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error, pa.int64())], ["vec_id", "label", "code", "error"])

    return run


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the vector in whole steps of 1 / ``scale``, rounded down.

    Rows whose vector is null or empty, or holds a null or a number that isn't finite, are
    left out.  Steps are kept within 2^24 either way, so that distances fit into 64 bits.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    limit = 1 << 24
    step = lambda x: F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(x.cast("double") * scale))).cast("bigint")
    return vectors.where((F.size("embedding") > 0) & usable).select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.transform("embedding", step).alias("v"))


def fit_codebooks(points: DataFrame, width: int, parts: int = 8, entries: int = 16, rounds: int = 6) -> list[np.ndarray]:
    """One codebook per part, from all ``points`` (see :func:`integer_vectors`).

    They start as the parts of the smallest ids' vectors.  In each round every part goes
    to its nearest entry, and an entry becomes the mean of its parts, rounded down.
    """
    first = np.array([r.v for r in points.orderBy(F.col("vec_id").asc_nulls_last(), "v").limit(entries).collect()], np.int64)
    codebooks = [first[:, start:end].copy() for start, end in _bounds(width, parts)]
    for _ in range(rounds):
        sums = points.select("v").mapInArrow(_sums(codebooks, width), "part int, entry int, n bigint, total array<bigint>")
        place = sums.select("part", "entry", "n", F.posexplode("total").alias("at", "x")).groupBy("part", "entry", "at")
        for r in place.agg(F.sum("x").alias("x"), F.sum("n").alias("n")).collect():  # one row per number of a codebook
            codebooks[r.part][r.entry, r.at] = r.x // r.n
    return codebooks


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all usable vectors, and the codebooks they refer to.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``.  Returns
    ``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error`` (squared distance
    to what the code stands for, in integer steps), one row per usable row.  All vectors must be as
    long as the one with the smallest id; others are left out.  At most 256 entries.
    """
    points = staged(integer_vectors(vectors), "vectors")
    first = points.orderBy(F.col("vec_id").asc_nulls_last(), "v").select(F.size("v")).first()
    width = first[0] if first else parts
    points = points.where(F.size("v") == width)
    codebooks = fit_codebooks(points, width, parts, entries, rounds) if first else []
    kind = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id bigint, label {kind}, code string, error bigint"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), codebooks
    return points.select("vec_id", "label", "v").mapInArrow(_codes(codebooks, width), schema), codebooks


def vector_codes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all embeddings, with the total error of each label and a digest of the codebooks."""
    codes, codebooks = encode_vectors(read_table(spark, source_dir, "embeddings"))
    codes = staged(codes, "codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    joined = codes.alias("c").join(labels.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
