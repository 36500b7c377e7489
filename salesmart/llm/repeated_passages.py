"""Repeated passages: remove from every text what an earlier document already says.

A passage counts from ``min_bytes`` bytes on.  Finding equal ones takes a suffix
array, in which they are neighbours.  To spread that over a cluster, every window of
``min_bytes`` bytes gets an anchor: the lowest of the hashes of its substrings of
two fifths that length.  Equal windows have equal anchors, and neighbouring windows mostly
share theirs, so texts fall into short stretches, one per anchor.  Stretches whose
anchor occurs in a single text are dropped.  The others go to the shard of
their anchor, each distinct one once, where :mod:`salesmart.llm.suffix_sort` finds the windows they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import StagedTable, read_table
from salesmart.llm.suffix_sort import sort_suffixes

MIN_BYTES = 50
#: Bytes sorted at once by a task.
SHARD_BYTES = 1 << 23
#: An anchor with more different stretches is split: each of its windows is its own stretch.
MOST_STRETCHES = 10_000
#: Enough to tell most anchors apart; two that fall together only bring more texts to compare.  Leading zeros pack well.
ANCHOR_BITS = 48

_U = np.uint64
_BLOCK = 1 << 18
_BASE = 0x2545F4914F6CDD1D


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK + 1, base, _U)
    factors[0] = 1
    return np.cumprod(factors, dtype=_U)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0x9E3779B97F4A7C15)
    return x ^ (x >> _U(29))


def anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """First window of each stretch, and its anchor, for the windows of ``data``.

    Runs of one anchor, as in periodic texts, are cut so that no stretch is long.
    """
    n_windows, width = len(data) - min_bytes + 1, max(1, 2 * min_bytes // 5)
    starts, found = [], []
    for first in range(0, n_windows, _BLOCK - min_bytes):
        block = data[first : first + _BLOCK - 1]
        sums = np.concatenate([np.zeros(1, _U), np.cumsum((block + _U(1)) * _POWERS[: len(block)], dtype=_U)])
        low = _mixed((sums[width:] - sums[:-width]) * _INVERSES[: len(sums) - width])
        reach, size = min_bytes - width + 1, 1
        while 2 * size <= reach:
            low, size = np.minimum(low[:-size], low[size:]), 2 * size
        if reach > size:
            low = np.minimum(low[: size - reach], low[reach - size :])
        new = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        long = np.diff(np.append(new, len(low))) > 2 * min_bytes
        if long.any():
            ends = np.append(new, len(low))[1:]
            new = np.unique(np.concatenate([new, *[np.arange(a, b, 2 * min_bytes) for a, b in zip(new[long], ends[long])]]))
        new = new[new < _BLOCK - min_bytes]
        starts.append(new + first)
        found.append((low[new] >> _U(64 - ANCHOR_BITS)).astype(np.int64))
    return (np.concatenate(starts), np.concatenate(found)) if starts else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _data(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8"), np.uint8)


def _anchor_rows(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchors(_data(text.as_py()), min_bytes)[1]) for text in batch["text"]]
            doc = np.repeat(batch["doc"].to_numpy(zero_copy_only=False), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], ["doc", "anchor"])

    return run


def _stretch_rows(min_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py().encode("utf-8") for text in batch["text"]]
            starts, found, pieces = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for data, shared in zip(texts, batch["shared"]):
                start, anchor = anchors(np.frombuffer(data, np.uint8), min_bytes)
                end = np.append(start[1:], len(data) - min_bytes + 1) + min_bytes - 1
                keep = np.isin(anchor, shared.values.to_numpy())
                starts.append(start[keep])
                found.append(anchor[keep])
                pieces += [data[a:b] for a, b in zip(starts[-1].tolist(), end[keep].tolist())]
            times = [len(x) for x in found[1:]]
            columns = [np.repeat(batch[c].to_numpy(), times) for c in ("doc", "row")] + [np.concatenate(starts), np.concatenate(found)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(pieces, pa.binary())], ["doc", "row", "start", "anchor", "stretch"])

    return run


def first_documents(stretches: pa.Array, first: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every stretch, in order: its stretch, and the lowest of ``first`` over all stretches that hold it."""
    sizes = pc.binary_length(stretches).to_numpy().astype(np.int64)
    ends = np.cumsum(sizes + 1) - 1
    text = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(stretches)], stretches), b"\0")[0].as_py() + b"\0", np.uint8)
    at, common = sort_suffixes(text, ends, min_bytes)
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    window = at + min_bytes <= ends[owner[at]]
    group, at = np.cumsum(common < min_bytes)[window], at[window]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    lowest = np.full(len(text), -1)
    lowest[at] = np.repeat(np.minimum.reduceat(first[owner[at]], heads), np.diff(np.append(heads, len(group))))
    return owner[lowest >= 0], lowest[lowest >= 0]


def repeated_runs(rows: pa.Table, min_bytes: int) -> pa.RecordBatch:
    """Runs of windows that a document before the ``last`` one with a stretch holds, for all stretches of some anchors."""
    anchor, first, last = (rows[c].to_numpy() for c in ("anchor", "first", "last"))
    size = pc.binary_length(rows["stretch"]).to_numpy().astype(np.int64) - min_bytes + 1
    _, place, times = np.unique(anchor, return_inverse=True, return_counts=True)
    alone = np.flatnonzero(times[place] == 1)  # such a stretch shares no window with another one
    several = np.flatnonzero(times[place] > 1)
    parts = [(alone, np.zeros(len(alone), np.int64), size[alone], first[alone])]
    if len(several):
        owner, lowest = first_documents(rows["stretch"].combine_chunks().take(pa.array(several)), first[several], min_bytes)
        heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (lowest[1:] != lowest[:-1])))
        begin = np.concatenate([[0], np.cumsum(size[several])])[owner[heads]]
        parts.append((several[owner[heads]], heads - begin, np.append(heads[1:], len(owner)) - begin, lowest[heads]))
    stretch, start, end, doc = (np.concatenate(x) for x in zip(*parts))
    keep = doc < last[stretch]
    columns = [anchor[stretch], rows["name"].to_numpy()[stretch], start, end, doc]
    return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["anchor", "name", "from", "to", "first"])


def _shard_rows(min_bytes: int):
    """:func:`repeated_runs` for rows that come sorted by anchor, a shard at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["stretch"].nbytes
            if size >= SHARD_BYTES:
                key = batch["anchor"].to_numpy()
                cut = int(np.searchsorted(key, key[-1]))  # the last anchor may go on in the next batch
                if cut:
                    yield repeated_runs(pa.Table.from_batches([*held[:-1], batch.slice(0, cut)]), min_bytes)
                    held = [batch.slice(cut)]
                    size = held[0]["stretch"].nbytes
        if sum(map(len, held)):
            yield repeated_runs(pa.Table.from_batches(held), min_bytes)

    return run


def _split_common_anchors(stretches: DataFrame, min_bytes: int, most: int) -> DataFrame:
    """Cut the stretches of very common anchors into single windows, which are their own anchors."""
    kinds = stretches.groupBy("anchor", "stretch").agg(F.lit(1)).groupBy("anchor").count()
    common = StagedTable(kinds.where(F.col("count") > most).select("anchor"), "common-anchors").rows
    if common.isEmpty():
        return stretches
    offsets = F.explode(F.sequence(F.lit(0), F.length("stretch") - min_bytes)).alias("offset")
    windows = stretches.join(common, "anchor", "left_semi").select("doc", "row", "start", "stretch", offsets)
    window = F.substring(F.col("stretch"), F.col("offset") + 1, F.lit(min_bytes))
    windows = windows.select("doc", "row", (F.col("start") + F.col("offset")).alias("start"), window.alias("stretch"))
    windows = windows.select("doc", "row", "start", F.xxhash64("stretch").alias("anchor"), "stretch")
    return stretches.join(common, "anchor", "left_anti").select(*windows.columns).unionByName(windows)


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """``row`` and ``spans``: the sorted stretches of bytes that an earlier document holds.

    ``docs`` has ``doc`` (order of the documents), ``row`` (a key of the text and its document) and ``text``.
    """
    texts = docs.where(F.octet_length("text") >= min_bytes)
    found = StagedTable(texts.select("doc", "text").mapInArrow(_anchor_rows(min_bytes), "doc bigint, anchor bigint"), "anchors")
    several = StagedTable(found.rows.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    shared = StagedTable(found.rows.join(several.rows, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("shared")), "anchors-of-texts")
    found.remove()
    several.remove()
    rows = texts.join(shared.rows, "doc").select("doc", "row", "text", "shared")
    found_stretches = rows.mapInArrow(_stretch_rows(min_bytes), "doc bigint, row bigint, start bigint, anchor bigint, stretch binary")
    stretches = StagedTable(found_stretches, "stretches", "zstd")  # neighbours overlap, which packs well
    shared.remove()

    split = _split_common_anchors(stretches.rows, min_bytes, most_stretches)
    named = split.select("doc", "row", "start", "anchor", F.xxhash64("stretch").alias("name"), "stretch")
    kinds = named.groupBy("anchor", "name", "stretch").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    runs = kinds.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_shard_rows(min_bytes), "anchor bigint, name bigint, `from` bigint, `to` bigint, first bigint")
    runs = StagedTable(runs, "repeated-runs").rows
    hits = named.drop("stretch").join(runs, ["anchor", "name"]).where("first < doc")
    span = F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to") + (min_bytes - 1)).alias("end"))
    return hits.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"]):
            data, kept, merged, at = (text.as_py() or "").encode("utf-8"), [], [], 0
            if spans.is_valid:
                start, end = (spans.values.field(i).to_numpy() for i in (0, 1))
                reach = np.maximum.accumulate(end)
                new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                merged = list(zip(start[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist()))
            for start, end in merged:
                kept.append(data[at:start])
                at = end
            kept.append(data[at:])
            rows.append((doc_id, len(data), [{"start": a, "end": b} for a, b in merged], b"".join(kept)))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Remove every byte covered by ``min_bytes`` bytes that also stand in a document with a smaller id.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``; ``n_bytes`` of the
    text in UTF-8; ``removed``, the stretches cut out, as first byte and byte after the last;
    ``kept``, the bytes left, which may start or end inside a character.  Passages are judged on
    the texts as they come in and never cross documents.  Null texts count as empty.  Rows
    with equal ids don't affect each other.  Rows without an id come after all others.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("doc_id", F.lit("\n"), "text").alias("row"), "text")
    spans = repeated_spans(keyed.drop("doc_id"), min_bytes, most_stretches)
    joined = keyed.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary")


def repeated_passages_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from all documents what earlier ones say; how much went, and a digest of the rest."""
    done = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return done.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
