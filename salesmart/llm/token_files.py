"""Token-id files: texts encoded with a tokenizer and stored as compressed byte planes.

A chunk holds whole documents in ascending ``doc_id`` order.  Its ids are cut
into fixed-size blocks; in each block the first bytes of all ids come first,
then all second bytes, and so on (bytes of one place are alike, so they
compress well), and every plane is compressed by itself with zstandard.  Planes
of zeros cost a few bytes, so ids of any 32-bit size fit one format.  Chunks are
rows of a Parquet table, which Spark writes atomically to any storage; the other
columns are the chunk index: part, number in the part, documents, ids per
document, and plane sizes.  A reader that wants some documents reads only these.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import read_table
from salesmart.session import run_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
PLANES = 4
CHUNK_SCHEMA = "part int, chunk int, n_ids bigint, doc_ids array<bigint>, doc_sizes array<bigint>, plane_sizes array<int>, planes binary"

_WHITE = r"\t-\r \x85\xa0  -     　"
#: Byte-level tokenizers never merge across these pieces.
_PIECES = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
#: Latin letters, then ASCII signs: two words to every byte-level tokenizer.
_LETTERS_THEN_SIGNS = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-/:-@\\[-`{-~]*)")
#: The character that stands for each byte in the vocabulary: itself if it can be seen, else one from U+0100 on.
_SEEN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SIGNS = "".join(chr(b if b in _SEEN else 0x100 + sum(other not in _SEEN for other in range(b))) for b in range(256))
_CACHE_PIECES = 1_000_000


class CachedEncoder(dict):
    """A byte-level BPE tokenizer that encodes each distinct piece of text once.

    Gives the ids that the tokenizer gives for the whole text.  A text that
    holds one of the tokenizer's added tokens is encoded whole.  As a dict it has the
    ids of the pieces met so far, and adds those of a new piece when asked for them.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize

    def _plain(self, text: str) -> bytes:
        [found] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found.ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = _LETTERS_THEN_SIGNS.fullmatch(piece)
        if word:  # the tokenizer cuts here too, so merging can start at once
            letters, signs = word.groups()
            marked, _ = charmap_decode(letters.encode(), "strict", _BYTE_SIGNS)
            ids = array("I", [token.id for token in self.merge(marked)]).tobytes()
            ids += self[signs] if signs else b""
        else:
            ids = self._plain(piece)
        self[piece] = ids
        return ids

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            if len(self) > _CACHE_PIECES:
                self.clear()
            yield self._plain(text) if any(a in text for a in self.added) else b"".join(map(self.__getitem__, _PIECES.findall(text)))


@lru_cache(1)
def _encoder(path: str) -> CachedEncoder:
    return CachedEncoder(path)


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Byte planes of each block of ``ids``, compressed, and the size of each."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].view(np.uint8).reshape(-1, PLANES)
        planes += [compress(np.ascontiguousarray(block[:, i]).tobytes()) for i in range(PLANES)]
    return [len(p) for p in planes], b"".join(planes)


def unpack(sizes: Iterable[int], data: bytes) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    expand, planes, at = zstandard.ZstdDecompressor().decompress, [], 0
    for size in sizes:
        planes.append(np.frombuffer(expand(data[at : at + size]), np.uint8))
        at += size
    blocks = [np.stack(planes[i : i + PLANES], axis=1).reshape(-1) for i in range(0, len(planes), PLANES)]
    return np.concatenate(blocks).view("<u4") if blocks else np.zeros(0, "<u4")


def _chunks(tokenizer: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number, docs, ids, size = _encoder(tokenizer), 0, [], [], 0

        def chunk(part: int) -> pd.DataFrame:
            sizes, planes = pack(np.frombuffer(b"".join(ids), "<u4"))
            row = (part, number, size, docs, [len(i) // 4 for i in ids], sizes, planes)
            return pd.DataFrame([row], columns=["part", "chunk", "n_ids", "doc_ids", "doc_sizes", "plane_sizes", "planes"])

        part = 0
        for batch in batches:
            encoded = encoder.encode(text or "" for text in batch["text"])
            for part, doc, own in zip(batch["part"], batch["doc_id"].astype("Int64"), encoded):
                docs.append(None if doc is pd.NA else int(doc))
                ids.append(own + end)
                size += len(ids[-1]) // 4
                if size >= CHUNK_IDS:
                    yield chunk(part)
                    number, docs, ids, size = number + 1, [], [], 0
        if docs:
            yield chunk(part)

    return run


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` and write the chunks to the new ``folder``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library, readable on
    every executor.  Each document ends with ``end_id``.  Null and empty texts are
    that id alone.  Rows with equal ids follow each other; null ids come first.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"), F.xxhash64("text"))
    ordered = ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    ordered.mapInPandas(_chunks(tokenizer, end_id), CHUNK_SCHEMA).write.option("compression", "uncompressed").parquet(folder)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids, ends = unpack(row.plane_sizes, row.planes), np.cumsum(row.doc_sizes)
            sums = [zlib.crc32(ids[end - size : end]) for end, size in zip(ends, row.doc_sizes)]
            yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + ends - row.doc_sizes, "n_tokens": row.doc_sizes, "ids_crc32": sums})


def read_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from ``folder``."""
    chunks = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written part
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    index = chunks.select("part", "chunk", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("chunk_start"))
    starts = index.join(parts, "part").select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("start"))
    placed = chunks.join(starts, ["part", "chunk"]).select("start", "doc_ids", "doc_sizes", "plane_sizes", "planes")
    return placed.mapInPandas(_documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents, then read place and checksum of each back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "llm-tokens")
    write_tokens(read_table(spark, source_dir, "documents"), tokenizer, folder)
    return read_token_digests(spark, folder)
