"""Piece encoding and decoding with the N best segmentations of a text.

All ways to cut a word into vocabulary pieces form a lattice.  A forward Viterbi
pass gives the best score up to every place; a backward A* search then uses these
scores as its exact estimate of what is left, so it meets complete
segmentations in order of score.  Words are independent, so the forward pass runs
once for each distinct word.  It also tells what a word's second best cut loses.  The
next best segmentations of a text change the few words that lose least, so only
these are searched.

The vocabulary file ranks its pieces by frequency; a piece's log probability
follows from its rank by Zipf's law.  Characters outside the vocabulary, and the
sign that stands for a space, become byte pieces, so decoding is exact.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table

SPACE = "▁"
#: A run of spaces belongs to the word after it: some pieces are made of several spaces.
_WORD = re.compile(r" +[^ ]*|[^ ]+")
_CACHE_WORDS = 800_000
_SWAP_SPACES = str.maketrans({SPACE: " ", " ": SPACE})
_IDS, _SCORE, _LOSS = map(itemgetter, range(3))


def _exact(score: float) -> float:
    """A score cut to 20 binary places, so that sums are exact and equal cuts tie."""
    return round(float(score) * (1 << 20)) / (1 << 20)


class PieceCoder:
    """Encodes and decodes with the pieces of a sentencepiece model file."""

    def __init__(self, model: str, n_best: int = 2):
        import sentencepiece

        file = sentencepiece.SentencePieceProcessor(model_file=model)
        size, self.n_best = file.get_piece_size(), n_best
        plain = [i for i in range(size) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i))]
        by_rank = sorted(plain, key=lambda i: (-file.get_score(i), i))
        self.pieces = {file.id_to_piece(i): (i, -_exact(np.log(rank + 2.0))) for rank, i in enumerate(by_rank)}
        self.bytes = [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_score = -2.0 * _exact(np.log(size))
        self.packed = {p: array("i", [i]).tobytes() for p, (i, _) in self.pieces.items()}
        scores = {p: s for p, (_, s) in self.pieces.items()}
        #: Every beginning and every ending of a piece, with the piece's score where it is one itself.
        self.beginnings = dict.fromkeys(p[:n] for p in scores for n in range(1, len(p))) | scores
        self.endings = dict.fromkeys(p[n:] for p in scores for n in range(1, len(p))) | scores
        self.characters = {p for p in scores if len(p) == 1}
        text_of = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        texts = [text_of.get(i, b"") for i in range(size)]
        self.text, self.sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known = _KnownWords(self)

    def _marked(self, word: str) -> str:
        """A word as the vocabulary writes it; its characters that are no pieces are added as byte pieces."""
        marked = word.translate(_SWAP_SPACES) if SPACE in word else word.replace(" ", SPACE)
        if not self.characters.issuperset(marked):
            for char in set(marked) - self.characters:
                raw = char.translate(_SWAP_SPACES).encode("utf-8", "surrogatepass")
                self.packed[char] = array("i", [self.bytes[b] for b in raw]).tobytes()
                self.beginnings[char] = self.endings[char] = self.byte_score * len(raw)
                self.characters.add(char)
        return marked

    def _forward(self, marked: str) -> tuple[list[float], list[float], list[int]]:
        """Viterbi pass: for every place of a word the best and second best score up to it, and the start of the best way's last piece."""
        size, beginning, never = len(marked), self.beginnings.get, -float("inf")
        best, second, back = [0.0] + [never] * size, [never] * (size + 1), [0] * (size + 1)
        for i in range(size):
            so_far = best[i]
            for j in range(i + 1, size + 1):
                score = beginning(marked[i:j], 0.0)
                if score:
                    through, other = so_far + score, best[j]
                    if through >= other:  # of equal scores, the latest found goes on first
                        again = second[i] + score
                        second[j] = other if other > again else again
                        best[j], back[j] = through, i
                    elif through > second[j]:
                        second[j] = through
                elif score is not None:  # no piece goes on like this
                    break
        return best, second, back

    def best_cut(self, word: str) -> tuple[bytes, float, float]:
        """Ids and score of the best cut of one word, and what the next one loses against it."""
        marked = self._marked(word)
        best, second, back = self._forward(marked)
        parts, at = [], len(marked)
        while at:
            parts.append(self.packed[marked[back[at] : at]])
            at = back[at]
        return b"".join(reversed(parts)), best[-1], best[-1] - second[-1]

    def word_cuts(self, word: str) -> list[tuple[float, bytes]]:
        """The best cuts of one word as (score, ids), best first."""
        marked = self._marked(word)
        best, _, _ = self._forward(marked)
        order, found = 0, []
        queue = [(-best[-1], order, len(marked), 0.0, None)]
        while queue and len(found) < self.n_best:
            _, _, at, done, tail = heapq.heappop(queue)
            if at == 0:
                parts = []
                while tail:
                    parts.append(self.packed[tail[0]])
                    tail = tail[1]
                found.append((done, b"".join(parts)))
                continue
            ending = []
            for i in range(at - 1, -1, -1):
                score = self.endings.get(marked[i:at], 0.0)
                if score:
                    ending.append((i, score))
                elif score is not None:  # no piece ends like this
                    break
            for i, score in reversed(ending):
                order -= 1  # of equal scores, the latest found goes on first
                heapq.heappush(queue, (-(best[i] + score) - done, order, i, done + score, (marked[i:at], tail)))
        return found

    def encode(self, text: str) -> tuple[list[np.ndarray], list[float]]:
        """Ids and scores of the best few segmentations of a text, best first."""
        if len(self.known) > _CACHE_WORDS:
            self.known.clear()
        words = _WORD.findall(text)
        cuts = list(map(self.known.__getitem__, words))
        total = sum(map(_SCORE, cuts))
        best = [(0.0, ())]  # what is lost against the best segmentation, and the words cut otherwise
        for _, at in heapq.nsmallest(self.n_best - 1, zip(map(_LOSS, cuts), count())):  # other words can't be cut otherwise in the best few
            (score, _), *others = self.word_cuts(words[at])
            changes = [(score - less, ((at, k, ids),)) for k, (less, ids) in enumerate(others)]
            best = heapq.nsmallest(self.n_best, ((lost + more, changed + change) for lost, changed in best for more, change in ((0.0, ()), *changes)))
        parts, found = list(map(_IDS, cuts)), []
        for _, changed in best:
            for at, _, ids in changed:
                parts[at] = ids
            found.append(np.frombuffer(b"".join(parts), np.int32))
            for at, _, _ in changed:
                parts[at] = cuts[at][0]
        return found, [total - lost for lost, _ in best]

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes)
        places += np.arange(len(places))
        return self.text[places].tobytes().decode("utf-8", "surrogatepass")


class _KnownWords(dict):
    """The best cuts of words met before."""

    def __init__(self, coder: PieceCoder):
        self.coder = coder

    def __missing__(self, word: str) -> tuple[bytes, float, float]:
        cut = self[word] = self.coder.best_cut(word)
        return cut


@lru_cache(1)
def _coder(model: str, n_best: int) -> PieceCoder:
    return PieceCoder(model, n_best)


def _lists(sizes: list[int], values: pa.Array) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


def _int_lists(lists: list[np.ndarray]) -> pa.ListArray:
    return _lists([len(ids) for ids in lists], pa.array(np.concatenate(lists)))


def encode_pieces(docs: DataFrame, model: str, n_best: int = 2) -> DataFrame:
    """Encode every text; ``model`` must be readable on every executor.

    Returns one row per row of ``docs``: ``doc_id``; ``ids`` of the best
    segmentation; ``n_tokens``, their number; ``segmentations``, the ids of each of
    the ``n_best`` best segmentations, best first, fewer if there are fewer;
    ``scores``, one for each of them; ``exact``, true when decoding any of them gives
    the text back.  Null and empty texts have one segmentation without ids, scored 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model, n_best)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = [t or "" for t in part.column("text").to_pylist()]
                coded = [coder.encode(t) for t in texts]
                exact = [all(coder.decode(ids) == t for ids in found) for t, (found, _) in zip(texts, coded)]
                segmentations = _lists([len(found) for found, _ in coded], _int_lists([ids for found, _ in coded for ids in found]))
                columns = [part.column("doc_id"), segmentations, pa.array([scores for _, scores in coded], pa.list_(pa.float64())), pa.array(exact)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "segmentations", "scores", "exact"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    coded = docs.mapInArrow(run, "doc_id bigint, segmentations array<array<int>>, scores array<double>, exact boolean")
    best = F.get("segmentations", F.lit(0))
    return coded.select("doc_id", best.alias("ids"), F.size(best).cast("bigint").alias("n_tokens"), "segmentations", "scores", "exact")


def piece_encoding_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
