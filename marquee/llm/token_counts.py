"""Token counts of documents under a unigram vocabulary.

A word is cut into the pieces whose scores add up to the most. Words share many
prefixes, and the best cut of a prefix is the same in every word that begins
with it. So distinct words go into a trie, each node gets the best score and
the number of pieces of its prefix once, and a word's count is read at its end.

Every worker process fills a trie of bounded size from the words it meets;
nothing is shuffled.
"""

from __future__ import annotations

import math
import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_START = "▁"
MAX_NODES = 1_000_000
# Words share what they begin with. Beyond this many characters they hardly do, and nothing is kept.
SHARED_CHARACTERS = 256


def load_pieces(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with a log probability each. A model
    that only ranks its pieces gives a piece of rank r the weight 1 / (r + 2)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = [i for i in range(model.GetPieceSize()) if not (
        model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i) or model.IsUnused(i))]
    return {model.IdToPiece(i): -math.log(rank + 2) for rank, i in enumerate(usable)}


class Trie:
    """Words with the best cut of each of their prefixes.

    A character that no piece covers counts as its UTF-8 bytes, each scored
    ``byte_score`` below the rarest piece. Of equally good cuts the one whose
    last piece is longest counts.
    """

    def __init__(self, pieces: dict[str, float], max_nodes: int = MAX_NODES, byte_score: float = -10.0):
        self.pieces, self.max_nodes = pieces, max_nodes
        self.byte = min(pieces.values(), default=0.0) + byte_score
        self.longest = max(map(len, pieces), default=0)
        self.clear()

    def clear(self) -> None:
        self.next: dict[tuple[int, str], int] = {}
        self.best: list[tuple[float, int]] = [(0.0, 0)]

    def tokens(self, word: str) -> int:
        """The number of pieces of a word; new prefixes are added to the trie."""
        if len(self.best) + min(len(word), SHARED_CHARACTERS) > self.max_nodes:
            self.clear()
        node = 0
        # The score and number of pieces of the last prefixes, as far back as a piece can reach.
        path = deque(self.best[:1], maxlen=max(1, self.longest))
        for end, character in enumerate(word[:SHARED_CHARACTERS], 1):
            following = self.next.get((node, character))
            if following is None:
                following = self.next[node, character] = len(self.best)
                self.best.append(self._cut(word, end, path))
            node = following
            path.append(self.best[node])
        for end in range(SHARED_CHARACTERS + 1, len(word) + 1):
            path.append(self._cut(word, end, path))
        return path[-1][1]

    def _cut(self, word: str, end: int, path: deque[tuple[float, int]]) -> tuple[float, int]:
        size = len(word[end - 1].encode("utf-8", "replace"))
        best, count = path[-1][0] + size * self.byte, path[-1][1] + size
        for begin, (before, pieces) in enumerate(path, end - len(path)):
            score = self.pieces.get(word[begin:end])
            if score is not None and score + before > best:
                best, count = score + before, pieces + 1
        return best, count


@lru_cache(maxsize=1)
def _trie(pieces: tuple[tuple[str, float], ...]) -> tuple[Trie, dict[str, int]]:
    return Trie(dict(pieces)), {}


def count_tokens(docs: DataFrame, pieces: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` per row. A null text has none. Repeated
    rows and null keys give a row each; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(pieces.items())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = _trie(shared.value)
        for batch in batches:
            words, tokens = [], []
            for value in batch.column("text").to_pylist():
                found = WORD.findall(value or "")
                new = set(found).difference(known)
                if len(known) + len(new) > MAX_NODES:
                    known.clear()
                    new = set(found)
                known.update((word, trie.tokens(WORD_START + word)) for word in new)
                words.append(len(found))
                tokens.append(sum(map(known.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["key", "n_words", "n_tokens"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(count, "key long, n_words long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a folder of tables, with the vocabulary
    in ``TOKENIZER_DIR``."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), pieces)
