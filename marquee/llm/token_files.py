"""Token ids of documents in compressed files, in order of document id.

The ids of all documents get one canonical Huffman code, made from their counts
in the whole corpus and limited in length, so that a table of fixed size
decodes it. A file is a Parquet folder with a row per block: whole documents,
coded one after another, with the bit at which every run of ``RUN`` ids begins.
A block needs nothing but the table of code lengths to be read, and the runs of
a block are decoded side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.sources.output import scratch_dir, write_table

MAX_BITS = 20
RUN = 128
BLOCK_IDS = 1 << 16
REMEMBERED_PIECES = 300_000
# Where the blocks begin is named to every task up to this many, so that no ids are shuffled.
BROADCAST_BLOCKS = 1_000_000

BLOCK_SCHEMA = ("shard long, block int, n_ids long, doc_ids array<long>, lengths array<long>, "
                "checkpoints array<long>, bits binary")


def latin(text: str) -> bool:
    """Only Latin letters that stay single letters when a tokenizer normalizes
    them; the dotted capital I becomes a letter and a mark."""
    return text.isalpha() and max(text) < "\u0250" and "\u0130" not in text


class PieceEncoder:
    """Token ids of texts, for tokenizers that ignore the case of A-Z, drop white
    space and never join a letter to the full stop or comma after it.

    A text is cut at spaces and line ends, and pieces seen before are looked up.
    New ones go to the tokenizer together, without their case, stop or comma,
    so that most of them are known after all. What is remembered is bounded.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = np.uint32(end_id).tobytes()
        self.between, self.number = next(
            ((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items()), ("\n", None))
        self.marks = {mark: self._ids(mark).tobytes() for mark in ("", ".", ",")}
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, pieces: set[str]) -> None:
        parts = []
        for piece in pieces:
            stem = piece.lower() if piece.isascii() and "|>" not in piece else piece
            mark = stem[-1:] if stem[-1:] in (".", ",") and latin(stem[-2:-1]) else ""
            parts.append((piece, stem[:len(stem) - len(mark)], mark))
        new = list({stem for _, stem, _ in parts if stem not in self.stems})
        self._learn_letters([s for s in new if latin(s)])
        new = [stem for stem in new if stem not in self.stems]
        plain = [stem for stem in new if self.number is not None and self.between not in stem]
        ids = self._ids(f" {self.between} ".join(plain))
        ends = [*np.flatnonzero(ids == self.number).tolist(), len(ids)]
        packed, begin = ids.tobytes(), 0
        for stem, end in zip(plain, ends):
            self.stems[stem] = packed[4 * begin:4 * end]
            begin = end + 1
        self.stems.update((stem, self._ids(stem).tobytes()) for stem in new if stem not in self.stems)
        self.known.update((piece, self.stems[stem] + self.marks[mark]) for piece, stem, mark in parts)

    def _learn_letters(self, stems: list[str]) -> None:
        """Stems of Latin letters are a word each to the tokenizer, which says
        of every id to which word it belongs."""
        found = self.tokenizer.encode(" ".join(stems), add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(stems))
        packed, begin = np.array(found.ids, np.uint32).tobytes(), 0
        for stem, size in zip(stems, (4 * sizes).tolist()):
            self.stems[stem] = packed[begin:begin + size]
            begin += size

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids and the end id, as 32-bit numbers."""
        cut = [re.split("[ \t\n\r]+", text) for text in texts]
        pieces = set().union(*cut)
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            for memory in (self.known, self.stems):
                for old in list(islice(memory, len(memory) // 2 + 1)):
                    del memory[old]
            new = pieces.difference(self.known)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, words)) + self.end for words in cut]


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str, end_id: int) -> PieceEncoder:
    """The encoder that all tasks of a worker process share."""
    return PieceEncoder(tokenizer_json, end_id)


def id_type(tokenizer_file: str, end_id: int = 1) -> str:
    """The smallest kind of number that holds every id of a tokenizer."""
    most = max(Tokenizer.from_file(tokenizer_file).get_vocab().values(), default=0)
    return "<u2" if max(most, end_id) < 1 << 16 else "<u4"


def encode_documents(texts: DataFrame, tokenizer_file: str, end_id: int, kind: str) -> DataFrame:
    """``(id, ids)`` for ``texts(id, text)``, the ids being numbers of the given
    kind. A null text is an empty one."""
    shared = texts.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = piece_encoder(shared.value, end_id)
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = batch.slice(part, 500)
                found = encoder.encode([text or "" for text in rows.column("text").to_pylist()])
                ids = [np.frombuffer(packed, "<u4").astype(kind).tobytes() for packed in found]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    return texts.mapInArrow(encode, "id long, ids binary")


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code (0 for unused symbols) in the shortest prefix
    code without a code longer than ``limit``, by package-merge."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    # At each level the single symbols are merged with pairs of the level below.
    levels, pairs = [], np.zeros(0, np.int64)
    for _ in range(limit):
        merged = np.concatenate([weights, pairs])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        pairs = merged[0:len(merged) - len(merged) % 2:2] + merged[1::2]
    take = 2 * len(weights) - 2
    for single in reversed(levels):
        symbols = int(single[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Code:
    """The canonical code of a table of lengths, ready to write and to read."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths = np.asarray(lengths, np.uint8)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        self.order = order[lengths[order] > 0]
        sizes = lengths[self.order].astype(np.int64)
        self.most = int(sizes[-1]) if len(sizes) else 1
        # Codes in canonical order fill the range of most-bit numbers from 0 up.
        spans = np.int64(1) << (self.most - sizes)
        begins = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.order] = (begins >> (self.most - sizes)).astype(np.uint64)
        self.symbol_at = np.zeros(1 << self.most, np.uint32)
        filled = np.repeat(self.order, spans)
        self.symbol_at[:len(filled)] = filled

    def write(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded ids, and the bit at which each run of ``RUN`` ids begins."""
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        begins = ends - sizes
        total = int(ends[-1]) if len(ids) else 0
        # Each code is put at the top of a 64-bit value and cut over two 32-bit cells.
        cell, shift = begins >> 5, (begins & 31).astype(np.uint64)
        placed = (self.codes[ids] << (64 - sizes).astype(np.uint64)) >> shift
        cells = np.zeros((total >> 5) + 2, np.uint64)
        if len(ids):
            first = np.flatnonzero(np.diff(cell, prepend=-1))
            cells[cell[first]] += np.add.reduceat(placed >> np.uint64(32), first)
            cells[cell[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        return cells.astype(">u4").tobytes()[:(total + 7) // 8], begins[::RUN]

    def read(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block. All runs advance together, an id a step."""
        data = np.frombuffer(bits + b"\0" * 8, np.uint8).astype(np.uint64)
        windows = np.zeros(len(data) - 3, np.uint64)
        for k in range(4):
            windows |= data[k:len(data) - 3 + k] << np.uint64(24 - 8 * k)
        at = np.array(checkpoints, np.int64)
        out = np.zeros((len(at), RUN), np.uint32)
        last = count - RUN * (len(at) - 1)
        mask, drop = np.uint64((1 << self.most) - 1), 32 - self.most
        for step in range(RUN):
            if step == last:
                at = at[:-1]
            if not len(at):
                break
            found = self.symbol_at[(windows[at >> 3] >> (drop - (at & 7)).astype(np.uint64)) & mask]
            out[:len(at), step] = found
            at = at + self.lengths[found]
        return out.reshape(-1)[:count]


def _count_ids(kind: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column("ids").to_pylist():
                found = np.bincount(np.frombuffer(packed, kind), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    return count


def _pack(lengths, kind: str):
    """Blocks of whole documents: a partition is a shard, read in order."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard = Code(np.frombuffer(lengths.value, np.uint8)), TaskContext.get().partitionId()
        number, keys, parts, size = 0, [], [], 0
        kinds = (pa.int64(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary())

        def block() -> pa.RecordBatch:
            bits, checkpoints = code.write(np.concatenate(parts))
            values = (shard, number, size, keys, list(map(len, parts)), checkpoints, bits)
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(values, kinds)],
                ["shard", "block", "n_ids", "doc_ids", "lengths", "checkpoints", "bits"])

        for batch in batches:
            for key, packed in zip(batch.column("id").to_pylist(), batch.column("ids")):
                keys.append(key)
                parts.append(np.frombuffer(packed.as_buffer(), kind))
                size += len(parts[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    number, keys, parts, size = number + 1, [], [], 0
        if keys:
            yield block()

    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents under ``path``, in ascending order of
    ``key`` with null first: ``codes`` has the bits of each token's code and
    ``blocks`` the coded documents.

    Each document ends with ``end_id``; a null text is an empty one. Rows that
    repeat a key follow each other. ``docs`` may have any other columns.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    # Kept as a table, so that each text meets the tokenizer once and only ids are shuffled.
    kind = id_type(tokenizer_file, end_id)
    encoded = write_table(encode_documents(texts, tokenizer_file, end_id, kind), scratch_dir(spark, "token-ids"))
    counts = (encoded.select("ids").mapInArrow(_count_ids(kind), "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["token"]] = counts["n"]
    lengths = code_lengths(total).astype(np.uint8)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")
    (encoded.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_pack(spark.sparkContext.broadcast(lengths.tobytes()), kind), BLOCK_SCHEMA)
     .write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, ids)`` of every document under ``path``: the number of ids
    before it, and its ids as little-endian 32-bit numbers."""
    lengths = spark.read.parquet(f"{path}/codes").first()["lengths"]
    shared = spark.sparkContext.broadcast(bytes(lengths))
    blocks = spark.read.parquet(f"{path}/blocks")
    # Only the figures of blocks and shards are added up, not their contents.
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", (F.coalesce(F.sum("n").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("before"))
    starts = blocks.select("shard", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("inside")).join(
        shards, "shard").select("shard", "block", (F.col("before") + F.col("inside")).alias("start"))

    starts = starts.checkpoint()
    if starts.count() <= BROADCAST_BLOCKS:
        starts = F.broadcast(starts)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(np.frombuffer(shared.value, np.uint8))
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                sizes, checkpoints = (row.column(c)[0].values.to_numpy() for c in ("lengths", "checkpoints"))
                ids = code.read(row.column("bits")[0].as_py(), checkpoints, int(sizes.sum()))
                ends = np.cumsum(sizes)
                values = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids")[0].values, pa.array(row.column("start")[0].as_py() + ends - sizes), values],
                    ["id", "start", "ids"])

    return (blocks.join(starts, ["shard", "block"]).select("start", "doc_ids", "lengths", "checkpoints", "bits")
            .mapInArrow(unpack, "id long, start long, ids binary"))


def digest_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: where its ids begin, how many it has, and the
    CRC-32 of their bytes."""
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def round_trip(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents to new token files in the shared folder and return
    what the files hold. The tokenizer is the one in ``TOKENIZER_DIR``."""
    path = scratch_dir(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return digest_token_files(spark, path)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents of a folder of tables, read back."""
    return round_trip(spark, spark.read.parquet(f"{folder}/documents.parquet"))
