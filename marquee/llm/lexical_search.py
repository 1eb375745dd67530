"""Ranked search: for each item of a query set, the documents that use its terms most.

Only terms of the items count, so many documents look alike once all other words
are left out: copies, short texts, texts in another language. Documents with equal
counts of these terms and equal length are one class. A class is scored once, and
only the best classes of an item are expanded into documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.words import words_of
from marquee.sources.output import scratch_dir, write_table

_U = np.uint64
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    BETWEEN_TERMS[_first:_last + 1] = False

# Classes chosen for some item are named to every task up to this many, so that a class with
# very many members is cut down before it is put together.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Ranking:
    """``top``: documents per item. ``length_percent``: how much a document's length
    weakens its counts. ``terms_at_once``: terms of items that are searched for in one
    pass over the documents; more items take more passes."""

    top: int = 50
    length_percent: int = 50
    terms_at_once: int = 1_000_000


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each item and term."""
    for batch in batches:
        for cut in words_of(batch.column("text"), True, BETWEEN_TERMS):
            of = np.repeat(np.arange(len(cut.bounds) - 1) + cut.first, np.diff(cut.bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of)), pa.array(cut.hashes.view(np.int64))], ["id", "term"])


def _bags(vocabulary):
    """How often each text has each term of the vocabulary, and all its terms."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary.value
        for batch in batches:
            for cut in words_of(batch.column("text"), True, BETWEEN_TERMS):
                count = len(cut.bounds) - 1
                place = np.minimum(np.searchsorted(terms, cut.hashes), len(terms) - 1)
                found = terms[place] == cut.hashes
                of = np.repeat(np.arange(count), np.diff(cut.bounds))[found]
                pairs, often = np.unique(of << 32 | place[found], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs >> 32, np.arange(count + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(cut.first, count), pa.array(np.diff(cut.bounds)),
                     pa.ListArray.from_arrays(offsets, pa.array((pairs & 0xFFFFFFFF).astype(np.int32))),
                     pa.ListArray.from_arrays(offsets, pa.array(often.astype(np.int64)))],
                    ["id", "n", "terms", "often"])

    return scan


class Best:
    """The best classes of each item so far: highest score, then smallest first document."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items)
        self.parts, self.size = [], 0

    def add(self, item: np.ndarray, score: np.ndarray, first: np.ndarray, bag: np.ndarray) -> None:
        self.parts.append((item, score, first, bag))
        self.size += len(item)
        if self.size > 1 << 20:
            self.all()

    def all(self) -> list[np.ndarray]:
        item, score, first, bag = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((bag, first, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < self.top]
        self.parts = [(item[rank < self.top], score[order], first[order], bag[order])]
        last = rank == self.top - 1
        self.least[item[last]] = self.parts[0][1][np.flatnonzero(last[rank < self.top])]
        self.size = len(order)
        return list(self.parts[0])


def _score(shared, top: int):
    """The best classes of each item in this task. Sums are exact below 2^53."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, starts, items, count = shared.value
        best = Best(count, top)
        lengths = np.diff(starts)
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            terms = batch.column("terms").flatten().to_numpy()
            often = batch.column("often").flatten().to_numpy()
            m, first, bag = (batch.column(name).to_numpy() for name in ("m", "first_id", "bag"))
            of = np.repeat(np.arange(len(sizes)), sizes)
            gain = weights[terms] * (1_000_000_000 * often // (1000 * often + 20 * m[of]))
            work = np.cumsum(np.bincount(of, lengths[terms], len(sizes)) + count)
            edges = np.searchsorted(work, np.arange(0, work[-1] if len(work) else 0, 1 << 21))
            for a, b in zip(edges, [*edges[1:], len(sizes)]):
                here = slice(*np.searchsorted(of, [a, b]))
                spread = lengths[terms[here]]
                skipped = np.cumsum(spread) - spread
                item = items[np.arange(spread.sum()) + np.repeat(starts[terms[here]] - skipped, spread)]
                scores = np.bincount(np.repeat((of[here] - a) * count, spread) + item,
                                     np.repeat(gain[here], spread), (b - a) * count).reshape(b - a, count)
                row, item = np.nonzero(scores >= best.least)
                best.add(item, scores[row, item], first[a + row], bag[a + row])
        if best.parts:
            item, score, first, bag = best.all()
            yield pa.RecordBatch.from_arrays(
                [pa.array(item.astype(np.int32)), pa.array(score.astype(np.int64)), pa.array(first), pa.array(bag)],
                ["item", "score", "first_id", "bag"])

    return scan


def search(docs: DataFrame, items: DataFrame, how: Ranking = Ranking(), key: str = "doc_id",
           text: str = "text", item_key: str = "item_id") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``how.top`` best documents of each item,
    equal scores by ascending id.

    A term that few documents have weighs more; repeats count less and less, and less
    in long documents. A null text has no terms. An item without terms, or whose terms
    no document has, gets no rows. Items that repeat an id are one item with the terms
    of all. Documents without an id count for the weights but are never found; rows
    that repeat an id are found one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item_key).alias("id"), F.col(text).cast("string").alias("text"))
    terms = rows.mapInArrow(_item_terms, rows.select("id").schema.add("term", "long")).distinct()
    terms = write_table(terms, scratch_dir(spark, "search-items"))
    passes = max(1, math.ceil(terms.count() / how.terms_at_once))
    found = None
    for number in range(passes):
        part = _search(docs, terms.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number), how, key, text)
        found = part if found is None else found.union(part)
    return found.select(F.col("id").alias(item_key), "rank", F.col("found").alias(key), "score")


def _search(docs: DataFrame, terms: DataFrame, how: Ranking, key: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    pairs = terms.collect()
    names = {name: k for k, name in enumerate(dict.fromkeys(row["id"] for row in pairs))}
    term = np.array([row["term"] for row in pairs], np.int64).view(_U)
    order = np.argsort(term)
    item = np.array([names[row["id"]] for row in pairs], np.int64)[order]
    vocabulary, starts = np.unique(term[order], return_index=True)

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    if not pairs:
        texts = texts.limit(0)
        vocabulary = np.zeros(1, _U)
    bags = write_table(texts.mapInArrow(_bags(spark.sparkContext.broadcast(vocabulary)),
                                        "id long, n long, terms array<int>, often array<long>"),
                       scratch_dir(spark, "search-bags"))
    with_terms, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df + 1))) for df in holding.tolist()])

    # Lengths are compared as decimals: their product can pass 64 bits.
    relative = F.expr(f"cast(n as decimal(18,0)) * cast({how.length_percent * with_terms} as decimal(20,0)) "
                      f"div cast({max(length, 1)} as decimal(20,0))")
    sized = bags.where("id is not null and size(terms) > 0").withColumn(
        "m", F.lit(100 - how.length_percent) + relative).withColumn("bag", F.xxhash64("m", "terms", "often"))
    same = ["bag", "m", "terms", "often"]
    shared = spark.sparkContext.broadcast((weights, np.append(starts, len(pairs)), item, len(names)))
    scored = sized.groupBy(*same).agg(F.min("id").alias("first_id")).mapInArrow(
        _score(shared, how.top), "item int, score long, first_id long, bag long")

    # A document among an item's first is in one of its first classes, and among the first of that class.
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), "first_id", "bag")
    classes = (scored.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= how.top)
               .drop("place").checkpoint())
    chosen = classes.select("bag").distinct().checkpoint()
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    members = (sized.join(chosen, "bag", "left_semi").withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("id")))
               .where(F.col("place") <= how.top)
               .withColumn("first_id", F.min("id").over(Window.partitionBy(*same)))
               .select("bag", "first_id", F.col("id").alias("found")))
    by_document = Window.partitionBy("item").orderBy(F.desc("score"), "found")
    ranked = (classes.join(members, ["bag", "first_id"])
              .withColumn("rank", F.row_number().over(by_document)).where(F.col("rank") <= how.top))
    named = spark.createDataFrame([(k, name) for name, k in names.items()],
                                  terms.select(F.lit(0).alias("item"), "id").schema)
    return ranked.join(F.broadcast(named), "item").select("id", "rank", "found", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
