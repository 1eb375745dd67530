"""Similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. With the members of every set put in one fixed order, two such sets
must share a member among their first few: the prefix. That holds under every
order, so a pair is verified only if it shares prefix members under several.

All orders put rare shingles first. How common a shingle is comes from a table
of counters of fixed size, filled from the whole corpus: a document with
enough shingles of its own then has a prefix that nothing else shares, and a
passage that a third of all documents quote stays out of their prefixes.

Copies with equal sets are one member of the join. A shared prefix shingle
first links its members to one hub; only members that stay outside the hub's
component are then compared with the others. So a large group of near copies
costs about one comparison per member and not one per pair, and no component
is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.words import mix, runs, words_of

_U = np.uint64
# The documents to compare are named to every executor, so that their texts need
# not be shuffled, up to this many (16 bytes each).
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """``percent``: least similarity in percent. ``orders``: token orders whose
    prefixes must all meet. ``counter_bits``: the table of counters has two to
    that power cells of one byte when it is sent to the executors."""

    words: int = 5
    percent: int = 80
    orders: int = 3
    counter_bits: int = 22


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer words
    is one shingle; one without words has none."""
    for cut in words_of(column, lower=True):
        for a, b in zip(cut.bounds[:-1], cut.bounds[1:]):
            hashes = cut.hashes[a:b]
            yield np.unique(runs(hashes, min(words, len(hashes)))) if b > a else hashes


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    total = mix(shingles).sum(dtype=_U) + mix(shingles + _U(1)).sum(dtype=_U) * _U(3)
    return int(mix(np.array([total], _U)).view(np.int64)[0])


def _keys_and_counters(join: JaccardJoin):
    """Per batch a row for each text; per task its filled slices of counters."""
    slices, width = 64, (1 << join.counter_bits) // 64

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(slices * width, np.int32)
        for batch in batches:
            sizes, keys = [], []
            for shingles in shingle_sets(batch.column("text"), join.words):
                np.add.at(counters, (shingles >> _U(64 - join.counter_bits)).astype(np.int64), 1)
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
            yield _rows(batch.column("id"), sizes, keys)
        if counters.any():
            packed = [zlib.compress(part.tobytes(), 1) for part in counters.reshape(slices, width)]
            empty = pa.nulls(slices, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [empty, empty, empty, pa.array(range(slices), pa.int32()), pa.array(packed)],
                ["id", "size", "key", "slice", "counters"])

    return scan


def _rows(ids: pa.Array, sizes: list, keys: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids.cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
         pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())],
        ["id", "size", "key", "slice", "counters"])


def _sum_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up slices one by one and keep their logarithms, a byte a counter."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, packed in zip(*(batch.column(k).to_pylist() for k in ("slice", "counters"))):
            part = np.frombuffer(zlib.decompress(packed), np.int32).astype(np.int64)
            sums[number] = sums[number] + part if number in sums else part
    if sums:
        ranks = [np.floor(4 * np.log2(x + 1)).astype(np.uint8).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array(ranks)], ["slice", "ranks"])


def _in_order(shingles: np.ndarray, ranks: np.ndarray, order: int) -> np.ndarray:
    """Positions of the shingles from rare to common; ``order`` settles ties."""
    rank = ranks[(shingles >> _U(64 - int(len(ranks)).bit_length() + 1)).astype(np.int64)]
    spread = mix(shingles + _U(order) * _U(0x9E3779B97F4A7C15)) >> _U(8)
    return np.argsort((rank.astype(_U) << _U(56)) | spread)


def _prefix(size: int, percent: int) -> int:
    return size - -(-size * percent // 100) + 1


def _postings(join: JaccardJoin, ranks):
    """A row for each prefix member, with what a partner's size is held against.
    A task leaves out copies of texts it has seen."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = np.frombuffer(ranks.value, np.uint8), set()
        for batch in batches:
            members, keys, sizes, places, common = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), join.words):
                key = set_key(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                order = _in_order(shingles, table, 0)[:_prefix(len(shingles), join.percent)]
                first = shingles[order]
                cells = (first >> _U(64 - join.counter_bits)).astype(np.int64)
                members.append(first.view(np.int64))
                places.append(np.arange(len(first), dtype=np.int32))
                for out, value in ((keys, key), (sizes, len(shingles)),
                                   (common, int(table[cells].mean() * 1000))):
                    out.append(np.full(len(first), value, np.int64))
            if members:
                columns = [np.concatenate(x) for x in (members, keys, sizes, places, common)]
                columns.insert(0, (columns[0] >> 32).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in columns], ["cell", "member", "key", "size", "place", "common"])

    return scan


def _later_prefixes(join: JaccardJoin, ranks):
    """The prefixes of a set under the orders after the first."""
    def describe(shingles: np.ndarray) -> list[np.ndarray]:
        table, length = np.frombuffer(ranks.value, np.uint8), _prefix(len(shingles), join.percent)
        return [shingles[_in_order(shingles, table, k)[:length]].view(np.int64) for k in range(1, join.orders)]

    return describe


def _described(join: JaccardJoin, describe, kind: pa.DataType):
    """A row for each text: the key of its set, and what ``describe`` says of it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, kind)], ["key", "found"])

        for batch in batches:
            keys, found, size = [], [], 0
            for shingles in shingle_sets(batch.column("text"), join.words):
                keys.append(set_key(shingles))
                found.append(describe(shingles))
                size += len(shingles)
                if size > 1 << 20:
                    yield rows()
                    keys, found, size = [], [], 0
            if keys:
                yield rows()

    return scan


def link_similar(docs: DataFrame, join: JaccardJoin = JaccardJoin(),
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per document: the size of its set
    and the smallest id reachable over links.

    A document without words has no shingles and is linked with nothing, a null
    text is an empty one, and a row without an id is left out because nothing
    could name it. Rows that repeat an id give a row each. ``docs`` may have
    any other columns.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    scanned = texts.mapInArrow(
        _keys_and_counters(join),
        "id long, size long, key long, slice int, counters binary").checkpoint()
    named = scanned.where("slice is null").select("id", "size", "key")
    ranks = _ranks(spark, scanned, join)
    members = named.where("key is not null").groupBy("key").agg(F.min("id").alias("first_id")).checkpoint()

    links = _links(texts, members, _shared_postings(texts, ranks, join), ranks, join)
    classes = members.join(links, F.col("key") == F.col("node"), "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component"))
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = named.join(classes.join(lowest, "component").select("key", "component_id"), "key", "left")
    return result.select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                         F.coalesce("component_id", "id").alias("component_id"))


def _shared_postings(texts: DataFrame, ranks, join: JaccardJoin) -> DataFrame:
    """The prefix members that two different sets have. Nearly all members have
    one set only; they are dropped where their cell holds no other set."""
    found = texts.mapInArrow(
        _postings(join, ranks), "cell int, member long, key long, size long, place int, common long")
    cell = Window.partitionBy("cell")
    return (found.withColumn("a", F.min("key").over(cell)).withColumn("b", F.max("key").over(cell))
            .where("a <> b").groupBy("member", "key")
            .agg(*[F.first(x).alias(x) for x in ("size", "place", "common")]).checkpoint())


def _ranks(spark: SparkSession, scanned: DataFrame, join: JaccardJoin):
    """The corpus-wide counters as one broadcast table of fixed size."""
    rows = (scanned.where("slice is not null").select("slice", "counters").repartition("slice")
            .mapInArrow(_sum_counters, "slice int, ranks binary").collect())
    empty = bytes((1 << join.counter_bits) // 64)
    found = {row["slice"]: bytes(row["ranks"]) for row in rows}
    return spark.sparkContext.broadcast(b"".join(found.get(k, empty) for k in range(64)))


def _may_link(percent: int, a: str, b: str):
    """Could the sets still reach the threshold if this is the first member
    that they share? What lies before it in either order is then not shared."""
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return rest * (100 + percent) >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _links(texts: DataFrame, members: DataFrame, postings: DataFrame, ranks,
           join: JaccardJoin) -> DataFrame:
    """Components ``(node, component)`` of set keys."""
    hubs = (postings.groupBy("member")
            .agg(F.max(F.struct("common", "size", "key", "place")).alias("hub"))
            .select("member", "hub.*").checkpoint())
    tried = (postings.alias("a").join(hubs.alias("b"), "member")
             .where((F.col("a.key") != F.col("b.key")) & _may_link(join.percent, "a", "b"))
             .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct().checkpoint())
    first = _verified(tried, texts, members, ranks, join)
    groups = components(first).checkpoint()

    placed = (postings.join(hubs.select("member", F.col("key").alias("hub_key")), "member")
              .join(groups, F.col("key") == F.col("node"), "left")
              .withColumn("component", F.coalesce("component", "key")).drop("node"))
    of_hub = groups.select(F.col("node").alias("hub_key"), F.col("component").alias("hub_component"))
    placed = placed.join(of_hub, "hub_key", "left").withColumn(
        "hub_component", F.coalesce("hub_component", "hub_key"))
    outside = placed.where("component <> hub_component")
    rest = (outside.alias("a").join(placed.alias("b"), "member")
            .where((F.col("a.component") != F.col("b.component")) & _may_link(join.percent, "a", "b"))
            .select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"))
            .distinct())
    known = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    second = _verified(rest.join(known, ["a", "b"], "left_anti").checkpoint(), texts, members, ranks, join)
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(second))


def _verified(pairs: DataFrame, texts: DataFrame, members: DataFrame, ranks,
              join: JaccardJoin) -> DataFrame:
    """The pairs whose prefixes meet under every order and whose sets are as
    similar as asked for. Whole sets are moved only for pairs that pass the first test."""
    longs = pa.list_(pa.int64())
    meeting = _with_both(pairs, texts, members, _described(join, _later_prefixes(join, ranks), pa.list_(longs)),
                         "array<array<long>>")
    for k in range(join.orders - 1):
        meeting = meeting.where(F.arrays_overlap(F.col("of_a")[k], F.col("of_b")[k]))
    both = _with_both(meeting.select("a", "b").checkpoint(), texts, members,
                      _described(join, lambda shingles: shingles.view(np.int64), longs), "array<long>")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(common * (100 + join.percent) >= join.percent * (F.size("of_a") + F.size("of_b"))
                      ).select("a", "b")


def _with_both(pairs: DataFrame, texts: DataFrame, members: DataFrame, scan, kind: str) -> DataFrame:
    """Each pair with what ``scan`` says of its two sets."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    bearers = members.join(needed, "key").select(F.col("first_id").alias("id")).distinct().checkpoint()
    if bearers.count() <= BROADCAST_ROWS:
        bearers = F.broadcast(bearers)
    # A repeated id can bear several texts, so the key comes from the text itself.
    found = (texts.join(bearers, "id", "left_semi").select("text")
             .mapInArrow(scan, f"key long, found {kind}").dropDuplicates(["key"]))
    return (pairs.join(found.select(F.col("key").alias("a"), F.col("found").alias("of_a")), "a")
            .join(found.select(F.col("key").alias("b"), F.col("found").alias("of_b")), "b"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least
    nine tenths alike."""
    return link_similar(spark.read.parquet(f"{folder}/documents.parquet"),
                        JaccardJoin(words=3, percent=90))


def drop_near_copies(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """One document of each component: the one with the smallest id. Rows
    without an id stay. Different texts that bear one id are documents of their own."""
    # Each document travels as one value, so that its columns may have any names.
    rows = docs.where("doc_id is not null").select(
        F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").alias("id"), "text", F.struct("*").alias("document"))
    linked = link_similar(rows.select("row", "text"), join, key="row")
    kept = (linked.join(rows.select("row", "id").distinct(), "row").groupBy("component_id")
            .agg(F.min(F.struct("id", "row")).alias("first")).select("first.*"))
    return rows.dropDuplicates(["id", "row"]).join(kept, ["id", "row"], "left_semi").select(
        "document.*").union(docs.where("doc_id is null"))
