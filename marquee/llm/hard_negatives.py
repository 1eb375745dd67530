"""Hard negatives for training embeddings: rows of another label that come close to a positive.

All rows are dealt out by a tree. Each of its nodes has some split points, and a
row goes to the nearest, so hyperplanes part the subtrees. A node also keeps the
range of distances from every split point to the rows of every subtree. A search
asks for scores in a window, which is a ring of distances around the anchor. A
subtree is left out when such a ring cannot meet its range around one of the split
points. What remains is searched row by row, so the results are exact.

The split points come from a bounded sample of the rows; ranges and leaves cover all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.grouped import sorted_groups


@dataclass(frozen=True)
class Mining:
    """``scale``: components become whole numbers of this fraction. ``low_percent``,
    ``high_percent``: what share of the positive's score a negative may have.
    ``ways``: split points of a node. ``leaf_rows``: rows that one search step compares
    with. ``sample_rows``: rows that the split points are chosen from."""

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    ways: int = 16
    leaf_rows: int = 4096
    sample_rows: int = 16384


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact in 64 bits; larger ones become the largest."""
    reach = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if reach < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row from every point and, last, from zero."""
    squares = (rows ** 2).sum(1)[:, None]
    return np.sqrt(np.maximum(np.hstack([squares + (points ** 2).sum(1) - 2 * rows @ points.T, squares]), 0))


class Tree:
    """Split points in nodes; ``children`` holds a node's number, or ``-1 - leaf``."""

    def __init__(self, sample: np.ndarray, rows: int, how: Mining):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(sample, rows / max(len(sample), 1), how)

    def _grow(self, sample: np.ndarray, share: float, how: Mining) -> int:
        if len(sample) * share <= how.leaf_rows or len(sample) < 4 * how.ways:
            self.leaves += 1
            return -self.leaves
        chosen, far = [0], np.full(len(sample), np.inf)
        while len(chosen) < min(how.ways, 2 + int(len(sample) * share / how.leaf_rows)):
            far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(1))
            chosen.append(int(far.argmax()))
        if far.max() == 0:
            self.leaves += 1
            return -self.leaves
        node, points = len(self.points), sample[chosen]
        self.points.append(points)
        self.children.append([])
        nearest = distances(sample, points)[:, :-1].argmin(1)
        self.children[node] = [self._grow(sample[nearest == k], share, how) for k in range(len(points))]
        return node

    def nodes(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node that rows pass: their places, distances and subtrees."""
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if node >= 0 and len(at):
                far = distances(rows[at], self.points[node])
                nearest = far[:, :-1].argmin(1)
                yield node, at, far, nearest
                waiting += [(child, at[nearest == k]) for k, child in enumerate(self.children[node])]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        found = np.full(len(rows), -1 - self.root if self.root < 0 else 0)
        for node, at, _, nearest in self.nodes(rows):
            child = np.array(self.children[node])[nearest]
            found[at[child < 0]] = -1 - child[child < 0]
        return found

    def visits(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, ranges: dict) -> np.ndarray:
        """Pairs of a search and a leaf that may hold scores from ``low`` to ``high``."""
        found, waiting = [], [(self.root, np.flatnonzero(low <= high))]
        while waiting:
            node, at = waiting.pop()
            if node < 0:
                found.append(np.stack([at, np.full(len(at), -1 - node)], 1))
                continue
            far = distances(rows[at], self.points[node])
            for k, child in enumerate(self.children[node]):
                if (node, k) not in ranges:
                    continue
                nearest, farthest = ranges[node, k]
                square = far[:, -1] ** 2
                # Scores and distances are rounded; the slack keeps whatever lies on an edge.
                slack = 1e-9 * (square + farthest[-1] ** 2) + 1e-6
                outer = np.sqrt(np.maximum(square + farthest[-1] ** 2 - 2 * low[at] + slack, 0))[:, None]
                inner = np.sqrt(np.maximum(square + nearest[-1] ** 2 - 2 * high[at] - slack, 0))[:, None]
                edge = 1e-6 * (1 + far)
                meets = ((np.maximum(far - outer, inner - far) <= farthest + edge) & (far + outer >= nearest - edge)).all(1)
                waiting.append((child, at[meets]))
        return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def _ranges(tree):
    """Least and largest distances per node, subtree and split point in this task."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, _, far, nearest in tree.value.nodes(_matrix(batch.column("vector"))):
                for k in np.unique(nearest).tolist():
                    here = far[nearest == k]
                    count = here.shape[1]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([node] * count), pa.array([k] * count), pa.array(range(count)),
                         pa.array(here.min(0)), pa.array(here.max(0))], ["node", "subtree", "point", "low", "high"])

    return scan


def _leaves(tree):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.value.leaf_of(_matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32))], [*batch.schema.names, "leaf"])

    return scan


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, low: int, high: int, count: int) -> np.ndarray:
    """Places of the highest scores within the window, ties by id."""
    at = np.flatnonzero(allowed & (scores >= low) & (scores <= high))
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], -count)[-count]]
    return at[np.lexsort((ids[at], -scores[at]))][:count]


def _visits(tree, sample, ranges, parts, same_label: bool, count: int):
    """The leaves that each anchor has to look into. The sample gives a first bound:
    what is worse than its best rows needs no search."""
    first = np.cumsum(parts) - parts

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, rows = sample.value
        for batch in batches:
            queries, windows = _matrix(batch.column("vector")), batch.column("windows").to_pylist()
            own, label = (batch.column(name).to_numpy() for name in ("id", "label"))
            scores = products(queries, rows)
            of, low, high = [], [], []
            for q, some in enumerate(windows):
                allowed = ((labels == label[q]) == same_label) & (ids != own[q])
                for window in some:
                    top = best(scores[q], ids, allowed, window["low"], window["high"], count)
                    of.append(q)
                    low.append(scores[q, top[-1]] if len(top) == count else window["low"])
                    high.append(window["high"])
                    window["low"] = int(low[-1])
            of = np.array(of, np.int64)
            pairs = tree.value.visits(queries[of], np.array(low, np.float64), np.array(high, np.float64), ranges)
            pairs = np.unique(np.stack([of[pairs[:, 0]], pairs[:, 1]], 1), axis=0)
            spread = parts[pairs[:, 1]]
            chunk = np.repeat(first[pairs[:, 1]], spread) + np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)
            narrowed = batch.set_column(batch.schema.get_field_index("windows"), "windows",
                                        pa.array(windows, batch.schema.field("windows").type))
            taken = narrowed.take(pa.array(np.repeat(pairs[:, 0], spread)))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(chunk.astype(np.int32))], [*taken.schema.names, "chunk"])

    return scan


def _compare(same_label: bool, count: int):
    """The best rows of a part of a leaf for each anchor that looks into it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in sorted_groups(batches, "chunk"):
            ids = None
            for (is_query,), some in sorted_groups(parts, "is_query"):
                if not is_query:
                    ids, labels, rows = _stacked(some)
                elif ids is not None:
                    for batch in some:
                        for a in range(0, batch.num_rows, 256):
                            yield found(batch.slice(a, 256), ids, labels, rows)

    def found(batch: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        out = []
        scores = products(_matrix(batch.column("vector")), rows)
        for q, (own, label, windows) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("id", "label", "windows")))):
            allowed = ((labels == label) == same_label) & (ids != own)
            for window in windows:
                top = best(scores[q], ids, allowed, window["low"], window["high"], count)
                out += [(own, window["positive_id"], window["positive_score"], i, s)
                        for i, s in zip(ids[top].tolist(), scores[q, top].tolist())]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*out) if out else [[]] * 5)],
                                          ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return scan


def _stacked(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [(b.column("id").to_numpy(), b.column("label").to_numpy(), _matrix(b.column("vector"))) for b in batches]
    return tuple(np.concatenate(x) for x in zip(*parts))


def whole_vectors(rows: DataFrame, scale: int, key: str, label: str, vector: str) -> DataFrame:
    """``(id, label, vector)``: components as whole numbers, shorter vectors filled up
    with zeros. Rows without id or label, and vectors with a gap or a component that is
    not finite, are left out. Of rows with one id, the one with the smallest label, then
    vector, counts."""
    values = F.col(vector).cast("array<double>")
    usable = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values.alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    longest = usable.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    filled = F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector")))
    return (usable.withColumn("vector", filled).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", "row.*"))


def mine_hard_negatives(rows: DataFrame, anchors: Column, how: Mining = Mining(), key: str = "vec_id",
                        label: str = "label", vector: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    The score of two rows is the inner product of their whole-number vectors. An anchor
    is a row for which the condition ``anchors`` on the column ``id`` holds. Its positives
    are the ``how.positives`` best other rows of its label, and for each positive the best
    ``how.negatives`` rows of other labels are returned whose score lies in the window below
    the positive's. Equal scores go by id. ``whole_vectors`` says which rows take part.
    """
    spark = rows.sparkSession
    table = whole_vectors(rows, how.scale, key, label, vector).checkpoint()
    total = table.count()
    picked = table.orderBy(F.xxhash64("id"), "id").limit(how.sample_rows).collect()
    ids, labels = (np.array([row[name] for row in picked], np.int64) for name in ("id", "label"))
    vectors = _matrix(pa.array([row["vector"] for row in picked], pa.list_(pa.float64())))
    tree = spark.sparkContext.broadcast(Tree(vectors, total, how))
    sample = spark.sparkContext.broadcast((ids, labels, vectors))

    leaves = table.mapInArrow(_leaves(tree), T.StructType([*table.schema, T.StructField("leaf", T.IntegerType())])).checkpoint()
    sizes = np.zeros(tree.value.leaves, np.int64)
    for row in leaves.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]
    parts = np.maximum(1, -(-sizes // (2 * how.leaf_rows)))
    ranges = _all_ranges(table, tree)
    place = F.array(*[F.struct(F.lit(int(a)).alias("first"), F.lit(int(b)).alias("parts"))
                      for a, b in zip(np.cumsum(parts) - parts, parts)])[F.col("leaf")]
    dealt = leaves.select((place["first"] + F.pmod(F.xxhash64("id"), place["parts"])).cast("int").alias("chunk"),
                          F.lit(0).alias("is_query"), "id", "label", "vector")

    def search(queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        visits = queries.mapInArrow(_visits(tree, sample, ranges, parts, same_label, count),
                                    T.StructType([*queries.schema, T.StructField("chunk", T.IntegerType())])).withColumn("is_query", F.lit(1))
        found = (dealt.unionByName(visits, allowMissingColumns=True).repartition("chunk")
                 .sortWithinPartitions("chunk", "is_query")
                 .mapInArrow(_compare(same_label, count),
                             "anchor_id long, positive_id long, positive_score long, found_id long, score long"))
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def window(low, high, positive, score):
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"),
                        positive.cast("long").alias("positive_id"), score.cast("long").alias("positive_score"))

    asked = table.where(anchors)
    anything = window(F.lit(-(1 << 62)), F.lit(1 << 62), F.lit(None), F.lit(None))
    positives = search(asked.withColumn("windows", F.array(anything)), True, how.positives)
    score = F.col("score")
    percent = score.cast("decimal(20,0)") / 100
    below = window(F.ceil(percent * how.low_percent), F.floor(percent * how.high_percent), F.col("found_id"), score)
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(below).alias("windows"))
    return search(asked.join(windows, "id"), False, how.negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _all_ranges(table: DataFrame, tree) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """The ranges of distances over all rows: a few numbers per split point."""
    found: dict[tuple[int, int], list] = {}
    for row in (table.mapInArrow(_ranges(tree), "node long, subtree long, point long, low double, high double")
                .groupBy("node", "subtree", "point").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                .orderBy("node", "subtree", "point").collect()):
        found.setdefault((row["node"], row["subtree"]), []).append((row["low"], row["high"]))
    return {at: tuple(np.array(pairs).T) for at, pairs in found.items()}
