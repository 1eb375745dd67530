"""Finding benchmark passages in documents.

A passage counts as leaked when a window of the document, as long as the
benchmark item, is similar enough to it. Windows and items get a SimHash
fingerprint each, cut into blocks of bits. Of two fingerprints within the radius,
one block differs in no more than its share of the bits. So a join of the windows'
blocks with all such neighbours of the items' blocks finds every pair, and the
exact similarity of the weighted shingles then settles it.

A window that shares no shingle with an item has similarity 0. So windows are
only cut where a document has a shingle of an item, at the place that lines the
two up; all other text costs one look-up a word.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 64
BLOCKS = 4
# Item shingles, and places to look at, are sent to every executor up to this many.
BROADCAST_SHINGLES = 2_000_000


@dataclass(frozen=True)
class Contamination:
    """``words``: words in a shingle. ``percent``: least weighted Jaccard
    similarity. ``radius``: bits in which two fingerprints may differ."""

    words: int = 5
    percent: int = 80
    radius: int = 15


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and spacing, which
    copies of a passage often change, play no part."""
    cut = F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+")
    return F.filter(cut, lambda w: w != "")


def shingle_hashes(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` words, in order; none if there are fewer."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[words[i + k] for k in range(size)]))
    ).otherwise(F.array().cast("array<bigint>"))


def simhash(features: Column) -> Column:
    """The 64-bit SimHash of an array of hashes: each bit as most of them have it."""
    bit_of = lambda x, b: F.call_function("shiftright", x, b).bitwiseAND(F.lit(1).cast("bigint")).cast("int")
    ones = F.aggregate(features, F.array_repeat(F.lit(0), BITS),
                       lambda counts, x: F.transform(counts, lambda n, b: n + bit_of(x, b)))
    signs = F.transform(ones, lambda n, b: F.when(2 * n > F.size(features), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(signs, F.lit(0).cast("bigint"), lambda total, bit: total.bitwiseOR(bit))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into ``BLOCKS`` numbered blocks of bits."""
    width = BITS // BLOCKS
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, k * width).bitwiseAND(
        F.lit((1 << width) - 1)).alias("bits")) for k in range(BLOCKS)])


def nearby(bits: Column, radius: int) -> Column:
    """All values of a block that differ from ``bits`` in its share of the radius: of two
    fingerprints within the radius, one block does not differ in more."""
    changes = [sum(1 << bit for bit in some) for n in range(radius // BLOCKS + 1)
               for some in combinations(range(BITS // BLOCKS), n)]
    return F.transform(F.lit(changes), lambda change: bits.bitwiseXOR(change.cast("bigint")))


_RUNS = "struct<out:array<struct<h:bigint,n:int>>,h:bigint,n:int>"


def _counted(hashes: Column) -> Column:
    """Each hash with the number of its occurrence, so that sets of these
    compare as weighted sets do."""
    def step(state: Column, x: Column) -> Column:
        n = F.when(state["h"] == x, state["n"] + 1).otherwise(1)
        return F.struct(F.concat(state["out"], F.array(F.struct(x, n).cast("struct<h:bigint,n:int>"))), x, n).cast(_RUNS)

    start = F.struct(F.array().cast("array<struct<h:bigint,n:int>>"), F.lit(None).cast("bigint"), F.lit(0)).cast(_RUNS)
    return F.aggregate(F.array_sort(hashes), start, step, lambda state: state["out"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, rules: Contamination = Contamination(),
               key: str = "doc_id", item_key: str = "item_id", text: str = "text") -> DataFrame:
    """``(doc_id, item_id, position, similarity)``: each document and benchmark
    item that it holds, with the word at which the most similar window begins.

    An item with fewer words than a shingle is one shingle as a whole. Items
    without words are never found, and null texts hold nothing. Repeated rows
    and null keys count by their key. Either table may have any other columns.
    """
    items = (benchmark.select(F.col(item_key).alias("item"), normal_words(F.col(text)).alias("words"))
             .distinct().withColumn("length", F.size("words")).where("length > 0")
             .withColumn("size", F.least("length", F.lit(rules.words))).checkpoint())
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect()) or [rules.words]
    anchors = (items.select("length", "size", F.posexplode(_by_size(sizes)).alias("at", "hash"))
               .distinct().checkpoint())
    if anchors.count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)

    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    # The words are a column of their own: a lambda would cut the text anew for each of them.
    cut = texts.select("key", normal_words(F.col("text")).alias("words"))
    places = reduce(DataFrame.union, [
        cut.select("key", F.posexplode(shingle_hashes(F.col("words"), n)).alias("place", "hash"))
        .join(anchors.where(F.col("size") == n), "hash")
        .select("key", "length", "size", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"))
        for n in sizes]).distinct().checkpoint()
    if places.count() <= BROADCAST_SHINGLES:
        places = F.broadcast(places)
    windows = (texts.join(places.withColumnRenamed("key", "its"), F.col("key").eqNullSafe(F.col("its")))
               .select("key", "length", "size", "start", F.slice(
                   normal_words(F.col("text")), F.col("start") + 1, F.col("length")).alias("words"))
               .where(F.size("words") > 0).distinct())

    prints = [table.withColumn("features", F.transform("words", lambda w: F.xxhash64(w)))
              .withColumn("fingerprint", simhash(F.col("features")))
              .withColumn("counted", _counted(_by_size(sizes))).checkpoint() for table in (windows, items)]
    found, wanted = (table.select("*", F.explode(blocks(F.col("fingerprint"))).alias("b")).select("*", "b.*")
                     for table in prints)
    # The far fewer items look around, so that a window is compared with few of them. They
    # are many rows then, which no task gets whole.
    around = wanted.select("item", "length", "fingerprint", "block", F.explode(nearby(F.col("bits"), rules.radius)).alias("bits"))
    near = (found.select("key", "start", "length", "block", "bits", "fingerprint", "counted").alias("w").hint("shuffle_merge")
            .join(around.alias("i"), ["length", "block", "bits"])
            .where(F.bit_count(F.col("w.fingerprint").bitwiseXOR(F.col("i.fingerprint"))) <= rules.radius)
            .select("key", "start", "length", "w.counted", "item", "i.fingerprint").alias("w")
            .join(prints[1].select("item", "length", "fingerprint", "counted").alias("i"), ["item", "length", "fingerprint"]))
    common = F.size(F.array_intersect("w.counted", "i.counted"))
    whole = F.size("w.counted") + F.size("i.counted") - common
    return (near.where(100 * common >= rules.percent * whole)
            .groupBy("key", "item").agg(F.max(F.struct((common / whole).alias("s"), (-F.col("start")).alias("p"))).alias("best"))
            .select(F.col("key").alias(key), F.col("item").alias(item_key),
                    (-F.col("best.p")).alias("position"), F.col("best.s").alias("similarity")))


def _by_size(sizes: list[int]) -> Column:
    """The shingles of ``words``, of ``size`` words each."""
    return F.coalesce(*[F.when(F.col("size") == n, shingle_hashes(F.col("words"), n)) for n in sizes])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a folder of tables."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame,
                      rules: Contamination = Contamination()) -> DataFrame:
    """The documents that hold no benchmark item. Each is judged by its own text, also
    if it has no id or shares it."""
    # Each document travels as one value, so that its columns may have any names.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", F.struct("*").alias("document"))
    found = find_leaks(rows.select("row", "text"), benchmark, rules, key="row").select("row").distinct()
    return rows.join(found, "row", "left_anti").select("document.*")
