"""Mixing sources to target weights.

Every source gets a target number of words from its weight, and every document
of it the same share of copies, such as 1.3. The whole part is taken as it is.
The fractions are settled by pivotal rounding: two documents of a source pit
their fractions against each other, chance moves mass from one to the other
until one of them is a whole copy or none, and the other goes on with what is
left. A few dozen documents of like size are settled together, and what each
such group leaves over meets again one level up, until a source has one
fraction left. So each source takes its target up to about one document, each
document keeps its expected share, and no group is larger than a few dozen.

Chance is a hash of the ids that meet, so a rerun gives the same mix.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GROUP = 48
# Documents meet others of their size first: in bands of a fourth of an octave,
# then in bands eight times as wide, and so on.
BANDS_PER_OCTAVE = 4
WIDEN = 8
# Sizes of bands are sent to every executor up to this many, so that a large band is
# dealt out without first meeting in one task.
BROADCAST_BANDS = 1_000_000

_STATE = "struct<settled:array<struct<id:bigint,take:int>>,size:bigint,id:bigint,part:double>"


@dataclass(frozen=True)
class Mixture:
    """``weights``: given in turn to the sources in code point order, null last.
    ``total_share``: words to take, as a share of all words. ``most_copies``:
    the most a source, and so a document, may be repeated."""

    weights: tuple[float, ...] = (5, 2, 1)
    total_share: float = 1.5
    most_copies: float = 2.0
    seed: int = 0


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but space, tab and line ends."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """``(source, number, source_size, target)`` for ``sized(source, size)``.

    Sources fill up in the order of their room per weight. A source is full when
    the level that the rest of the words would reach, spread by weight over it
    and all after it, is no lower than its own room per weight. The windows run
    over one row per source.
    """
    n = len(mixture.weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, mixture.weights))),
                          (F.col("number") - 1) % n + 1)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
               .withColumn("weight", weight)
               .withColumn("room", F.col("source_size") * mixture.most_copies))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "number")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("source_size").over(everything) * mixture.total_share - filled
    level = rest / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("room") <= F.col("weight") * F.col("level")
    return (sources.withColumn("level", level)
            .withColumn("reached", F.max(F.when(~full, F.col("level"))).over(everything))
            .select("source", "number", "source_size",
                    F.when(full, F.col("room")).otherwise(F.col("weight") * F.col("reached")).alias("target")))


def _settle(units: Column, seed: int) -> Column:
    """Let the units ``(size, id, part)`` of an array meet one after the other.
    Each meeting settles one of two; ``id`` and ``part`` are of the one left."""
    def meet(state: Column, unit: Column) -> Column:
        both = state["part"] + unit["part"]
        hashed = F.xxhash64(F.lit(seed), state["id"], unit["id"])
        chance = hashed.bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
        # Below 1, one of the two drops out and the other holds the sum. From 1
        # on, one is taken and the other holds what exceeds 1.
        stays = F.when(both < 1, chance * both < state["part"]).otherwise(
            chance * (2 - both) < 1 - state["part"])
        taken = F.when(both < 1, 0).otherwise(1)
        settled = F.struct(F.when(stays, unit["id"]).otherwise(state["id"]), taken)
        left = F.when(stays, F.struct(state["size"], state["id"])).otherwise(
            F.struct(unit["size"], unit["id"]))
        return F.struct(F.concat(state["settled"], F.array(settled.cast("struct<id:bigint,take:int>"))),
                        left["size"], left["id"], both - taken).cast(_STATE)

    start = F.struct(F.array().cast("array<struct<id:bigint,take:int>>"),
                     units[0]["size"], units[0]["id"], units[0]["part"]).cast(_STATE)
    return F.aggregate(F.slice(units, 2, F.size(units)), start, meet)


def round_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """``(number, id, take)``, take being 0 or 1, for ``units(number, size, id,
    part)``: a source's number, and an id that is unique in it with its part of
    a copy in [0, 1)."""
    done, level = [], 0
    left = units.withColumn("band", F.floor(F.log2(F.col("size") + 1) * BANDS_PER_OCTAVE).cast("int"))
    while True:
        counts = left.groupBy("number", "band").agg(F.count("*").alias("n")).checkpoint()
        if counts.count() <= BROADCAST_BANDS:
            counts = F.broadcast(counts)
        cell = F.pmod(F.xxhash64(F.lit(seed + level), "id"), F.ceil(F.col("n") / GROUP))
        folded = (left.join(counts, ["number", "band"]).withColumn("cell", cell)
                  .repartition("number", "band", "cell").groupBy("number", "band", "cell")
                  .agg(F.sort_array(F.collect_list(F.struct("size", "id", "part"))).alias("units"))
                  .select("number", "band", _settle(F.col("units"), seed + level).alias("s"))
                  .checkpoint())
        done.append(folded.select("number", F.explode("s.settled").alias("d"))
                    .select("number", "d.id", "d.take"))
        left = folded.select("number", "s.size", "s.id", "s.part",
                             F.floor(F.col("band") / WIDEN).cast("int").alias("band"))
        level += 1
        if folded.groupBy("number").count().where("count > 1").isEmpty():
            break
    chance = F.xxhash64(F.lit(seed + level), "id").bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    last = left.select("number", "id", (chance < F.col("part")).cast("int").alias("take"))
    return reduce(DataFrame.unionByName, done, last)


def plan_mixture(docs: DataFrame, mixture: Mixture = Mixture(), key: str = "doc_id",
                 text: str = "text", source: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, copies, taken, source)`` per document:
    its words, the words of its source and how many of them the mix takes, how
    often the document is taken, also counted in words, and its source.

    A null text has no words. A null source is a source. Rows of a source that
    repeat an id are taken together, each as often as the other; so are rows
    without an id. ``docs`` may have any other columns.
    """
    sized = docs.select(F.col(key).cast("long").alias("id"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size")).checkpoint()
    targets = source_targets(sized, mixture).checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (sized.join(targets.withColumnRenamed("source", "its"),
                         F.col("source").eqNullSafe(F.col("its")))
              .withColumn("whole", F.floor(ratio)).withColumn("part", ratio - F.floor(ratio)))
    units = placed.groupBy("number", "id").agg(F.sum("size").alias("size"), F.first("part").alias("part"))
    drawn = round_copies(units, mixture.seed).select(
        F.col("number").alias("of"), F.col("id").alias("drawn"), "take")
    copies = F.col("whole") + F.col("take")
    return placed.join(drawn, (F.col("number") == F.col("of")) & F.col("id").eqNullSafe(F.col("drawn"))).select(
        F.col("id").alias(key), "size", "source_size", "target",
        copies.cast("long").alias("copies"), (F.col("size") * copies).cast("long").alias("taken"), "source")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document of a folder of tables."""
    return plan_mixture(spark.read.parquet(f"{folder}/documents.parquet"))


def repeat_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The mix itself: each row as often as it is taken, with its columns. An id that
    several sources have is taken from each as planned for that source."""
    copies = (plan_mixture(docs, mixture).where("copies > 0")
              .groupBy(F.col("doc_id").alias("id"), F.col("source").alias("of")).agg(F.first("copies").alias("copies")))
    rows = docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"))
    joined = rows.join(copies, F.col("row.doc_id").cast("long").eqNullSafe(F.col("id"))
                       & F.col("row.source").eqNullSafe(F.col("of")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
