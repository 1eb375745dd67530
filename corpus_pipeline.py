"""From raw documents to token files for training, stage by stage.

Each stage takes the documents that the stage before has kept, written as
Parquet and read again, so a lost executor or a restart costs one stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.decontaminate import drop_contaminated
from marquee.llm.jaccard import drop_near_copies
from marquee.llm.mixture import repeat_documents
from marquee.llm.quality import keep_clean_documents
from marquee.llm.token_files import round_trip
from marquee.sources.output import scratch_dir, write_table


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that break the quality rules and documents that lose too much."""
    return keep_clean_documents(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights."""
    return repeat_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files and return what they hold, a row for each document."""
    return round_trip(spark, docs)


STAGES = [
    ("quality rules", clean),
    ("near copies", without_copies),
    ("benchmark passages", without_benchmarks),
    ("source mixture", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    to = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{to}/{number}")
    return docs
