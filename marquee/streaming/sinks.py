"""Sinks for ``foreachBatch`` that keep their content exactly-once.

Structured Streaming replays a micro-batch after a failure with the same
epoch id and the same input rows. Each epoch therefore writes to its own
folder, ``<table>/batch=<epoch>``, replacing it: a replay rewrites the same
rows instead of adding them again. Readers take the folders as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.output import read_if_exists


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """All epoch folders of a sink table, with their ``batch`` column."""
    return read_if_exists(spark, table)


def write_epoch(df: DataFrame, table: str, epoch: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to its own epoch folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{table}/batch={epoch}")


def earlier_epochs(spark: SparkSession, table: str, epoch: int) -> DataFrame | None:
    """The sink's rows written by epochs before ``epoch``."""
    rows = read_table(spark, table)
    if rows is None:
        return None
    return rows.where(F.col("batch") < F.lit(epoch))


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """For an update-mode sink: each key's row from the newest epoch.

    ``max`` over a (batch, row) struct is an ordinary aggregate, so even
    many epochs of one key are reduced map-side.
    """
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def latest_epoch(rows: DataFrame) -> DataFrame:
    """For a sink whose every epoch holds the full result: the newest epoch's rows."""
    newest = rows.agg(F.max("batch").alias("_b"))
    return rows.join(newest, rows["batch"] == newest["_b"], "left_semi").drop("batch")
