"""Top-k rows overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows of a total order; every row when ``k`` is None.

    ``orderBy`` followed by ``limit`` plans as TakeOrderedAndProject: each
    partition keeps its own k best rows and only those reach the final merge.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, with their position in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so each map task forwards at most k rows per group and a hot
    group never sends all its rows to one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked
