"""Run SQL text over named tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                   args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register each table as a session view under its name and run ``sql``.

    Values reach the statement as named parameters (``:name``), never by
    splicing text, so they cannot change the statement. The views are plain
    temporary views: Catalyst optimises the statement across them exactly as
    it would the equivalent DataFrame calls.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))
