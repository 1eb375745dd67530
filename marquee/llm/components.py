"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, where the
    component is the smallest node that can be reached.

    Alternating star contraction: each node hands its neighbours its smallest
    neighbour, first to the larger ones, then to the smaller ones. The number
    of steps grows with the logarithm of the longest path. Each step is
    written to the checkpoint folder, so a lost executor costs one step.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct().checkpoint()
    before = None
    while True:
        large = _star(links.select("v", "m").union(links.select("m", "v")), larger=True)
        links = _star(large, larger=False).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("m").alias("v"), "m").distinct()
    return links.union(roots).select(F.col("v").alias("node"), F.col("m").alias("component"))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node ``v`` to the smallest of them and ``v``."""
    least = links.groupBy("v").agg(F.least(F.col("v"), F.min("m")).alias("least"))
    joined = links.join(least, "v")
    if larger:
        joined = joined.where("m > v")
    found = joined.select(F.col("m").alias("v"), F.col("least").alias("m"))
    if not larger:
        found = found.union(least.select("v", F.col("least").alias("m")))
    return found.where("v > m").distinct()
