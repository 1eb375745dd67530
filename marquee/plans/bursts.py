"""Bursts of interest: spans of days in which a movie draws far more ratings than usual."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import utc_date
from marquee.operators import rated
from marquee.schema import Tables, as_tables


def burst_days(counts: np.ndarray, totals: np.ndarray, factor: float, entry_cost: float) -> tuple[np.ndarray, np.ndarray]:
    """Which days belong to a burst, and how much likelier each day's count is in one.

    ``counts`` holds the days of one movie, or a row of days for each of many.
    Each day is usual or part of a burst. A usual day brings the movie its overall share of
    all ratings, a burst's day ``factor`` times as many, spread as random arrivals (Poisson)
    around that. The most likely series of
    states counts, where each beginning of a burst costs ``entry_cost``; of equally
    likely ones, that with the fewest days in bursts at the end.
    """
    usual_counts = totals * (counts.sum(-1, keepdims=True) / totals.sum())
    gain = counts * np.log(factor) - (factor - 1) * usual_counts
    usual, burst = np.zeros(counts.shape[:-1]), np.full(counts.shape[:-1], -np.inf)
    stayed, entered = [], []
    for day in range(counts.shape[-1]):
        stayed.append(burst <= usual)  # The best way to a usual day comes from a usual day.
        entered.append(usual - entry_cost > burst)
        usual, burst = np.maximum(usual, burst), np.maximum(burst, usual - entry_cost) + gain[..., day]
    inside, found = burst > usual, np.zeros(counts.shape, bool)
    for day in range(counts.shape[-1] - 1, -1, -1):
        found[..., day] = inside
        inside = np.where(inside, ~entered[day], ~stayed[day])
    return found, gain


def movie_interest_bursts(spark: SparkSession, source: "Tables | str", factor: float = 3.0,
                          entry_cost: float = 8.0, movies_together: int = 500) -> DataFrame:
    """Per movie id and burst: its first and last UTC day, its ratings, how many the movie's
    usual share would have brought, and its strength (the gain in log-likelihood).

    A movie is compared with all ratings of each day, so a busy day of the whole site is no
    burst. The log is reduced to one row per movie and day before anything else. About
    ``movies_together`` movies are then worked through at once, day by day, and the totals of
    all days go to every task. Both are bounded by the time the log spans.
    """
    per_day = (rated(as_tables(spark, source).ratings).where("movie_id IS NOT NULL AND rated_at IS NOT NULL")
               .groupBy("movie_id", F.unix_date(utc_date("rated_at")).alias("day"))
               .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    totals = per_day.groupBy("day").agg(F.sum("n").alias("total")).orderBy("day").toPandas()
    days, total = totals["day"].to_numpy(), totals["total"].to_numpy()
    groups = -(-per_day.select("movie_id").distinct().count() // movies_together)

    def bursts(group: pd.DataFrame) -> pd.DataFrame:
        movies, row = np.unique(group["movie_id"], return_inverse=True)
        counts = np.zeros((len(movies), len(days)), np.int64)
        counts[row, np.searchsorted(days, group["day"])] = group["n"]
        found, gain = burst_days(counts, total, factor, entry_cost)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8))
        of, first = np.nonzero(edges == 1)
        after = np.nonzero(edges == -1)[1]
        return pd.DataFrame([(movies[m], days[a], days[b - 1], counts[m, a:b].sum(),
                              counts[m].sum() / total.sum() * total[a:b].sum(), gain[m, a:b].sum() - entry_cost)
                             for m, a, b in zip(of, first, after)],
                            columns=["movie_id", "first_day", "last_day", "rating_count", "usual_count", "strength"])

    found = per_day.groupBy(F.pmod(F.xxhash64("movie_id"), F.lit(max(1, groups)))).applyInPandas(
        bursts, "movie_id long, first_day int, last_day int, rating_count long, usual_count double, strength double")
    return found.withColumns({day: F.date_from_unix_date(day) for day in ("first_day", "last_day")})
