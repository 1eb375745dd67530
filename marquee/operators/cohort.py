"""Ratings restricted to a cohort of users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rated(ratings: DataFrame) -> DataFrame:
    """Rating rows that carry a rating; NULL ratings take part in no statistic."""
    return ratings.where(F.col("rating").isNotNull())


def cohort_ratings(ratings: DataFrame, users: DataFrame, condition: Column) -> DataFrame:
    """Ratings whose rater is a user matching ``condition``.

    A left semi join: each rating is kept at most once even if ``users`` were
    to repeat an id, and ratings of unknown users drop out. No broadcast is
    forced: a cohort grows with the user table, so the join strategy is left
    to adaptive execution, which broadcasts the cohort only when its measured
    size is under the broadcast threshold and splits skewed raters otherwise.
    """
    cohort = users.where(condition).select("user_id")
    return ratings.join(cohort, "user_id", "left_semi")
