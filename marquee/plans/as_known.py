"""Figures as they were known at any moment, from ratings that arrive late.

The table has two time axes: the day the ratings belong to, and the time from
which a figure was known. Rows that arrive later add versions and change none.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_date
from marquee.operators import rated
from marquee.schema import Tables, as_tables
from marquee.sources.output import job_dir, write_table


def versioned_day_stats(feed: DataFrame) -> DataFrame:
    """One row per movie, day of rating and moment at which ratings of that day arrived,
    with the count and mean of all that had arrived by then.

    Running totals are made within each hour of arrival and then raised by the totals of the
    hours before, so a movie with very many ratings on one day is spread over many tasks.
    """
    day = ["movie_id", "rating_date"]
    moments = (rated(feed).groupBy("movie_id", utc_date("rated_at").alias("rating_date"), F.col("arrived_at").alias("known_from"))
               .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n"))
               .withColumn("hour", F.floor(F.unix_seconds("known_from") / 3600)))
    by_hour = Window.partitionBy(*day).orderBy("hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = (moments.groupBy(*day, "hour").agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.min("known_from").alias("first"))
             .select(*day, "hour", F.coalesce(F.sum("s").over(earlier), F.lit(0.0)).alias("s_before"),
                     F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                     F.lead("first").over(by_hour).alias("next_hour")))
    within = Window.partitionBy(*day, "hour").orderBy("known_from")
    count = F.col("n_before") + F.sum("n").over(within)
    return moments.join(hours, [*day, "hour"]).select(
        *day, "known_from", F.coalesce(F.lead("known_from").over(within), "next_hour").alias("known_until"),
        count.alias("rating_count"), ((F.col("s_before") + F.sum("s").over(within)) / count).alias("rating_avg"))


def known_at(versions: DataFrame, moment: datetime) -> DataFrame:
    """The figures as known at one moment: a row per movie and day with ratings by then."""
    at = F.lit(moment)
    return versions.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))).drop(
        "known_from", "known_until")


def movie_day_stats_as_known(spark: SparkSession, source: "Tables | str", out_dir: str | None = None) -> DataFrame:
    """Job: write all versions of the daily figures of the rating feed, and return them."""
    t = as_tables(spark, source)
    root = job_dir(spark, "movie_day_stats", out_dir, t.key)
    return write_table(versioned_day_stats(t.table("rating_feed")), f"{root}/versions")
