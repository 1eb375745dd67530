"""What the rating log knew at a point in time, and how long raters stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_month
from marquee.operators import rated
from marquee.schema import Tables, as_tables


def _with_prior(rows: DataFrame, log: DataFrame, key: str, name: str) -> DataFrame:
    """Add number and sum of the ratings in ``log`` with the same ``key`` before each row.

    Rows are ordered within one month of the key only. What earlier months add
    comes from one total per month, so a movie with a tenth of the log is spread
    over as many tasks as it has months.
    """
    in_month = Window.partitionBy(key, "_month").orderBy("_instant").rangeBetween(
        Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = (log.groupBy(key, "_month").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
              .select(key, "_month", F.sum("n").over(earlier).alias("_n"),
                      F.sum("s").over(earlier).alias("_s")))
    recent = rows.withColumn("_recent", F.count(F.lit(1)).over(in_month)).withColumn(
        "_recent_sum", F.sum("rating").over(in_month))
    return (recent.join(months, [key, "_month"])
            .withColumn(f"{name}_prior_count", F.col("_recent") + F.coalesce("_n", F.lit(0)))
            .withColumn(f"{name}_prior_sum", F.coalesce("_recent_sum", F.lit(0.0)) + F.coalesce("_s", F.lit(0.0)))
            .drop("_n", "_s", "_recent", "_recent_sum"))


def rating_history_features(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Each distinct rating with the number and mean of all ratings that its
    user had given, and its movie had received, strictly before it. Inputs for
    rating prediction that never look ahead.

    Copies of a rating share its user and month, so the shuffle that brings these
    together also serves to drop the copies, and both kinds of totals read it again.
    For that, all three must ask for the same rows: copies are found next to each other
    in a user's month, which no condition on movies can overtake.
    """
    t = as_tables(spark, source)
    log = (rated(t.ratings).select("user_id", "movie_id", "rating", F.unix_micros("rated_at").alias("_instant"),
                                   utc_month("rated_at").alias("_month"))
           .where("user_id IS NOT NULL AND _month IS NOT NULL"))
    in_order = Window.partitionBy("user_id", "_month").orderBy("_instant", "movie_id", "rating")
    instant, movie, rating = (F.lag(c).over(in_order).eqNullSafe(F.col(c)) for c in ("_instant", "movie_id", "rating"))
    log = log.withColumn("_copy", instant & movie & rating).where("NOT _copy").drop("_copy")
    rows = _with_prior(_with_prior(log, log, "user_id", "user"), log, "movie_id", "movie")
    priors = [column for name in ("user", "movie") for column in (
        F.col(f"{name}_prior_count"),
        F.when(F.col(f"{name}_prior_count") > 0, F.col(f"{name}_prior_sum") / F.col(f"{name}_prior_count"))
        .alias(f"{name}_prior_avg"))]
    return rows.select("user_id", "movie_id", "rating", F.timestamp_micros("_instant").alias("rated_at"), *priors)


def user_retention_cohorts(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Of the users who began rating in each UTC month, how many rated in that
    month and in each later one. A user's distinct months are all that is
    kept of their ratings."""
    t = as_tables(spark, source)
    users = rated(t.ratings).groupBy("user_id").agg(
        F.collect_set(utc_month("rated_at")).alias("months"))
    seen = users.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = seen.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    begun = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_users", begun).select(
        "cohort_month", "months_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))
