"""Ratings and raters per cohort for any span of months, from a stored monthly table.

Raters cannot be added up over months, so the table keeps a sketch of each cohort's
raters. Sketches merge, and a merged one estimates how many different users it has seen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import utc_month
from marquee.operators import rated
from marquee.schema import Tables, as_tables
from marquee.sources.output import job_dir, read_if_exists, write_table

COHORT = ("gender", "age_code", "occupation_id")
# 2^14 cells keep the usual error of a sketch under one percent.
SKETCH_BITS = 14
MARKS = "month date, mark string"


def refresh_cohort_months(spark: SparkSession, source: "Tables | str", out_dir: str | None = None) -> DataFrame:
    """Job: bring the monthly table up to date and return it.

    Every month has a mark that depends on its ratings and their raters' cohorts. Only
    months with a new mark are counted again. Marks are written last, so a run that was
    stopped repeats its months.
    """
    t = as_tables(spark, source)
    root = job_dir(spark, "cohort_months", out_dir, t.key)
    rows = (rated(t.ratings).join(t.users.select("user_id", *COHORT), "user_id")
            .select(utc_month("rated_at").alias("month"), "user_id", "rating", *COHORT))
    mark = F.concat_ws("-", F.count(F.lit(1)), F.sum(F.xxhash64("user_id", "rating", *COHORT).cast("decimal(38,0)")))
    marks = rows.groupBy("month").agg(mark.alias("mark")).checkpoint()
    known = read_if_exists(spark, f"{root}/marks", MARKS)
    changed = marks if known is None else marks.join(known, ["month", "mark"], "left_anti")
    months = [row["month"] for row in changed.collect()]
    if months or known is None:
        (rows.where(F.col("month").isin(months)).groupBy("month", *COHORT)
         .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"),
              F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{root}/cohorts"))
        marks = write_table(marks, f"{root}/marks")
    schema = ("gender string, age_code int, occupation_id int, rating_count long, rating_sum double, raters binary, month date")
    stored = spark.read.schema(schema).parquet(f"{root}/cohorts")
    # A month that has lost all its ratings has no mark any more.
    return stored.join(marks.select("month"), "month", "left_semi")


def cohort_cube(months: DataFrame, first_month: date | None = None, last_month: date | None = None) -> DataFrame:
    """Every combination of gender, age band and occupation with all subtotals, over a span
    of months with both ends included. Counts and means are exact, ``raters`` is an estimate."""
    span = F.lit(True)
    if first_month is not None:
        span &= F.col("month") >= F.lit(first_month)
    if last_month is not None:
        span &= F.col("month") <= F.lit(last_month)
    return months.where(span).cube(*COHORT).agg(
        F.sum("rating_count").alias("rating_count"), (F.sum("rating_sum") / F.sum("rating_count")).alias("rating_avg"),
        F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters"))


def cohort_cube_by_month(spark: SparkSession, source: "Tables | str", first_month: date | None = None,
                         last_month: date | None = None, out_dir: str | None = None) -> DataFrame:
    """The cube over a span of months (default: all), after bringing the monthly table up to date."""
    return cohort_cube(refresh_cohort_months(spark, source, out_dir), first_month, last_month)
