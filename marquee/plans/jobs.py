"""Whole jobs that write their results: the per-movie statistics table and
the batch that writes every report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import rated, rating_stats
from marquee.operators.ranking_global import global_positions
from marquee.plans import (
    activity,
    catalogue,
    cohorts,
    lookups,
    occupations,
    quality,
    rankings,
)
from marquee.schema import Tables, as_tables
from marquee.sources.output import job_dir, write_table


def movie_stats(t: Tables) -> DataFrame:
    """One row per catalogue movie with its statistics and both ranks."""
    stats = rating_stats(rated(t.ratings), "movie_id")
    table = t.movies.select("movie_id", "title", "genres").join(stats, "movie_id", "left")
    table = table.select("movie_id", "title", "genres", "rating_sum",
                         F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"),
                         "rating_avg")
    table = global_positions(table, (F.desc_nulls_last("rating_avg"), F.asc("movie_id")),
                             "rank_by_avg")
    return global_positions(table, (F.desc("rating_count"), F.asc("movie_id")),
                            "rank_by_count")


def movie_stats_table(spark: SparkSession, source: "Tables | str",
                      out_dir: str | None = None) -> DataFrame:
    """Job: write the per-movie statistics table with rank by mean rating and
    by rating count, and return it."""
    t = as_tables(spark, source)
    root = job_dir(spark, "movie_stats", out_dir, t.key)
    return write_table(movie_stats(t), f"{root}/movie_stats")


def all_reports_batch(spark: SparkSession, source: "Tables | str",
                      out_dir: str | None = None, at_once: int = 4) -> DataFrame:
    """Job: read the four tables once, write every report to its own folder
    and return one row per report with where it went and its row count.

    Each report is its own Spark job reading only the columns it needs
    from the Parquet tables; the rating table is not cached, as at full size
    a pruned scan is cheaper than materialising every column of it.
    ``at_once`` reports run side by side, so the last tasks of one do not
    leave the other cores idle.
    """
    t = as_tables(spark, source)
    root = job_dir(spark, "all_reports", out_dir, t.key)
    reports = {
        "table_counts": lookups.table_counts,
        "users_with_occupation": lookups.users_with_occupation,
        "users_with_occupation_count": lookups.users_with_occupation_count,
        "user_movie_count": lookups.user_movie_count,
        "user_movies": lookups.user_movies,
        "top_rated_ids": rankings.top_rated_ids,
        "most_watched_ids": rankings.most_watched_ids,
        "gender_top_ids": rankings.gender_top_ids,
        "age_top_ids": rankings.age_top_ids,
        "age_top_short_titles": rankings.age_top_short_titles,
        "age_user_count": rankings.age_user_count,
        "age_rating_count": rankings.age_rating_count,
        "year_genre_pairs": catalogue.year_genre_pairs,
        "top_rated_movies": rankings.top_rated_movies,
        "top_rated_catalog": rankings.top_rated_catalog,
        "most_watched_movies": rankings.most_watched_movies,
        "most_watched_catalog": rankings.most_watched_catalog,
        "gender_top_by_sum": rankings.gender_top_by_sum,
        "gender_top_movies": rankings.gender_top_movies,
        "age_top_movies": rankings.age_top_movies,
        "age_top_raters": rankings.age_top_raters,
        "genre_counts": catalogue.genre_counts,
        "year_counts": catalogue.year_counts,
        "year_genre_counts": catalogue.year_genre_counts,
        "occupation_genre_counts": occupations.occupation_genre_counts,
        "occupation_rating_stats": occupations.occupation_rating_stats,
        "gender_age_genre_counts": cohorts.gender_age_genre_counts,
        "genre_rating_stats": cohorts.genre_rating_stats,
        "user_rating_summary": activity.user_rating_summary,
        "monthly_rating_trend": activity.monthly_rating_trend,
        "data_quality_summary": quality.data_quality_summary,
    }

    def write(name: str, report) -> DataFrame:
        path = f"{root}/{name}"
        written = write_table(report(spark, t), path)
        return written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "row_count")

    with ThreadPoolExecutor(at_once) as pool:
        def start(job, *args):
            # Every job needs its own copy of the session's thread properties.
            return pool.submit(inheritable_thread_target(spark)(job), *args)

        stats = start(lambda: write_table(movie_stats(t), f"{root}/movie_stats"))
        running = [start(write, name, report) for name, report in reports.items()]
    stats.result()
    out, *others = [done.result() for done in running]
    for s in others:
        out = out.unionByName(s)
    return out
