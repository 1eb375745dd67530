"""Best-rated and most-watched movies, overall and per gender or age band.

Statistics are always aggregated on ``movie_id`` first and joined to the
movie table afterwards: the aggregate has at most one row per movie, so the
join moves a small table instead of every rating. There is no minimum number
of ratings, so means are dominated by rarely rated movies; ties are broken
by ``movie_id`` so every ranking is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.movies import short_title as short_title_of
from marquee.operators import cohort_ratings, rated, rating_stats, top_k, top_k_per_group
from marquee.schema import GENDERS, Tables, as_tables
from marquee.sources.output import job_dir, write_table

MOVIE = ("movie_id", "title", "genres")
STATS = ("rating_sum", "rating_count", "rating_avg")



def by_avg() -> tuple:
    return (F.desc("rating_avg"), F.asc("movie_id"))


def by_count() -> tuple:
    return (F.desc("rating_count"), F.asc("movie_id"))


def by_avg_then_count() -> tuple:
    return (F.desc("rating_avg"), F.desc("rating_count"), F.asc("movie_id"))


def by_avg_count_title() -> tuple:
    return (F.desc("rating_avg"), F.desc("rating_count"), F.asc("title"), F.asc("movie_id"))


def _movie_stats(t: Tables) -> DataFrame:
    return rating_stats(rated(t.ratings), "movie_id")


def top_rated_ids(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Movie ids with the highest mean rating; ids missing from the catalogue compete."""
    t = as_tables(spark, source)
    stats = rated(t.ratings).groupBy("movie_id").agg(F.avg("rating").alias("rating_avg"))
    return top_k(stats, by_avg(), k)


def top_rated_movies(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Catalogue movies with at least one rating, best mean first, with statistics."""
    t = as_tables(spark, source)
    joined = _movie_stats(t).join(t.movies.select(*MOVIE), "movie_id")
    return top_k(joined.select(*MOVIE, *STATS), by_avg(), k)


def top_rated_catalog(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Every catalogue movie by mean rating; unrated movies (NULL mean) last."""
    t = as_tables(spark, source)
    stats = rated(t.ratings).groupBy("movie_id").agg(F.avg("rating").alias("rating_avg"))
    joined = t.movies.select(*MOVIE).join(stats, "movie_id", "left")
    return top_k(joined.select(*MOVIE, "rating_avg"), (F.desc_nulls_last("rating_avg"),
                                                       F.asc("movie_id")), k)


def most_watched_ids(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Movie ids with the most rating rows; rows are never de-duplicated."""
    t = as_tables(spark, source)
    counts = rated(t.ratings).groupBy("movie_id").agg(F.count("*").alias("rating_count"))
    return top_k(counts, by_count(), k)


def most_watched_movies(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Catalogue movies with at least one rating, most rated first, with statistics."""
    t = as_tables(spark, source)
    joined = _movie_stats(t).join(t.movies.select(*MOVIE), "movie_id")
    return top_k(joined.select(*MOVIE, *STATS), by_count(), k)


def most_watched_catalog(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Every catalogue movie by number of ratings; unrated movies count zero."""
    t = as_tables(spark, source)
    joined = t.movies.select(*MOVIE).join(_movie_stats(t), "movie_id", "left")
    out = joined.select(*MOVIE, F.coalesce("rating_count", F.lit(0)).cast("long")
                        .alias("rating_count"), "rating_avg")
    return top_k(out, by_count(), k)


def _gender_ratings(t: Tables) -> DataFrame:
    """Ratings of users whose gender is exactly one of ``F`` or ``M``, with it.

    An inner join on the unique ``user_id`` attaches the gender, so both
    cohorts are aggregated in one pass over the ratings.
    """
    raters = t.users.where(F.col("gender").isin(*GENDERS)).select("user_id", "gender")
    return rated(t.ratings).join(raters, "user_id")


def gender_top_by_sum(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Per gender, the movie ids with the largest total rating."""
    t = as_tables(spark, source)
    sums = _gender_ratings(t).groupBy("gender", "movie_id").agg(
        F.sum("rating").cast("double").alias("rating_sum"))
    ranked = top_k_per_group(sums, ["gender"], (F.desc("rating_sum"), F.asc("movie_id")), k)
    return ranked.select("gender", "movie_id", "rating_sum")


def gender_top_ids(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Per gender, the movie ids with the highest mean rating, unknown movies included."""
    t = as_tables(spark, source)
    avgs = _gender_ratings(t).groupBy("gender", "movie_id").agg(
        F.avg("rating").alias("rating_avg"))
    ranked = top_k_per_group(avgs, ["gender"], by_avg(), k)
    return ranked.select("gender", "movie_id", "rating_avg")


def gender_top_movies(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """Per gender, the catalogue movies with the highest mean rating, with statistics."""
    t = as_tables(spark, source)
    stats = rating_stats(_gender_ratings(t), "gender", "movie_id")
    joined = stats.join(t.movies.select(*MOVIE), "movie_id")
    ranked = top_k_per_group(joined, ["gender"], by_avg(), k)
    return ranked.select("gender", *MOVIE, *STATS)


def _band_ratings(t: Tables, age_code: int) -> DataFrame:
    return cohort_ratings(rated(t.ratings), t.users, F.col("age_code") == F.lit(age_code))


def age_top_ids(spark: SparkSession, source: "Tables | str", age_code: int = 1,
                k: int | None = 10) -> DataFrame:
    """Movie ids an age band rates highest (mean, then count), with statistics."""
    t = as_tables(spark, source)
    stats = rating_stats(_band_ratings(t, age_code), "movie_id")
    return top_k(stats.select("movie_id", *STATS), by_avg_then_count(), k)


def age_top_movies(spark: SparkSession, source: "Tables | str", age_code: int = 1,
                   k: int | None = 10) -> DataFrame:
    """Catalogue movies an age band rates highest: mean, count, title, id."""
    t = as_tables(spark, source)
    stats = rating_stats(_band_ratings(t, age_code), "movie_id")
    joined = stats.join(t.movies.select(*MOVIE), "movie_id")
    return top_k(joined.select(*MOVIE, *STATS), by_avg_count_title(), k)


def age_top_short_titles(spark: SparkSession, source: "Tables | str", age_code: int = 1,
                         k: int | None = 10) -> DataFrame:
    """Catalogue movies an age band rates highest, titles cut before the first bracket."""
    t = as_tables(spark, source)
    stats = rating_stats(_band_ratings(t, age_code), "movie_id")
    joined = stats.join(t.movies.select(*MOVIE), "movie_id")
    out = joined.select("movie_id", short_title_of("title").alias("short_title"), "genres",
                        *STATS)
    return top_k(out, by_avg(), k)


def age_user_count(spark: SparkSession, source: "Tables | str", age_code: int = 1) -> DataFrame:
    """Number of users in an age band, with or without ratings."""
    t = as_tables(spark, source)
    return t.users.where(F.col("age_code") == F.lit(age_code)).agg(
        F.count("*").alias("user_count"))


def age_rating_count(spark: SparkSession, source: "Tables | str", age_code: int = 1) -> DataFrame:
    """Number of ratings an age band gave, unknown movies included."""
    t = as_tables(spark, source)
    return _band_ratings(t, age_code).agg(F.count("*").alias("rating_count"))


def age_top_raters(spark: SparkSession, source: "Tables | str", age_code: int = 1,
                   k: int | None = 100) -> DataFrame:
    """The band's most generous raters by mean rating given, then count, then id."""
    t = as_tables(spark, source)
    stats = rating_stats(_band_ratings(t, age_code), "user_id")
    return top_k(stats.select("user_id", *STATS),
                 (F.desc("rating_avg"), F.desc("rating_count"), F.asc("user_id")), k)


def band_favourites(t: Tables, k: int | None = 10) -> DataFrame:
    """For every age code found in users, its k best-rated catalogue movies."""
    banded = rated(t.ratings).join(t.users.select("user_id", "age_code"), "user_id")
    stats = rating_stats(banded, "age_code", "movie_id")
    joined = stats.join(t.movies.select("movie_id", "title"), "movie_id")
    ranked = top_k_per_group(joined, ["age_code"], by_avg_count_title(), k)
    return ranked.select("age_code", "rank", "movie_id", "title", *STATS)


def age_band_favourites_all(spark: SparkSession, source: "Tables | str", k: int | None = 10,
                            out_dir: str | None = None) -> DataFrame:
    """Job: write one table with every age band's top movies and return it."""
    t = as_tables(spark, source)
    root = job_dir(spark, "age_band_favourites", out_dir, t.key)
    return write_table(band_favourites(t, k), f"{root}/age_band_favourites")
