"""The elementary operations the reports are built from, each applied to
the movie tables as a report of its own.

They are single DataFrame calls or short compositions, exposed so a user
can run one step of a report on its own and inspect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import operators as ops
from marquee.functions.movies import release_year, short_title
from marquee.schema import Tables, as_tables


def project(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Pick, reorder and rename columns: each movie's title and genre list."""
    t = as_tables(spark, source)
    return t.movies.select(F.col("movie_id").alias("id"), F.col("title").alias("name"),
                           F.col("genres").alias("genre_list"))


def filter_equals(spark: SparkSession, source: "Tables | str", column: str = "gender",
                  value: object = "M") -> DataFrame:
    """Users whose ``column`` equals ``value``; pushed into the scan."""
    t = as_tables(spark, source)
    return t.users.where(F.col(column) == F.lit(value))


def join_inner(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Each rating with its rater's gender; ratings of unknown users drop out."""
    t = as_tables(spark, source)
    return ops.rated(t.ratings).select("user_id", "movie_id", "rating").join(
        t.users.select("user_id", "gender"), "user_id")


def join_right_outer(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Ratings joined to movies keeping every movie; unrated ones get NULLs.

    Written as an inner join, which Spark can split on a hot movie, and the
    movies that no rating names."""
    t = as_tables(spark, source)
    ratings = ops.rated(t.ratings).select("movie_id", "user_id", "rating")
    movies = t.movies.select("movie_id", "title")
    unrated = movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")
    return ratings.join(movies, "movie_id").unionByName(unrated, allowMissingColumns=True)


def join_star(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Every rating enriched with its user, the user's occupation and the movie."""
    t = as_tables(spark, source)
    return (ops.rated(t.ratings).select("user_id", "movie_id", "rating")
            .join(t.users.select("user_id", "gender", "age_code", "occupation_id"), "user_id")
            .join(t.occupations, "occupation_id")
            .join(t.movies.select("movie_id", "title", "genres"), "movie_id"))


def join_broadcast_semi(spark: SparkSession, source: "Tables | str",
                        age_code: int = 1) -> DataFrame:
    """Ratings of one age band's users, as a semi join on the cohort."""
    t = as_tables(spark, source)
    return ops.cohort_ratings(ops.rated(t.ratings), t.users, F.col("age_code") == age_code)


def count_rows(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Number of rating rows carrying a rating."""
    t = as_tables(spark, source)
    return ops.rated(t.ratings).agg(F.count(F.lit(1)).alias("row_count"))


def group_count(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Rating rows per movie id."""
    t = as_tables(spark, source)
    return ops.rated(t.ratings).groupBy("movie_id").agg(F.count("rating").alias("rating_count"))


def group_sum(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Total rating per movie id."""
    t = as_tables(spark, source)
    return ops.rated(t.ratings).groupBy("movie_id").agg(
        F.sum("rating").cast("double").alias("rating_sum"))


def rating_stats(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Sum, count and mean rating per movie id in one pass."""
    t = as_tables(spark, source)
    return ops.rating_stats(ops.rated(t.ratings), "movie_id")


def group_frequencies(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Per release year, how often each genre element occurs in the catalogue."""
    t = as_tables(spark, source)
    per_movie = ops.explode_genres(t.movies.withColumn("release_year", release_year("title")),
                                   "release_year")
    return per_movie.groupBy("release_year", "genre").agg(F.count(F.lit(1)).alias("frequency"))


def sort_rows(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Per-movie statistics sorted by count descending, then id."""
    return rating_stats(spark, source).orderBy(F.desc("rating_count"), F.asc("movie_id"))


def top_k(spark: SparkSession, source: "Tables | str", k: int | None = 10) -> DataFrame:
    """The first k rows of that order."""
    stats = rating_stats(spark, source)
    return ops.top_k(stats, (F.desc("rating_count"), F.asc("movie_id")), k)


def explode_genres(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """One row per movie and genre element."""
    t = as_tables(spark, source)
    return ops.explode_genres(t.movies)


def with_release_year(spark: SparkSession, source: "Tables | str",
                      unknown: int = -1) -> DataFrame:
    """Movies with the release year cut from the title."""
    t = as_tables(spark, source)
    return t.movies.withColumn("release_year", release_year("title", unknown))


def with_short_title(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Movies with the title cut before its first bracket."""
    t = as_tables(spark, source)
    return t.movies.withColumn("short_title", short_title("title"))
