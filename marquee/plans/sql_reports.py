"""Reports written as SQL text over registered views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import Tables, as_tables
from marquee.sources.sql import sql_over_views

# Ratings of one age band per movie id. Band users without any rating form one
# group with a NULL movie_id; it is added as a row of its own, so that the join of
# the rating log is an inner one, which Spark can split on a hot user.
AGE_BAND_RANKING = """
SELECT r.movie_id,
       CAST(sum(r.rating) AS DOUBLE) AS rating_sum,
       count(r.rating) AS rating_count,
       avg(r.rating) AS rating_avg
FROM (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL) r
JOIN (SELECT user_id FROM users WHERE age_code = :age_code) u
  ON r.user_id = u.user_id
GROUP BY r.movie_id
UNION ALL
(SELECT CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), CAST(NULL AS DOUBLE)
 FROM users u
 LEFT ANTI JOIN (SELECT DISTINCT user_id FROM ratings WHERE rating IS NOT NULL) r
   ON r.user_id = u.user_id
 WHERE u.age_code = :age_code
 LIMIT 1)
"""


def sql_age_band_ranking(spark: SparkSession, source: "Tables | str",
                         age_code: int = 1) -> DataFrame:
    """Per movie id, the statistics of one age band's ratings, run as SQL text."""
    t = as_tables(spark, source)
    return sql_over_views(spark, _views(t), AGE_BAND_RANKING, {"age_code": age_code})


# The same reports as the DataFrame versions, written as SQL text over the
# registered views. Genre elements: trailing pipes dropped, split on every
# pipe; the release year is the last " (dddd)" in the title.
_GENRES = "IF(regexp_replace(genres, '[|]+$', '') = '', array(), " \
          "split(regexp_replace(genres, '[|]+$', ''), '[|]', -1))"
_YEAR = "coalesce(try_cast(nullif(regexp_extract(title, '(?s)^.* [(](\\\\d{4})[)]', 1), '') " \
        "AS INT), :unknown)"

GENRE_COUNTS = f"""
SELECT genre, count(*) AS movie_count
FROM movies LATERAL VIEW explode({_GENRES}) g AS genre
GROUP BY genre
ORDER BY movie_count DESC, genre
"""

YEAR_COUNTS = f"""
SELECT {_YEAR} AS release_year, count(*) AS movie_count
FROM movies GROUP BY 1 ORDER BY 1
"""

YEAR_GENRE_COUNTS = f"""
SELECT {_YEAR} AS release_year, genre, count(*) AS movie_count
FROM movies LATERAL VIEW explode({_GENRES}) g AS genre
GROUP BY 1, 2 ORDER BY 1, 2
"""

AGE_TOP_IDS = """
SELECT movie_id, CAST(sum(rating) AS DOUBLE) AS rating_sum, count(rating) AS rating_count,
       avg(rating) AS rating_avg
FROM ratings
WHERE rating IS NOT NULL
  AND user_id IN (SELECT user_id FROM users WHERE age_code = :age_code)
GROUP BY movie_id
ORDER BY rating_avg DESC, rating_count DESC, movie_id
LIMIT :k
"""

AGE_TOP_MOVIES = """
SELECT m.movie_id, m.title, m.genres, s.rating_sum, s.rating_count, s.rating_avg
FROM (
  SELECT movie_id, CAST(sum(rating) AS DOUBLE) AS rating_sum, count(rating) AS rating_count,
         avg(rating) AS rating_avg
  FROM ratings
  WHERE rating IS NOT NULL
    AND user_id IN (SELECT user_id FROM users WHERE age_code = :age_code)
  GROUP BY movie_id
) s JOIN movies m ON m.movie_id = s.movie_id
ORDER BY s.rating_avg DESC, s.rating_count DESC, m.title, m.movie_id
LIMIT :k
"""


def _views(t: Tables) -> dict:
    return {"occupations": t.occupations, "users": t.users, "movies": t.movies,
            "ratings": t.ratings}


def sql_genre_counts(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Movies per genre element, as SQL text over the registered views."""
    t = as_tables(spark, source)
    return sql_over_views(spark, _views(t), GENRE_COUNTS)


def sql_year_counts(spark: SparkSession, source: "Tables | str", unknown: int = -1) -> DataFrame:
    """Movies per release year, as SQL text."""
    t = as_tables(spark, source)
    return sql_over_views(spark, _views(t), YEAR_COUNTS, {"unknown": unknown})


def sql_year_genre_counts(spark: SparkSession, source: "Tables | str",
                          unknown: int = -1) -> DataFrame:
    """Movies per release year and genre element, as SQL text."""
    t = as_tables(spark, source)
    return sql_over_views(spark, _views(t), YEAR_GENRE_COUNTS, {"unknown": unknown})


def sql_age_top_ids(spark: SparkSession, source: "Tables | str", age_code: int = 1,
                    k: int = 10) -> DataFrame:
    """An age band's best-rated movie ids, as SQL text."""
    t = as_tables(spark, source)
    return sql_over_views(spark, _views(t), AGE_TOP_IDS, {"age_code": age_code, "k": k})


def sql_age_top_movies(spark: SparkSession, source: "Tables | str", age_code: int = 1,
                       k: int = 10) -> DataFrame:
    """An age band's best-rated catalogue movies, as SQL text."""
    t = as_tables(spark, source)
    return sql_over_views(spark, _views(t), AGE_TOP_MOVIES, {"age_code": age_code, "k": k})
