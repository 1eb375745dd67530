"""Approximate and sampled reports for dashboards over very large logs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import explode_genres, rated
from marquee.schema import Tables, as_tables


def approx_distinct_raters_per_movie(spark: SparkSession, source: "Tables | str",
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raters per movie id (HyperLogLog, relative
    standard deviation ``rsd``). Sketches merge map-side. One holds a few bytes
    for each rater of a movie with few, and never more than its full size, so
    a large catalogue of little-rated movies takes little memory."""
    t = as_tables(spark, source)
    registers = math.ceil(math.log2((1.04 / rsd) ** 2))
    return rated(t.ratings).groupBy("movie_id").agg(F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", min(21, max(4, registers)))).alias("approx_raters"))


def approx_heavy_hitter_movies(spark: SparkSession, source: "Tables | str",
                               share: float = 0.01) -> DataFrame:
    """Movie ids holding at least ``share`` of all ratings.

    Candidates come from Spark's frequent-items sketch, whose summary per
    task holds at most 1/support counters; with a slightly lower support no
    heavy movie can be missed. The candidate set is therefore bounded by
    1/support ids, which makes it safe to broadcast, and one more pass counts
    exactly the candidates and all ratings together.
    """
    t = as_tables(spark, source)
    ratings = rated(t.ratings).select("movie_id")
    support = share * 0.9
    sketch = ratings.freqItems(["movie_id"], support=support)
    candidates = sketch.select(F.explode("movie_id_freqItems").alias("movie_id"),
                               F.lit(True).alias("_candidate"))
    tagged = ratings.join(F.broadcast(candidates), "movie_id", "left")
    counts = tagged.groupBy(F.when(F.col("_candidate"), F.col("movie_id")).alias("movie_id")) \
        .agg(F.count(F.lit(1)).alias("approx_count"))
    total = F.sum("approx_count").over(Window.partitionBy())
    with_total = counts.withColumn("_total", total)
    return with_total.where(F.col("movie_id").isNotNull()
                            & (F.col("approx_count") >= F.col("_total") * share)).select(
        "movie_id", "approx_count")


def approx_median_rating_per_genre(spark: SparkSession, source: "Tables | str") -> DataFrame:
    """Median and 90th percentile of ratings per genre element: the smallest
    rating that at least such a share of the genre's ratings does not exceed.

    Ratings are counted per movie and value before genres are joined, so the
    percentiles are read from a few counts per genre and not from single rows.
    """
    t = as_tables(spark, source)
    counts = rated(t.ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    values = counts.join(explode_genres(t.movies), "movie_id").groupBy("genre", "rating").agg(
        F.sum("n").alias("n"))
    genre = Window.partitionBy("genre")
    ranked = values.withColumn("_upto", F.sum("n").over(genre.orderBy("rating"))).withColumn(
        "_all", F.sum("n").over(genre))

    def percentile(share: float):
        return F.min(F.when(F.col("_upto") >= share * F.col("_all"), F.col("rating")))

    return ranked.groupBy("genre").agg(F.sum("n").alias("n"), percentile(0.5).alias("p50"),
                                       percentile(0.9).alias("p90"))


def sample_ratings_per_movie(spark: SparkSession, source: "Tables | str", k: int = 20,
                             seed: int = 7) -> DataFrame:
    """Up to ``k`` ratings per movie id, drawn uniformly without replacement.

    Every row gets a key that is a hash of the seed, the row and, for repeated
    rows, the number of the copy; the k smallest keys per movie are kept. So the
    sample does not depend on how files are split. ``row_number() <= k`` lets Spark cut each movie to
    k rows inside every map task before the shuffle, so a movie with
    millions of ratings sends only k rows per task.
    """
    t = as_tables(spark, source)
    columns = ("user_id", "movie_id", "rating", "rated_at")
    copies = rated(t.ratings).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    keyed = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_n"))).withColumn(
        "_key", F.xxhash64(F.lit(seed), *columns, "_copy"))
    w = Window.partitionBy("movie_id").orderBy("_key", *columns)
    return keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).select(
        "user_id", "movie_id", "rating", "rated_at")
