"""New movies that the catalogue already has under another id, perhaps misspelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.movies import norm_title
from marquee.plans.delivery import merge_encoded_catalogues
from marquee.schema import Tables, as_tables


def _titles(movies: DataFrame) -> DataFrame:
    """Each normalised title once, with its length, digits and first movie."""
    return (movies.withColumn("name", norm_title("title")).where("name <> ''").groupBy("name")
            .agg(F.min(F.struct("movie_id", "title")).alias("movie"))
            .select("name", "movie", F.char_length("name").alias("length"),
                    F.regexp_replace("name", "[^0-9]", "").alias("digits")))


def _piece(start, size):
    return F.col("name").substr(start + F.lit(1), size)


def close_titles(new: DataFrame, catalogue: DataFrame, max_edits: int = 2) -> DataFrame:
    """``(name, match, edits)``: for each title in ``new``, the closest one of ``catalogue``.

    A title in the catalogue is cut into one piece more than edits are allowed. One piece
    is then left whole in any title that is close enough, and stands at most so many
    places away. Titles only meet over such a piece, with equal digits.
    """
    pieces = max_edits + 1
    number, length = F.col("number"), F.col("length")
    start = F.floor(number * length / pieces).cast("int")
    size = F.floor((number + 1) * length / pieces).cast("int") - start
    keys = ["digits", "length", "number", "piece"]

    cut = catalogue.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))).select(
        *keys[:3], _piece(start, size).alias("piece"), F.col("name").alias("other"), F.col("movie").alias("match"))
    own_length = F.char_length("name")
    asked = (new.select("name", "digits", F.explode(F.sequence(own_length - max_edits, own_length + max_edits)).alias("length"))
             .where("length > 0")
             .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
             .withColumn("at", F.explode(F.sequence(start - max_edits, start + max_edits)))
             .where((F.col("at") >= 0) & (F.col("at") + size <= own_length))
             .select("name", *keys[:3], _piece(F.col("at"), size).alias("piece")).distinct())
    edits = F.levenshtein("name", "other")
    return (asked.join(cut, keys).select("name", "other", "match").distinct()
            .withColumn("edits", edits).where(F.col("edits") <= max_edits)
            .groupBy("name").agg(F.min(F.struct("edits", "match")).alias("best")).select("name", "best.match", "best.edits"))


def match_new_titles(spark: SparkSession, source: "Tables | str", max_edits: int = 2,
                     out_dir: str | None = None) -> DataFrame:
    """Job: merge the encoded catalogue lines, and compare every movie that is new with the
    catalogue as it was: the title with the fewest edits, then the smallest id, or none."""
    t = as_tables(spark, source)
    new = merge_encoded_catalogues(spark, t, out_dir).join(t.movies.select("movie_id"), "movie_id", "left_anti").select(
        "movie_id", "title")
    found = close_titles(_titles(new), _titles(t.movies), max_edits)
    return new.withColumn("name", norm_title("title")).join(found, "name", "left").select(
        "movie_id", "title", F.col("match.movie_id").alias("match_id"), F.col("match.title").alias("match_title"), "edits")
