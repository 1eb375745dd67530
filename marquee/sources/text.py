"""Source files in their original text form: one ``::``-separated record
per line, no header, no quoting.

The same parse rules as for deliveries apply (see ``sources.delivery``):
extra fields are ignored, text is kept exactly, numbers must parse. A
malformed line either fails the query that reads its values
(``on_bad="fail"``, the default) or is left out (``on_bad="drop"``); blank
lines carry no record either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import Tables
from marquee.sources.delivery import (
    MOVIES_DAT,
    OCCUPATIONS_DAT,
    RATINGS_DAT,
    USERS_DAT,
    LineFormat,
    parse_lines,
    typed_fields,
)


def scan_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One row per text line, blank lines included, in column ``line``. The
    ``encoding`` is one in which a line end is a single byte, such as ISO-8859-1."""
    lines = spark.read.text(path)
    if encoding.upper() != "UTF-8":
        lines = lines.select(F.decode(F.col("value").cast("binary"), encoding).alias("value"))
    return lines.withColumnRenamed("value", "line")


def _numbered(spark: SparkSession, path: str, fmt: LineFormat, encoding: str) -> DataFrame:
    return scan_lines(spark, path, encoding).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(fmt.file).alias("file"), "line")


def load_records(spark: SparkSession, path: str, fmt: LineFormat, on_bad: str = "fail",
                 encoding: str = "UTF-8") -> DataFrame:
    """Typed records of one source file."""
    if on_bad not in ("fail", "drop"):
        raise ValueError("on_bad is 'fail' or 'drop'")
    lines = _numbered(spark, path, fmt, encoding)
    if on_bad == "drop":
        return parse_lines(lines, fmt).drop("line_id")
    # Every value is guarded by its line's status, so a malformed line
    # fails whichever query reads any of its values: a filter, a join key or
    # an output column alike.
    bad = F.raise_error(F.concat(F.lit(f"malformed {fmt.file} line: "), F.col("line")))
    records = typed_fields(lines, fmt).select(*[
        F.when(F.col("accepted"), F.col(name)).otherwise(bad).alias(name)
        for name, _, _ in fmt.fields])
    if fmt is RATINGS_DAT:
        records = records.select("user_id", "movie_id", "rating",
                                 F.timestamp_seconds("epoch_seconds").alias("rated_at"))
    return records


def load_users(spark: SparkSession, path: str, on_bad: str = "fail",
               encoding: str = "UTF-8") -> DataFrame:
    return load_records(spark, path, USERS_DAT, on_bad, encoding)


def load_movies(spark: SparkSession, path: str, on_bad: str = "fail",
                encoding: str = "UTF-8") -> DataFrame:
    return load_records(spark, path, MOVIES_DAT, on_bad, encoding)


def load_ratings(spark: SparkSession, path: str, on_bad: str = "fail",
                 encoding: str = "UTF-8") -> DataFrame:
    return load_records(spark, path, RATINGS_DAT, on_bad, encoding)


def load_occupations(spark: SparkSession, path: str, on_bad: str = "fail",
                     encoding: str = "UTF-8") -> DataFrame:
    return load_records(spark, path, OCCUPATIONS_DAT, on_bad, encoding)


def load_text_tables(spark: SparkSession, folder: str, on_bad: str = "fail",
                     encoding: str = "UTF-8") -> Tables:
    """The four tables from ``users.dat``, ``movies.dat``, ``ratings.dat`` and
    ``occupations.dat`` in one folder, as a bundle every report accepts."""
    folder = folder.rstrip("/")
    return Tables.of(
        spark,
        users=load_users(spark, f"{folder}/users.dat", on_bad, encoding),
        movies=load_movies(spark, f"{folder}/movies.dat", on_bad, encoding),
        ratings=load_ratings(spark, f"{folder}/ratings.dat", on_bad, encoding),
        occupations=load_occupations(spark, f"{folder}/occupations.dat", on_bad, encoding),
    )
