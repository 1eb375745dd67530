"""Table schemas and the bundle of input tables every report reads."""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OCCUPATIONS = T.StructType([
    T.StructField("occupation_id", T.IntegerType()),
    T.StructField("occupation", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_code", T.IntegerType()),
    T.StructField("occupation_id", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

LANDING_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

TALLY = T.StructType([
    T.StructField("occ", T.StringType()),
    T.StructField("mytype", T.StringType()),
    T.StructField("nums", T.IntegerType()),
])

RATING_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    *RATINGS.fields,
    T.StructField("arrived_at", T.TimestampType()),
])

CATALOGUE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("charset", T.StringType()),
    T.StructField("raw", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "occupations": OCCUPATIONS,
    "users": USERS,
    "movies": MOVIES,
    "ratings": RATINGS,
    "landing_lines": LANDING_LINES,
    "tally_sink": TALLY,
    "rating_feed": RATING_FEED,
    "catalogue_lines": CATALOGUE_LINES,
}

# Age-band codes used in users.age_code and what each stands for.
AGE_BANDS: dict[int, str] = {
    1: "Under 18",
    18: "18-24",
    25: "25-34",
    35: "35-44",
    45: "45-49",
    50: "50-55",
    56: "56+",
}

GENDERS = ("F", "M")


class Tables:
    """The input tables of one data set.

    Built from a folder of Parquet files named after the tables
    (``Tables.load``) or from DataFrames a caller already has
    (``Tables.of``). Tables are read lazily, with their declared schema, the
    first time a report asks for them, so a report only touches what it uses.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})

    @cached_property
    def key(self) -> str:
        """A name for this data set, stable for a folder, used to keep the
        default outputs of different data sets apart."""
        if self.folder is None:
            return f"frames-{uuid.uuid4().hex[:12]}"
        digest = hashlib.sha1(self.folder.encode()).hexdigest()[:12]
        return f"{os.path.basename(self.folder) or 'tables'}-{digest}"

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder=folder.rstrip("/"))

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"no table {name!r} in this bundle")
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A bundle that replaces some tables and keeps the rest."""
        merged = Tables(self.spark, self.folder, self._frames)
        merged._frames.update(frames)
        merged.key = self.key
        return merged

    @cached_property
    def occupations(self) -> DataFrame:
        return self.table("occupations")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")

    @cached_property
    def tally_sink(self) -> DataFrame:
        return self.table("tally_sink")


def as_tables(spark: SparkSession, source: "Tables | str") -> Tables:
    """Accept either a loaded bundle or the folder holding the tables."""
    if isinstance(source, Tables):
        return source
    return Tables.load(spark, str(source))
