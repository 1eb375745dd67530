"""A storage layout that removes the rating log's shuffle from user joins.

Cohort, occupation and profile reports all join the rating log to users on
``user_id``. Stored as plain files, every such report shuffles the whole log.
Written once as catalog tables bucketed and sorted by ``user_id`` with the
same bucket count, ratings and users are already co-partitioned: Spark joins
them bucket by bucket with a sort-merge join and no exchange on either side.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from marquee.schema import Tables, as_tables


def write_bucketed(spark: SparkSession, source: "Tables | str", database: str = "marquee",
                   buckets: int = 64) -> Tables:
    """Job: store the four tables in ``database``; ratings and users bucketed
    and sorted by ``user_id`` into ``buckets`` buckets. Returns a bundle that
    reads the stored tables. Choose ``buckets`` so one bucket of ratings is a
    few hundred MiB."""
    t = as_tables(spark, source)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in ("ratings", "users"):
        (t.table(name).write.mode("overwrite").bucketBy(buckets, "user_id").sortBy("user_id")
         .saveAsTable(f"{database}.{name}"))
    for name in ("movies", "occupations"):
        t.table(name).write.mode("overwrite").saveAsTable(f"{database}.{name}")
    return read_bucketed(spark, database)


def read_bucketed(spark: SparkSession, database: str = "marquee") -> Tables:
    """The bundle of tables stored by ``write_bucketed``."""
    return Tables.of(spark, **{name: spark.table(f"{database}.{name}") for name in
                               ("ratings", "users", "movies", "occupations")})
