"""Resolving not-modified revisits of a web archive.

A crawler that gets "304 Not Modified" stores a revisit record without the page.
It stands for the latest full response of the same address before it, provided
that the validators agree. The resolved capture has that response's content and
headers, updated by those headers that a 304 answer may change.

The latest earlier response is found within days first. Only the last response
of each day is carried on to later days, so that an address with a third of all
records is still spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a 304 answer updates; all others stay those of the response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for an address: no scheme, user, "www.", default port, fragment
    or final slash; the host in lower case and the parameters in order."""
    parts = F.regexp_replace(F.trim(url), "#.*$", "")
    parts = F.regexp_replace(parts, "^(?i:https?:)?//(?:[^/@?]*@)?", "")
    host = F.lower(F.regexp_extract(parts, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, ":(?:80|443)$", ""), "^www\\d*\\.", "")
    path = F.regexp_replace(F.regexp_extract(parts, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(parts, "\\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), ordered)).otherwise(""))


def _validator(headers: Column, name: str) -> Column:
    return F.regexp_replace(F.element_at(headers, name), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """A row for each revisit in ``records(record_id, type, url, fetched_at,
    headers)``: ``(record_id, response_id, status, headers)``.

    ``type`` is ``response`` or ``revisit``, ``headers`` a map with lower-case
    names. ``status`` is ``resolved``; ``missing`` without an earlier response of
    that address, or without an address or time; or ``changed`` if ETags, or
    without both of them Last-Modified dates, differ. Only a resolved row has
    ``response_id``. Of responses of one instant the largest id counts; a response
    of the revisit's own instant is not earlier. Repeated revisits give a row each.
    """
    known = records.select("record_id", "type", canonical_url(F.col("url")).alias("url"), "fetched_at",
                           F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
    placed = known.withColumn("day", F.to_date("fetched_at"))
    full = F.when(F.col("type") == "response", F.struct("fetched_at", "record_id"))

    timed = placed.where("url is not null and fetched_at is not null").withColumn("instant", F.unix_micros("fetched_at"))
    in_day = Window.partitionBy("url", "day").orderBy("instant").rangeBetween(Window.unboundedPreceding, -1)
    same_day = timed.withColumn("found", F.max(full).over(in_day))
    before = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = timed.groupBy("url", "day").agg(F.max(full).alias("last")).withColumn(
        "carried", F.max("last").over(before)).select("url", "day", "carried")
    revisits = (same_day.where("type = 'revisit'").join(days, ["url", "day"])
                .select("record_id", "headers", F.coalesce("found", "carried")["record_id"].alias("response_id")))

    sources = placed.where("type = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored")).dropDuplicates(["response_id"])
    joined = revisits.join(sources, "response_id", "left")
    differ = lambda name: _validator(F.col("headers"), name) != _validator(F.col("stored"), name)
    changed = F.coalesce(differ("etag"), differ("last-modified"), F.lit(False))
    status = F.when(F.col("response_id").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    update = F.map_filter("headers", lambda name, value: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter("stored", lambda name, value: ~F.map_contains_key(update, name))
    out = joined.withColumn("status", status).select(
        "record_id", F.when(F.col("status") == "resolved", F.col("response_id")).alias("response_id"), "status",
        F.when(F.col("status") == "resolved", F.map_concat(kept, update)).otherwise(F.col("headers")).alias("headers"))
    lost = placed.where("type = 'revisit' and (url is null or fetched_at is null)")
    return out.unionByName(lost.select("record_id", F.lit(None).cast(known.schema["record_id"].dataType).alias(
        "response_id"), F.lit("missing").alias("status"), "headers"))
