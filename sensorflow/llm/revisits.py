"""Resolves not-modified captures of a web archive to the responses they stand for.

A revisit says that a page hadn't changed since an earlier visit.  It is resolved to the
latest full response of the same address before it, if a validator agrees, and gets
that response's headers, renewed by those that a not-modified answer may change.

Captures of one address are cut into spans of time.  Each is searched on its own, and the
last response of earlier spans is carried in from a summary, so that an address with a
large part of all captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a not-modified answer that replace stored ones.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port and fragment, its host in lower
    case, its query fields in order; null for a null one."""
    rest = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), r"^www\.", ""), ":(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def lower_names(headers: Column) -> Column:
    """Headers by lower-cased name; of names that then are equal, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda known, entry: F.map_concat(
        F.map_filter(known, lambda name, _: name != F.lower(entry["key"])), F.create_map(F.lower(entry["key"]), entry["value"])))


def same_content(revisit: Column, response: Column) -> Column:
    """Whether the strongest validator that both have agrees; false if they share none."""
    tag = lambda c: F.regexp_replace(c["headers"]["etag"], "^W/", "")
    date = lambda c: c["headers"]["last-modified"]
    return F.coalesce(tag(revisit) == tag(response), date(revisit) == date(response),
                      revisit["digest"] == response["digest"], F.lit(False))


def resolve_revisits(captures: DataFrame, span_seconds: int = 86_400) -> DataFrame:
    """One row per revisit: ``capture_id``, ``url_key``, ``time``, ``response_id``, ``state`` and ``headers``.

    ``captures`` has ``capture_id``, ``url``, ``time``, ``kind`` (``response`` or ``revisit``), ``status``,
    ``headers`` (a map) and ``digest``.  Full responses have status 200.  Captures of one time
    follow each other by id.  ``state`` is ``resolved``, ``changed`` (no validator agrees) or
    ``missing`` (no earlier response, or no address or time); ``headers`` are the revisit's own
    unless it is resolved.
    """
    own = F.struct("capture_id", lower_names(F.col("headers")).alias("headers"), "digest")
    rows = captures.select(canonical_url(F.col("url")).alias("url_key"), "time", F.floor(F.unix_seconds("time") / span_seconds).alias("span"),
                           F.col("capture_id").alias("id"), F.coalesce(F.col("kind") == "revisit", F.lit(False)).alias("revisit"),
                           F.coalesce((F.col("kind") == "response") & (F.col("status") == 200), F.lit(False)).alias("full"), own.alias("own"))
    timed = rows.where("url_key is not null and time is not null and (revisit or full)")
    last = timed.where("full").groupBy("url_key", "span").agg(F.max_by("own", F.struct("time", "id")).alias("last"))
    spans = timed.groupBy("url_key", "span").agg(F.max("revisit").alias("asked")).join(last, ["url_key", "span"], "left")
    before = Window.partitionBy("url_key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("url_key", "span", "asked", F.last("last", True).over(before).alias("carried")).where("asked")
    inside = Window.partitionBy("url_key", "span").orderBy("time", "id").rowsBetween(Window.unboundedPreceding, -1)
    found = (timed.withColumn("response", F.last(F.when(F.col("full"), F.col("own")), True).over(inside)).where("revisit")
             .join(carried, ["url_key", "span"], "left").withColumn("response", F.coalesce("response", "carried"))
             .select("id", "url_key", "time", "own", "response"))
    lost = rows.where("revisit and (url_key is null or time is null)").select(
        "id", "url_key", "time", "own", F.lit(None).cast(found.schema["response"].dataType).alias("response"))
    agrees = same_content(F.col("own"), F.col("response"))
    state = F.when(F.col("response").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    renewed = F.map_filter("own.headers", lambda name, _: name.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter("response.headers", lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    return found.union(lost).select(F.col("id").alias("capture_id"), "url_key", "time",
                                    F.when(agrees, F.col("response.capture_id")).alias("response_id"), state.alias("state"),
                                    F.when(agrees, merged).otherwise(F.col("own.headers")).alias("headers"))
