"""Resolve "not modified" captures of a web archive to the page they stand for.

A crawler that asks for a page with validators may get the answer 304 without a
body.  Such a revisit stands for the latest earlier full response of the same
address, provided the validators agree; the headers that a 304 may change
(RFC 9110, 15.4.5) replace those of the response.

The as-of join runs in two steps, so that an address with a large share of all
captures is never sorted in one task: captures are ordered within one span of
time, and the last response of every span is carried over to the next ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Headers that a 304 answer may carry for the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
#: Query parameters that name a campaign or a session, not a page.
IGNORED_PARAMETERS = r"utm_\w+|ref|fbclid|gclid|sessionid|phpsessid"
SPAN_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, ``www.`` or ``m.``, default port, fragment, campaign parameters
    and a last slash go, the host is lower-cased and parameters are sorted.
    """
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^(www|m)\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    kept = F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.rlike(f"^(?i:{IGNORED_PARAMETERS})(=|$)"))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise(""))


def header_map(headers: Column) -> Column:
    """Headers by lower-case name.

    Values of names that differ only in case are joined with a comma, equal ones
    once, in alphabetical order.
    """
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    values = lambda name: F.array_sort(F.array_distinct(F.array_compact(F.transform(
        F.filter(entries, lambda e: F.lower(e["key"]) == name), lambda e: e["value"]))))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.when(F.size(values(name)) > 0, F.array_join(values(name), ", "))))


def resolve_revisits(captures: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """``(record_id, url, response_id, outcome, headers, digest)`` for every revisit.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (a map) and ``digest`` of the body.  Status 304 marks a
    revisit and 200 a full response; others are passed over.  ``outcome`` is
    ``resolved``; ``changed`` if a validator disagrees; ``unchecked`` if the two
    share no validator; or ``missing`` if there is no earlier response.  Only resolved
    and unchecked revisits get a response.  Captures of one time are ordered by
    ``record_id``; those without url or time are missing; repeated rows stay.
    """
    rows = captures.where("status IN (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("page"), "url", "captured_at", (F.col("status") == 200).alias("full"),
        header_map(F.col("headers")).alias("headers"), "digest", F.floor(F.unix_seconds("captured_at") / span_seconds).alias("span"))
    stored = F.when(F.col("full") & F.col("page").isNotNull() & F.col("span").isNotNull(),
                    F.struct("captured_at", "record_id", "digest", F.map_entries("headers").alias("headers")))
    before = Window.partitionBy("page", "span").orderBy("captured_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    spans = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where("page IS NOT NULL AND span IS NOT NULL").groupBy("page", "span").agg(F.max(stored).alias("latest"))
               .select("page", "span", F.last("latest", True).over(spans).alias("carried")).where("carried IS NOT NULL"))
    found = (rows.withColumn("within", F.last(stored, True).over(before)).where("NOT full").join(carried, ["page", "span"], "left")
             .withColumn("response", F.coalesce("within", "carried")))

    old = F.map_from_entries("response.headers")
    strong = lambda tag: F.regexp_replace(tag, "^W/", "")  # a 304 answer compares tags weakly
    checks = [strong(F.col("headers")["etag"]) == strong(old["etag"]), F.col("headers")["last-modified"] == old["last-modified"],
              F.col("digest") == F.col("response.digest")]
    agrees = F.coalesce(*checks)  # the strongest validator that both have
    outcome = (F.when(F.col("response").isNull(), "missing").when(agrees.isNull(), "unchecked")
               .when(agrees, "resolved").otherwise("changed"))
    new = F.map_filter("headers", lambda k, _: k.isin(*PERMITTED))
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(new, k)), new)
    usable = F.col("outcome").isin("resolved", "unchecked")
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", F.when(usable, F.col("response.record_id")).alias("response_id"), "outcome",
        F.when(usable, merged).otherwise(F.col("headers")).alias("headers"),
        F.when(usable, F.col("response.digest")).alias("digest"))
