"""Not-modified revisits in web archives, completed from earlier responses.

A crawler that gets the answer "not modified" stores a revisit record without a
payload.  As-of join: a revisit takes the latest earlier full response for the same
canonical URL, if its validators agree, with the headers that the revisit may
update.  Responses are first reduced to the latest of every URL and hour, so that
the search for an earlier hour runs over few rows even for a URL with very many
records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import store

#: Headers that describe the stored payload or one connection; a revisit never updates them.
FIXED_HEADERS = (
    "content-length content-encoding content-type content-range transfer-encoding connection "
    "keep-alive proxy-authenticate proxy-authorization te trailer upgrade"
).split()
PERIOD = 3600  # seconds


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment, path at least ``/``."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(plain, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    rest = F.substring(plain, F.length(site) + 1, F.length(plain))
    site = F.regexp_replace(site, "^(http://.*):80$|^(https://.*):443$", "$1$2")
    return F.concat(site, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the last value counts."""
    entries = F.transform(
        F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))
    )
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]),
    )
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string, string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``record_id, outcome, response_id, headers, payload`` of every revisit in ``records``.

    ``records`` has record_id, url, date (timestamp), type (``response`` or
    ``revisit``), headers (map) and payload.  ``outcome`` is ``resolved``,
    ``changed`` if a validator that both records have differs or they share none,
    or ``missing`` without an earlier response; only resolved revisits get headers
    and a payload.  Responses at the revisit's own time are not earlier; of several
    at one time, the largest record_id counts.  Records without url or date are
    never matched.  record_id must be unique among responses.
    """
    known = records.select(
        "record_id", "type", canonical_url(F.col("url")).alias("site"),
        F.unix_micros("date").alias("at"), _lower_names(F.col("headers")).alias("headers"),
    ).withColumn("period", F.floor(F.col("at") / (PERIOD * 1_000_000)))
    tags = [F.col("headers")[x].alias(x.replace("-", "_")) for x in ("etag", "last-modified")]
    answer = F.struct("at", "record_id", *tags)
    responses = known.where("type = 'response' and site is not null and at is not null")
    responses = responses.select("site", "period", "at", answer.alias("answer"))
    revisits = known.where("type = 'revisit'").select("record_id", "site", "period", "at", "headers", *tags)

    # The latest answer of each earlier period, looked up by the period of the revisit.
    asked = revisits.where("site is not null and at is not null").select("site", "period").distinct()
    earlier = Window.partitionBy("site").orderBy("period").rangeBetween(Window.unboundedPreceding, -1)
    latest = (
        responses.groupBy("site", "period").agg(F.max("answer").alias("answer"))
        .join(asked, ["site", "period"], "full")
        .select("site", "period", F.max("answer").over(earlier).alias("before"))
    )
    # The latest answer earlier in the revisit's own period, by time within it.
    now = Window.partitionBy("site", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    moments = revisits.where("site is not null and at is not null").select(
        "site", "period", "at", F.lit(None).cast(responses.schema["answer"].dataType).alias("answer")
    )
    within = (
        responses.unionByName(moments.distinct())
        .withColumn("just_before", F.max("answer").over(now))
        .where("answer is null")
        .drop("answer")
    )
    found = store(
        revisits.join(within, ["site", "period", "at"], "left")
        .join(latest, ["site", "period"], "left")
        .withColumn("answer", F.coalesce("just_before", "before"))
        .select("record_id", "headers", "etag", "last_modified", "answer"),
        "revisits",
    )
    pairs = [(F.col(x), F.col(f"answer.{x}")) for x in ("etag", "last_modified")]
    agree = [F.coalesce(a == b, F.lit(True)) for a, b in pairs]
    shared = [(a == b).isNotNull() for a, b in pairs]
    outcome = (
        F.when(F.col("answer").isNull(), "missing")
        .when(agree[0] & agree[1] & (shared[0] | shared[1]), "resolved")
        .otherwise("changed")
    )
    judged = found.select(
        "record_id", outcome.alias("outcome"), F.col("answer.record_id").alias("response_id"), "headers"
    )
    full = records.where("type = 'response'").select(
        F.col("record_id").alias("response_id"), _lower_names(F.col("headers")).alias("stored"), "payload"
    )
    update = F.map_filter("headers", lambda k, _: ~k.isin(FIXED_HEADERS))
    kept = F.map_filter("stored", lambda k, _: ~F.map_contains_key(update, k))
    resolved = judged.where("outcome = 'resolved'").join(full, "response_id")
    return resolved.select(
        "record_id", "outcome", "response_id", F.map_concat(kept, update).alias("headers"), "payload"
    ).unionByName(
        judged.where("outcome <> 'resolved'").select("record_id", "outcome", "response_id"),
        allowMissingColumns=True,
    )
