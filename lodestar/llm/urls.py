"""URL filter: host and path rules, and a character language model for the rest.

Two smoothed variable-order Markov models are counted from the addresses that the
rules accept and reject.  The score of an address is the mean, over its
characters, of how much likelier the accepting model finds each than the rejecting
one.  The least score to pass is read off addresses held out from the counts: few
accepted ones fall below it, and it is at least half as low as the median rejected one's.
Everything is joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import pages
from lodestar.session import store

ORDER = 3  # characters of context
#: Share of accepted held-out addresses that may fall below the least score.
FALSE_BLOCKS = 0.01
HELD_OUT = 5  # one in so many addresses with a rule is held out
#: The model sees a-z, ``.``, ``-``, ``/``, one class for digits, one for the rest and
#: one for the start: 32 symbols, so there are at most 32**4 windows whatever the input.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains and the paths that start alike."""

    verdict: str
    site: str  # host/path prefix


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (site, verdict) of the longest rule that fits, null for none."""
    fits = []
    for rule in sorted(rules, key=lambda r: -len(r.site)):
        site, slash, rest = rule.site.partition("/")
        on_host = (host == site) | host.endswith("." + site)
        found = F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))
        fits.append(F.when(on_host & path.startswith(slash + rest), found))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<site: string, verdict: string>")


def _windows(address: Column) -> Column:
    """Every character of an address with its context, in the model's symbols."""
    plain = F.regexp_replace(F.lower(address), "[0-9]", "0")
    plain = F.concat(F.lit("^" * ORDER), F.regexp_replace(plain, "[^a-z0./-]", "?"))
    return F.transform(
        F.sequence(F.lit(1), F.length(plain) - ORDER), lambda i: F.substring(plain, i, ORDER + 1)
    )


def window_scores(labelled: DataFrame) -> DataFrame:
    """``window, score``: the log-ratio of both models for each window of ``labelled``.

    ``labelled`` has address, accepted (boolean) and copies.  Each order mixes its
    own frequency with the next lower order's, weighted by how many different
    characters follow the context (Witten and Bell's rule).
    """
    sides = ("accepted", "rejected")
    counts = store(
        labelled.select(F.explode(_windows(F.col("address"))).alias("window"), "accepted", "copies")
        .groupBy("window")
        .agg(
            F.sum(F.when(F.col("accepted"), F.col("copies")).otherwise(0)).alias("accepted"),
            F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("copies"))).alias("rejected"),
        ),
        "windows",
    )
    scored = counts.select("window", *(F.lit(1 / 32).alias(side) for side in sides))
    for order in range(ORDER + 1):
        # Characters are the windows' last; contexts are the ``order`` ones before.
        symbol = F.substring("window", ORDER + 1 - order, order + 1)
        context = F.substring("window", ORDER + 1 - order, order)
        seen = counts.groupBy(symbol.alias("symbol")).agg(*(F.sum(x).alias(f"{x}_n") for x in sides))
        around = seen.groupBy(F.substring("symbol", 1, order).alias("context")).agg(
            *(F.sum(f"{x}_n").alias(f"{x}_all") for x in sides),
            *(F.count(F.when(F.col(f"{x}_n") > 0, 1)).alias(f"{x}_kinds") for x in sides),
        )
        scored = (
            scored.withColumns({"symbol": symbol, "context": context})
            .join(F.broadcast(seen), "symbol")  # at most 32**(order + 1) rows
            .join(F.broadcast(around), "context")
            .select("window", *(_mixed(x).alias(x) for x in sides))
        )
    return scored.select("window", (F.log("accepted") - F.log("rejected")).alias("score"))


def _mixed(side: str) -> Column:
    """A side's probability one order up; contexts it has not seen keep the lower order's."""
    n, total, kinds = (F.col(f"{side}_{x}") for x in ("n", "all", "kinds"))
    return F.when(total > 0, (n + kinds * F.col(side)) / (total + kinds)).otherwise(F.col(side))


def score_addresses(addresses: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``score``, the mean over an address's characters; unseen windows count as 0.

    ``addresses`` has distinct ``address`` values.
    """
    placed = addresses.select("address", F.explode(_windows(F.col("address"))).alias("window"))
    scores = (
        placed.join(F.broadcast(windows), "window", "left")  # at most 32**(ORDER + 1) rows
        .groupBy("address")
        .agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
    )
    return addresses.join(scores, "address", "left")


def judge_urls(
    urls: DataFrame,
    rules: Sequence[Rule] = RULES,
    url: str = "url",
    false_blocks: float = FALSE_BLOCKS,
) -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``score``.

    The longest rule that fits decides.  Other addresses are blocked if their score
    is below the least score: the smaller of what ``false_blocks`` of the held-out
    accepted addresses do not reach and half the median score of the rejected ones.  Without accepted or rejected addresses to learn from,
    and for null urls and urls without ``://``, the verdict is ``allow``.  Columns
    already called like the added ones are replaced.
    """
    found = (
        urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
        .withColumn("_rule", rule_of(F.col("host"), F.col("path"), rules))
        .withColumn("_address", F.concat("host", "path"))
    )
    addresses = store(
        found.where("_address <> ''")
        .groupBy(F.col("_address").alias("address"), F.col("_rule.verdict").alias("label"))
        .agg(F.count("*").alias("copies")),
        "addresses",
    )
    labelled = addresses.where("label is not null").withColumn("accepted", F.col("label") == "allow")
    held_out = F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0
    windows = store(window_scores(labelled.where(~held_out)), "window-scores")
    scored = store(score_addresses(addresses, windows), "scores")
    limits = (
        scored.where(held_out)
        .agg(
            *(
                F.percentile_approx(F.when(F.col("label") == label, F.col("score")), share, 10_000)
                for label, share in (("allow", false_blocks), ("block", 0.5))
            )
        )
        .first()
    )
    least = float("-inf") if None in tuple(limits) else min(limits[0], limits[1] / 2)
    scores = scored.select(F.col("address").alias("_address"), "score").dropDuplicates(["_address"])
    modelled = F.when(F.col("score") < least, "block").otherwise("allow")
    return (
        found.drop("score", "rule", "verdict")
        .join(scores, "_address", "left")
        .withColumns(
            {"rule": F.col("_rule.site"), "verdict": F.coalesce(F.col("_rule.verdict"), modelled)}
        )
        .drop("_rule", "_address")
    )


def url_report(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule, verdict and model score of every page."""
    judged = judge_urls(pages(spark, folder).select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
