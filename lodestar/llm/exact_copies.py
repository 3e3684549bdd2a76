"""Exact copies of texts, found through a minimal perfect hash over texts seen before.

Two texts are copies when they are equal after every run of white space is replaced
by one space.  A text's SHA-256 digest stands for it.  The history of a corpus is an
index of its distinct digests, cut into shards.  A shard's minimal perfect hash sends
each of its digests to a slot of its own and needs about three bits a digest to do so;
the slot holds the full digest and the id of the document that stays.  A hash function
answers for foreign digests too, so a lookup counts only if all bytes of the slot's
digest agree.  Texts that the history does not hold are grouped among themselves.

Only distinct digests are looked up, however many copies a text has.  Their answers
return to the documents by a join in which the few largest groups are broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.tables import documents
from lodestar.session import store

#: Runs of white space other than a single space, which may stay as it is.
LONG_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
SHARD_DIGESTS = 32_768
#: A group with more than this share of all rows is broadcast, so at most 1 / share groups are.
HOT_SHARE = 0.001

INDEX_SCHEMA = "shard long, sizes array<long>, bits binary, digests binary, winners array<long>"


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest (four 64-bit words) falls on one level of the hash."""
    factors = np.random.default_rng(level).integers(1, 2**63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = (digests * factors).sum(axis=1, dtype=np.uint64)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).astype(np.int64) % size


def build_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits of a minimal perfect hash over distinct digests.

    A digest alone in its place sets the place's bit; the others go on to the next
    level.  The number of bits set before a digest's own is its slot.
    """
    sizes, levels, rest = [], [], digests
    while len(rest):
        size = 2 * len(rest) + 1
        places = _places(rest, len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        rest = rest[~alone[places]]
    return sizes, np.concatenate(levels) if levels else np.zeros(0, dtype=bool)


def find_slots(digests: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest; digests outside the index get any slot, or -1."""
    slots = np.full(len(digests), -1)
    before = np.cumsum(bits) - bits
    open_rows, start = np.arange(len(digests)), 0
    for level, size in enumerate(sizes):
        places = _places(digests[open_rows], level, size) + start
        hit = bits[places]
        slots[open_rows[hit]] = before[places[hit]]
        open_rows, start = open_rows[~hit], start + size
    return slots


def _words(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def text_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, digest`` of every row: SHA-256 of the text with single spaces; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), LONG_SPACE, " ")
    return docs.select(F.col(key).alias("key"), F.unhex(F.sha2(plain, 256)).alias("digest"))


def build_index(digests: DataFrame) -> DataFrame:
    """The history index of ``key, digest`` rows: one row per shard, stored.

    The smallest key of a digest is its winner.  Rows without a key can't win and are
    not indexed.
    """
    distinct = store(
        digests.where(F.col("key").isNotNull()).groupBy("digest").agg(F.min("key").alias("winner")),
        "distinct-digests",
    )
    shards = -(-distinct.count() // SHARD_DIGESTS) or 1

    def build(shard: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        words = _words(rows["digest"])
        sizes, bits = build_hash(words)
        order = np.argsort(find_slots(words, sizes, bits))
        return pd.DataFrame(
            {
                "shard": [shard[0]],
                "sizes": [sizes],
                "bits": [np.packbits(bits).tobytes()],
                "digests": [words[order].tobytes()],
                "winners": [rows["winner"].to_numpy()[order]],
            }
        )

    sharded = distinct.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
    return store(sharded.groupBy("shard").applyInPandas(build, INDEX_SCHEMA), "digest-index")


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``digest, winner`` of the distinct ``digests`` that the index holds."""
    shards = index.count() and index.agg(F.max("shard")).first()[0] + 1

    def find(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or shard.empty:
            return pd.DataFrame({"digest": [], "winner": []})
        held = shard.iloc[0]
        sizes = held["sizes"].tolist()
        bits = np.unpackbits(np.frombuffer(held["bits"], np.uint8), count=sum(sizes)).astype(bool)
        words, slots = _words(asked["digest"]), np.frombuffer(held["digests"], "<u8").reshape(-1, 4)
        at = find_slots(words, sizes, bits)
        member = (at >= 0) & (slots[at] == words).all(axis=1)
        return pd.DataFrame(
            {"digest": asked["digest"][member], "winner": np.asarray(held["winners"])[at[member]]}
        )

    asked = digests.select("digest", F.pmod(F.xxhash64("digest"), F.lit(max(shards, 1))).alias("shard"))
    return (
        asked.groupBy("shard")
        .cogroup(index.groupBy("shard"))
        .applyInPandas(find, "digest binary, winner long")
    )


def mark_copies(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``key, digest, keep_id, group_size`` for every row of ``key, digest``.

    ``keep_id`` is the winner that the history names for the text or, for a text new to
    it, the smallest key among the rows given (null if none has a key).  ``group_size``
    counts the rows given with the same text.
    """
    groups = store(
        digests.groupBy("digest").agg(F.min("key").alias("first_key"), F.count("*").alias("group_size")),
        "digest-groups",
    )
    found = look_up(groups, index)
    named = store(
        groups.join(found, "digest", "left").select(
            "digest", F.coalesce("winner", "first_key").alias("keep_id"), "group_size"
        ),
        "digest-winners",
    )
    rows = named.agg(F.sum("group_size")).first()[0] or 0
    is_hot = F.col("group_size") > max(1, int(rows * HOT_SHARE))
    hot = F.broadcast(named.where(is_hot))
    # Each side of the union reads the digests again, 40 bytes a row.
    return (
        digests.join(hot, "digest")
        .unionByName(digests.join(hot, "digest", "left_anti").join(named.where(~is_hot), "digest"))
        .select("key", "digest", "keep_id", "group_size")
    )


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document's text, and how often the text occurs.

    The documents with the lower half of the ids were delivered first and form the
    history; all documents are then looked up in it.  A document without an id stays
    only if no document with an id has its text.
    """
    digests = store(text_digests(documents(spark, folder)), "text-digests")
    middle = digests.agg(F.percentile_approx("key", 0.5)).first()[0]
    history = digests.where(F.col("key") <= F.lit(middle).cast("long"))
    return mark_copies(digests, build_index(history)).select(
        F.col("key").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPY_REPORT_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS d
  FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY d) AS keep_id,
       count(*) OVER (PARTITION BY d) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY d) AS kept, d AS text_sha256
FROM digests
"""
