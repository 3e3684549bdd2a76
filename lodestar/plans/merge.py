"""Keep a stored popularity table current by merging arrival days.

The store under ``store`` holds two Parquet tables:

* ``pairs``: the distinct (product_id, customer_id) purchase pairs, each in
  the partition ``day=`` of the arrival day that first brought it;
* ``popularity``: one snapshot per merge, in ``as_of=`` partitions, with
  ``product_id, popularity, last_day``; the newest snapshot is the table.

A merge of a run of consecutive days D takes the purchase pairs arriving on
those days, drops those already stored for an earlier day, writes the rest
into the partitions of D (dynamic partition overwrite, so only those
partitions are replaced), counts the affected products again from the stored
pairs and upserts them onto the newest snapshot.  Running a merge again
finds the same pairs and counts, so repeating a day changes nothing; merging several days at once gives the same result as
merging them one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import retail
from lodestar.session import list_partition_values, materialize, scratch_path
from lodestar.sources.tables import invoice_lines

_SNAPSHOT_SCHEMA = "product_id string, popularity bigint, last_day date"
# Arriving pairs are broadcast against the stored pairs up to this many rows (about
# 2 MB a merge, all of which pass the driver); beyond it both sides are shuffled.
BROADCAST_PAIRS = 50_000
_PAIR_SCHEMA = "product_id string, customer_id bigint, day date"


def arrival_day(lines: DataFrame) -> DataFrame:
    """Invoice lines with ``day``, the UTC date of ``ingest_ts``."""
    return lines.withColumn("day", F.to_date(F.timestamp_seconds(F.unix_seconds("ingest_ts"))))


def _snapshot_days(spark: SparkSession, store: str) -> list[dt.date]:
    values = list_partition_values(spark, f"{store}/popularity", "as_of")
    return [dt.date.fromisoformat(v) for v in values]


def _stored_pairs(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/pairs"
    if not list_partition_values(spark, path, "day"):
        return spark.createDataFrame([], _PAIR_SCHEMA)
    return spark.read.schema(_PAIR_SCHEMA).parquet(path)


def current_popularity(spark: SparkSession, store: str) -> DataFrame:
    """The newest popularity snapshot: ``product_id, popularity, last_day``."""
    snaps = _snapshot_days(spark, store)
    if not snaps:
        return spark.createDataFrame([], _SNAPSHOT_SCHEMA)
    return spark.read.parquet(f"{store}/popularity/as_of={snaps[-1].isoformat()}").select(
        "product_id", "popularity", "last_day"
    )


def purchase_arrivals(lines: DataFrame) -> DataFrame:
    """``product_id, customer_id, day`` of every purchase line."""
    return retail.purchases(arrival_day(lines)).select("product_id", "customer_id", "day")


def merge_days(spark: SparkSession, lines: DataFrame, store: str, days: list[dt.date]) -> None:
    """Merge the purchases that arrived on a run of consecutive ``days``."""
    _merge_arrivals(spark, purchase_arrivals(lines), store, days)


def _merge_arrivals(
    spark: SparkSession, arrivals: DataFrame, store: str, days: list[dt.date]
) -> None:
    if not days:
        return
    first, last = min(days), max(days)
    pairs_path, pop_path = f"{store}/pairs", f"{store}/popularity"
    arriving = (
        arrivals.where(F.col("day").isin(days))
        .groupBy("product_id", "customer_id")
        .agg(F.min("day").alias("day"))
    )
    stored = _stored_pairs(spark, store).where(F.col("day") < F.lit(first))
    pair = ["product_id", "customer_id"]
    # Checkpointed, so that writing into the pair table never reads from it.
    arriving = materialize(arriving)
    if arriving.count() <= BROADCAST_PAIRS:
        # The stored pairs are scanned once against the broadcast arrivals,
        # without shuffling them; only pairs seen before come back.
        seen = stored.join(F.broadcast(arriving.select(*pair)), pair, "left_semi").select(*pair)
        new_pairs = materialize(arriving.join(F.broadcast(seen), pair, "left_anti"))
    else:
        new_pairs = materialize(arriving.join(stored, pair, "left_anti"))
    replaced = _stored_pairs(spark, store).where(F.col("day").isin(days)).select("product_id")
    affected = materialize(new_pairs.select("product_id").union(replaced).distinct())
    (
        new_pairs.select("product_id", "customer_id", "day")
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(pairs_path)
    )
    # Counted again from the stored pairs, so merging a day twice, or late, changes
    # nothing else; the other products keep what the newest snapshot has.
    counted = (
        _stored_pairs(spark, store)
        .join(affected, "product_id", "left_semi")
        .groupBy("product_id", "customer_id")
        .agg(F.min("day").alias("day"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("popularity"), F.max("day").alias("last_day"))
    )
    newest = max([last, *_snapshot_days(spark, store)])
    others = current_popularity(spark, store).join(affected, "product_id", "left_anti")
    # Stored before writing, as the newest snapshot can be the one that is replaced.
    snapshot = materialize(others.unionByName(counted))
    snapshot.write.mode("overwrite").parquet(f"{pop_path}/as_of={newest.isoformat()}")


def arrival_days(lines: DataFrame) -> list[dt.date]:
    """The distinct arrival days of ``lines``, in order (one row per day reaches the driver)."""
    return [r.day for r in arrival_day(lines).select("day").distinct().orderBy("day").collect()]


def merge_arrivals(
    spark: SparkSession, lines: DataFrame, store: str, days_per_merge: int = 1
) -> DataFrame:
    """Merge every arrival day of ``lines`` in order; returns the current table.

    ``days_per_merge`` consecutive days share one merge; the result does not
    depend on it.  The purchases are first written once as a table
    partitioned by arrival day, so each merge reads only its own days'
    partitions instead of the whole history.  Days that brought lines but
    no purchase are merged too (they add nothing).
    """
    if days_per_merge < 1:
        raise ValueError("days_per_merge must be at least 1")
    days = arrival_days(lines)
    staged_path = scratch_path(spark, "purchase-arrivals")
    # Rebalanced on day: one file per small day, a hot day split by AQE.
    purchase_arrivals(lines).hint("rebalance", "day").write.partitionBy("day").parquet(staged_path)
    staged = spark.read.schema(_PAIR_SCHEMA).parquet(staged_path)
    for i in range(0, len(days), days_per_merge):
        _merge_arrivals(spark, staged, store, days[i : i + days_per_merge])
    return current_popularity(spark, store)


def popularity_incremental_merge(
    spark: SparkSession, folder: str, store: str | None = None, days_per_merge: int = 31
) -> DataFrame:
    """Merge every arrival day of the ``invoice_lines`` table of ``folder`` into a store.

    Returns the stored table ``product_id, popularity, last_day``.
    """
    target = store or scratch_path(spark, "popularity-store")
    return merge_arrivals(spark, invoice_lines(spark, folder), target, days_per_merge)


POPULARITY_INCREMENTAL_MERGE_SQL = """
SELECT product_id, count(*) AS popularity, max(day) AS last_day FROM (
  SELECT product_id, customer_id, min(CAST(timezone('UTC', ingest_ts) AS DATE)) AS day
  FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL
  GROUP BY product_id, customer_id)
GROUP BY product_id
"""
