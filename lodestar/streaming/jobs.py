"""Streaming jobs: feed ingestion, popularity, word counts and pickup assignment.

Each job reads new files from a landing folder as a Structured Streaming
source (oldest files first), keeps its progress and operator state in a
checkpoint folder and writes every micro-batch exactly once (see
:mod:`lodestar.streaming.batches`).  Run a job again with the same
checkpoint and it resumes after the last committed batch.

No watermark is set: late rows count fully, as they would in a batch
recount, so the stateful jobs keep every key in state.  On a cluster the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``)
keeps that state on local disk instead of the executor heap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.operators import retail, words
from lodestar.operators.distance import literal_centers, nearest_of
from lodestar.sources import feeds
from lodestar.streaming.batches import (
    appended_table,
    compact_totals,
    latest_by_key,
    run_until_caught_up,
    write_batch,
)

FEED_SCHEMA = "file_name string, line_no int, value string"
INVOICE_LINE_SCHEMA = (
    "invoice_no string, product_id string, description string, quantity int, "
    "invoice_ts timestamp, unit_price double, customer_id bigint, country string, "
    "ingest_ts timestamp"
)
CORPUS_SCHEMA = "doc_id bigint, collection string, text string"
PICKUP_SCHEMA = (
    "pickup_id bigint, pickup_ts timestamp, lat double, lon double, base string, "
    "ingest_ts timestamp"
)
ACCEPTED_INVOICE_SCHEMA = (
    "file_name string, line_no int, invoice_no string, product_id string, "
    "description string, quantity int, invoice_ts timestamp, unit_price double, "
    "customer_id bigint, country string"
)
QUARANTINE_SCHEMA = "file_name string, line_no int, value string, reason string"
POPULARITY_SCHEMA = "product_id string, popularity bigint"
WORD_COUNT_SCHEMA = "word string, n bigint"
ASSIGNMENT_SCHEMA = "pickup_id bigint, center_id bigint, distance double"


def landing_stream(
    spark: SparkSession, landing: str, schema: str, files_per_batch: int = 1
) -> DataFrame:
    """New Parquet files of a landing folder as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def invoice_feed_stream_ingest(
    stream: DataFrame, accepted: str, quarantine: str, checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append accepted typed invoice rows and quarantined lines, batch by batch."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        classified = feeds.classify_invoice_lines(batch).persist()
        try:
            write_batch(feeds.accepted_invoice_lines(classified), accepted, batch_id)
            write_batch(feeds.rejected_lines(classified), quarantine, batch_id)
        finally:
            classified.unpersist()

    return run_until_caught_up(stream, on_batch, checkpoint, "append", trigger)


def ingested_invoices(spark: SparkSession, accepted: str) -> DataFrame:
    """The typed invoice table built by :func:`invoice_feed_stream_ingest`."""
    return appended_table(spark, accepted, ACCEPTED_INVOICE_SCHEMA)


def popularity_stream(
    stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep distinct buyers per product current while invoice lines arrive.

    Distinct (product, customer) purchase pairs are kept in state, so a
    re-sent line or a repeat purchase never counts twice; each batch writes
    the products whose popularity changed.
    """
    pairs = retail.project_product_customer(retail.purchases(stream)).dropDuplicates(
        ["product_id", "customer_id"]
    )
    counts = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("product_id", "popularity"), output, batch_id)

    return run_until_caught_up(counts, on_batch, checkpoint, "update", trigger)


def popularity_table(spark: SparkSession, output: str) -> DataFrame:
    """The current ``product_id, popularity`` table of :func:`popularity_stream`."""
    return latest_by_key(spark, output, POPULARITY_SCHEMA, ["product_id"])


def compact_popularity(spark: SparkSession, output: str) -> int | None:
    """Fold the popularity log into a snapshot; returns the last batch it covers."""
    return compact_totals(spark, output, POPULARITY_SCHEMA, ["product_id"])


def word_count_stream(
    stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep corpus word counts current while documents arrive."""
    counts = words.word_count(stream)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("word", "n"), output, batch_id)

    return run_until_caught_up(counts, on_batch, checkpoint, "update", trigger)


def word_count_table(spark: SparkSession, output: str) -> DataFrame:
    """The current ``word, n`` table of :func:`word_count_stream`."""
    return latest_by_key(spark, output, WORD_COUNT_SCHEMA, ["word"])


def compact_word_count(spark: SparkSession, output: str) -> int | None:
    """Fold the word count log into a snapshot; returns the last batch it covers."""
    return compact_totals(spark, output, WORD_COUNT_SCHEMA, ["word"])


def pickup_assignment_stream(
    stream: DataFrame,
    centers: Sequence[tuple[int, int, Sequence[float]]],
    assigned: str,
    set_aside: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Assign arriving pickups to the nearest of a few fixed centers.

    ``centers`` are ``(rank, pickup_id, [lat, lon])``; the lowest rank wins a
    distance tie.  Records with a null coordinate are set aside unchanged.
    """
    packed = literal_centers(centers)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        usable = batch.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        best = nearest_of(packed, F.array("lat", "lon"), 2)
        out = usable.select(
            "pickup_id", best.alias("_b")
        ).select("pickup_id", F.col("_b.i").alias("center_id"), F.col("_b.d").alias("distance"))
        write_batch(out, assigned, batch_id)
        write_batch(batch.where(F.col("lat").isNull() | F.col("lon").isNull()), set_aside, batch_id)

    return run_until_caught_up(stream, on_batch, checkpoint, "append", trigger)


def pickup_assignments(spark: SparkSession, assigned: str) -> DataFrame:
    """The assignment table built by :func:`pickup_assignment_stream`."""
    return appended_table(spark, assigned, ASSIGNMENT_SCHEMA)
