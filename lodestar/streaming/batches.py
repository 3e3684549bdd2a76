"""Exactly-once output for micro-batch streams.

Every micro-batch is written by ``foreachBatch`` into its own folder
``batch=<id>`` with overwrite.  If a query stops after writing a batch but
before committing it, the restarted query replays that batch from the same
offsets and the same state version and overwrites the folder with the same
rows, so no row is lost or doubled.  Progress (offsets and operator state)
lives in the query's checkpoint folder.

Tables of running totals are kept as a log: each batch writes the keys it
updated with their new totals, and the current table takes, for every key,
the row of the latest batch.  A batch's write is proportional to what it
changed, not to the size of the table.  :func:`compact_totals` folds the log
up to its latest batch into one snapshot beside it (``<path>-compacted``,
``upto=<id>``); readers then combine the newest snapshot with the batches
after it only, so reading stays proportional to the table plus the recent
batches however long the stream has run.  Compaction deletes nothing, and
running it again rewrites the same snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lodestar.session import list_partition_values

BATCH_COLUMN = "batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch=<batch_id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch` under ``path``, with ``batch``."""
    if not list_partition_values(spark, path, BATCH_COLUMN):
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path)


def appended_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows appended by every batch, without the batch column."""
    return read_batches(spark, path, schema).drop(BATCH_COLUMN)


def compacted_path(path: str) -> str:
    """Where :func:`compact_totals` keeps the snapshots of the log at ``path``."""
    return f"{path.rstrip('/')}-compacted"


def _newest_snapshot(spark: SparkSession, path: str) -> int | None:
    values = list_partition_values(spark, compacted_path(path), "upto")
    return max((int(v) for v in values), default=None)


def _totals_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest snapshot (tagged with its batch id) and the log rows after it."""
    log = read_batches(spark, path, schema)
    upto = _newest_snapshot(spark, path)
    if upto is None:
        return log
    snapshot = spark.read.schema(schema).parquet(f"{compacted_path(path)}/upto={upto}")
    return log.where(F.col(BATCH_COLUMN) > F.lit(upto)).unionByName(
        snapshot.withColumn(BATCH_COLUMN, F.lit(upto).cast("bigint"))
    )


def latest_by_key(spark: SparkSession, path: str, schema: str, key: Sequence[str]) -> DataFrame:
    """The current totals table: for each key, its row from the latest batch."""
    log = _totals_log(spark, path, schema)
    cols = [c for c in log.columns if c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*[c for c in cols if c not in key]), BATCH_COLUMN)
    return log.groupBy(*key).agg(latest.alias("_v")).select(*key, "_v.*").select(*cols)


def compact_totals(
    spark: SparkSession, path: str, schema: str, key: Sequence[str]
) -> int | None:
    """Write the current totals as a snapshot at the latest batch; returns its id.

    Safe to run while the stream is stopped or between its batches: the
    snapshot covers exactly the batches up to the id it is named by.
    """
    batches = [int(v) for v in list_partition_values(spark, path, BATCH_COLUMN)]
    if not batches:
        return None
    upto = max(batches)
    log = _totals_log(spark, path, schema).where(F.col(BATCH_COLUMN) <= F.lit(upto))
    cols = [c for c in log.columns if c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*[c for c in cols if c not in key]), BATCH_COLUMN)
    table = log.groupBy(*key).agg(latest.alias("_v")).select(*key, "_v.*").select(*cols)
    table.write.mode("overwrite").parquet(f"{compacted_path(path)}/upto={upto}")
    return upto


def run_until_caught_up(
    source: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query; with the default trigger, process what is
    available and stop.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for instance
    ``{"processingTime": "1 minute"}`` for a query that keeps running).
    """
    writer = (
        source.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    if not trigger:
        query.awaitTermination()
    return query
