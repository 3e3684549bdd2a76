"""Ranking helpers that stay distributed.

``top_n`` and ``top_n_per_group`` give ranked top-h rows.  Spark plans the
first as ``TakeOrderedAndProject`` (each task keeps h rows) and the second
with a partial ``WindowGroupLimit`` before the shuffle, so no task ever holds
more than h rows per group from any one upstream task.

``with_global_position`` numbers every row of an ordered result without the
single-partition window that ``row_number() OVER (ORDER BY ...)`` would need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_n(df: DataFrame, order: Sequence[Column], h: int, rank_col: str = "rank") -> DataFrame:
    """The first ``h`` rows of ``df`` in ``order``, numbered from 1.

    Ties at the cut are not extended; ``order`` should end in a unique key.
    """
    if h < 0:
        raise ValueError("h must be non-negative")
    head = df.orderBy(*order).limit(h)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    h: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``h`` rows of every group in ``order``, ranked from 1 per group."""
    if h < 0:
        raise ValueError("h must be non-negative")
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= h)
    )


def top_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    h: int,
    rank_col: str = "rank",
) -> DataFrame:
    """``top_n_per_group`` when there are group columns, else ``top_n``.

    With no groups a window would gather every row into one task, while
    ``top_n`` keeps h rows per task.
    """
    if group:
        return top_n_per_group(df, group, order, h, rank_col)
    return top_n(df, order, h, rank_col)


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position following ``order`` over the whole frame.

    The rows are range-partitioned on ``order`` and sorted within each
    partition; a row's position is the number of rows in earlier partitions
    plus its index in its own.  Only the per-partition counts (one row per
    partition) meet in a single task, and they are broadcast back.  The
    tagged rows are checkpointed so that the counts and the rows agree even
    if a task is retried.  ``order`` must be a total order (end in a key).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(n, 1), *order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.select(
        "*",
        F.shiftrightunsigned("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return out.select(
        (F.col("_offset") + F.col("_local") + 1).cast("int").alias(position_col), *cols
    )
