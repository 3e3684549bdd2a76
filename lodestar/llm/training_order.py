"""Token sequences in a random training order, stored in shards of fixed stride.

Sequences are numbered without gaps, and a keyed Feistel network turns numbers into
slots: it permutes a power of four, and a number that lands beyond the last
sequence walks on through the network until it does not.  So every task finds the
global slot of its sequences on its own, and the order can be had again from the
key.  Shards are ranges of slots.  In a shard's data, sequence ``i`` starts at byte
``i * stride``, so a reader can resume at any slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestar.llm import byte_bpe
from lodestar.llm.shingles import mix
from lodestar.llm.tables import documents
from lodestar.session import store

ROUNDS = 4
#: Groups in which documents are numbered; each is sorted in one task.
GROUPS = 4096
#: Token ids below this can be moved as 16-bit integers.
SHORT_IDS = 2**16


def _repacked(packed: bytes, old: str, new: str) -> bytes:
    """Packed integers of type ``old`` as packed integers of type ``new``."""
    return np.frombuffer(packed, old).astype(new).tobytes()


@F.pandas_udf(T.BinaryType())
def _shortened(ids: pd.Series) -> pd.Series:
    return pd.Series([_repacked(x, "<u4", "<u2") for x in ids], dtype=object)


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each number below ``count``; different numbers have different slots."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64(2**half - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([key], np.int64).view(np.uint64)))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        return (left << np.uint64(half)) | right

    slots = network(numbers.astype(np.uint64))
    while (beyond := slots >= count).any():
        slots[beyond] = network(slots[beyond])
    return slots.astype(np.int64)


def cut_sequences(
    encoded: DataFrame,
    stride: int,
    padding: bytes = b"\0",
    key: str = "doc_id",
    ids: str = "ids",
    short: bool = False,
) -> DataFrame:
    """``key, part, number, data``: each row's packed ids in parts of ``stride`` bytes.

    The last part is filled up with ``padding``.  Numbers run from 0 without gaps,
    in an order that depends on keys and ids alone.  Null and empty ids have no part.
    With ``short``, ids and padding are 32-bit integers below ``SHORT_IDS``, and ``data``
    has them as 16-bit ones, so that half the bytes are moved.
    """
    if stride % len(padding):
        raise ValueError("the stride must be a multiple of the padding's length")
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).cast("binary").alias("ids")).where(
        F.octet_length("ids") > 0
    )
    rows = rows.withColumn("name", F.xxhash64("key", "ids")).withColumns(
        {
            "parts": F.ceil(F.octet_length("ids") / stride).cast("long"),
            "group": F.pmod("name", F.lit(GROUPS)).cast("int"),
        }
    )
    totals = rows.groupBy("group").agg(F.sum("parts").alias("total"))
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = totals.select("group", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    in_group = (
        Window.partitionBy("group").orderBy("name", "key").rowsBetween(Window.unboundedPreceding, -1)
    )
    if short:
        rows = rows.withColumn("ids", _shortened("ids"))
        stride, padding = stride // 2, _repacked(padding, "<u4", "<u2")
    placed = rows.withColumn("at", F.coalesce(F.sum("parts").over(in_group), F.lit(0))).join(
        F.broadcast(first), "group"  # at most GROUPS rows
    )
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    filling = F.lit(padding * (stride // len(padding)))
    data = F.substring("ids", (F.col("part") * stride + 1).cast("int"), F.lit(stride))
    return placed.select("key", "ids", "first", "at", part).select(
        F.col("key").alias(key),
        "part",
        (F.col("first") + F.col("at") + F.col("part")).alias("number"),
        F.substring(F.concat(data, filling), 1, stride).alias("data"),
    )


def write_order(
    sequences: DataFrame, count: int, seed: int, per_shard: int, key: str = "doc_id", short: bool = False
) -> DataFrame:
    """``shard, first_slot, keys, data``: the sequences of each range of ``per_shard`` slots.

    ``sequences`` has key, number (0 to ``count`` - 1, each once) and data of one
    length.  ``keys`` names the row that each sequence comes from.  ``short`` data is
    turned back into 32-bit integers once it has reached its shard.
    """

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    placed = sequences.withColumn("slot", slot("number")).withColumn(
        "shard", F.floor(F.col("slot") / per_shard)
    )

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("slot")
        data = b"".join(rows["data"].to_pylist())
        keys = rows["key"].combine_chunks()
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "first_slot": rows["slot"][:1],
                "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
                "data": [_repacked(data, "<u2", "<u4") if short else data],
            }
        )

    schema = T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("first_slot", T.LongType()),
            T.StructField("keys", T.ArrayType(sequences.schema[key].dataType)),
            T.StructField("data", T.BinaryType()),
        ]
    )
    rows = placed.select("shard", "slot", F.col(key).alias("key"), "data")
    return rows.repartitionByRange("shard").groupBy("shard").applyInArrow(join, schema)


def read_from(shards: DataFrame, slot: int, stride: int) -> DataFrame:
    """``slot, key, data`` of every sequence from ``slot`` on; earlier shards are skipped."""
    rows = shards.where(F.col("first_slot") + F.size("keys") > slot)
    each = rows.select("first_slot", "data", F.posexplode("keys").alias("at", "key"))
    data = F.substring("data", F.col("at") * stride + 1, F.lit(stride))
    return each.select((F.col("first_slot") + F.col("at")).alias("slot"), "key", data.alias("data")).where(
        F.col("slot") >= slot
    )


def shuffled_tokens(
    spark: SparkSession,
    folder: str,
    stride: int = 2048,
    per_shard: int = 1024,
    seed: int = 1,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """The packed token ids of all documents, in training order.

    The last sequence of a document is filled up with the first id that no token has.
    """
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path(tokenizer_dir))
    docs = documents(spark, folder).select("doc_id", "text")
    # Stored, as the ids are read several times and encoding is the dearest step.
    encoded = store(byte_bpe.encode(docs, ranks).select("doc_id", "ids"), "token-ids", "zstd")
    count = encoded.agg(F.sum(F.ceil(F.octet_length("ids") / stride))).first()[0] or 0
    unused = max(ranks.values()) + 1
    short = unused < SHORT_IDS
    sequences = cut_sequences(encoded, stride, np.array([unused], "<u4").tobytes(), short=short)
    return write_order(sequences, count, seed, per_shard, short=short)
