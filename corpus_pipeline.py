"""From raw documents to token ids, in stages that each pass on what they keep.

``STAGES`` lists the stages in order.  Each takes the session, the documents that
the stage before it kept and the folder of the other tables, and returns a
DataFrame.  ``run`` writes every stage's result as Parquet and reads it back, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import byte_bpe, decontamination, near_duplicates, quality, secrets
from lodestar.llm.tables import benchmark, documents
from lodestar.session import store


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no evaluation item."""
    return decontamination.drop_contaminated(docs, benchmark(spark, folder))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each credential and ``n_chars`` up to date."""
    redacted = secrets.redact_secrets(docs, secrets.learn_formats(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of every document, and their number."""
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    encoded = byte_bpe.encode(docs, ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
