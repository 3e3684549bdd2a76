"""Readers and small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw web pages: page_id, url, html."""
    return read_table(spark, folder, "pages")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation items that training data must not contain: item_id, text."""
    return read_table(spark, folder, "benchmark")


def span_string(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; empty for no spans or null."""
    return F.coalesce(
        F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        ),
        F.lit(""),
    )


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind, 0 for null."""
    return F.coalesce(F.size(F.filter(spans, lambda s: s["kind"] == kind)), F.lit(0)).cast("long")
