"""Readers for the Parquet tables the jobs consume.

Each table lives at ``<folder>/<name>.parquet``.  Readers return lazy
DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered invoice lines: invoice_no, product_id, description, quantity,
    invoice_ts, unit_price, customer_id, country, ingest_ts."""
    return read_table(spark, folder, "invoice_lines")


def invoice_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice file lines: file_name, line_no, value."""
    return read_table(spark, folder, "invoice_feed")


def corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text documents, one per line: doc_id, collection, text."""
    return read_table(spark, folder, "corpus_lines")


def pickups(spark: SparkSession, folder: str) -> DataFrame:
    """Ride pickups: pickup_id, pickup_ts, lat, lon, base, ingest_ts."""
    return read_table(spark, folder, "pickups")


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points: point_id, set_id, coords."""
    return read_table(spark, folder, "points")


def point_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Point collections: set_id, set_name, dim, description."""
    return read_table(spark, folder, "point_sets")


def point_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw point file lines: file_name, line_no, value."""
    return read_table(spark, folder, "point_feed")
