"""Ingest jobs for the raw invoice and point feeds, and the popularity report job.

Ingest jobs write two Parquet tables, the accepted typed rows and the
quarantined lines with their reason, and return the accepted rows.  The
quarantine queries return the rejected lines.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import retail
from lodestar.session import materialize, scratch_path
from lodestar.sources import feeds
from lodestar.sources.feeds import IngestResult
from lodestar.sources.tables import invoice_feed, point_feed
from lodestar.sources.text import read_text_lines

log = logging.getLogger(__name__)


def invoice_feed_ingest(
    spark: SparkSession,
    folder: str,
    accepted_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Typed invoice rows of the accepted feed lines; rejected lines go to quarantine."""
    classified = feeds.classify_invoice_lines(invoice_feed(spark, folder))
    accepted = feeds.accepted_invoice_lines(classified)
    result = feeds.write_ingest(
        classified,
        accepted,
        accepted_path or scratch_path(spark, "invoices"),
        quarantine_path or scratch_path(spark, "invoice-quarantine"),
    )
    return spark.read.parquet(result.accepted_path)


def invoice_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected invoice feed lines with the first rule each breaks."""
    return feeds.rejected_lines(feeds.classify_invoice_lines(invoice_feed(spark, folder)))


# The invoice validation rules in SQL: one trailing carriage return removed,
# every comma splits, and the first broken rule is the reason.
CLASSIFIED_INVOICES_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM invoice_feed),
parts AS (
  SELECT *, string_split(line, ',') AS f FROM lines),
classified AS (
  SELECT *,
    CASE
      WHEN line = '' THEN 'blank'
      WHEN len(f) <> 8 THEN 'field_count'
      WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
            AND regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND TRY_CAST(f[6] AS DOUBLE) IS NOT NULL
            AND (f[7] = '' OR (regexp_full_match(f[7], '[+-]?[0-9]+')
                               AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL))) THEN 'bad_number'
      WHEN NOT (regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND TRY_STRPTIME(f[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time'
    END AS reason
  FROM parts),
accepted AS (
  SELECT file_name, line_no,
         f[1] AS invoice_no, f[2] AS product_id, nullif(f[3], '') AS description,
         CAST(f[4] AS INTEGER) AS quantity,
         timezone('UTC', STRPTIME(f[5], '%Y-%m-%d %H:%M:%S')) AS invoice_ts,
         CAST(f[6] AS DOUBLE) AS unit_price,
         CAST(nullif(f[7], '') AS BIGINT) AS customer_id, nullif(f[8], '') AS country
  FROM classified WHERE reason IS NULL)
"""

INVOICE_FEED_INGEST_SQL = CLASSIFIED_INVOICES_SQL + """
SELECT * FROM accepted
"""

INVOICE_FEED_QUARANTINE_SQL = CLASSIFIED_INVOICES_SQL + """
SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL
"""


def point_feed_ingest(
    spark: SparkSession,
    folder: str,
    dim: int = 2,
    accepted_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Coordinates of the well-formed point lines; the rest go to quarantine."""
    classified = feeds.classify_point_lines(point_feed(spark, folder), dim)
    result = feeds.write_ingest(
        classified,
        feeds.accepted_points(classified),
        accepted_path or scratch_path(spark, "points"),
        quarantine_path or scratch_path(spark, "point-quarantine"),
    )
    return spark.read.parquet(result.accepted_path)


def point_feed_quarantine(spark: SparkSession, folder: str, dim: int = 2) -> DataFrame:
    """Rejected point lines with the first rule each breaks."""
    return feeds.rejected_lines(feeds.classify_point_lines(point_feed(spark, folder), dim))


# The point validation rules in SQL for two-dimensional points: spaces around
# a field are removed, and every field must be a finite decimal number.
CLASSIFIED_POINTS_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM point_feed),
parts AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f FROM lines),
classified AS (
  SELECT *,
    CASE
      WHEN trim(line, ' ') = '' THEN 'blank'
      WHEN len(f) <> 2 THEN 'field_count'
      WHEN NOT list_bool_and(list_transform(f, lambda x:
             regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(x AS DOUBLE)))) THEN 'bad_number'
    END AS reason
  FROM parts)
"""

POINT_FEED_INGEST_SQL = CLASSIFIED_POINTS_SQL + """
SELECT file_name, line_no, list_transform(f, lambda x: CAST(x AS DOUBLE)) AS coords
FROM classified WHERE reason IS NULL
"""

POINT_FEED_QUARANTINE_SQL = CLASSIFIED_POINTS_SQL + """
SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL
"""


@dataclass
class PopularityReport:
    """Outputs of the popularity report job."""

    report: DataFrame
    n_lines: int
    n_pairs: int
    report_path: str
    quarantine_path: str
    times: dict[str, float] = field(default_factory=dict)


def run_popularity_report(
    spark: SparkSession,
    lines: DataFrame,
    h: int = 10,
    country: str = retail.ALL_COUNTRIES,
    partitions: int | None = None,
    output: str | None = None,
) -> PopularityReport:
    """The whole product popularity job over raw invoice lines.

    ``lines`` has the feed shape ``file_name, line_no, value``: a feed table,
    or landing files read by :func:`lodestar.sources.text.read_text_lines`.

    Counts every line read (blank ones included), quarantines rejected
    lines, counts distinct product-customer pairs among purchases, writes the
    report as text lines and returns ``rank, product_id, popularity``: the h
    most popular products, or with h = 0 every product in product_id order.
    ``partitions`` (K) spreads the lines over that many tasks before
    parsing; it changes only parallelism.
    """
    if h < 0:
        raise ValueError("h must be non-negative")
    started = time.perf_counter()
    out = output or scratch_path(spark, "popularity-job")
    if partitions:
        lines = lines.repartition(partitions)
    classified = materialize(feeds.classify_invoice_lines(lines))
    n_lines = classified.count()
    feeds.rejected_lines(classified).write.mode("overwrite").parquet(f"{out}/quarantine")
    read = time.perf_counter()
    accepted = feeds.accepted_invoice_lines(classified)
    pairs = materialize(retail.product_customer_pairs(accepted, country))
    n_pairs = pairs.count()
    paired = time.perf_counter()
    pop = retail.popularity_from_pairs(pairs)
    if h > 0:
        report = retail.top_products(pop, h)
    else:
        report = retail.popularity_listing(pop).select(
            F.col("position").alias("rank"), "product_id", "popularity"
        )
    report = materialize(report)
    text = report.select(
        F.col("rank").alias("position"),
        F.format_string("Product %s, with popularity %d", "product_id", "popularity").alias("line"),
    )
    retail.write_report(text, f"{out}/report")
    log.info("popularity job: %d lines read, %d distinct pairs", n_lines, n_pairs)
    times = {"read": read - started, "pairs": paired - read, "report": time.perf_counter() - paired}
    return PopularityReport(report, n_lines, n_pairs, f"{out}/report", f"{out}/quarantine", times)


def popularity_report_job(
    spark: SparkSession,
    folder: str,
    h: int = 10,
    country: str = retail.ALL_COUNTRIES,
    partitions: int | None = None,
) -> DataFrame:
    """The popularity report job over the ``invoice_feed`` table of ``folder``."""
    job = run_popularity_report(spark, invoice_feed(spark, folder), h, country, partitions)
    return job.report


def popularity_report_listing_job(
    spark: SparkSession, folder: str, country: str = retail.ALL_COUNTRIES, partitions: int | None = None
) -> DataFrame:
    """The popularity report job with h = 0: every product, in product_id order."""
    return popularity_report_job(spark, folder, 0, country, partitions)


POPULARITY_REPORT_LISTING_JOB_SQL = CLASSIFIED_INVOICES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS rank, product_id, popularity
FROM (SELECT product_id, count(*) AS popularity
      FROM (SELECT DISTINCT product_id, customer_id FROM accepted
            WHERE quantity > 0 AND customer_id IS NOT NULL)
      GROUP BY product_id)
"""


def popularity_report_from_files(
    spark: SparkSession,
    path: str,
    h: int = 10,
    country: str = retail.ALL_COUNTRIES,
    partitions: int | None = None,
    output: str | None = None,
) -> PopularityReport:
    """The popularity report job over landing text files (a file, folder or glob)."""
    return run_popularity_report(
        spark, read_text_lines(spark, path, root=path), h, country, partitions, output
    )


def ingest_invoice_files(
    spark: SparkSession, path: str, accepted_path: str, quarantine_path: str
) -> IngestResult:
    """Parse landing invoice files into a typed table and a quarantine table."""
    classified = feeds.classify_invoice_lines(read_text_lines(spark, path, root=path))
    return feeds.write_ingest(
        classified, feeds.accepted_invoice_lines(classified), accepted_path, quarantine_path
    )


def ingest_point_files(
    spark: SparkSession, path: str, accepted_path: str, quarantine_path: str, dim: int = 2
) -> IngestResult:
    """Parse landing point files into a coordinates table and a quarantine table."""
    classified = feeds.classify_point_lines(read_text_lines(spark, path, root=path), dim)
    return feeds.write_ingest(
        classified, feeds.accepted_points(classified), accepted_path, quarantine_path
    )


POPULARITY_REPORT_JOB_SQL = CLASSIFIED_INVOICES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM (SELECT product_id, count(*) AS popularity
      FROM (SELECT DISTINCT product_id, customer_id FROM accepted
            WHERE quantity > 0 AND customer_id IS NOT NULL)
      GROUP BY product_id)
ORDER BY popularity DESC, product_id
LIMIT 10
"""
