import os
import tempfile
from contextlib import contextmanager

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lodestar.plans import feeds as feed_jobs
from lodestar.plans import words
from lodestar.sources.tables import corpus_lines, invoice_feed, point_feed
from lodestar.sources.text import read_text_lines
from tests.helpers import assert_same_rows


@contextmanager
def small_splits(spark, max_bytes=2048):
    """Force many input splits per file and many files per task."""
    keys = {
        "spark.sql.files.maxPartitionBytes": str(max_bytes),
        "spark.sql.files.openCostInBytes": "64",
    }
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def write_files(root, table: pd.DataFrame):
    """Write each file_name's values, in line_no order, as one text file."""
    for name, part in table.sort_values(["file_name", "line_no"]).groupby("file_name"):
        assert part["line_no"].tolist() == list(range(1, len(part) + 1))
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write("".join(v + "\n" for v in part["value"]))


def table_rows(df):
    return df.select("file_name", "line_no", "value").toPandas()


@pytest.mark.parametrize("table", [invoice_feed, point_feed])
def test_files_round_trip_to_the_feed_table(spark, sf001, table):
    expected = table_rows(table(spark, sf001))
    root = tempfile.mkdtemp(prefix="lodestar-text-")
    write_files(root, expected)
    with small_splits(spark):
        got = read_text_lines(spark, root, root=root)
        assert got.rdd.getNumPartitions() > 4
        actual = table_rows(got)
    assert_same_rows(actual, expected)


def test_odd_files(spark):
    root = tempfile.mkdtemp(prefix="lodestar-text-")
    files = {
        "a b/plus+sign.csv": "first\r\nsecond\n\n\nlast without newline",
        "blank-tail.csv": "x\n\n",
        "empty.csv": "",
        "only-cr.csv": "\r\n\r\n",
        "tabs.csv": "\tone\t\n  two  \n",
    }
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(text)
    with small_splits(spark, max_bytes=8):
        got = {(r.file_name, r.line_no): r.value for r in read_text_lines(spark, root, root=root).collect()}
    assert got == {
        ("a b/plus+sign.csv", 1): "first\r",
        ("a b/plus+sign.csv", 2): "second",
        ("a b/plus+sign.csv", 3): "",
        ("a b/plus+sign.csv", 4): "",
        ("a b/plus+sign.csv", 5): "last without newline",
        ("blank-tail.csv", 1): "x",
        ("blank-tail.csv", 2): "",
        ("only-cr.csv", 1): "\r",
        ("only-cr.csv", 2): "\r",
        ("tabs.csv", 1): "\tone\t",
        ("tabs.csv", 2): "  two  ",
    }


def test_report_job_on_files_equals_job_on_table(spark, sf001):
    root = tempfile.mkdtemp(prefix="lodestar-text-")
    write_files(root, table_rows(invoice_feed(spark, sf001)))
    with small_splits(spark, max_bytes=64 * 1024):
        from_files = feed_jobs.popularity_report_from_files(spark, root, h=10, partitions=4)
        files_report = from_files.report.toPandas()
    from_table = feed_jobs.run_popularity_report(spark, invoice_feed(spark, sf001), h=10)
    assert_same_rows(files_report, from_table.report.toPandas())
    assert (from_files.n_lines, from_files.n_pairs) == (from_table.n_lines, from_table.n_pairs)


def test_word_job_on_files_equals_job_on_table(spark, sf001):
    docs = corpus_lines(spark, sf001).orderBy("doc_id").toPandas()
    assert not docs["text"].str.contains("\n").any()
    root = tempfile.mkdtemp(prefix="lodestar-text-")
    lines = pd.DataFrame({"file_name": "corpus.txt", "line_no": range(1, len(docs) + 1),
                          "value": docs["text"]})
    write_files(root, lines)
    with small_splits(spark, max_bytes=64 * 1024):
        from_files = words.word_statistics_from_files(spark, root, partitions=4).toPandas()
    from_table = words.word_statistics_job(spark, sf001).toPandas()
    assert_same_rows(from_files, from_table)


def test_ingest_from_files_equals_ingest_from_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="lodestar-text-")
    write_files(os.path.join(root, "invoices"), table_rows(invoice_feed(spark, sf001)))
    write_files(os.path.join(root, "points"), table_rows(point_feed(spark, sf001)))
    out = tempfile.mkdtemp(prefix="lodestar-ingest-")
    with small_splits(spark, max_bytes=16 * 1024):
        inv = feed_jobs.ingest_invoice_files(
            spark, os.path.join(root, "invoices"), f"{out}/inv", f"{out}/inv-q")
        pts = feed_jobs.ingest_point_files(
            spark, os.path.join(root, "points"), f"{out}/pts", f"{out}/pts-q")
    pairs = [
        (inv.accepted_path, feed_jobs.invoice_feed_ingest(spark, sf001)),
        (inv.quarantine_path, feed_jobs.invoice_feed_quarantine(spark, sf001)),
        (pts.accepted_path, feed_jobs.point_feed_ingest(spark, sf001)),
        (pts.quarantine_path, feed_jobs.point_feed_quarantine(spark, sf001)),
    ]
    for path, expected in pairs:
        got = spark.read.parquet(path).select(*expected.columns)
        assert_same_rows(got.toPandas(), expected.toPandas())
