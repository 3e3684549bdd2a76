"""One run of the popularity, word statistics and clustering jobs, phase by phase."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators.words import count_documents
from lodestar.plans import feeds, pickups, words
from lodestar.session import working_tables
from lodestar.sources import tables

SCHEMA = "job string, phase string, n_rows bigint, elapsed_ms bigint"

Phases = dict[str, tuple[int, float]]


def popularity_phases(spark: SparkSession, folder: str) -> Phases:
    """Rows and seconds of the popularity report job over ``invoice_feed``."""
    with working_tables(spark, "popularity"):
        run = feeds.run_popularity_report(spark, tables.invoice_feed(spark, folder))
        rows = {"read": run.n_lines, "pairs": run.n_pairs, "report": run.report.count()}
        return {phase: (n, run.times[phase]) for phase, n in rows.items()}


def word_phases(spark: SparkSession, folder: str) -> Phases:
    """Rows and seconds of the word statistics job over ``corpus_lines``."""
    with working_tables(spark, "words"):
        docs = tables.corpus_lines(spark, folder)
        started = time.perf_counter()
        n_docs = count_documents(docs).first().n_docs
        read = time.perf_counter()
        n_words = words.run_word_statistics(docs).first().n_words
        return {"read": (n_docs, read - started), "count": (n_words, time.perf_counter() - read)}


def clustering_phases(spark: SparkSession, folder: str) -> Phases:
    """Rows and seconds of the clustering job over ``pickups``."""
    with working_tables(spark, "clustering"):
        run = pickups.run_pickup_kcenter_job(spark, tables.pickups(spark, folder))
        report, times = run.report.first(), run.times
        return {
            "read": (report.n, times["load"]),
            "round_1": (run.coreset.count(), times["round1"]),
            "round_2": (report.n_centers, times["round2"]),
            "objective": (report.n, times["objective"]),
        }


def job_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """``job, phase, n_rows, elapsed_ms``: what each phase of the three jobs handled, and its time.

    Every job runs in full with its usual parameters, and its working tables are deleted
    when it ends, also after a failure.
    """
    jobs = {"popularity": popularity_phases, "words": word_phases, "clustering": clustering_phases}
    rows = [
        (job, phase, n, round(1000 * seconds))
        for job, run in jobs.items()
        for phase, (n, seconds) in run(spark, folder).items()
    ]
    return spark.createDataFrame(rows, SCHEMA)
