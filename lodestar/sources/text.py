"""Read landing text files as numbered lines: ``file_name, line_no, value``.

This is the shape the feed parsers take, so the ingest, quarantine and
report jobs run the same on raw files as on feed tables.

Lines are split at ``\\n`` only: a carriage return before it stays in the
value, where the validation rules remove it.  Blank lines are lines.

Line numbers are computed without collecting anything and without a
per-file task: Spark splits big files into several input splits, and each
split's lines arrive in order within one task.  One pass counts the lines of
every split (one small row per split); a window over each file's splits,
ordered by their byte offset, turns the counts into the number of lines
before each split; a join then numbers every line.  The split table has one
row per input split (about one per ``spark.sql.files.maxPartitionBytes`` of
text), so it is broadcast only when its row count is within a fixed budget,
and shuffle-joined otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.session import bounded_broadcast, store

# Split rows are about 100 bytes; 500,000 of them stay well under 64 MB.
MAX_BROADCAST_SPLITS = 500_000


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the file system writes it in file metadata (scheme, no encoding)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def _file_name(spark: SparkSession, encoded: F.Column, root: str | None) -> F.Column:
    # Paths are URI-encoded; a literal "+" must survive the form decoding.
    path = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    if not root:
        return path
    prefix = _qualified(spark, root) + "/"
    return F.when(
        F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)
    ).otherwise(path)


def read_text_lines(spark: SparkSession, path: str | list[str], root: str | None = None
                    ) -> DataFrame:
    """Every line of the text files at ``path`` as ``file_name, line_no, value``.

    ``line_no`` starts at 1 in each file.  ``file_name`` is the file's path,
    made relative to ``root`` when given (so files read from
    ``<root>/landing/a.csv`` are named ``landing/a.csv``).  Directories are
    read recursively.
    """
    # Stored once: a second scan of the files could be split in other places.
    raw = store(
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_row"),
            "value",
        ),
        "text-lines",
    )
    splits = raw.groupBy("_path", "_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    by_file = Window.partitionBy("_path").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    splits = splits.select(
        "_path",
        "_start",
        "_first",
        (F.sum("_lines").over(by_file) - F.col("_lines")).alias("_before"),
    )
    splits, _ = bounded_broadcast(splits, MAX_BROADCAST_SPLITS)
    numbered = raw.join(splits, ["_path", "_start"])
    return numbered.select(
        _file_name(spark, F.col("_path"), root).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        "value",
    )
