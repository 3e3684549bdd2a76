"""Session-level helpers: the shared scratch folder and small-table handling."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the directory set on
    the SparkContext).  Jobs that write intermediate tables or streaming
    progress put them below this folder, so that every executor sees them and
    they survive the loss of any executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; a fresh
        # folder on this machine serves the same purpose there.
        local_dir = tempfile.mkdtemp(prefix="lodestar-checkpoints-")
        spark.sparkContext.setCheckpointDir(local_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext use ``spark.checkpoint.dir`` for ``checkpoint()``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


#: The folder of the job that runs, if it owns its working tables.
_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name, unique to this call.

    It lies in the folder of the running job (:func:`working_tables`), else below the
    checkpoint root.
    """
    parent = _job_folder.get() or f"{checkpoint_root(spark)}/lodestar"
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def working_tables(spark: SparkSession, job: str) -> Iterator[None]:
    """Keep all working tables of a job in one new folder and delete it at the end.

    The folder goes whether the job succeeds or fails.  DataFrames that read its tables are
    of no use afterwards, so a job takes its results, or writes them elsewhere, before it
    leaves the block.
    """
    fs, folder = _fs(spark, scratch_path(spark, job))
    fs.mkdirs(folder)
    before = _job_folder.set(str(folder))
    try:
        yield
    finally:
        _job_folder.reset(before)
        fs.delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Used for intermediate results that are read more than once, or whose
    recomputation after an executor loss would repeat a long lineage.  A job that owns its
    working tables gets a Parquet table instead, which is deleted with the others.
    """
    if _job_folder.get():
        return store(df, "table")
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Like :func:`materialize` this cuts the lineage, but the result's size
    estimate is the size of the written files.  Iterative jobs use it for
    state that is joined again in every pass: a checkpoint keeps the size
    estimate of the plan it came from, and joins multiply estimates, so in a
    loop they would grow without bound and slow down planning.  ``compression`` is the
    session's unless given.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, int]:
    """Materialize a small side and broadcast it only when its size is proven.

    Returns the (checkpointed) frame, hinted for broadcast when it holds at
    most ``max_rows`` rows, else unhinted so that Spark shuffles both sides,
    together with its row count.
    """
    fixed = materialize(df)
    n = fixed.count()
    if n <= max_rows:
        return F.broadcast(fixed), n
    return fixed, n


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_partition_values(spark: SparkSession, path: str, key: str) -> list[str]:
    """Values of the ``key=value`` partition folders directly under ``path``, sorted."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    prefix = f"{key}="
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n[len(prefix):] for n in names if n.startswith(prefix))
