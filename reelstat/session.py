"""Session-level helpers: where jobs keep their intermediate and output folders,
and how they load the landed tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def shared_root(spark: SparkSession) -> str:
    """The folder for checkpoints and job outputs, which every machine must be able to reach.

    That is the one named in ``spark.checkpoint.dir``, else the one given to
    ``SparkContext.setCheckpointDir``. Without either, a local session gets a temporary folder
    and a cluster an error, since its machines would each write to their own disk.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="reelstat-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else ever writes into it."""
    return f"{shared_root(spark)}/reelstat/{job}/{uuid.uuid4().hex}"


def bound_text_batches(spark: SparkSession, size: str = "2m") -> None:
    """Hands rows to Python in batches of about ``size``, unless the session has a limit of its own.

    Spark otherwise counts rows only, 10,000 to a batch, so that the memory a task needs on both
    sides grows with the length of the texts.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, size)


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file``, ``folder``, or None if there is nothing at ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        return None
    return "folder" if files.getFileStatus(hadoop_path).isDirectory() else "file"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))
