"""Shared work folders for written tables, streaming progress and checkpoints.

Jobs that write tables or keep streaming progress put them under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
sees them and a lost executor loses nothing. The setting is read from the
session; only when it is unset on a local master does this module pick a
fresh temporary folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the master is local, a new temporary folder is
    created, registered as the checkpoint folder and returned. On a cluster
    an unset value is an error, since a machine-local folder would not be
    visible to the executors.
    """
    folder = spark.conf.get(_CHECKPOINT_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; name a shared folder visible to all executors"
        )
    folder = tempfile.mkdtemp(prefix="logscope-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/checkpoints")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/logscope/{label}/{uuid.uuid4().hex}"


def _listing(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``, none if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []


def read_existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    if not any(name[0] not in "_." for name in _listing(spark, path)):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_newest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version that :func:`write_version` left under ``path``, or None."""
    for name in sorted(_versions(spark, path), reverse=True):
        if "_SUCCESS" in _listing(spark, f"{path}/{name}"):
            return spark.read.parquet(f"{path}/{name}")
    return None


def write_version(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as a new version under ``path`` and read it back.

    Earlier versions stay as they are, so a write that fails part-way leaves
    the newest complete one in force.
    """
    spark = frame.sparkSession
    last = max(_versions(spark, path), default="version-00000000")
    target = f"{path}/version-{int(last[-8:]) + 1:08d}"
    frame.write.parquet(target)
    return spark.read.parquet(target)


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in _listing(spark, path) if name.startswith("version-")]
