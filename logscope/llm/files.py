"""Files that tasks write and read themselves, in the shared folder."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

from logscope.sources.storage import run_folder


def mounted_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared folder, as a path that ``open`` takes on every machine.

    Only a shared folder that all machines mount will do; any other kind of
    store is an error.
    """
    place = urlparse(run_folder(spark, label))
    if place.scheme not in ("", "file"):
        raise ValueError(f"spark.checkpoint.dir must be a mounted folder for this job, not {place.scheme}:")
    return unquote(place.path)
