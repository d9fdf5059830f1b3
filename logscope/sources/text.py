"""Plain-text and inline sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, in a ``line STRING`` column.

    ``path`` may be a file, a folder or a glob; large files are split across
    tasks by the text source.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def scan_inline_rows(spark: SparkSession, values: Iterable[str | None], column: str = "value") -> DataFrame:
    """Turn a short literal list of strings into a one-column table.

    Meant for parameters and small fixtures; data of any size belongs in a
    table or file read by Spark.
    """
    schema = StructType([StructField(column, StringType(), True)])
    return spark.createDataFrame([(v,) for v in values], schema)
