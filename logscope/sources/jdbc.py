"""SQL tables over JDBC: parallel id-range reads, appends and full rewrites.

The caller supplies the connection URL and its properties (user, password,
driver); nothing here holds connection details.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_id_range(
    spark: SparkSession,
    url: str,
    table: str,
    lower: int,
    upper: int,
    slices: int = 2,
    id_column: str = "id",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows of ``table`` with ``lower <= id_column <= upper``, read in parallel slices.

    Spark's JDBC reader uses its bounds only to cut the id range into
    ``slices`` queries (the first and last slices are open-ended), so the
    explicit ``between`` filter is what keeps rows outside the range out; it
    is pushed into each slice's WHERE clause. An empty range gives no rows.
    """
    if upper < lower:
        slices, upper = 1, lower
    frame = spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=lower,
        upperBound=upper + 1,
        numPartitions=max(1, slices),
        properties=dict(properties or {}),
    )
    return frame.where(F.col(id_column).between(lower, upper))


def append_rows(
    frame: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Insert the rows of ``frame`` into an existing table.

    Each task opens one connection and sends batched inserts. Columns the
    frame does not carry (such as a database-generated id) are left to the
    database. A rerun appends the rows again: delivery is at-least-once.
    """
    (
        frame.write.mode("append")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(properties or {}))
    )


def replace_rows(
    frame: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Replace the content of ``table`` with ``frame``, keeping its definition.

    Used to apply an upsert computed in Spark: the merged table is built as a
    DataFrame (one row per key) and written back with a truncating
    overwrite, so running the same merge twice leaves the same table.
    """
    (
        frame.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(properties or {}))
    )
