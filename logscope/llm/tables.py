"""Tables kept between the steps of a job, and joins that look at their size first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.sources.storage import run_folder

BROADCAST_ROWS = 500_000


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    The rows are computed once, later steps start from the files, and a lost
    executor costs only the tasks it was running.
    """
    spark = frame.sparkSession
    path = run_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def sized(frame: DataFrame, row_bytes: int = 64, lists: str | None = None) -> DataFrame:
    """Mark a stored table for broadcast if it is small, else leave it to be shuffled.

    ``row_bytes`` is the usual width of a row and the limit is 32 MB in all.
    Where rows hold lists, ``lists`` names that column, and each counted
    entry adds 32 bytes.
    """
    entries = F.coalesce(F.sum(F.size(lists)), F.lit(0)) if lists else F.lit(0)
    rows, held = frame.agg(F.count(F.lit(1)), entries).first()
    return F.broadcast(frame) if rows * row_bytes + held * 32 <= BROADCAST_ROWS * 64 else frame


def spare_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``frame`` has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def set_aside(frame: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns called like one of ``names``, and give the names to rename them back.

    An operator that adds columns of these names then leaves the frame's own alone.
    """
    taken = {name.lower() for name in names}
    back = {spare_name(frame, "_kept_" + name): name for name in frame.columns if name.lower() in taken}
    return frame.withColumnsRenamed({name: spare for spare, name in back.items()}), back
