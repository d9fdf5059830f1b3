"""Sorting, numbering and top-N selection.

Ties are never left to chance: callers pass a complete ordering (the
remaining key columns break ties, ascending), so every result is
deterministic. Strings compare by UTF-8 bytes, Spark's default collation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.sources.storage import ensure_checkpoint_dir


def number_rows(frame: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Sort ``frame`` by ``order`` and number the rows 1..n in that order.

    A window without a partition would pull every row into one task. This
    instead sorts with a range-partitioned shuffle, tags each row with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index within the partition in the low bits), and cuts the lineage with a
    reliable checkpoint so the tags are fixed. A table of per-partition row
    counts, one row per partition, gives each partition's offset; it is
    bounded by the partition count, so broadcasting it is safe.
    """
    spark = frame.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = frame.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright("_row_tag", 33)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_row_tag") - F.shiftleft(F.col("_part"), 33)
    return numbered.withColumn(name, (F.col("_offset") + local + 1).cast("long")).drop(
        "_row_tag", "_part", "_offset"
    )


def add_running_total(frame: DataFrame, value: str, name: str, block_rows: int = 100_000) -> DataFrame:
    """Add the sum of ``value`` over all rows with a smaller ``position`` (see :func:`number_rows`) as ``name``.

    Positions are cut into blocks of ``block_rows``. Each block is summed by
    itself and starts from the total of the blocks before it, of which there
    is one row per ``block_rows`` rows of the table.
    """
    blocked = frame.withColumn("_block", F.floor((F.col("position") - 1) / block_rows))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy("_block").agg(F.sum(value).alias("_sum"))
    starts = starts.select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return blocked.join(starts, "_block").withColumn(name, total).drop("_block", "_start")


def top_k(frame: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k.

    Planned as a ``TakeOrderedAndProject``: each task keeps its own k best
    rows and only those meet in the final merge, so the single numbering
    window at the end sees at most k rows.
    """
    best = frame.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_n_per_group(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    name: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered in ``name``.

    With ``ties`` the number is ``rank()`` (1 + rows strictly better), so
    rows tied at the cut are all kept. Spark plans the filter on a literal
    ``n`` with a group limit before and after the shuffle, so a very large
    group sends at most ``n`` rows per task across the network.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    numbering = F.rank() if ties else F.row_number()
    ranked = frame.withColumn(name, numbering.over(window).cast("long"))
    return ranked.where(F.col(name) <= n)
