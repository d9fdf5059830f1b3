"""Bounded-memory frequency summaries (Misra-Gries), merged across partitions.

Each task reads its partition as Arrow batches and keeps at most
``capacity`` counters: per batch it adds the batch's value counts, and when
more than ``capacity`` counters exist it subtracts the (capacity+1)-th
largest count from the largest ``capacity`` counters and drops the rest.
Summed over all tasks, a value's estimate never exceeds its true count and
falls short of it by at most N / (capacity + 1), N being the number of
non-null values. Only the per-task summaries (at most ``capacity`` rows
each) are shuffled; no value is ever counted exactly across the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.sources.storage import ensure_checkpoint_dir


def frequent_values(frame: DataFrame, column: str, capacity: int = 2000) -> DataFrame:
    """Estimated counts of the most frequent non-null values of ``column``.

    Returns ``value, est, total``: ``est`` is the summed lower-bound estimate
    of a tracked value and ``total`` the number of non-null values in the
    whole column (the same on every row), so callers can turn thresholds
    given as shares into counts.
    """
    value_type = frame.schema[column].dataType.simpleString()

    # Defined inside so that the task function is shipped by value and
    # needs nothing but pandas on the executors.
    def shrink(counts: pd.Series) -> pd.Series:
        if len(counts) <= capacity:
            return counts
        ordered = counts.sort_values(ascending=False, kind="stable")
        return ordered.iloc[:capacity] - ordered.iloc[capacity]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column].dropna()
            seen += len(values)
            if values.empty:
                continue
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > 2 * capacity:
                counts = shrink(counts)
        counts = shrink(counts)
        if len(counts):
            yield pd.DataFrame(
                {"value": counts.index, "est": counts.to_numpy(dtype="int64"), "seen": 0}
            )
        yield pd.DataFrame({"value": pd.Series([None], dtype=object), "est": [0], "seen": [seen]})

    summaries = frame.select(column).mapInPandas(
        summarize, f"value {value_type}, est long, seen long"
    )
    # The summaries feed both the merged estimates and the grand total;
    # checkpointing them (at most ``capacity`` rows per task) keeps the
    # input from being scanned and summarized twice.
    ensure_checkpoint_dir(frame.sparkSession)
    summaries = summaries.checkpoint(eager=True)
    merged = summaries.groupBy("value").agg(F.sum("est").alias("est"), F.sum("seen").alias("seen"))
    total = merged.agg(F.sum("seen").alias("total"))
    return merged.where(F.col("value").isNotNull()).drop("seen").crossJoin(F.broadcast(total))
