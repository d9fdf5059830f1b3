"""Counting values around pivot strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_around_pivot(values: DataFrame, pivot: str, column: str = "value") -> DataFrame:
    """One row ``n_above, n_below`` for values strictly above / below ``pivot``.

    Strings compare by UTF-8 bytes. Equal values and NULLs count on neither
    side, and an empty table gives 0 and 0 (``count_if``, unlike a
    conditional ``sum``, is never NULL). One pass with map-side partial counts.
    """
    v = F.col(column)
    return values.agg(
        F.count_if(v > F.lit(pivot)).cast("long").alias("n_above"),
        F.count_if(v < F.lit(pivot)).cast("long").alias("n_below"),
    )


def count_around_pivots(values: DataFrame, pivots: Sequence[str], column: str = "value") -> DataFrame:
    """One row ``pivot, n_above, n_below`` per pivot, from a single pass over the values."""
    v = F.col(column)
    aggs = []
    for i, pivot in enumerate(pivots):
        aggs.append(F.count_if(v > F.lit(pivot)).cast("long").alias(f"a{i}"))
        aggs.append(F.count_if(v < F.lit(pivot)).cast("long").alias(f"b{i}"))
    wide = values.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("pivot"),
                F.col(f"a{i}").alias("n_above"),
                F.col(f"b{i}").alias("n_below"),
            )
            for i, p in enumerate(pivots)
        ]
    )
    return wide.select(F.inline(rows))
