"""Counting token values above and below pivot strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logscope.operators.counting import count_around_pivot as count_pivot
from logscope.operators.counting import count_around_pivots as count_pivots
from logscope.sources.tables import read_table

DEFAULT_PIVOT = "f"
DEFAULT_PIVOTS = ("f", "a", "M", "5")


def count_around_pivot(spark: SparkSession, data_dir: str, pivot: str = DEFAULT_PIVOT) -> DataFrame:
    """One row: token values strictly above and strictly below ``pivot`` (UTF-8 byte order)."""
    return count_pivot(read_table(spark, data_dir, "tokens").select("value"), pivot)


COUNT_AROUND_PIVOT_SQL = (
    "SELECT count(*) FILTER (WHERE value > 'f') AS n_above, count(*) FILTER (WHERE value < 'f') AS n_below "
    "FROM tokens"
)


def count_around_pivots(
    spark: SparkSession, data_dir: str, pivots: Sequence[str] = DEFAULT_PIVOTS
) -> DataFrame:
    """One row per pivot with the values above and below it, all from one pass."""
    return count_pivots(read_table(spark, data_dir, "tokens").select("value"), pivots)


COUNT_AROUND_PIVOTS_SQL = (
    'SELECT p."pivot", count(t.value) FILTER (WHERE t.value > p."pivot") AS n_above, '
    'count(t.value) FILTER (WHERE t.value < p."pivot") AS n_below '
    "FROM (VALUES ('f'), ('a'), ('M'), ('5')) p(\"pivot\") LEFT JOIN tokens t ON true GROUP BY p.\"pivot\""
)
