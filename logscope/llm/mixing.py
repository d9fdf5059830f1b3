"""Mixing of sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.llm.tables import sized, spare_name, stored
from logscope.llm.words import WORD_PATTERN
from logscope.sources.tables import read_table

DRAWS = 32


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words to take from each source, added as ``target`` to ``(source, source_size)``.

    Sources in code point order, null last, get the ``weights`` in turn, again
    and again. They share ``total`` times all words by weight. A source gives
    at most ``most`` times its words; what it can't give is shared among the
    others by weight. Sorted by how early they reach that limit, sources need
    only running sums to find the common factor that makes the targets add up.
    The one-task windows see one row a source.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("_full_at", "_place").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    left = F.lit(total) * F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    waiting = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("_place", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_factor", left / waiting)
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_factor").over(every)))
        .select("source", "source_size", "target")
    )


def document_copies(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """How often each document enters a mix of its sources.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Adds ``size`` (words;
    none for a null text), ``source_size``, ``target`` (see ``source_targets``)
    and ``copies``; columns that have these names are replaced. A source is
    repeated at the rate target / size: each document the whole number of
    times, and once more with the remaining fraction as its chance. The chance
    is drawn from a hash of id and text, so reruns agree. Of ``DRAWS`` such
    draws each source uses the one whose words come nearest to its target,
    so that a few long documents can't lead a small source astray.
    """
    rows = documents.drop("size", "source_size", "target", "copies")
    counted = rows.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"))
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    key, draw = spare_name(rows, "_source"), spare_name(rows, "_draw")
    targets = stored(source_targets(sizes, weights, total, most).withColumnRenamed("source", key), "targets")
    own_source = F.col("source").eqNullSafe(F.col(key))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    digest = F.xxhash64(F.lit(seed), "doc_id", "text")

    def copies(number: Column) -> Column:
        chance = F.pmod(F.xxhash64(number, digest), F.lit(1 << 32)) / float(1 << 32)
        return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")

    misses = F.array(*(F.abs(F.sum(F.col("size") * copies(F.lit(n))) - F.first("target")) for n in range(DRAWS)))
    drawn = counted.join(sized(targets, 128), own_source).groupBy(key, "source_size", "target").agg(misses.alias("_misses"))
    best = (F.array_position("_misses", F.array_min("_misses")) - 1).cast("int")
    chosen = stored(drawn.withColumn(draw, best).drop("_misses"), "draws")
    whole = counted.join(sized(chosen, 128), own_source, "left")
    return whole.withColumn("copies", copies(F.col(draw))).drop(key, draw)


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, with the columns of ``documents``; takes the options of ``document_copies``."""
    whole = documents.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    repeated = F.explode(F.expr("array_repeat(_row, int(copies))"))
    return document_copies(whole, **options).select(repeated.alias("_row")).select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its words and how many the mix takes, with its source's words and target."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return document_copies(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
