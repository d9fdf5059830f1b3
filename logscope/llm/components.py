"""Connected components of a large table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``(node, component)``.

    ``links`` has two columns of comparable ids; direction, repeats and links
    of a node with itself don't matter. Rounds of hanging every neighbour
    under the smallest one turn each component into a star; the number of
    rounds grows with the logarithm of its size. Minima are combined inside
    each task first, so a node with very many links is no bottleneck.
    """
    left, right = links.columns
    edges = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("under"))
        .where("node != under")
        .distinct(),
        "links",
    )
    state = _state(edges)
    while True:
        edges = stored(_towards_smallest(_larger_to_smallest(edges)), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("under").alias("node"), F.col("under").alias("component")).distinct()
    return edges.select("node", F.col("under").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "under")), F.bit_xor(F.hash("under", "node"))
    ).first()
    return tuple(row)


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours under the smallest of the node and its neighbours."""
    both = edges.union(edges.select("under", "node"))
    low = both.groupBy("node").agg(F.min("under").alias("low"))
    return (
        both.join(low, "node")
        .where("under > node")
        .select(F.col("under").alias("node"), F.least("node", "low").alias("under"))
        .distinct()
    )


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours under the smallest of them."""
    low = edges.groupBy("node").agg(F.min("under").alias("low"))
    moved = edges.join(low, "node").where("under != low").select("under", "low")
    return low.union(moved).toDF("node", "under").distinct()
