"""Approximate nearest neighbours by counting collisions of projections.

Every vector is projected on many random lines, and each block of vectors
keeps a sorted array for each line. A query opens a window around its own
projection on every line. All windows widen together, step by step, until
enough vectors lie in many of them; only those are compared with the query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.llm.vectors import in_blocks, matrix, usable
from logscope.sources.tables import read_table

LINES = 192
COLLISIONS = 0.4
CHECKED = 0.05
FIRST_WINDOW, WIDER = 0.5, 1.06
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 512


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 5) -> DataFrame:
    """For each query, the vectors found with the largest cosine.

    Both tables have ``vec_id`` (an integer) and ``embedding``. Returns
    ``(query_id, rank, vec_id, score)``: rank 1 is the nearest, equal scores go
    by the smaller id. A vector that is null, all zero or holds null or
    non-finite components takes no part, and a query is never its own
    neighbour. Vectors of different lengths are not compared. Each query meets
    all vectors, a block at a time.
    """
    keys = ["vec_id", "embedding", "size"]
    vectors, queries = (
        table.where(usable("embedding") & F.col("vec_id").isNotNull())
        .withColumns({"vec_id": F.col("vec_id").cast("long"), "size": F.size("embedding")})
        .select(*keys)
        for table in (vectors, queries)
    )
    held, asked = in_blocks(vectors, ["size"], BLOCK_VECTORS), in_blocks(queries, ["size"], BLOCK_QUERIES)
    blocks = held.select("size", "blocks").distinct().withColumnRenamed("blocks", "others")
    query_blocks = asked.select("size", "blocks").distinct().withColumnRenamed("blocks", "others")

    def tasks(rows: DataFrame, others: DataFrame, query: bool) -> DataFrame:
        dealt = rows.join(others, "size").withColumn("other", F.explode(F.expr("sequence(0L, others - 1)")))
        pair = ("other", "block") if query else ("block", "other")
        return dealt.select(F.xxhash64("size", *pair).alias("task"), F.lit(query).alias("query"), "vec_id", "embedding")

    found = (
        tasks(held, query_blocks, False)
        .union(tasks(asked, blocks, True))
        .groupBy("task")
        .applyInArrow(lambda table: _search(table, nearest), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(table: pa.Table, nearest: int) -> pa.Table:
    asked = table.column("query").to_numpy()
    ids, rows = table.column("vec_id").to_numpy(), matrix(table.column("embedding"))
    lengths = np.sqrt((rows * rows).sum(axis=1))
    unit = rows / lengths[:, None]
    lines = np.random.default_rng(7).standard_normal((rows.shape[1], LINES))
    held = np.flatnonzero(~asked)
    arrays = SortedLines(unit[held] @ lines, 2 * np.sqrt((lines * lines).sum(axis=0)).max() + 1)
    out = []
    for query in np.flatnonzero(asked):
        near = held[arrays.often_close(unit[query] @ lines, 20 * (nearest + 1))]
        near = near[ids[near] != ids[query]]
        scores = (rows[near] * rows[query]).sum(axis=1) / (lengths[near] * lengths[query])
        best = np.lexsort((ids[near], -scores))[:nearest]
        out.append((np.full(len(best), ids[query]), ids[near][best], scores[best]))
    columns = [np.concatenate(part) for part in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


class SortedLines:
    """Vectors in the order of their places on each line.

    The lines lie one after the other in a single sorted array, ``apart`` from
    start to start, so that one search finds the windows on all of them.
    """

    def __init__(self, places: np.ndarray, apart: float):
        self.size, count = places.shape
        order = np.argsort(places.T, axis=1)
        self.shift, self.starts = np.arange(count) * apart, np.arange(count) * self.size
        self.places = (np.take_along_axis(places.T, order, axis=1) + self.shift[:, None]).ravel()
        self.order = order.ravel()
        self.first_window = FIRST_WINDOW * float(np.median(places.std(axis=0))) if self.size else 0.0

    def often_close(self, at: np.ndarray, least: int) -> np.ndarray:
        """Vectors that share enough windows with a query, once there are enough of them."""
        wanted, width = min(self.size, int(CHECKED * self.size) + least), max(self.first_window, 1e-3)
        at = at + self.shift
        low = high = np.clip(np.searchsorted(self.places, at), self.starts, self.starts + self.size)
        counts = np.zeros(self.size, np.int64)
        while True:
            left = np.maximum(np.searchsorted(self.places, at - width), self.starts)
            right = np.minimum(np.searchsorted(self.places, at + width, side="right"), self.starts + self.size)
            left, right = np.minimum(left, low), np.maximum(right, high)
            new = [self.order[a:b] for a, b in zip(np.append(left, high).tolist(), np.append(low, right).tolist())]
            counts += np.bincount(np.concatenate(new), minlength=self.size)
            low, high = left, right
            close = np.flatnonzero(counts >= COLLISIONS * len(at))
            if len(close) >= wanted:
                return close
            width *= WIDER


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, by id, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)
