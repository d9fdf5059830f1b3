"""Groups of embeddings that point almost the same way, by a dual walk over cover trees.

A tree covers its vectors by balls whose radii halve from level to level. Two
balls that are too far apart for any pair between them are dropped as a whole,
and two that are close enough for all pairs are linked as a whole, so a large
group of near copies costs a few steps. Exact cosines settle what is left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.components import components
from logscope.llm.tables import sized, stored
from logscope.llm.vectors import in_blocks, matrix, usable
from logscope.sources.tables import read_table

BLOCK_VECTORS = 8192
_SLACK = 1e-9
_LEAF = 64
_TOGETHER = 256


def link_similar(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (an integer), ``embedding`` and ``label``.
    Returns for each row ``vec_id``, ``n_links`` (other vectors linked with
    it), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own). A vector without label,
    without id, or that is null, all zero or holds null or non-finite
    components is linked with nothing and kept. Rows that repeat an id count as one vector
    that has the links of all of them.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    whole = rows.where(usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    blocks = in_blocks(whole.withColumn("size", F.size("embedding")), ["label", "size"], BLOCK_VECTORS)
    pairs = blocks.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        F.xxhash64("label", "size", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        (F.col("block") > F.col("other")).alias("second"),
        (F.col("block") == F.col("other")).alias("alone"),
        "vec_id",
        "embedding",
    )
    found = stored(
        pairs.groupBy("task").applyInArrow(
            lambda table: _linked(table, cosine), "vec_id long, links long, head long"
        ),
        "vector-links",
    )
    groups = components(found.select("vec_id", "head"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    known = stored(links.join(groups, F.col("vec_id") == F.col("node"), "left").drop("node"), "vector-groups")
    own = F.coalesce("component", "vec_id")
    return rows.join(sized(known), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"),
        F.coalesce(own == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


@dataclass
class CoverTree:
    """Nodes as arrays; node ``i`` covers the vectors ``order[start[i]:stop[i]]``, the first of which is its centre.

    ``unit`` holds the vectors in that order. A node without children is a
    single vector or a group of equal ones.
    """

    order: np.ndarray
    unit: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    children: dict[int, np.ndarray]

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """The children of some nodes, or the node itself where it has none."""
        return np.concatenate([self.children.get(node, np.array([node])) for node in nodes.tolist()])


def build_tree(vectors: np.ndarray) -> CoverTree:
    """Cover unit vectors by nested balls of halving radii; each ball's centre is one of its vectors.

    A ball of few vectors has each of them as a child.
    """
    order = np.arange(len(vectors))
    start, stop, radius, children = [0], [len(vectors)], [0.0], {}
    waiting = [(0, 2.0)]
    while waiting:
        node, reach = waiting.pop()
        inside = order[start[node] : stop[node]]
        radius[node] = float(_distances(vectors[inside] @ vectors[inside[0]]).max())
        if radius[node] <= _SLACK:
            continue
        while reach >= radius[node]:
            reach /= 2
        if len(inside) <= _LEAF:
            sizes = np.ones(len(inside), np.int64)
        else:
            order[start[node] : stop[node]], sizes = _cover(vectors, inside.copy(), reach)
        ends = start[node] + np.cumsum(sizes)
        own = np.arange(len(start), len(start) + len(sizes))
        children[node] = own
        start += (ends - sizes).tolist()
        stop += ends.tolist()
        radius += [0.0] * len(sizes)
        waiting += [(child, reach) for child in own[sizes > 1].tolist()]
    return CoverTree(order, vectors[order], np.array(start), np.array(stop), np.array(radius), children)


def _cover(vectors: np.ndarray, inside: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Part vectors into balls of radius ``reach``: the vectors ball by ball, centres first, and the sizes of the balls."""
    parts, sizes = [], []
    while len(inside):
        tried = np.arange(min(_TOGETHER, len(inside)))
        near = _distances(vectors[inside[tried]] @ vectors[inside].T) <= reach
        near[tried, tried] = True
        free, centres = np.ones(len(tried), bool), []
        for one in tried.tolist():
            if free[one]:
                centres.append(one)
                free &= ~near[one, : len(tried)]
        covered = near[centres]
        ball = np.where(covered.any(axis=0), covered.argmax(axis=0), len(centres))
        by_ball, held = np.argsort(ball, kind="stable"), np.bincount(ball, minlength=len(centres) + 1)
        done = len(inside) - held[-1]
        parts.append(inside[by_ball[:done]])
        sizes.append(held[:-1])
        inside = inside[by_ball[done:]]
    return np.concatenate(parts), np.concatenate(sizes)


def _distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class Links:
    """Links between spans of places, kept as sums and as the fewest joins that hold the groups together."""

    def __init__(self, size: int):
        self.size = size
        self.change = np.zeros(size + 1, np.int64)
        self.joins, self.spans = [], []

    def add(self, start: np.ndarray, stop: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        """Link all places of the spans ``one`` with all of the spans ``two``; a span may be linked with itself."""
        sizes, own = stop - start, one == two
        gained = np.bincount(one, sizes[two] - own, len(start)) + np.bincount(two[~own], sizes[one[~own]], len(start))
        np.add.at(self.change, start, gained.astype(np.int64))
        np.add.at(self.change, stop, -gained.astype(np.int64))
        linked = np.unique(np.append(one, two))
        self.joins.append(np.column_stack([start[linked], start[_groups(one, two, len(start))[linked]]]))
        self.spans.append(np.column_stack([start[linked], stop[linked]]))

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """The links of each place, and the first place of its group."""
        nothing = np.zeros((0, 2), np.int64)
        joins, spans = np.concatenate([nothing, *self.joins]), np.unique(np.concatenate([nothing, *self.spans]), axis=0)
        sizes = spans[:, 1] - spans[:, 0]
        heads = np.repeat(spans[:, 0], sizes)
        inside = np.arange(len(heads)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + heads
        return np.cumsum(self.change[:-1]), _groups(np.append(joins[:, 0], inside), np.append(joins[:, 1], heads), self.size)


def walk(left: CoverTree, right: CoverTree, cosine: float) -> Links:
    """Link the vectors of two trees, whose places follow each other, or those of one tree (``left is right``).

    A node meets all nodes of the other tree that are still open to it at once,
    and one matrix product settles their children.
    """
    one_tree = left is right
    shift = 0 if one_tree else len(left.order)
    links, limit = Links(shift + len(right.order)), _distances(np.array(cosine))
    waiting = [(0, np.array([0]))]
    while waiting:
        node, others = waiting.pop()
        every, columns = left.below(np.array([node])), right.below(others)
        for at in range(0, len(every), _TOGETHER):
            rows = every[at : at + _TOGETHER]
            cosines = left.unit[left.start[rows]] @ right.unit[right.start[columns]].T
            away, reach = _distances(cosines), left.radius[rows][:, None] + right.radius[columns]
            if one_tree:
                same = rows[:, None] == columns
                away[same], cosines[same] = 0, 1
            linked = np.where(reach <= 2 * _SLACK, cosines >= cosine, away + reach <= limit - _SLACK)
            open_pairs = ~linked & (reach > 2 * _SLACK) & (away - reach <= limit + _SLACK)
            if one_tree:
                later = left.start[rows][:, None] <= right.start[columns]
                linked &= later
                open_pairs &= later
            one, two = np.nonzero(linked)
            if len(one):
                start = np.append(left.start[rows], right.start[columns] + shift)
                stop = np.append(left.stop[rows], right.stop[columns] + shift)
                if one_tree:
                    start, place = np.unique(start, return_inverse=True)
                    ends = np.zeros(len(start), np.int64)
                    ends[place] = stop
                    links.add(start, ends, place[one], place[len(rows) + two])
                else:
                    links.add(start, stop, one, len(rows) + two)
            waiting += [(int(rows[n]), columns[open_pairs[n]]) for n in np.flatnonzero(open_pairs.any(axis=1))]
    return links


def _linked(table: pa.Table, cosine: float) -> pa.Table:
    """Links of each vector in one task, and the first vector of its group there."""
    ids, rows = table.column("vec_id").to_numpy(), matrix(table.column("embedding"))
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    second = table.column("second").to_numpy()
    sides = [np.arange(len(ids))] if table.column("alone")[0].as_py() else [np.flatnonzero(~second), np.flatnonzero(second)]
    if not all(map(len, sides)):
        return pa.table({name: pa.array([], pa.int64()) for name in ("vec_id", "links", "head")})
    trees = [build_tree(rows[side]) for side in sides]
    links, group = walk(trees[0], trees[-1], cosine).totals()
    order, held = np.concatenate([side[tree.order] for side, tree in zip(sides, trees)]), links > 0
    return pa.table({"vec_id": ids[order][held], "links": links[held], "head": ids[order][group][held]})


def _groups(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest place that links lead to, for each place."""
    group = np.arange(size)
    while True:
        low = np.minimum(group[left], group[right])
        new = group.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, group[side], low)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.93 within their label."""
    return link_similar(read_table(spark, data_dir, "embeddings"), 0.93)
