"""Ranked search for the documents that share the most telling terms with a text.

Terms and documents span a grid whose cells hold the impact of a term on a
document's score. A K2-treap keeps the grid as a quadtree of non-empty cells,
each with the largest impact inside it. A query descends the tree along the rows
of all its terms at once. The maxima on these paths bound the score of a whole
range of documents, so the most promising ranges are opened first, and ranges that
can't reach the best documents found so far never are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.llm.tables import stored
from logscope.llm.words import slices, span_hashes, text_bytes
from logscope.operators.ranking import number_rows
from logscope.sources.tables import read_table

ITEMS_TOGETHER = 10_000
GRID_DOCUMENTS = 8192
_OPENED = 256
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LEVEL_BITS, _ROW_BITS = np.int64(56), np.int64(28)


def search(documents: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents for each item, as ``(item_id, rank, doc_id, score)``.

    ``documents`` has ``doc_id`` (an integer) and ``text``, ``items`` has
    ``item_id`` and ``text``. Terms are runs of digits, letters and non-ASCII
    characters, with A to Z lower-cased. Rare terms, terms that repeat in a document
    and short documents score more; only scores above 0 are returned, and
    equal scores go by the smaller id. Null and empty texts have no terms and
    are not found. Rows without ``doc_id`` take no part. Rows that repeat an
    id are documents, or items, of their own. Items are searched in groups of
    ``ITEMS_TOGETHER``, which bounds what each task holds of them.
    """
    numbered = stored(number_rows(items.select("item_id", "text"), [F.col("item_id"), F.col("text")], "item"), "items")
    groups = range(0, max(numbered.count(), 1), ITEMS_TOGETHER)
    parts = [
        _search_group(documents, numbered.where(F.col("item").between(first + 1, first + ITEMS_TOGETHER)), best)
        for first in groups
    ]
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(numbered.drop("text"), "item").select("item_id", "rank", "doc_id", "score")


def _search_group(documents: DataFrame, items: DataFrame, best: int) -> DataFrame:
    rows = items.select("item", "text").orderBy("item").collect()
    asked, owner = term_hashes(pa.array([row["text"] for row in rows], pa.string()))
    vocabulary = np.unique(asked)
    counted = stored(
        documents.where("doc_id is not null and text is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            lambda batches: _postings(batches, vocabulary),
            "doc_id long, n_terms long, terms array<int>, counts array<int>",
        ),
        "postings",
    )
    total, terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    queries = {
        row["item"]: np.unique(np.searchsorted(vocabulary, asked[owner == n]), return_counts=True)
        for n, row in enumerate(rows)
    }
    return counted.mapInArrow(
        lambda batches: _best_in_grids(batches, queries, weights, total, terms, best), "item long, doc_id long, score long"
    )


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every term of the texts, and the text that each belongs to."""
    data, offsets = text_bytes(texts)
    letter = _LETTER[data]
    data = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint8)
    opens, closes = letter.copy(), letter.copy()
    opens[1:] &= ~letter[:-1]
    closes[:-1] &= ~letter[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner], closes[inner - 1] = letter[inner], letter[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return span_hashes(data, starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Terms of each document in all, and how often it holds each asked one."""
    for batch in slices(batches, "text"):
        hashes, owner = term_hashes(batch.column("text"))
        sizes = np.bincount(owner, minlength=batch.num_rows)
        place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        cells, counts = np.unique(owner[known] * max(len(vocabulary), 1) + place[known], return_counts=True)
        rows, terms = np.divmod(cells, max(len(vocabulary), 1))
        offsets = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(part.astype(np.int32))) for part in (terms, counts)]
        found = pa.record_batch([batch.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "n_terms", "terms", "counts"])
        yield found.filter(pa.array(sizes > 0))


@dataclass
class Treap:
    """Non-empty cells of all levels in one sorted array, with the largest impact in each.

    A cell of level ``n`` spans 2**n terms and 2**n documents. Its key holds
    level, row and column from high bits to low.
    """

    keys: np.ndarray
    maxima: np.ndarray
    top: int

    def largest(self, level: np.ndarray, column: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The largest impact in each given column's cell on the row of each term; 0 for an empty cell."""
        keys = (level << _LEVEL_BITS | column)[:, None] | (terms >> level[:, None]) << _ROW_BITS
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.maxima[place], 0)


def build_treap(terms: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
    """The K2-treap over impacts at distinct cells of the grid."""
    keys, maxima = [], []
    row, column, level = terms.astype(np.int64), columns.astype(np.int64), 0
    while True:
        cell = row << _ROW_BITS | column
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        keys.append(cell[first] | np.int64(level) << _LEVEL_BITS)
        maxima.append(np.maximum.reduceat(impacts[order], first))
        if not cell[-1]:
            return Treap(np.concatenate(keys), np.concatenate(maxima), level)
        row, column, impacts = row[order][first] >> 1, column[order][first] >> 1, maxima[-1]
        level += 1


def best_columns(treap: Treap, terms: np.ndarray, repeats: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``best`` columns by summed impact of the terms, largest first, ties to the smaller column."""
    level, column = np.array([treap.top]), np.array([0])
    bound = treap.largest(level, column, terms) @ repeats
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while True:
        whole = level == 0
        found, scores = np.append(found, column[whole]), np.append(scores, bound[whole])
        order = np.lexsort((found, -scores))[:best]
        found, scores = found[order], scores[order]
        open_ = ~whole & (bound > 0)
        if len(found) == best:
            open_ &= (bound > scores[-1]) | ((bound == scores[-1]) & (column << level < found[-1]))
        level, column, bound = level[open_], column[open_], bound[open_]
        if not len(level):
            return found[scores > 0], scores[scores > 0]
        order = np.argsort(-bound, kind="stable")
        now, later = order[:_OPENED], order[_OPENED:]
        below, halves = np.repeat(level[now] - 1, 2), np.repeat(column[now] * 2, 2)
        halves[1::2] += 1
        reach = treap.largest(below, halves, terms) @ repeats
        level, column = np.append(below, level[later]), np.append(halves, column[later])
        bound = np.append(reach, bound[later])


def _best_in_grids(
    batches: Iterator[pa.RecordBatch], queries: dict, weights: np.ndarray, total: int, terms: int, best: int
) -> Iterator[pa.RecordBatch]:
    """Each query's best documents of every grid of some thousand documents."""
    # Terms of similar weight lie side by side, so that their common cells bound each of them well.
    place = np.argsort(np.argsort(-weights, kind="stable"), kind="stable")
    for table in _grids(batches):
        table = table.sort_by("doc_id").combine_chunks()
        ids, sizes = table.column("doc_id").to_numpy(), table.column("n_terms").to_numpy()
        lists = table.column("terms").combine_chunks()
        held, counts = (
            column.combine_chunks().flatten().to_numpy().astype(np.int64)
            for column in (table.column("terms"), table.column("counts"))
        )
        if not len(held):
            continue
        columns = np.repeat(np.arange(len(ids)), np.asarray(lists.value_lengths()))
        length = 75 + 25 * sizes * total // terms
        impacts = weights[held] * (1_000_000_000 * counts // (1000 * counts + 12 * length[columns]))
        treap = build_treap(place[held], columns, impacts)
        out = []
        for item, (asked, repeats) in queries.items():
            found, scores = best_columns(treap, place[asked], repeats, best) if len(asked) else ([], [])
            if len(found):
                out.append((np.full(len(found), item), ids[found], scores))
        if out:
            yield pa.record_batch([np.concatenate(part) for part in zip(*out)], ["item", "doc_id", "score"])


def _grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, GRID_DOCUMENTS):
            waiting.append(batch.slice(start, GRID_DOCUMENTS))
            rows += waiting[-1].num_rows
            if rows >= GRID_DOCUMENTS:
                yield pa.Table.from_batches(waiting)
                waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item, by ranked search over all documents."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 20)
