"""Text quality from a generalised additive model with pairwise interactions.

Each text is described by a dozen shares and lengths. The model is a lookup
table for each feature, and one for each of the few pairs of features that
matter together. Shallow trees are fitted to one table after the other, round
after round, each to what the others leave unexplained. Scoring only finds a
text's bins and adds up the table entries, for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.words import Words, slices
from logscope.sources.tables import read_table

TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 4
ROUNDS, RATE = 150, 0.2
SHRINK = 5.0

_CLASSES = (
    b"#$%&*+=@^_~\\`",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"!?",
    b"|",
    b"0123456789",
    b".,;:",
    b"<>{}[]()/\"",
    b"\n",
    bytes(range(0x80, 0xC0)),
)
_CLASS = np.zeros(256, np.int64)
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _number + 1


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text; a text without words has only zeros.

    They are the logarithm of its words, their mean length, the share of
    words that repeat the one before, the share of distinct words, and for
    several kinds of characters their number for each word.
    """
    words = Words(texts)
    counts, rows, kinds = words.counts, len(texts), len(_CLASSES) + 1
    owner = np.repeat(np.arange(rows), np.diff(words.offsets))
    characters = np.bincount(owner * kinds + _CLASS[words.data], minlength=rows * kinds).reshape(rows, kinds)
    hashes, text = words.hashes(), np.repeat(np.arange(rows), counts)
    again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.argsort(hashes, kind="stable")
    by_word, by_text = hashes[order], text[order]
    new = np.ones(len(order), bool)
    new[1:] = (by_word[1:] != by_word[:-1]) | (by_text[1:] != by_text[:-1])
    sums = [
        np.bincount(text, words.ends - words.starts, rows),
        np.bincount(text[1:], again, rows),
        np.bincount(by_text, new, rows),
        *characters[:, 1:].T,
    ]
    return np.column_stack([np.log1p(counts), *(part / np.maximum(counts, 1) for part in sums)])


@dataclass
class AdditiveModel:
    """Cuts between the bins of each feature, and the tables that a score adds up."""

    start: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row has label 1."""
        bins = _bins(features, self.cuts)
        total = np.full(len(features), self.start)
        for place, table in zip(bins.T, self.tables):
            total += table[place]
        for (left, right), table in zip(self.pairs, self.pair_tables):
            total += table[_coarse(bins[:, left]), _coarse(bins[:, right])]
        return _chance(total)


def fit_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit tables to labels 0 and 1. Without rows every score is one half."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T if len(column)]
    width = features.shape[1]
    cuts = cuts or [np.zeros(0)] * width
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(BINS) for _ in cuts], [], [])
    if not len(labels):
        return model
    bins = _bins(features, cuts)
    total = np.full(len(labels), model.start)
    for _ in range(ROUNDS):
        for feature, table in enumerate(model.tables):
            place = bins[:, feature]
            step = RATE * _tree(*_sums(place, total, labels, BINS))
            table += step
            total += step[place]
    coarse = _coarse(bins)
    cells = {pair: coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]] for pair in combinations(range(width), 2)}
    gains = {pair: _pair_tree(*_sums(cell, total, labels, PAIR_BINS**2))[1] for pair, cell in cells.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = RATE * _pair_tree(*_sums(cells[pair], total, labels, PAIR_BINS**2))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _bins(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, features.T)])


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _sums(place: np.ndarray, total: np.ndarray, labels: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log-likelihood in each bin."""
    chance = _chance(total)
    return np.bincount(place, labels - chance, size), np.bincount(place, chance * (1 - chance), size)


def _leaf(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope / (curve + SHRINK)


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree of at most two levels over neighbouring bins."""
    below, bent = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    above, rest = slope.sum() - below, curve.sum() - bent
    if not depth or not len(below):
        return np.full(len(slope), _leaf(slope.sum(), curve.sum()))
    cut = int(np.argmax(below * _leaf(below, bent) + above * _leaf(above, rest))) + 1
    return np.concatenate([_tree(slope[:cut], curve[:cut], depth - 1), _tree(slope[cut:], curve[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of both features into four quarters, and what it gains."""
    corners = [np.zeros((PAIR_BINS + 1, PAIR_BINS + 1)) for _ in range(2)]
    for corner, sums in zip(corners, (slope, curve)):
        corner[1:, 1:] = sums.reshape(PAIR_BINS, PAIR_BINS).cumsum(0).cumsum(1)
    quarters = []
    for corner in corners:
        inner, right, low = corner[1:-1, 1:-1], corner[1:-1, -1:], corner[-1:, 1:-1]
        quarters.append([inner, right - inner, low - inner, corner[-1, -1] - right - low + inner])
    leaves = [_leaf(*quarter) for quarter in zip(*quarters)]
    gain = sum(leaf * part for leaf, part in zip(leaves, quarters[0]))
    row, column = np.unravel_index(np.argmax(gain), gain.shape)
    table = np.empty((PAIR_BINS, PAIR_BINS))
    cuts = (slice(None, row + 1), slice(row + 1, None)), (slice(None, column + 1), slice(column + 1, None))
    for number, leaf in enumerate(leaves):
        table[cuts[0][number // 2], cuts[1][number % 2]] = leaf[row, column]
    return table, float(gain[row, column])


def train_quality(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model to the texts of labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; rows where either is null count
    for nothing. At most ``TRAINING_ROWS`` labels are used, those with the
    smallest hash of their id, so the fit on the driver stays small however
    many labels there are.
    """
    few = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(TRAINING_ROWS)
    )
    width = len(_CLASSES) + 4
    known = documents.select("doc_id", "text").join(F.broadcast(few), "doc_id")
    rows = known.mapInArrow(_described, "quality double, features array<double>").collect()
    features = np.array([row["features"] for row in rows]).reshape(-1, width)
    return fit_model(features, np.array([row["quality"] for row in rows]))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        features = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))
        yield pa.record_batch([batch.column("quality"), features], ["quality", "features"])


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to each document by its ``text`` alone.

    Other columns stay, a column ``score`` is replaced. A null text scores as
    an empty one.
    """
    rows = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.append_column("score", pa.array(shared.value.scores(text_features(batch.column("text")))))

    return rows.mapInArrow(scored, rows.withColumn("score", F.lit(0.0)).schema)


def held_out(remainder: int, parts: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, from a model that never saw a third of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(1, 3))
    return (
        score_quality(documents, train_quality(documents, labels))
        .select("doc_id", held_out(1, 3).alias("held_out"), "score")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
