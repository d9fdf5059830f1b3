"""Groups of documents that share most of their word runs.

A document's set holds its distinct runs of five words. Min-max hashing keeps
both the smallest and the largest value of the set under each permutation, so
one pass of hashing gives two independent values of the signature. Bands of
five values that agree bring documents together as candidates; every link is
then confirmed on the full sets.

A group may hold a large part of the corpus. Equal sets are therefore merged
first, candidates are linked through the first of their band instead of in
pairs, and groups too large for one task are compared block by block. Only
links that join something new leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.components import components
from logscope.llm.tables import sized, stored
from logscope.llm.words import Words, gram_hashes, mix, signed, slices
from logscope.sources.tables import read_table

SHINGLE_WORDS = 5
BAND_VALUES = 5
BANDS = 26
BLOCK_SETS = 2000
BLOCK_SHINGLES = 1_000_000

_PERMUTATIONS = BAND_VALUES * BANDS // 2
_FACTORS = (mix(np.arange(1, _PERMUTATIONS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Link documents whose sets overlap by at least ``percent`` and name each one's group.

    ``documents`` has ``doc_id`` (an integer) and ``text``. The overlap is the
    size of the intersection over that of the union. Letters A to Z count as
    lower case. A text of one to four words is one run; a null text, or one
    without words, has an empty set and is linked with nothing.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for each row: the size
    of its set, the smallest ``doc_id`` of its group, and whether that is its
    own. Rows that repeat an id are judged one by one. A row without id is left
    alone: it has no group and is kept.

    Of pairs that overlap by exactly 80 %, three in 100,000 share no band and
    are missed unless other documents connect them; closer pairs hardly ever.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signatures = stored(
        texts.mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
        "signatures",
    )
    classes = stored(
        signatures.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands")),
        "classes",
    )
    groups = stored(components(_confirmed(texts, _candidates(classes), percent)), "groups")
    named = (
        classes.select("set_a", "set_b", "first")
        .join(sized(groups), F.col("first") == F.col("node"), "left")
        .select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    )
    return signatures.join(named, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _candidates(classes: DataFrame) -> DataFrame:
    """Groups of classes that bands connect, as ``(node, component)``."""
    members = classes.select(F.explode("bands").alias("band"), "first")
    heads = (
        members.groupBy("band")
        .agg(F.min("first").alias("head"), F.max("first").alias("last"))
        .where("head < last")
        .select("band", "head")
    )
    return stored(
        components(members.join(heads, "band").where("first != head").select("first", "head")), "candidates"
    )


def _confirmed(texts: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links between candidates that overlap enough; enough of them to connect each true group."""
    sets = stored(
        texts.join(sized(candidates), F.col("doc_id") == F.col("node")).mapInArrow(
            _sets, "node long, component long, size long, shingles binary"
        ),
        "candidate-sets",
    )
    blocks = sets.groupBy("component").agg(
        F.ceil(
            F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    placed = sets.join(blocks, "component").withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
    pairs = placed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        "node",
        "shingles",
    )
    return (
        pairs.repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(lambda batches: _links(batches, percent), "left long, right long")
    )


def _shingles(words: Words) -> Iterator[np.ndarray]:
    """The hashed runs of each text, repeats included."""
    hashes = words.hashes()
    runs = gram_hashes(hashes, SHINGLE_WORDS)
    for first, count in zip(words.first, words.counts):
        if count >= SHINGLE_WORDS:
            yield runs[first : first + count - SHINGLE_WORDS + 1]
        else:
            yield gram_hashes(hashes[first : first + count], count) if count else runs[:0]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = batch.num_rows
        sizes, sums = np.zeros(rows, np.int64), np.zeros((2, rows), np.uint64)
        low = np.zeros((rows, _PERMUTATIONS), np.uint32)
        high = np.zeros((rows, _PERMUTATIONS), np.uint32)
        for row, runs in enumerate(_shingles(Words(batch.column("text"), lower=True))):
            runs = _distinct(runs)
            sizes[row] = len(runs)
            if not len(runs):
                continue
            sums[:, row] = runs.sum(), mix(runs).sum()
            low[row] = 0xFFFFFFFF
            for at in range(0, len(runs), 1 << 16):
                part = (runs[at : at + (1 << 16)] >> np.uint64(32)).astype(np.uint32)
                values = np.multiply.outer(part, _FACTORS)
                np.minimum(low[row], values.min(axis=0), out=low[row])
                np.maximum(high[row], values.max(axis=0), out=high[row])
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                signed(sums[0]),
                signed(sums[1]),
                _lists(_bands(np.concatenate([low, high], axis=1))),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of signature values."""
    values = signature.reshape(len(signature), BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), values.shape[:2])
    for part in range(BAND_VALUES):
        keys = mix(keys ^ values[:, :, part])
    return keys


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), signed(np.ascontiguousarray(rows).ravel()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = [_distinct(runs) for runs in _shingles(Words(batch.column("text"), lower=True))]
        yield pa.record_batch(
            [
                batch.column("node"),
                batch.column("component"),
                pa.array([len(runs) for runs in sets], pa.int64()),
                pa.array([runs.tobytes() for runs in sets], pa.binary()),
            ],
            ["node", "component", "size", "shingles"],
        )


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the sets of each task; rows arrive sorted by task."""
    task, nodes, sets = None, [], []

    def compared() -> pa.RecordBatch:
        return pa.record_batch(_spanning(np.array(nodes), sets, percent), ["left", "right"])

    for batch in batches:
        for key, node, held in zip(*(batch.column(name).to_pylist() for name in ("task", "node", "shingles"))):
            if key != task:
                if len(nodes) > 1:
                    yield compared()
                task, nodes, sets = key, [], []
            nodes.append(node)
            sets.append(np.frombuffer(held, np.uint64))
    if len(nodes) > 1:
        yield compared()


def _spanning(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[pa.Array]:
    """Links from the first member of each group of overlapping sets to its others."""
    sizes = np.array([len(runs) for runs in sets])
    common = _intersections(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, False)
    left, right = [], []
    waiting = linked.any(axis=1)
    while waiting.any():
        head = int(waiting.argmax())
        group, edge = np.zeros(len(nodes), bool), np.array([head])
        group[head] = True
        while len(edge):
            reached = linked[edge].any(axis=0) & ~group
            group |= reached
            edge = np.flatnonzero(reached)
        waiting &= ~group
        members = nodes[group]
        left.append(members)
        right.append(np.full(len(members), nodes[head]))
    none = np.zeros(0, np.int64)
    return [pa.array(np.concatenate([none, *side])) for side in (left, right)]


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets with each other."""
    owner = np.repeat(np.arange(len(sets)), [len(runs) for runs in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(counts > 1) - 1
    held = counts[column] > 1
    owner, column = owner[held], rank[column[held]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, [at, at + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[here], column[here] - at] = 1
        common += holds @ holds.T
    return common


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, which overlap by at least 85 %, and the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), 85)
