"""An interpolated modified Kneser-Ney model of runs of three words, counted over the whole corpus.

Three passes over the texts count runs of three words, then pairs, then single
words. In each, tasks add up their own documents and send the sums, as sorted
arrays, to the part that a run's hash belongs to. Each part writes its totals
as array files, which the next pass and the scoring tasks memory-map. Only a
few sums for each part pass through the driver.

A pair needs to know how many distinct words come before it. A run seen ``n``
times adds ``1 / n`` each time, which makes one for each distinct run, so the
longer runs never have to be sent to the part of the shorter ones.

Runs of any length are known by 64 bits of hash.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.count_files import CountFiles, write_counts
from logscope.llm.files import mounted_folder
from logscope.llm.tables import stored
from logscope.llm.words import Words, mix, slices
from logscope.sources.tables import read_table

ORDER = 3
PART_BYTES = 32 << 20
_SLICE_BYTES = 2 << 20
_HELD_RUNS = 3_000_000
_START, _END = (np.array([value], np.uint64) for value in (0x5851F42D4C957F2D, 0x14057B7EF767814F))
_FACTOR = np.uint64(0x9E6C63D0876A9A35)
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SUMS = "part long, size long, keys binary, columns array<binary>"
_TOTALS = "part long, path string, seen long, types long, distinct long, classes array<long>"


@dataclass
class Level:
    """Where the counts of runs of one length lie, and their sums.

    The files hold how often a run was seen and its count in the model: the
    same for the longest runs, and for others the number of distinct words
    before it. Runs that others continue also have the sum of the counts of
    those others, and what the discounts take off that sum.
    """

    bits: int
    files: dict[int, str]
    columns: int
    seen: int
    types: int
    total: int
    classes: np.ndarray

    @property
    def discounts(self) -> np.ndarray:
        """What is taken off counts of 0, 1, 2 and more."""
        return _discounts(self.classes)

    def open(self) -> CountFiles:
        return CountFiles(self.bits, self.files, self.columns)


def train_ngram_model(documents: DataFrame) -> list[Level]:
    """Count all texts of ``documents``; the model has a level for each length, single words first.

    The letters A to Z count as lower case. An end is added to each text, so
    an empty or null one is an end alone. Two starts stand before each text.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // PART_BYTES).bit_length()
    levels: list[Level] = []
    for length in range(ORDER, 0, -1):
        levels.insert(0, _count_level(documents.select("text"), length, levels[0] if levels else None, bits))
    return levels


def _count_level(texts: DataFrame, length: int, longer: Level | None, bits: int) -> Level:
    """Count runs of ``length`` tokens; Spark drops the sums it moved for it as soon as the totals are written."""
    spark = texts.sparkSession
    folder = mounted_folder(spark, "run-counts")
    os.makedirs(folder)
    cleanup = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    sums = texts.mapInArrow(lambda batches: _count(batches, length, longer, bits), _SUMS)
    parts = sums.repartition(1 << bits, "part").sortWithinPartitions("part")
    try:
        rows = stored(parts.mapInArrow(lambda batches: _add(batches, folder, bits), _TOTALS), "run-sums").collect()
    finally:
        spark.conf.set(_CLEANUP, cleanup)
    return Level(
        bits,
        {row["part"]: row["path"] for row in rows},
        4 if longer else 1,
        sum(row["seen"] for row in rows),
        sum(row["types"] for row in rows),
        sum(row["distinct"] for row in rows),
        np.sum([np.zeros(4, np.int64), *(row["classes"] for row in rows)], axis=0),
    )


def score_texts(documents: DataFrame, model: list[Level]) -> DataFrame:
    """Add log10 probabilities of each text, as the words it holds and one end.

    New columns, which replace those of the same names: ``n_tokens``,
    ``n_known`` (tokens that the model has counted), ``train_tokens``,
    ``base_score`` (each token by its own count plus one) and ``score`` (by
    the model). Perplexity is ``10 ** (-score / n_tokens)``.
    """
    kinds = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    rows = documents.drop(*kinds)
    schema = rows.withColumns({name: F.lit(0).cast(kind) for name, kind in kinds.items()}).schema
    return rows.mapInArrow(lambda batches: _score(batches, model), schema)


def _joined(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A hash of each run with one more token after it."""
    return mix(before * _FACTOR + tokens)


_STARTS = [_START, _joined(_START, _START)]


def _shifted(values: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value before each one, and ``start`` at the first of each text."""
    out = np.append(start, values[:-1])[: len(values)]
    out[first] = start
    return out


def _runs(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The first token of each text, and the runs of one, two and three tokens that end at each token."""
    words = Words(texts, lower=True)
    tokens = np.insert(words.hashes(), words.first[1:], _END)
    first = words.first[:-1] + np.arange(len(words.counts))
    runs = [tokens]
    for start in _STARTS:
        runs.append(_joined(_shifted(runs[-1], start, first), tokens))
    return first, runs


def _merged(held: list[tuple[np.ndarray, list[np.ndarray]]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, with the sums of their columns; ``held`` is emptied to free its memory."""
    keys = np.concatenate([keys for keys, _ in held])
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, sums = keys[heads], []
    for n in range(len(held[0][1])):
        sums.append(np.add.reduceat(np.concatenate([columns[n] for _, columns in held])[order], heads))
    held.clear()
    return keys, sums


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, first bytes of all first, so that those which are alike take little room."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _sums_by_part(held: list, bits: int) -> Iterator[pa.RecordBatch]:
    keys, columns = _merged(held)
    parts = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(keys)]
    for start, stop in zip(cuts[:-1], cuts[1:]):
        steps = np.diff(keys[start:stop], prepend=np.uint64(0))
        row = {"part": int(parts[start]), "size": int(stop - start), "keys": _packed(steps)}
        row["columns"] = [_packed(values[start:stop]) for values in columns]
        yield pa.RecordBatch.from_pylist([row])


def _count(batches: Iterator[pa.RecordBatch], length: int, longer: Level | None, bits: int) -> Iterator[pa.RecordBatch]:
    """Sums of the runs of ``length`` tokens, sent on whenever many have come together."""
    table, off = (longer.open(), longer.discounts) if longer else (None, None)
    held, size = [], 0
    for batch in slices(batches, "text", _SLICE_BYTES):
        first, runs = _runs(batch.column("text"))
        keys, once = runs[length - 1], np.ones(len(runs[0]))
        if longer:
            seen, counts = table.values(runs[length])[:2] if longer.columns > 1 else table.values(runs[length]) * 2
            follows = [counts / seen, off[np.minimum(counts, 3).astype(int)] / seen]
            ends = np.append(first[1:], len(keys)) - 1
            columns = [np.append(once, 0), np.append(1 / seen, 0)]
            for values in follows:
                moved = np.append(values[1:], [0, values[first].sum()])
                moved[ends] = 0
                columns.append(moved)
            held.append(_merged([(np.append(keys, _STARTS[length - 1]), columns)]))
        else:
            held.append(_merged([(keys, [once])]))
        size += len(held[-1][0])
        if size >= _HELD_RUNS:
            yield from _sums_by_part(held, bits)
            held, size = [], 0
    if held:
        yield from _sums_by_part(held, bits)


def _add(batches: Iterator[pa.RecordBatch], folder: str, bits: int) -> Iterator[pa.RecordBatch]:
    """Write the totals of each part; rows arrive sorted by part."""
    now, held = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["part"] != now:
                yield _write(now, held, folder, bits)
                held = []
            now, size = row["part"], row["size"]
            keys = np.cumsum(_unpacked(row["keys"], size, np.uint64), dtype=np.uint64)
            held.append((keys, [_unpacked(data, size, np.float64) for data in row["columns"]]))
            if len(held) > 1 and sum(len(keys) for keys, _ in held[1:]) > max(_HELD_RUNS // 2, len(held[0][0])):
                held = [_merged(held)]
    if held:
        yield _write(now, held, folder, bits)


def _write(part: int, held: list, folder: str, bits: int) -> pa.RecordBatch:
    keys, columns = _merged(held)
    columns[:3] = [np.rint(values).astype(np.int64) for values in columns[:3]]
    path = f"{folder}/{uuid.uuid4().hex}"
    write_counts(path, bits, keys, columns)
    seen, counts = columns[0], columns[min(1, len(columns) - 1)]
    row = {"part": part, "path": path, "seen": int(seen.sum()), "types": int((seen > 0).sum())}
    row |= {"distinct": int(counts.sum()), "classes": np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()}
    return pa.RecordBatch.from_pylist([row])


def _discounts(classes: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n = classes.astype(float)
    if not n[0]:
        return np.zeros(4)
    share = n[0] / (n[0] + 2 * n[1])
    steps = [k + 1 - (k + 2) * share * n[k + 1] / n[k] if n[k] else 0.0 for k in range(3)]
    return np.clip([0.0, *steps], 0.0, [0.0, 1.0, 2.0, 3.0])


def _score(batches: Iterator[pa.RecordBatch], model: list[Level]) -> Iterator[pa.RecordBatch]:
    tables, words = [level.open() for level in model], model[0]
    rest = np.append(words.classes[:2], words.types - words.classes[:2].sum())
    spread = rest @ words.discounts[1:] / words.total if words.total else 1.0

    for batch in slices(batches, "text", _SLICE_BYTES):
        first, runs = _runs(batch.column("text"))
        chance, total, left = spread / (words.types + 1), max(words.total, 1), 1.0
        for n, (level, table, keys) in enumerate(zip(model, tables, runs)):
            longest = n == ORDER - 1
            columns = table.values(keys if longest else np.append(keys, _STARTS[n]))
            counts = columns[0 if longest else 1][: len(keys)]
            chance = (counts - level.discounts[np.minimum(counts, 3).astype(int)]) / total + left * chance
            if n == 0:
                seen = columns[0][:-1]
            if not longest:
                total, taken = (_shifted(values[:-1], values[-1:], first) for values in columns[2:])
                left = np.where(total > 0, taken / np.maximum(total, 1), 1.0)
                total = np.maximum(total, 1)
        base = np.log10((seen + 1) / (words.seen + words.types + 1))
        sizes = np.diff(np.append(first, len(seen)))
        text = np.repeat(np.arange(len(first)), sizes)
        columns = {name: batch.column(name) for name in batch.schema.names}
        yield pa.record_batch(
            columns
            | {
                "n_tokens": pa.array(sizes),
                "n_known": pa.array(np.bincount(text, seen > 0, len(first)).astype(np.int64)),
                "train_tokens": pa.array(np.full(len(first), words.seen, np.int64)),
                "base_score": pa.array(np.bincount(text, base, len(first))),
                "score": pa.array(np.bincount(text, np.log10(chance), len(first))),
            }
        )


def scored_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all texts under a model that a seventh of them had no part in."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(documents, train_ngram_model(documents.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
