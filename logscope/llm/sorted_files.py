"""Lookup tables that tasks memory-map: sorted arrays of 64-bit keys with their values.

The keys are cut into ranges of about a million, one set of array files for
each, so no task writes or holds the whole table and readers load only the
pages they touch.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.files import mounted_folder
from logscope.llm.tables import stored

RANGE_KEYS = 1_000_000


def write_sorted(table: DataFrame, label: str) -> list[tuple[int, str]]:
    """Write a stored table of a distinct long ``key`` and value columns.

    Returns the first possible key and the file name of each range, in order.
    Every attempt of a task writes files of its own; those of failed attempts
    are not listed.
    """
    bits = max(0, (table.count() // RANGE_KEYS).bit_length())
    folder = mounted_folder(table.sparkSession, label)
    os.makedirs(folder)
    part = F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long")
    files = stored(
        table.withColumn("part", part)
        .repartition(1 << bits, "part")
        .sortWithinPartitions("part", "key")
        .mapInArrow(lambda batches: _write(batches, folder), "part long, path string"),
        label + "-files",
    )
    return [(part << (64 - bits) if bits else -(1 << 63), path) for part, path in sorted(map(tuple, files.collect()))]


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    held, part = [], None
    for batch in batches:
        parts = batch.column("part").to_numpy()
        for cut in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(parts)) + 1):
            if not len(cut):
                continue
            if parts[cut[0]] != part:
                if held:
                    yield _save(held, part, folder)
                held, part = [], int(parts[cut[0]])
            held.append(batch.slice(cut[0], len(cut)))
    if held:
        yield _save(held, part, folder)


def _save(held: list[pa.RecordBatch], part: int, folder: str) -> pa.RecordBatch:
    path = f"{folder}/{uuid.uuid4().hex}"
    table = pa.Table.from_batches(held).drop_columns(["part"])
    for name in table.column_names:
        column = table.column(name)
        if pa.types.is_binary(column.type):
            column = pa.concat_arrays([chunk.cast(pa.large_binary()) for chunk in column.chunks])
            _, offsets, data = column.buffers()
            np.save(f"{path}.{name}-ends.npy", np.frombuffer(offsets, np.int64)[: len(column) + 1])
            np.save(f"{path}.{name}.npy", np.frombuffer(data or b"", np.uint8))
        else:
            np.save(f"{path}.{name}.npy", column.to_numpy())
    return pa.record_batch({"part": pa.array([part], pa.int64()), "path": pa.array([path])})


class SortedFiles:
    """Reads what ``write_sorted`` wrote, by keys given as a sorted array."""

    def __init__(self, files: list[tuple[int, str]]):
        self.lows = np.array([low for low, _ in files], np.int64)
        self.paths = [path for _, path in files]
        self.open: dict[str, np.ndarray] = {}

    def _array(self, path: str, name: str) -> np.ndarray:
        file = f"{path}.{name}.npy"
        if file not in self.open:
            self.open[file] = np.load(file, mmap_mode="r") if os.path.getsize(file) > 128 else np.load(file)
        return self.open[file]

    def _found(self, keys: np.ndarray) -> Iterator[tuple[str, slice, np.ndarray, np.ndarray]]:
        cuts = np.append(np.searchsorted(keys, self.lows), len(keys))
        for path, start, stop in zip(self.paths, cuts[:-1], cuts[1:]):
            if start < stop:
                held = self._array(path, "key")
                at = np.minimum(np.searchsorted(held, keys[start:stop]), len(held) - 1)
                yield path, slice(start, stop), at, held[at] == keys[start:stop]

    def numbers(self, keys: np.ndarray, names: list[str], missing: float = 0.0) -> list[np.ndarray]:
        """The named values of each key, or ``missing``."""
        out = [np.full(len(keys), missing) for _ in names]
        for path, where, at, known in self._found(keys):
            for values, name in zip(out, names):
                values[where] = np.where(known, self._array(path, name)[at], missing)
        return out

    def bytes(self, keys: np.ndarray, name: str) -> pa.Array:
        """The named binary value of each key; all keys must be there."""
        parts = [pa.array([], pa.large_binary())]
        for path, _, at, known in self._found(keys):
            if not known.all():
                raise KeyError("a key is not in the table")
            ends, data = self._array(path, name + "-ends"), self._array(path, name)
            held = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
            parts.append(held.take(pa.array(at)))
        return pa.concat_arrays(parts)
