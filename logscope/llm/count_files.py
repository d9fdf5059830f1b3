"""Counts by 64-bit key, in array files that tasks memory-map.

A part holds the keys that begin with the same bits. They lie in buckets of a
few keys, and as a key's place gives its first bits, only the others are
stored. Counts take one byte each; the few of 255 and more are listed apart.
"""

from __future__ import annotations

import os

import numpy as np

_MANY = 255


def write_counts(path: str, bits: int, keys: np.ndarray, columns: list[np.ndarray]) -> None:
    """Write one part: sorted distinct unsigned keys that share their first ``bits`` bits, and their values.

    Columns of whole numbers are kept exactly, others in single precision.
    """
    shift = _shift(bits, len(keys))
    buckets = (keys >> shift) & _mask(64 - bits - int(shift))
    ends = np.cumsum(np.bincount(buckets.astype(np.int64), minlength=1 << (64 - bits - int(shift))))
    high = (keys & _mask(int(shift))) >> np.uint64(32)
    np.save(f"{path}.ends.npy", np.append(0, ends).astype(np.uint32))
    np.save(f"{path}.low.npy", keys.astype(np.uint32))
    np.save(f"{path}.high.npy", high.astype(np.min_scalar_type((1 << max(int(shift) - 32, 1)) - 1)))
    for n, values in enumerate(columns):
        if values.dtype.kind == "f":
            np.save(f"{path}.{n}.npy", values.astype(np.float32))
        else:
            many = np.flatnonzero(values >= _MANY)
            np.save(f"{path}.{n}.npy", np.minimum(values, _MANY).astype(np.uint8))
            np.save(f"{path}.{n}-many.npy", np.stack([many, values[many]]))


def _shift(bits: int, count: int) -> np.uint64:
    """By how much to shift a key so that only the bits of its part and bucket are left."""
    return np.uint64(max(32, 64 - bits - max(1, count.bit_length() - 2)))


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


class CountFiles:
    """Reads what ``write_counts`` wrote, given the files by the number that their keys begin with."""

    def __init__(self, bits: int, files: dict[int, str], columns: int):
        self.bits, self.files, self.columns = bits, files, columns
        self.open: dict[str, np.ndarray] = {}

    def _array(self, path: str, name: str | int) -> np.ndarray:
        file = f"{path}.{name}.npy"
        if file not in self.open:
            self.open[file] = np.load(file, mmap_mode="r") if os.path.getsize(file) > 128 else np.load(file)
        return self.open[file]

    def values(self, keys: np.ndarray) -> list[np.ndarray]:
        """The columns for each key, with 0 for keys that are not there."""
        order = np.argsort(keys)
        keys = keys[order]
        out = [np.zeros(len(keys)) for _ in range(self.columns)]
        parts = keys >> np.uint64(64 - self.bits) if self.bits else np.zeros(len(keys), np.uint64)
        cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), len(keys)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            path = self.files.get(int(parts[start])) if start < stop else None
            if path:
                rows, at = self._found(path, keys[start:stop])
                for n, values in enumerate(out):
                    values[order[start + rows]] = self._column(path, n, at)
        return out

    def _found(self, path: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys the part holds, and where."""
        ends, lows, highs = (self._array(path, name) for name in ("ends", "low", "high"))
        shift = _shift(self.bits, len(lows))
        buckets = ((keys >> shift) & _mask(64 - self.bits - int(shift))).astype(np.int64)
        at, stop = ends[buckets].astype(np.int64), ends[buckets + 1].astype(np.int64)
        low, high = keys.astype(np.uint32), ((keys & _mask(int(shift))) >> np.uint64(32)).astype(highs.dtype)
        known, rows = np.zeros(len(keys), bool), np.flatnonzero(at < stop)
        while len(rows):
            here = at[rows]
            same = (lows[here] == low[rows]) & (highs[here] == high[rows])
            known[rows[same]] = True
            rows = rows[~same]
            at[rows] += 1
            rows = rows[at[rows] < stop[rows]]
        rows = np.flatnonzero(known)
        return rows, at[rows]

    def _column(self, path: str, n: int, at: np.ndarray) -> np.ndarray:
        held = self._array(path, n)
        values = held[at].astype(float)
        if held.dtype == np.uint8:
            many = np.flatnonzero(values == _MANY)
            if len(many):
                places, counts = self._array(path, f"{n}-many")
                values[many] = counts[np.searchsorted(places, at[many])]
        return values
