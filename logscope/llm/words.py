"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a maximal run of bytes other than space and the ASCII control
characters 0x09 to 0x0D. Texts are handled in slices of a few megabytes, so
memory follows the slice and the longest single text, not the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = 0xD1342543DE82EF95
_LONG_WORD = 64


class Words:
    """Texts joined in one byte buffer, and where their words start and end.

    Text ``i`` holds the words ``first[i]`` to ``first[i + 1] - 1``. Null
    texts hold none. With ``lower``, the letters A to Z are lower-cased.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.offsets = text_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        size = len(self.data)
        space = _SPACE[self.data]
        opens, closes = np.ones(size, bool), np.ones(size, bool)
        opens[1:], closes[:-1] = space[:-1], space[1:]
        opens[self.offsets[self.offsets < size]] = True
        closes[self.offsets[self.offsets > 0] - 1] = True
        self.starts = np.flatnonzero(opens & ~space)
        self.ends = np.flatnonzero(closes & ~space) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``data``, eight bytes at a time for all stretches together."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64))
    at, rows = 0, np.flatnonzero(length <= _LONG_WORD)
    while len(rows):
        left = np.minimum(length[rows] - at, 8)
        out[rows] = mix(out[rows] ^ (blocks[starts[rows] + at] & _LOW_BYTES[left]))
        at += 8
        rows = rows[length[rows] > at]
    for row in np.flatnonzero(length > _LONG_WORD):
        held = data[starts[row] : ends[row]]
        out[row] = int.from_bytes(blake2b(held, digest_size=8).digest(), "little")
    return out


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each starts, with the end last."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str, size_limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``size_limit`` bytes of ``column``, or one row.

    Memory that Arrow has no more use for goes back to the system after each
    batch, since the workers live on between tasks.
    """
    for batch in batches:
        size = text_bytes(batch.column(column))[1] if batch.num_rows else np.zeros(1, np.int64)
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(size, size[row] + size_limit, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end
        pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * _ODD
    return values ^ (values >> np.uint64(32))


def gram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` neighbouring words, by the position of the first.

    Runs of 1, 2, 4, ... words are joined in pairs, so the work grows with the
    logarithm of ``length``.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total, done, block, size, rest = None, 0, hashes, 1, length
    while rest:
        if rest & 1:
            total = block if total is None else _joined(total, done, block, size)
            done += size
        rest >>= 1
        if rest:
            block = _joined(block, size, block, size)
            size *= 2
    return mix(total[: len(hashes) - length + 1] + np.uint64(length))


def _joined(left: np.ndarray, left_size: int, right: np.ndarray, right_size: int) -> np.ndarray:
    n = min(len(left), len(right) - left_size)
    factor = np.uint64(pow(_FACTOR, right_size, 1 << 64))
    return left[:n] * factor + right[left_size : left_size + n]


def within_text(words: Words, length: int) -> np.ndarray:
    """Positions at which ``length`` words of one and the same text start."""
    spare = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return np.flatnonzero(spare >= length)


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return pa.array(values.view(np.int64))
