"""Words of many texts at once, as numpy arrays over an Arrow batch's own bytes.

A word is a run of bytes other than space and the controls 0x09-0x0D. Hashes are 64-bit
and depend only on the bytes, so every task of every run gets the same value for the
same word or word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once. Work arrays take some 30 times as much memory.
SLICE_BYTES = 1 << 20

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a fixed, invertible mapping)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class _Powers:
    """Powers of an odd step modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, step: np.uint64):
        self.step, self.up, self.down = int(step), np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << int(n - 1).bit_length()
            inverse = pow(self.step, -1, 1 << 64)
            self.up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, self.step, np.uint64)])
            self.down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, inverse, np.uint64)])
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


def span_hashes(values: np.ndarray, powers: _Powers, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[starts[i]:ends[i]]`` for every i, whatever the spans' overlap."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of consecutive texts. ``first[i]:first[i + 1]`` are those of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        self.data, self.offsets = data, offsets
        space = _IS_SPACE[data]
        after_space = np.ones(len(data) + 1, bool)
        after_space[1:] = space
        after_space[offsets] = True
        before_space = np.ones(len(data) + 1, bool)
        before_space[:-1] = space
        before_space[offsets] = True
        self.starts = np.flatnonzero(~space & after_space[:-1])
        self.ends = np.flatnonzero(~space & before_space[1:]) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], _BYTE_POWERS, self.starts, self.ends)

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words longer than ``size`` bytes, and the hashes of their first ``size``."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        starts = self.starts[longer]
        return longer, span_hashes(_BYTE_VALUES[self.data], _BYTE_POWERS, starts, starts + size)

    def text_of(self) -> np.ndarray:
        """Number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def sequence_hashes(word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each sequence of words ``starts[i]:ends[i]``."""
    return span_hashes(word_hashes, _WORD_POWERS, starts, ends)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``begin, end, bytes, offsets`` of runs of rows holding about ``size`` bytes of text
    (one row at least, however long it is). A null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1
        end = min(max(end, begin + 1), len(column))
        yield begin, end, data[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]
        begin = end


def word_counts(docs: DataFrame, max_bytes: int) -> DataFrame:
    """``word, n`` for every word of ``docs`` (``text``) of at most ``max_bytes`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), 4 * SLICE_BYTES):
                words = Words(data, offsets)
                _, at, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
                starts, sizes = words.starts[at], words.ends[at] - words.starts[at]
                short = sizes <= max_bytes
                starts, sizes, counts = starts[short], sizes[short], counts[short]
                done = np.r_[0, np.cumsum(sizes)]
                letters = data[np.repeat(starts - done[:-1], sizes) + np.arange(done[-1])]
                yield pa.RecordBatch.from_pydict({
                    "word": pa.StringArray.from_buffers(len(sizes), pa.py_buffer(done.astype(np.int32)),
                                                        pa.py_buffer(letters)), "n": counts})

    return (docs.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))
