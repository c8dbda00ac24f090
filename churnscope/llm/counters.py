"""Counts of hashed items over a whole corpus, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 1 << 12


def hashed_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], size: int) -> np.ndarray:
    """How many hashes fall on each of ``size`` places (a power of two), by their low bits.

    ``hashes`` yields arrays of 64-bit hashes for a batch of ``df``. Each task counts into a
    table of its own and passes on the parts that aren't empty; these add up in parallel. The
    result, 8 bytes a place, is all that reaches Spark's driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.int64)
        for batch in batches:
            for found in hashes(batch):
                table += np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size)
        parts = table.reshape(-1, min(_BLOCK, size))
        used = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_pydict({"block": pa.array(used, pa.int64()),
                                          "counts": pa.array([parts[i].tobytes() for i in used], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                part = np.frombuffer(counts.as_buffer(), np.int64)
                sums[block] = sums[block] + part if block in sums else part
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums.keys(), pa.int64()),
                                          "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "block long, counts binary"
    total = np.zeros((max(size // _BLOCK, 1), min(_BLOCK, size)), np.int64)
    for row in df.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        total[row.block] = np.frombuffer(row.counts, np.int64)
    return total.ravel()
