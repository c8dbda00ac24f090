"""Vectors of whole numbers: scaled, rounded down, and summed without rounding errors.

Sums, distances and products of whole numbers don't depend on the order in which tasks add
them up, so everything built on them is the same in every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, column: str, scale: int, others: list[str],
                  multiple: int = 1) -> tuple[DataFrame, int]:
    """The columns ``others`` and ``vector``, which holds ``floor(scale * component)`` of
    ``column``; and the length of all vectors, a multiple of ``multiple``.

    Rows whose vector is null or holds null or non-finite components are left out. Vectors
    shorter than the longest are filled up with zeros. Values beyond a long become its ends.
    """
    good = (vectors.select(*others, F.col(column).cast("array<double>").alias("vector"))
            .where("forall(vector, c -> abs(c) < double('infinity'))"))
    longest = good.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // multiple)) * multiple
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    return good.select(*others, F.transform(filled, lambda c: F.floor(c * scale)).alias("vector")), width


def unbounded(values: np.ndarray) -> np.ndarray:
    """``values``, but those too large for exact squares and sums in 64 bits come as Python's
    integers, which are slower and never overflow."""
    small = not values.size or (values.max() < 2 ** 26 and values.min() > -2 ** 26)
    return values.astype(np.int64 if small else object)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of whole numbers per vector."""
    return unbounded(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width))


def as_longs(values: np.ndarray) -> pa.Array:
    """``values`` as longs; those beyond become its ends."""
    return pa.array(np.clip(values, -2 ** 63, 2 ** 63 - 1).astype(np.int64))


def summed(rows: DataFrame, numbers: Callable[[pa.RecordBatch], np.ndarray], size: int) -> list[int]:
    """The ``size`` integers that ``numbers`` makes of each batch, added up over all batches."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, object)
        for batch in batches:
            if batch.num_rows:
                total += numbers(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), pa.array(map(Decimal, total.tolist()), pa.decimal128(38, 0))],
            ["place", "total"])

    totals = rows.mapInArrow(partial, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    found = {r.place: int(r.total) for r in totals.collect()}
    return [found.get(i, 0) for i in range(size)]
