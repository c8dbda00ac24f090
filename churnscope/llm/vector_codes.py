"""Vectors compressed to short codes: each part of a vector becomes the index of its nearest
codebook entry.

Every position has a codebook, improved over several rounds in which parts go to their nearest
entry and entries move to the mean of their parts. Nearest entries are found by way of pivots,
a few parts that never move: how far each part is from them is computed once and stored. The
distance between a part and an entry can't be less than the difference of their distances to a
pivot, so a round measures only pivots against entries, tries entries in the order of these
bounds, and stops where the bound exceeds the best distance found. All arithmetic is in whole
numbers, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.tables import stored
from churnscope.llm.whole_vectors import as_longs, matrix, summed, unbounded, whole_vectors


class Codes(NamedTuple):
    """``rows``: the input's chosen columns, ``code`` (one index per part) and ``error`` (squared
    distance between the vector and its entries). ``codebooks[part][entry]`` are whole numbers."""

    rows: DataFrame
    codebooks: list[list[list[int]]]


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(((some[:, None] - others) ** 2).sum(2).astype(float))


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` of ``entries``, each the one farthest in sum from those taken before."""
    apart, taken = _distances(entries, entries), [0]
    while len(taken) < min(count, len(entries)):
        reach = apart[taken].sum(0)
        reach[taken] = -1
        taken.append(int(reach.argmax()))
    return entries[taken]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each part's nearest entry, ties to the lower index."""
    from_pivots, bound = _distances(pivots, entries), np.zeros((len(parts), len(entries)))
    for known, far in zip(to_pivots.T, from_pivots):
        # Less what rounding may have added.
        np.maximum(bound, np.abs(known[:, None] - far) - 1e-6 * (known[:, None] + far), out=bound)
    order, bound = np.argsort(bound, axis=1, kind="stable"), np.sort(bound, axis=1)
    rows = np.arange(len(parts))
    index = order[:, 0].copy()
    least = ((parts - entries[index]) ** 2).sum(1)
    for nth in range(1, len(entries)):
        rows = rows[bound[rows, nth] ** 2 <= least[rows].astype(float)]
        if not len(rows):
            break
        entry = order[rows, nth]
        distance = ((parts[rows] - entries[entry]) ** 2).sum(1)
        closer = (distance < least[rows]) | (distance == least[rows]) & (entry < index[rows])
        index[rows[closer]], least[rows[closer]] = entry[closer], distance[closer]
    return index, least


def compress(vectors: DataFrame, column: str = "embedding", keep: tuple[str, ...] = ("vec_id", "label"), scale: int = 4096,
             parts: int = 8, entries: int = 16, rounds: int = 6, pivots: int = 4) -> Codes:
    """Codes of all vectors, in whole numbers ``floor(scale * component)``.

    Codebooks start from the vectors with the smallest values in the first column of ``keep``
    (ties: in the vector), and hold fewer entries if there are fewer vectors. Equal rows each
    get their code. See ``whole_vectors`` for rows that are left out and vectors of unequal
    length; without any vector the result is empty.
    """
    spark = vectors.sparkSession
    whole, width = whole_vectors(vectors, column, scale, list(keep), parts)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema[:-1])
    start = whole.orderBy(F.col(keep[0]).asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not start.num_rows:
        return Codes(spark.createDataFrame([], f"{types}, code array<int>, error long"), [])
    length = width // parts

    def split(rows: np.ndarray) -> np.ndarray:
        return rows.reshape(len(rows), parts, length).swapaxes(0, 1)

    books = split(matrix(start.column("vector").combine_chunks(), width))
    fixed = [far_apart(book, pivots) for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = split(matrix(batch.column("vector"), width))
            far = np.concatenate([_distances(part, pivot) for part, pivot in zip(cut, fixed)], axis=1)
            far = pa.ListArray.from_arrays(np.arange(len(far) + 1, dtype=np.int32) * far.shape[1], far.ravel().astype(np.float32))
            yield pa.RecordBatch.from_arrays([*batch.columns, far], [*batch.schema.names, "to_pivots"])

    measured = stored(whole.mapInArrow(measure, f"{types}, vector array<long>, to_pivots array<float>"))

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        far = batch.column("to_pivots").flatten().to_numpy().reshape(batch.num_rows, parts, -1).swapaxes(0, 1)
        for part, known, book, pivot in zip(split(matrix(batch.column("vector"), width)), far.astype(float), books, fixed):
            yield part, *nearest(part, known, book, pivot)

    for _ in range(rounds):
        def gathered(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            sums = np.zeros((*books.shape[:2], length + 1), object)
            for (part, index, _), into in zip(assigned(batch, books), sums):
                for entry in np.unique(index):
                    own = part[index == entry]
                    into[entry] = [*own.sum(0).tolist(), len(own)]
            return sums.ravel()

        sums = summed(measured.select("vector", "to_pivots"), gathered, books.size + books.shape[0] * books.shape[1])
        sums = np.array(sums, object).reshape(*books.shape[:2], length + 1)
        books = unbounded(np.array([[[s // total[-1] for s in total[:-1]] if total[-1] else entry for total, entry in zip(*pair)]
                                    for pair in zip(sums, books.tolist())], object))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(index, error) for _, index, error in assigned(batch, books)]
            code = np.stack([index for index, _ in found], 1).astype(np.int32)
            code = pa.ListArray.from_arrays(np.arange(len(code) + 1, dtype=np.int32) * parts, code.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], code, as_longs(sum(error for _, error in found))],
                                             [*keep, "code", "error"])

    return Codes(measured.mapInArrow(encode, f"{types}, code array<int>, error long"), books.tolist())
