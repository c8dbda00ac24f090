"""Whitened embeddings: principal components scaled to unit variance.

Equal vectors are grouped first. The mean and the covariance are fitted on the groups, which
weigh one each or as many as they hold, every group is whitened once, and the results are
joined back to the rows. So a vector that fills a large share of the table costs as much as
any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.tables import stored
from churnscope.llm.whole_vectors import as_longs, matrix, summed, whole_vectors

_RESULT = "n long, deviation long, explained array<double>, whitened array<double>, identity_error double"


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _floats(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(float)


def _covariance(groups: DataFrame, mean: np.ndarray, total: int) -> np.ndarray:
    """Weighted covariance of ``groups`` (vector, weight), each centred before it is multiplied."""
    width = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            centred = _floats(batch.column("vector"), width) - mean
            gram += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), _lists(gram)], ["line", "products"])

    lines = (groups.mapInArrow(products, "line int, products array<double>").groupBy("line")
             .agg(Summarizer.sum(array_to_vector("products")).alias("products")).collect())
    return np.stack([r.products.toArray() for r in sorted(lines, key=lambda r: r.line)]) / total


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", scale: int = 256, components: int = 4,
           weigh_copies: bool = False) -> DataFrame:
    """``key`` and its vector's first ``components`` whitened components, of ``x = floor(scale * c)``.

    One row per row of ``vectors`` with a usable vector (see ``whole_vectors``): ``n``, the
    vectors fitted on (distinct ones, or with ``weigh_copies`` all); ``deviation``, the sum of
    ``(n * x - sums) ** 2`` over dimensions; ``explained``, each component's share of the whole
    variance; ``whitened``; and ``identity_error``, the largest difference between the whitened
    vectors' covariance and the identity. Components without variance are 0 throughout, which
    that error shows. Equal rows each get their result.
    """
    spark = vectors.sparkSession
    whole, width = whole_vectors(vectors, column, scale, [key])
    whole = stored(whole)
    weight = F.count(F.lit(1)) if weigh_copies else F.lit(1)
    groups = stored(whole.groupBy("vector").agg(weight.cast("long").alias("weight")))

    def sums_of(batch: pa.RecordBatch) -> np.ndarray:
        times = batch.column("weight").to_numpy()
        weighted = matrix(batch.column("vector"), width) * times[:, None]
        return np.array([*weighted.sum(0).tolist(), int(times.sum())], object)

    *sums, n = summed(groups, sums_of, width + 1)
    if not n:
        return spark.createDataFrame([], f"`{key}` {whole.schema[0].dataType.simpleString()}, {_RESULT}")
    mean = np.array([s / n for s in sums])
    covariance = _covariance(groups, mean, n)
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    varies = variance > 1e-12 * np.trace(covariance)
    project = np.where(varies, axes / np.sqrt(np.where(varies, variance, 1)), 0)
    explained = np.where(varies, variance / (np.trace(covariance) or 1), 0)

    largest, squares = max(map(abs, sums)), sum(s * s for s in sums)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            kind = np.int64 if rows.dtype != object and largest * 2 ** 26 * width < 2 ** 63 else object
            with_sums = (rows.astype(kind) @ np.array(sums, kind)).astype(object)
            deviation = n * n * (rows * rows).sum(1).astype(object) - 2 * n * with_sums + squares
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, as_longs(deviation), _lists((_floats(batch.column("vector"), width) - mean) @ project)],
                ["vector", "weight", "deviation", "whitened"])

    done = stored(groups.mapInArrow(whitened, "vector array<long>, weight long, deviation long, whitened array<double>"))
    spread = _covariance(done.select(F.col("whitened").alias("vector"), "weight"), np.zeros(len(variance)), n)
    error = float(np.abs(spread - np.eye(len(variance))).max())
    return (whole.join(done, "vector")
            .select(key, F.lit(n).cast("long").alias("n"), "deviation", F.array(*map(F.lit, explained.tolist())).alias("explained"),
                    "whitened", F.lit(error).alias("identity_error")))
