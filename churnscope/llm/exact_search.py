"""Exact nearest neighbours by inner product of whole-number vectors.

Candidates lie in blocks, dimension after dimension. A query adds up its products with a block
a few dimensions at a time, those in which the query is largest first. What the other
dimensions can still add is at most the product of the lengths that query and candidate have
left there, so candidates that can't reach the query's best ones any more drop out, and later
dimensions are read for few of them. No neighbour is ever missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.tables import stored
from churnscope.llm.whole_vectors import as_longs, whole_vectors

#: Numbers that a block holds at most, about, and dimensions added up at a time.
BLOCK, STEP = 2 ** 19, 8

_PACKED = ["rows", "ids", "numbers"]


class Block:
    """Vectors side by side: ``numbers[dimension, vector]``."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers
        self.steps = [numbers[i:i + STEP].astype(float) for i in range(0, len(numbers), STEP)]
        self.masses = np.stack([(s * s).sum(0) for s in self.steps])
        self.mass = self.masses.sum(0)

    def near(self, query: np.ndarray, k: int, least: float) -> np.ndarray:
        """Places of all vectors that can be among the ``k`` with the largest product with
        ``query``, given that it has found ``k`` of at least ``least``."""
        parts = [query[i:i + STEP].astype(float) for i in range(0, len(query), STEP)]
        masses = np.array([p @ p for p in parts])
        places, score, left, own, known = np.arange(len(self.mass)), 0.0, self.mass, masses.sum(), np.isfinite(least)
        # Sums and roots of doubles are off by less than this.
        slack = 1e-9 * np.sqrt(self.mass.max() * own)
        for step in np.argsort(-masses):
            whole = len(places) == len(self.mass)
            numbers, mass = self.steps[step], self.masses[step]
            score = score + parts[step] @ (numbers if whole else numbers[:, places])
            left = left - (mass if whole else mass[places])
            own -= masses[step]
            reach = np.sqrt(np.maximum(left * own, 0)) + slack
            if not known and len(places) > k:
                least = max(least, np.partition(score - reach, len(places) - k)[len(places) - k])
            open_ = score + reach >= least
            places, score, left = places[open_], score[open_], left[open_]
        return places

    def products(self, query: np.ndarray, places: np.ndarray) -> list[int]:
        numbers = self.numbers[:, places]
        large = float(np.abs(query.astype(float)).max()) * float(np.abs(numbers.astype(float)).max(initial=0)) * len(query) >= 2 ** 62
        return (query.astype(object) @ numbers.astype(object) if large else query @ numbers).tolist()


def _packed(vectors: DataFrame, width: int, prefix: str) -> DataFrame:
    """``vectors`` in blocks of limited size, one per row."""
    most = max(1, BLOCK // width)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, most - count))
                batch = batch.slice(most - count)
                count += held[-1].num_rows
                if count == most:
                    yield block(held)
                    held, count = [], 0
        if held:
            yield block(held)

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        numbers = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)
        columns = [table.column("row").to_numpy(), table.column("vec_id").to_numpy(), numbers.T]
        return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(c).tobytes()]) for c in columns],
                                          [prefix + name for name in _PACKED])

    return vectors.mapInArrow(pack, ", ".join(f"{prefix}{name} binary" for name in _PACKED))


def search(vectors: DataFrame, column: str = "embedding", scale: int = 256, every: int = 50, k: int = 5) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``every``, the ``k`` other rows with the
    largest inner product of ``floor(scale * component)``: ``query_id, rank, vec_id, score``,
    ties to the smaller id, all rows if there are no more than ``k``.

    Every row counts, copies and repeated ids too, but for those without an id; see
    ``whole_vectors`` for unusable vectors and unequal lengths. Every block of
    queries meets every block of candidates, in a task of its own once there are too many queries
    for Spark to broadcast, and only the best of each query leave the task.
    """
    whole, width = whole_vectors(vectors.where("vec_id is not null"), column, scale, ["vec_id"])
    # The number tells a row from others with its id.
    rows = stored(whole.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), "vector"))

    def blocks(some: DataFrame, prefix: str = "") -> DataFrame:
        return _packed(some.repartition(some.count() * width // BLOCK + 1), width, prefix)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids = defaultdict(list), {}
        for batch in batches:
            for pair in range(batch.num_rows):
                asked, asked_ids, questions, row, vec_id, numbers = (
                    np.frombuffer(batch.column(name)[pair].as_buffer(), np.int64)
                    for name in [*("query_" + n for n in _PACKED), *_PACKED])
                block = Block(numbers.reshape(width, -1))
                ids.update(zip(asked.tolist(), asked_ids.tolist()))
                for number, query in zip(asked.tolist(), questions.reshape(width, -1).T):
                    found = best[number]
                    # One more than k, as the query itself may be among them.
                    places = block.near(query, k + 1, -found[k - 1][0] if len(found) == k else -np.inf)
                    found += [(-score, vec, at) for score, vec, at in zip(
                        block.products(query, places), vec_id[places].tolist(), row[places].tolist()) if at != number]
                    found.sort()
                    del found[k:]
        flat = [(number, ids[number], vec, -score) for number, found in best.items() for score, vec, _ in found]
        columns = list(zip(*flat)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), as_longs(np.array(columns[3], object))],
                                         ["row", "query_id", "vec_id", "score"])

    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (blocks(rows.where(F.col("vec_id") % every == 0), "query_").crossJoin(blocks(rows)).mapInArrow(compare, "row long, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
