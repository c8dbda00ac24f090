"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then stored with its nearest leaf. A
query walks the tree best bin first: a priority queue holds the open branches by the inner
product with their centres, and leaves are visited in the order in which they come up. How
many leaves a query visits is calibrated: some vectors are searched exhaustively, and visits
widen until the leaves visited hold the wanted share of their true neighbours.

Neighbouring leaves lie together in parts of limited size, and a large leaf in several. A query
goes once to each part that holds leaves it visits and is compared with the whole part. Parts
meet their queries as a stream, so neither a popular leaf nor many queries have to fit into one
task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.tables import stored

#: Vectors that a part holds, about, and queries compared with it at once.
PART, QUERIES = 8192, 256


class Tree:
    """Centres of a k-means hierarchy. ``children[i]`` are the nodes below node i, and a node
    without any is a leaf."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0):
        self.centres, self.children = [sample.mean(0)], [[]]
        random, open_nodes = np.random.default_rng(seed), [(0, sample)]
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(rows) <= leaf_size:
                continue
            centres = rows[random.choice(len(rows), min(branching, len(rows)), replace=False)]
            for _ in range(10):
                nearest = _nearest(rows, centres)
                used = np.unique(nearest)
                centres = np.stack([rows[nearest == i].mean(0) for i in used])
            nearest = _nearest(rows, centres)
            if len(np.unique(nearest)) < 2:
                continue
            for i in np.unique(nearest):
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), rows[nearest == i]))
                self.centres.append(centres[i])
                self.children.append([])
        self.centres = np.stack(self.centres)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        node = np.zeros(len(vectors), np.int64)
        open_nodes = [0]
        while open_nodes:
            at = open_nodes.pop()
            if self.children[at]:
                rows = np.flatnonzero(node == at)
                below = np.array(self.children[at])
                node[rows] = below[_nearest(vectors[rows], self.centres[below])]
                open_nodes += self.children[at]
        return node

    def parts(self, sizes: dict[int, int]) -> dict[int, range]:
        """The parts that hold each leaf's vectors, given how many those are. Leaves share a part
        with their neighbours in the tree."""
        found, part, held, open_nodes = {}, 0, 0, [0]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes += self.children[node]
            size = sizes.get(node, 0)
            if size:
                if held and held + size > PART:
                    part, held = part + 1, 0
                found[node] = range(part, part + -(-size // PART))
                part, held = found[node][-1], held + size
        return found

    def best_first(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves, most promising branch first."""
        nearness, leaves, queue = self.centres @ query, [], [(0.0, 0)]
        while queue and len(leaves) < visits:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                leaves.append(node)
            for child in self.children[node]:
                heapq.heappush(queue, (-nearness[child], child))
        return leaves


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * rows @ centres.T, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query_id, vec_id, score`` of each query's ``k`` best of ``vectors``, itself left out."""
    near = queries @ vectors.T
    near[query_ids[:, None] == ids] = -np.inf
    k = min(k, len(ids))
    # The matrix product rounds differently from place to place, so ties are settled by a sum
    # that doesn't, over all that come within rounding of the k-th.
    least = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k]
    slack = 1e-12 * np.abs(queries).sum(1) * np.abs(vectors).max()
    row, at = np.nonzero((near >= (least - slack)[:, None]) & np.isfinite(near))
    score = (queries[row] * vectors[at]).sum(1)
    order = np.lexsort((ids[at], -score, row))
    row, at, score = row[order], at[order], score[order]
    first = np.searchsorted(row, row)
    best = np.arange(len(row)) - first < k
    return query_ids[row[best]], ids[at[best]], score[best]


_FOUND = "query_id long, vec_id long, score double"


def _table(found: tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id, vector`` (doubles), one row per id. Null, zero and non-finite vectors, null ids
    and vectors of another length than most are left out; of an id's vectors, the smallest stays."""
    vector = F.col(column).cast("array<double>")
    good = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where("vec_id is not null and exists(vector, x -> x != 0) and "
                   "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    length = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (good.where(F.size("vector") == (length.size if length else 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def search(vectors: DataFrame, column: str = "embedding", every: int = 20, k: int = 20, recall: float = 0.97,
           sample: int = 20_000, trials: int = 200, branching: int = 16, leaf_size: int = 100) -> DataFrame:
    """For each ``vec_id`` divisible by ``every``, the ``k`` other vectors with the largest inner
    product that its leaves hold: ``query_id, rank, vec_id, score``, ties to the smaller id.

    The tree is fitted on the ``sample`` vectors with the smallest hashes, and ``recall`` is
    calibrated on ``trials`` queries against all vectors; both pass through Spark's driver.
    Every usable vector (see ``usable_vectors``) is indexed.
    """
    spark = vectors.sparkSession
    good = stored(usable_vectors(vectors, column))
    by_hash = [F.xxhash64("vec_id"), "vec_id"]
    fitted = good.orderBy(*by_hash).limit(sample).toArrow().column("vector").combine_chunks()
    if not len(fitted):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = spark.sparkContext.broadcast(Tree(_matrix(fitted), branching, leaf_size))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.value.leaf_of(_matrix(batch.column("vector"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "vector", "leaf"])

    indexed = stored(good.mapInArrow(leaves, "vec_id long, vector array<double>, leaf long"))
    # Of equal vectors, only the k + 1 smallest ids can be among any query's k best.
    among_equals = F.row_number().over(Window.partitionBy("leaf", "vector").orderBy("vec_id"))
    telling = stored(indexed.withColumn("nth", among_equals).where(F.col("nth") <= k + 1).drop("nth"))
    queries = indexed.where(F.col("vec_id") % every == 0)

    tried = queries.orderBy(*by_hash).limit(trials).toArrow()
    asked, asked_ids = _matrix(tried.column("vector").combine_chunks()), tried.column("vec_id").to_numpy()
    visits = _calibrated_visits(telling, tree.value, asked, asked_ids, k, recall) if len(asked_ids) else 0

    sizes = {r.leaf: r["count"] for r in telling.groupBy("leaf").count().collect()}
    parts = tree.value.parts(sizes)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, part = [], []
            for row, query in enumerate(_matrix(batch.column("vector")) if batch.num_rows else []):
                held, visited = 0, set()
                for nth, node in enumerate(tree.value.best_first(query, len(tree.value.centres))):
                    if nth >= visits and held > k:
                        break
                    held += sizes.get(node, 0)
                    visited.update(parts.get(node, ()))
                rows += [row] * len(visited)
                part += visited
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), taken.column("vec_id"), taken.column("vector")],
                                             ["part", "vec_id", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, held = None, [], []
        for batch in batches:
            place = np.stack([batch.column(c).to_numpy() for c in ("part", "asks")], 1)
            cuts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(1), True]) if len(place) else []
            for begin, end in zip(cuts, cuts[1:]):
                numbers = batch.column("vec_id").slice(begin, end - begin).to_numpy()
                matrix = _matrix(batch.column("vector").slice(begin, end - begin))
                if at != place[begin, 0]:
                    at, ids, held = place[begin, 0], [], []
                if not place[begin, 1]:
                    ids.append(numbers)
                    held.append(matrix)
                elif ids:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    for some in range(0, len(numbers), QUERIES):
                        yield _table(nearest_of(matrix[some:some + QUERIES], numbers[some:some + QUERIES], held[0], ids[0], k))

    # One row per leaf of the tree.
    places = spark.createDataFrame([(leaf, p[0], len(p)) for leaf, p in parts.items()], "leaf long, first long, count long")
    stored_parts = telling.join(F.broadcast(places), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "count")).alias("part"), F.lit(0).alias("asks"), "vec_id", "vector")
    asking = (queries.select("vec_id", "vector").mapInArrow(visit, "part long, vec_id long, vector array<double>")
              .select("part", F.lit(1).alias("asks"), "vec_id", "vector"))
    found = (stored_parts.unionByName(asking).repartition("part").sortWithinPartitions("part", "asks")
             .mapInArrow(compare, _FOUND))
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _calibrated_visits(vectors: DataFrame, tree: Tree, queries: np.ndarray, query_ids: np.ndarray, k: int,
                       recall: float) -> int:
    """Leaves to visit so that they hold ``recall`` of the queries' true neighbours."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PART):
                part = batch.slice(start, PART)
                yield _table(nearest_of(queries, query_ids, _matrix(part.column("vector")),
                                        part.column("vec_id").to_numpy(), k))

    true = _best(vectors.select("vec_id", "vector").mapInArrow(compare, _FOUND), k)
    true = true.join(vectors.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    place = {q: {leaf: i + 1 for i, leaf in enumerate(tree.best_first(v, len(tree.centres)))}
             for q, v in zip(query_ids.tolist(), queries)}
    needed = np.sort([place[r.query_id][r.leaf] for r in true])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1
