"""Near-duplicate documents: a similarity join on word shingles with adaptive prefixes.

Documents link when their shingle sets reach a Jaccard similarity. Linked sets must share
tokens in their prefixes: with tokens in one global order, rare ones first, the first
``n - c + k`` of ``n`` tokens of either set hold ``k`` common ones, where ``c`` is the least
overlap a link needs. A longer prefix (larger ``k``) asks for more shared tokens, so each
document picks the ``k`` with the lowest estimated cost of looking up and checking its
candidates. A pair is a candidate when it shares as many prefix tokens as the smaller ``k``
of the two.

Groups of copies never meet pair by pair. Equal sets are one node. Then every node is
checked against one *leader*: of the nodes that hold a token, the one with the fewest tokens
of its own, which in a group of near copies is the text that the others were made from. This
joins large groups into components. What is left are pairs between different
components, and all of these candidates are checked, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.counters import hashed_counts
from churnscope.llm.tables import keyed_texts, row_key, stored
from churnscope.llm.words import Words, mix, sequence_hashes, text_slices
from churnscope.operators.clusters import connected_components

#: Counters that estimate how many documents hold a token. They steer the cost only.
COUNTERS = 1 << 20
#: Most shared tokens asked for, and the cost of checking a pair, in lookups of a token.
MOST_SHARED, CHECK_COST = 4, 50
#: Documents compared with one copy of their leader's text.
COMPARED = 1000


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    """``row, sorted distinct shingle hashes`` of each text with words."""
    for begin, _, data, offsets in text_slices(column):
        words = Words(data, offsets, lower=True)
        hashes, first = words.hashes(), words.first
        starts = np.arange(max(len(hashes) - shingle + 1, 0))
        shingles = sequence_hashes(hashes, starts, starts + shingle)
        for i in np.flatnonzero(words.counts):
            low, high = first[i], first[i + 1]
            if high - low < shingle:
                yield begin + i, sequence_hashes(hashes[low:high], np.array([0]), np.array([high - low]))
            else:
                yield begin + i, np.unique(shingles[low:high - shingle + 1])


def set_hash(items: np.ndarray) -> int:
    return int(mix(np.array([mix(items).sum(dtype=np.uint64) + np.uint64(len(items))])).view(np.int64)[0])


def adaptive_prefix(items: np.ndarray, held_by: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set, and the shared tokens it asks for. ``held_by`` estimates how many
    documents hold each token."""
    order = np.lexsort((items, held_by))
    least = -(-percent * len(items) // 100)
    shared = np.arange(1, min(MOST_SHARED, least) + 1)
    lookups = np.cumsum(held_by[order].astype(float))[len(items) - least + shared - 1]
    shared = int(shared[np.argmin(lookups + CHECK_COST * lookups / shared ** 2)])
    return items[order[:len(items) - least + shared]], shared


def _sets(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, items in shingle_sets(batch.column("text"), shingle):
                sizes[row], nodes[row] = len(items), set_hash(items)
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "doc_id": batch.column("doc_id"),
                                              "n": sizes, "node": pa.array(nodes, mask=sizes == 0)})
    return run


def _prefixes(shingle: int, percent: int, held_by) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, met = held_by.value, set()
        for batch in batches:
            out: list[tuple] = []
            for row, items in shingle_sets(batch.column("text"), shingle):
                node = set_hash(items)
                if node not in met:
                    met.add(node)
                    out.append((node, len(items), *adaptive_prefix(
                        items, counts[(items & np.uint64(COUNTERS - 1)).astype(np.int64)], percent)))
                if len(out) == 1000 or (out and row == batch.num_rows - 1):
                    yield table(out)
                    out = []
            if out:
                yield table(out)

    def table(out: list[tuple]) -> pa.RecordBatch:
        node, n, tokens, shared = zip(*out)
        sizes = [*map(len, tokens)]
        return pa.RecordBatch.from_pydict({
            "token": np.concatenate(tokens).view(np.int64), "node": np.repeat(np.array(node, np.int64), sizes),
            "place": np.concatenate([np.arange(size, dtype=np.int32) for size in sizes]),
            "n": np.repeat(np.array(n, np.int32), sizes), "shared": np.repeat(np.array(shared, np.int32), sizes)})
    return run


def _tokens(shingle: int) -> Callable:
    """All texts' shingles, a few hundred texts at a time."""
    def run(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for start in range(0, batch.num_rows, 500):
            found = [items for _, items in shingle_sets(batch.column("text").slice(start, 500), shingle)]
            if found:
                yield np.concatenate(found)
    return run


def _linked(shingle: int, percent: int) -> Callable:
    """Each leader's text comes before the texts to compare with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, known = None, np.zeros(0, np.uint64)
        for batch in batches:
            a, b, leaders, nodes = [], [], batch.column("leader").to_pylist(), batch.column("node").to_pylist()
            for row, items in shingle_sets(batch.column("text"), shingle):
                if leaders[row] == nodes[row]:
                    leader, known = leaders[row], items
                    continue
                assert leader == leaders[row]
                common = len(np.intersect1d(known, items, assume_unique=True))
                if 100 * common >= percent * (len(known) + len(items) - common):
                    a.append(leader)
                    b.append(nodes[row])
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``shingle``-word sequences have a Jaccard
    similarity of ``percent`` % or more, words taken in lower-case ASCII.

    Returns ``key, doc_id, n_shingles, component_id, component`` per row of ``docs``,
    ``component_id`` being the smallest ``doc_id`` that links lead to, and ``component`` a number
    that only the component's rows have. A text with fewer words is one shingle;
    one without words, or null, has none and links with nothing. Rows without an id are
    linked like others, and have no say in ``component_id`` unless no row of it has one.
    """
    texts = keyed_texts(docs)
    sets = stored(texts.mapInArrow(_sets(shingle), "key long, doc_id long, n long, node long"))
    held_by = docs.sparkSession.sparkContext.broadcast(np.minimum(hashed_counts(
        texts.select("text"), _tokens(shingle), COUNTERS), (1 << 31) - 1).astype(np.int32))
    tokens = texts.select("text").mapInArrow(
        _prefixes(shingle, percent, held_by), "token long, node long, place int, n int, shared int")
    # Stored, so that the join is between plain shuffles and Spark can split a hot token.
    held_twice = stored(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("token"))
    tokens = stored(tokens.join(held_twice, "token").distinct())

    def checked(pairs: DataFrame) -> DataFrame:
        """``a, b`` of the pairs ``leader, node`` that link."""
        parts = pairs.groupBy("leader").agg(F.expr(f"count(1) div {COMPARED} + 1").alias("parts"))
        pairs = stored(pairs.join(parts, "leader").withColumn("part", F.expr("pmod(xxhash64(node), parts)"))
                       .select("leader", "part", "node"))
        pairs = pairs.unionByName(pairs.select("leader", "part", F.col("leader").alias("node")).distinct())
        one = (sets.join(pairs.select("node").distinct(), "node").groupBy("node").agg(F.min("key").alias("key")))
        found = stored(texts.join(one.hint("shuffle_hash"), "key").select("node", "text").dropDuplicates(["node"]))
        order = ["leader", "part", F.col("node") != F.col("leader")]
        return stored(pairs.join(found, "node").repartition("leader", "part").sortWithinPartitions(*order)
                      .select("leader", "node", "text").mapInArrow(_linked(shingle, percent), "a long, b long"))

    by_node = stored(tokens.groupBy("node", "n", "shared")
                     .agg(F.collect_list(F.struct("place", "token")).alias("prefix")))

    def candidates(left: DataFrame, right: DataFrame, condition: str) -> DataFrame:
        """Pairs ``leader, node`` that share as many tokens as they ask for, and how many.

        The two sizes tell the overlap that a link needs, ``least``, and so how short the
        prefixes may be. Linked pairs have a token in common in the shortest ones. Only for
        pairs that do are the tokens of longer prefixes compared, document by document, so
        tokens that many texts hold further on cost nothing."""
        near = f"100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n)"
        least = f"({percent} * (l.n + r.n) + {99 + percent}) div {100 + percent}"
        early = " and ".join(f"{x}.place <= {x}.n - {least}" for x in "lr")
        met = (left.alias("l").join(right.alias("r"), F.expr(f"l.token = r.token and {near} and {early} and {condition}"))
               .select(F.col("l.node").alias("leader"), F.col("r.node").alias("node")).distinct())
        asked = "least(l.shared, r.shared)"
        longer = [f"transform(filter({x}.prefix, t -> t.place < {x}.n - {least} + {asked}), t -> t.token)" for x in "lr"]
        return (met.alias("m").join(by_node.alias("l"), F.expr("m.leader = l.node"))
                .join(by_node.alias("r"), F.expr("m.node = r.node"))
                .select("m.leader", "m.node", F.expr(f"size(array_intersect({', '.join(longer)}))").alias("common"),
                        F.expr(asked).alias("asked"))
                .where("common >= asked"))

    prefix = F.expr(f"first(n) - ceil({percent} * first(n) / 100) + first(shared)")
    alone = stored(tokens.groupBy("node").agg((prefix - F.count(F.lit(1))).alias("alone")))
    leaders = stored(tokens.join(alone, "node").groupBy("token")
                     .agg(F.min(F.struct("alone", "node", "place", "n", "shared")).alias("first"))
                     .select("token", "first.node", "first.place", "first.n", "first.shared"))
    led = (candidates(leaders, tokens, "l.node != r.node")
           .groupBy("node").agg(F.max_by("leader", F.struct("common", "leader")).alias("leader")))
    links = checked(led.select("leader", "node"))

    groups = connected_components(links, "a", "b").select("node", F.col("component").alias("part"))
    tokens = tokens.join(groups, "node", "left").withColumn("part", F.coalesce("part", "node"))
    apart = stored(tokens.groupBy("token").agg(F.min("part").alias("x"), F.max("part").alias("y"))
                   .where("x != y").select("token"))
    tokens = stored(tokens.join(apart, "token"))
    rest = candidates(tokens, tokens, "l.node < r.node and l.part != r.part")
    links = links.unionByName(checked(rest.select("leader", "node")))

    groups = stored(connected_components(links, "a", "b").select("node", F.col("component").alias("part")))
    members = stored(sets.join(groups, "node", "left").withColumn("part", F.coalesce("part", "node")))
    smallest = stored(members.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id")))
    return (members.join(smallest, "part", "left")
            .select("key", "doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("part").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"), F.col("part").alias("component")))


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with only one of each component of near duplicates, the one with
    the smallest ``doc_id`` (if any has one). Texts without words all stay, but for copies
    of whole rows."""
    found = near_duplicates(docs, **options)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    stay = (found.where("component is not null").groupBy("component").agg(F.min_by("key", order).alias("_key"))
            .select("_key").unionByName(found.where("component is null").select(F.col("key").alias("_key")).distinct()))
    return docs.withColumn("_key", row_key()).join(stay, "_key").dropDuplicates(["_key"]).select(docs.columns)
