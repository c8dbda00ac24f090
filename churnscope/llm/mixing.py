"""Mixing sources to target weights by fitting a word budget to whole documents.

Each source gets a share of the corpus's words by weight, never more than ``max_repeats``
times what it has. Documents are taken whole, so the share is fitted as a subset sum: the
documents of a source are counted by exact length, each length gives its proportional part,
and a bounded-knapsack dynamic programme over the lengths closes the small remaining gap.
Which documents of one length are taken follows from a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.tables import row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words that are left to the dynamic programme, give or take a document.
GAP = 1 << 16
#: Documents of one source and length that are ranked together.
RANKED = 128


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shared_budget(sizes: Sequence[int], weights: Sequence[int], max_repeats: int) -> list[float]:
    """Split ``sum(sizes)`` by weight; a share stops at ``max_repeats`` times its size and
    the rest is shared again among the others."""
    left, shares = Fraction(sum(sizes)), [Fraction(0)] * len(sizes)
    still = [i for i in range(len(sizes)) if sizes[i]]
    while still:
        each = left / sum(weights[i] for i in still)
        full = [i for i in still if each * weights[i] > max_repeats * sizes[i]]
        for i in full or still:
            shares[i] = Fraction(max_repeats * sizes[i]) if full else each * weights[i]
        if not full:
            break
        left -= sum(shares[i] for i in full)
        still = [i for i in still if i not in set(full)]
    return [float(s) for s in shares]


def close_gap(lengths: np.ndarray, spare: np.ndarray, gap: int) -> np.ndarray:
    """How many documents of each length to take, at most ``spare``, so that their words
    come as near to ``gap`` as any choice can."""
    taken = np.zeros(len(lengths), np.int64)
    usable = np.flatnonzero((spare > 0) & (lengths > 0))
    if gap <= 0 or not len(usable):
        return taken
    # Any choice further above the gap would come nearer without one of its documents.
    top = gap + min(gap, int(lengths[usable].max()) // 2)
    last = np.full(top + 1, -1, np.int64)  # the length that first reached each sum
    last[0] = len(lengths)
    for j in usable[np.argsort(lengths[usable])]:
        length, fresh = int(lengths[j]), np.flatnonzero(last >= 0)
        for _ in range(int(spare[j])):
            fresh = fresh[fresh <= top - length] + length
            fresh = fresh[last[fresh] < 0]
            if not len(fresh):
                break
            last[fresh] = j
        if last[gap] >= 0:
            break
    sums = np.flatnonzero(last >= 0)
    at = int(sums[np.argmin(np.abs(sums - gap))])
    while at:
        taken[last[at]] += 1
        at -= int(lengths[last[at]])
    return taken


def fit_lengths(lengths: np.ndarray, docs: np.ndarray, target: float, max_repeats: int) -> np.ndarray:
    """Documents to take of each length, repeats counted, for about ``target`` words."""
    size = int((lengths * docs).sum())
    if not size:
        return np.zeros(len(lengths), np.int64)
    exact = docs * min(target / size, max_repeats)
    taken = np.floor(exact).astype(np.int64)
    gap, spare = round(target) - int(taken @ lengths), docs * max_repeats - taken
    once = np.minimum(spare, 1)
    # One document more of a length at a time, those furthest below their part first.
    for j in np.argsort(taken - exact, kind="stable"):
        if gap - lengths[j] < GAP:
            break
        taken[j] += once[j]
        gap -= int(once[j] * lengths[j])
        spare[j] -= once[j]
        once[j] = 0
    few = close_gap(lengths, once, gap)
    if few @ lengths != gap:
        many = close_gap(lengths, spare, gap)
        if abs(many @ lengths - gap) < abs(few @ lengths - gap):
            few = many
    return taken + few


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Sources in code-point order (null last) carry ``weights`` in turn. Returns, per row of
    ``docs`` (``doc_id``, ``text``, ``source``; others are ignored), ``key, doc_id, source, size,
    source_size, target, times``: its words, its source's words and target, and how often it
    is taken, 0 to ``max_repeats``. Null and empty texts have size 0; copies of a row are
    documents of their own. Totals per source (one row each) pass through Spark's driver.
    """
    sizes = stored(docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
                               "source", word_count("text").alias("size")))
    by_source = (sizes.groupBy("source").agg(F.sum("size").alias("size"))
                 .orderBy(F.col("source").asc_nulls_last()).collect())
    targets = shared_budget([r.size for r in by_source],
                            [weights[i % len(weights)] for i in range(len(by_source))], max_repeats)
    spark = docs.sparkSession
    shares = spark.createDataFrame([(r.source, r.size, t) for r, t in zip(by_source, targets)],
                                   "source string, source_size long, target double")

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size", ignore_index=True)
        lengths["taken"] = fit_lengths(lengths["size"].to_numpy(np.int64), lengths["docs"].to_numpy(np.int64),
                                       float(lengths["target"][0]), max_repeats)
        return lengths

    lengths = sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs"))
    fitted = stored(_with(lengths, shares, "source").groupBy("source").applyInPandas(
        fit, "source string, size long, docs long, source_size long, target double, taken long"))

    # Among documents of one source and length, those with the smallest hashes get one
    # repeat more. Hash ranges of about RANKED documents are ranked apart.
    placed = (_with(sizes, fitted, "source", "size")
              .withColumn("every", F.expr("taken div docs")).withColumn("more", F.expr("taken % docs"))
              .withColumn("draw", F.xxhash64(F.lit(seed), "key"))
              .withColumn("range", F.expr(f"pmod(draw, docs div {RANKED} + 1)")))
    group = ["source", "size", "range"]
    before = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.where("more > 0").groupBy(*group).agg(F.count(F.lit(1)).alias("in_range"))
              .select(*group, F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before")))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy("draw", "key"))
    ranked = _with(placed.where("more > 0").withColumn("rank", rank), ranges, *group)
    columns = ["key", "doc_id", "source", "size", "source_size", "target"]
    return (placed.where("more = 0").select(*columns, F.col("every").cast("int").alias("times"))
            .unionByName(ranked.select(*columns, (F.col("every") + (F.col("before") + F.col("rank") <= F.col("more"))
                                                  .cast("int")).cast("int").alias("times"))))


def _with(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Inner join on columns that may be null, keeping the left ones."""
    right = right.select([F.col(c).alias(f"_{c}") if c in on else F.col(c) for c in right.columns])
    condition = F.lit(True)
    for c in on:
        condition = condition & left[c].eqNullSafe(right[f"_{c}"])
    return left.join(right, condition).drop(*[f"_{c}" for c in on])


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each repeated as often as ``mix_sources`` takes it. Copies of a
    row, equal in id, text and source, share their repeats as evenly as whole rows can."""
    times = stored(mix_sources(docs, **options).groupBy(F.xxhash64("key", "source").alias("_mix_key"))
                   .agg(F.expr("cast(sum(times) div count(1) as int)").alias("_mix_times"),
                        F.expr("sum(times) % count(1)").alias("_mix_more")))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(*columns, F.xxhash64(row_key(), "source").alias("_mix_key"))
    every = (rows.join(times.where("_mix_times > 0").drop("_mix_more"), "_mix_key")
             .select(*columns, F.explode(F.sequence(F.lit(1), "_mix_times")).alias("_mix_nth"))
             .select(*columns))
    uneven = times.where("_mix_more > 0").drop("_mix_times")
    if uneven.isEmpty():
        return every

    # Some copies appear once more. Those of one input partition are ranked together.
    copies = stored(rows.withColumn("_mix_part", F.spark_partition_id()).join(uneven, "_mix_key"))
    group = ["_mix_key", "_mix_part"]
    before = Window.partitionBy("_mix_key").orderBy("_mix_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (copies.groupBy(*group).agg(F.count(F.lit(1)).alias("_mix_in_part"))
             .select(*group, F.coalesce(F.sum("_mix_in_part").over(before), F.lit(0)).alias("_mix_before")))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.lit(1)))
    return every.union(copies.withColumn("_mix_rank", rank).join(parts, group)
                             .where("_mix_before + _mix_rank <= _mix_more").select(*columns))
