"""Exact ranks and order statistics inside very large groups.

A window ``rank() OVER (PARTITION BY tier ORDER BY value)`` sorts a whole group in one
task, and a tier can hold a third of all accounts. ``value_ranks`` gives the same
numbers while spreading the work:

1. rows are reduced to counts per distinct (group, value) — repeated values such as
   zero revenue collapse to one row;
2. approximate quantiles of the distinct values cut each group into value ranges
   (buckets); every value of a range is larger than every value of the ranges below;
3. bucket totals (a few hundred rows per group) give the count below each range, and a
   window inside each (group, bucket) gives the count below each value within it.

The result is exact: the approximate cut points only decide how the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, group_cols: Sequence[str], value: str,
                buckets: int = 128, accuracy: int = 10_000) -> DataFrame:
    """For each distinct (group, value): ``cnt`` rows with that value, ``below`` rows of
    the group with a smaller value, and ``n`` rows in the group. NULL values are skipped."""
    group_cols = list(group_cols)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("cnt")))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = (counts.groupBy(*group_cols)
            .agg(F.percentile_approx(F.col(value).cast("double"), probs, accuracy)
                 .alias("_cuts")))
    if group_cols:
        c = cuts.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "_cuts")
        cond = None
        for g in group_cols:
            e = counts[g].eqNullSafe(c[f"_g_{g}"])
            cond = e if cond is None else cond & e
        placed = counts.join(c, cond, "inner").drop(*[f"_g_{g}" for g in group_cols])
    else:
        placed = counts.crossJoin(F.broadcast(cuts))
    v = F.col(value).cast("double")
    placed = placed.withColumn("_b", F.size(F.filter("_cuts", lambda cut: cut < v))).drop("_cuts")

    totals = placed.groupBy(*group_cols, "_b").agg(F.sum("cnt").alias("_bt"))
    per_group = Window.partitionBy(*group_cols)
    totals = (totals
              .withColumn("_before", F.coalesce(F.sum("_bt").over(
                  per_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .withColumn("n", F.sum("_bt").over(per_group))
              .drop("_bt"))

    in_bucket = Window.partitionBy(*group_cols, "_b").orderBy(value)
    placed = placed.withColumn("_within", F.coalesce(F.sum("cnt").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    t = totals.select(*[F.col(g).alias(f"_t_{g}") for g in group_cols],
                      F.col("_b").alias("_t_b"), "_before", "n")
    cond = placed["_b"] == t["_t_b"]
    for g in group_cols:
        cond = cond & placed[g].eqNullSafe(t[f"_t_{g}"])
    joined = placed.join(t, cond, "inner")
    return joined.select(*group_cols, value, "cnt",
                         (F.col("_before") + F.col("_within")).cast("long").alias("below"),
                         F.col("n").cast("long").alias("n"))


def rank_desc(df: DataFrame, group_cols: Sequence[str], value: str,
              rank_name: str = "rank", **kw) -> DataFrame:
    """``df`` with ``rank() OVER (PARTITION BY group ORDER BY value DESC)`` computed
    without sorting whole groups in one task."""
    ranks = value_ranks(df, group_cols, value, **kw)
    ranks = ranks.select(
        *[F.col(g).alias(f"_r_{g}") for g in group_cols], F.col(value).alias("_r_v"),
        (F.col("n") - F.col("below") - F.col("cnt") + 1).cast("int").alias(rank_name))
    # Many-to-one: ``ranks`` has one row per (group, value). A value shared by a large
    # share of rows (zero revenue, say) is one hot key; AQE's skew-join handling
    # (``spark.sql.adaptive.skewJoin.enabled``) splits that side's partition and
    # repeats the single matching rank row for each piece.
    cond = df[value] == ranks["_r_v"]
    for g in group_cols:
        cond = cond & df[g].eqNullSafe(ranks[f"_r_{g}"])
    return df.join(ranks, cond, "left").drop("_r_v", *[f"_r_{g}" for g in group_cols])


def interpolated_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                           names: Sequence[str], group_cols: Sequence[str] = (), **kw) -> DataFrame:
    """Linear-interpolation quantiles (position ``(n-1)p`` between order statistics),
    plus ``n``, ``min_value`` and ``max_value``: one row, or one row per group. Exact."""
    group_cols = list(group_cols)
    ranks = value_ranks(df, group_cols, value, **kw)
    # Order statistic k (0-based) is the value with below <= k < below + cnt.
    def holds(k: Column) -> Column:
        return (F.col("below") <= k) & (k < F.col("below") + F.col("cnt"))

    picks = []
    for p, name in zip(probs, names):
        h = (F.col("n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("n") - 1)
        picks += [F.max(F.when(holds(lo), F.col(value))).alias(f"_{name}_lo"),
                  F.max(F.when(holds(hi), F.col(value))).alias(f"_{name}_hi"),
                  F.max(h - lo).alias(f"_{name}_f")]
    agg = ranks.groupBy(*group_cols).agg(
        F.max("n").alias("n"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"), *picks)
    out = [*group_cols, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
           F.col("min_value").cast("double").alias("min_value")]
    for name in names:
        lo_v = F.col(f"_{name}_lo").cast("double")
        hi_v = F.col(f"_{name}_hi").cast("double")
        out.append((lo_v + F.col(f"_{name}_f") * (hi_v - lo_v)).alias(name))
    out.append(F.col("max_value").cast("double").alias("max_value"))
    return agg.select(*out)
