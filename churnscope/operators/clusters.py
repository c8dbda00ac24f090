"""Connected components of a pair graph, as DataFrame iterations.

Each round rewires the edges in two steps that keep the components. *Large star*: every
node links its larger neighbours to the smallest node it knows. *Small star*: it links its
smaller neighbours, and itself, to the smallest. The edges end as one star per component,
around its smallest node, after a number of rounds that grows with the logarithm of the
graph's size, whatever its shape. Each round's edges are checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.revenue import paid_totals
from churnscope.session import cut_lineage


def _smallest_known(edges: DataFrame) -> DataFrame:
    """``a, low``: each node ``a`` with the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("low"))


def _star_round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (both.join(_smallest_known(both), "a").where("b > a")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    # Every edge now leads from a node to a smaller one.
    low = _smallest_known(large)
    small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
             .unionByName(low.select("a", F.col("low").alias("b"))))
    return small.where("a != b").distinct()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, component`` for every node on an edge; ``component`` is the smallest node
    id of its connected component. Edges with a null end are left out."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    nodes = cut_lineage(e.select("a").union(e.select("b")).distinct())
    e = e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    seen = None
    while True:
        e = cut_lineage(e)
        now = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen, e = now, _star_round(e)
    return (nodes.join(e.withColumnRenamed("b", "component"), "a", "left")
            .select(F.col("a").alias("node"), F.coalesce("component", "a").alias("component")))


def duplicate_account_clusters(pairs: DataFrame) -> DataFrame:
    """Clusters of likely duplicate accounts: connected components of the duplicate
    pairs, one row per account with an edge, with the cluster's smallest id and size."""
    comp = connected_components(pairs, "customer_id_1", "customer_id_2")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"),
                    F.col("cluster_size").cast("long").alias("cluster_size")))


def account_survivors(customers: DataFrame, pairs: DataFrame) -> DataFrame:
    """``customer_id, survivor_id``: for every account, the smallest account that a chain of
    ``pairs`` (``customer_id_1``, ``customer_id_2``) leads to, itself included."""
    found = connected_components(pairs, "customer_id_1", "customer_id_2").withColumnRenamed("node", "customer_id")
    return (customers.select("customer_id").join(found, "customer_id", "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("survivor_id")))


def under_survivors(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """``rows`` with the ``customer_id`` of merged accounts replaced by that of their survivor."""
    moved = survivors.where("customer_id != survivor_id").withColumnRenamed("customer_id", "_old")
    return (rows.join(moved, F.col("customer_id") == F.col("_old"), "left")
            .withColumn("customer_id", F.coalesce("survivor_id", "customer_id")).select(rows.columns))


def merged_accounts(customers: DataFrame, survivors: DataFrame, subscriptions: DataFrame, invoices: DataFrame,
                    tickets: DataFrame) -> DataFrame:
    """One row per surviving account: how many accounts it stands for, their subscriptions,
    tickets and paid revenue, and whether all of them have churned. The last three tables have
    their rows under the survivors."""
    group = (customers.join(survivors, "customer_id").groupBy("survivor_id")
             .agg(F.max(F.when(F.col("customer_id") == F.col("survivor_id"), F.col("company_name"))).alias("company_name"),
                  F.count(F.lit(1)).alias("merged_accounts"), F.every(F.col("churned_at").isNotNull()).alias("churned"))
             .withColumnRenamed("survivor_id", "customer_id"))
    for name, rows in (("subscriptions", subscriptions), ("tickets", tickets)):
        group = group.join(rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)), "customer_id", "left")
    return group.join(paid_totals(invoices), "customer_id", "left").select(
        "customer_id", "company_name", "merged_accounts",
        F.coalesce("subscriptions", F.lit(0)).cast("long").alias("subscriptions"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.coalesce("paid_total_usd", F.lit(0)).cast("decimal(18,2)").alias("paid_total_usd"), "churned")
