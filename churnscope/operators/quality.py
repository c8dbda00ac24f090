"""Data-quality report over the account tables: a fixed list of rule checks, each
counted over every row (repeated rows included)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, check) in report order.
CHECKS = (
    ("subscriptions", "orphan_customer"),
    ("subscriptions", "orphan_plan"),
    ("subscriptions", "null_start_date"),
    ("subscriptions", "end_before_start"),
    ("billing_invoices", "orphan_customer"),
    ("billing_invoices", "repeated_invoice_rows"),
    ("billing_invoices", "negative_total"),
    ("support_tickets", "orphan_customer"),
    ("support_tickets", "null_created_at"),
    ("team_members", "orphan_customer"),
    ("customers", "email_without_at"),
    ("customers", "active_but_churned"),
)


def _with_known_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    known = customers.select("customer_id", F.lit(True).alias("_known")).dropDuplicates(["customer_id"])
    return df.join(known, "customer_id", "left")


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def account_data_checks(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                        invoices: DataFrame, tickets: DataFrame, members: DataFrame) -> DataFrame:
    """One row per check: ``table_name, check_name, violations``. Each table is scanned
    once; orphan checks join against the distinct parent keys."""
    plan_ids = plans.select("plan_id", F.lit(True).alias("_plan"))
    subs = (_with_known_customer(subscriptions, customers).join(plan_ids, "plan_id", "left")
            .agg(_count_if(F.col("_known").isNull()).alias("orphan_customer"),
                 _count_if(F.col("_plan").isNull()).alias("orphan_plan"),
                 _count_if(F.col("start_date").isNull()).alias("null_start_date"),
                 _count_if(F.col("end_date") < F.col("start_date")).alias("end_before_start")))
    inv = (_with_known_customer(invoices, customers)
           .agg(_count_if(F.col("_known").isNull()).alias("orphan_customer"),
                (F.count(F.lit(1)) - F.count_distinct("invoice_id")).alias("repeated_invoice_rows"),
                _count_if(F.col("total_usd") < 0).alias("negative_total")))
    tix = (_with_known_customer(tickets, customers)
           .agg(_count_if(F.col("_known").isNull()).alias("orphan_customer"),
                _count_if(F.col("created_at").isNull()).alias("null_created_at")))
    mem = (_with_known_customer(members, customers)
           .agg(_count_if(F.col("_known").isNull()).alias("orphan_customer")))
    cust = customers.agg(
        _count_if(F.col("contact_email").isNotNull() & ~F.col("contact_email").contains("@"))
        .alias("email_without_at"),
        _count_if((F.col("is_active") == F.lit(True)) & F.col("churned_at").isNotNull())
        .alias("active_but_churned"))
    per_table = {"subscriptions": subs, "billing_invoices": inv, "support_tickets": tix,
                 "team_members": mem, "customers": cust}
    order = {c: i for i, c in enumerate(CHECKS)}
    out = None
    for table, agg in per_table.items():
        names = [check for t, check in CHECKS if t == table]
        pairs = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
        rows = agg.select(F.lit(table).alias("table_name"),
                          F.expr(f"stack({len(names)}, {pairs}) AS (check_name, violations)"))
        out = rows if out is None else out.unionByName(rows)
    rank = F.create_map(*[F.lit(x) for (t, c), i in order.items() for x in (f"{t}.{c}", i)])
    return (out.withColumn("_o", rank[F.concat_ws(".", "table_name", "check_name")])
            .orderBy("_o").drop("_o"))
