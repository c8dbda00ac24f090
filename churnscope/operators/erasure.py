"""Erasing the personal data of accounts that left.

A document belongs to an account through its account id or through its user, a team member.
Both are looked up among the erased accounts' ids, which are few next to the documents, so that
Spark can send them to the documents instead of moving the documents' text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.dates import utc_instant
from churnscope.operators.activity import parse_documents


def accounts_to_erase(customers: DataFrame, churned_before) -> DataFrame:
    """``customer_id`` of the accounts that churned before an instant."""
    return customers.where(F.col("churned_at") < utc_instant(churned_before)).select("customer_id").distinct()


def document_owners(erased: DataFrame, members: DataFrame) -> DataFrame:
    """``kind, id, customer_id``: the ids, as text, by which documents belong to erased accounts."""
    seated = members.join(erased, "customer_id", "left_semi")
    return (erased.select(F.lit("account").alias("kind"), F.col("customer_id").cast("string").alias("id"), "customer_id")
            .unionByName(seated.select(F.lit("user").alias("kind"), F.col("member_id").cast("string").alias("id"), "customer_id"))
            .distinct())


def documents_of_accounts(raw: DataFrame, owners: DataFrame) -> DataFrame:
    """``log_id, customer_id`` of every document and each account in ``owners`` that it belongs to."""
    ids = F.array(F.struct(F.lit("account").alias("kind"), F.col("customer_id_clean").alias("id")),
                  F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id")))
    return (parse_documents(raw).where("is_object").select("log_id", F.inline(ids)).where("id is not null")
            .join(owners, ["kind", "id"]).select("log_id", "customer_id").distinct())


def without_documents(raw: DataFrame, owners: DataFrame) -> DataFrame:
    """The raw documents that belong to none of the ``owners``, copies included."""
    kept = parse_documents(raw)
    for kind, column in (("account", "customer_id_clean"), ("user", "user_id")):
        ids = owners.where(F.col("kind") == kind).select("id").distinct()
        kept = kept.join(ids, F.col("is_object") & (F.col(column) == F.col("id")), "left_anti")
    return kept.select("log_id", "doc", "ingested_at")


def blanked(rows: DataFrame, erased: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``columns`` NULL where they are of an erased account."""
    marked = rows.join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
    return marked.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in rows.columns])


def erasure_report(erased: DataFrame, members: DataFrame, tickets: DataFrame, documents: DataFrame) -> DataFrame:
    """Per erased account: its team members, tickets with a subject, and documents."""
    report = erased
    for name, rows in (("members", members), ("tickets", tickets.where("subject is not null")), ("documents", documents)):
        report = report.join(rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)), "customer_id", "left")
    return report.select("customer_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                          for c in ("members", "tickets", "documents")])
