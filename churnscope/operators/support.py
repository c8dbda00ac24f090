"""Support, billing and churn-timing reports that round out the account reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.dates import date_midnight_utc, month_text, utc_date
from churnscope.functions.numeric import pct_round
from churnscope.operators.ranking import interpolated_quantiles
from churnscope.operators.revenue import downgrade_pairs


def ticket_resolution_times(tickets: DataFrame) -> DataFrame:
    """Per channel and priority: tickets, resolved tickets, and the exact median and
    90th percentile of hours from creation to resolution (linear interpolation).

    Tickets without a creation or resolution time, or resolved before they were
    created, count as unresolved. Quantiles come from ``interpolated_quantiles``, so a
    channel holding most tickets is never sorted in one task.
    """
    hours = ((F.unix_micros("resolved_at") - F.unix_micros("created_at")) / F.lit(3.6e9))
    t = tickets.select("channel", "priority", "ticket_id",
                       F.when(F.col("resolved_at") >= F.col("created_at"), hours).alias("hours"))
    counts = t.groupBy("channel", "priority").agg(
        F.count(F.lit(1)).alias("tickets"), F.count("hours").alias("resolved"))
    q = interpolated_quantiles(t.where(F.col("hours").isNotNull()), "hours", [0.5, 0.9],
                               ["median_hours", "p90_hours"], group_cols=["channel", "priority"])
    q = q.select(F.col("channel").alias("_c"), F.col("priority").alias("_p"),
                 "median_hours", "p90_hours")
    joined = counts.join(q, counts["channel"].eqNullSafe(q["_c"])
                         & counts["priority"].eqNullSafe(q["_p"]), "left")
    return joined.select("channel", "priority", F.col("tickets").cast("long"),
                         F.col("resolved").cast("long"), "median_hours", "p90_hours")


def churn_by_signup_cohort(customers: DataFrame) -> DataFrame:
    """Per signup month (UTC month of ``created_at``): accounts, churned accounts,
    churn rate and the mean days from signup to churn of the churned ones."""
    days = F.datediff(utc_date(F.col("churned_at")), utc_date(F.col("created_at")))
    c = customers.select(month_text(utc_date(F.col("created_at"))).alias("signup_month"),
                         F.col("churned_at").isNotNull().alias("_churned"), days.alias("_days"))
    return (c.groupBy("signup_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if("_churned").alias("churned_customers"),
                 F.avg(F.when(F.col("_churned"), F.col("_days"))).alias("avg_days_to_churn"))
            .select("signup_month", F.col("customers").cast("long"),
                    F.col("churned_customers").cast("long"),
                    pct_round(F.col("churned_customers"), F.col("customers")).alias("churn_rate_pct"),
                    F.col("avg_days_to_churn").cast("double")))


def invoice_collection_by_month(invoices: DataFrame) -> DataFrame:
    """Per UTC issue month and status: distinct invoices and their total (identical
    copies of an invoice counted once, NULL totals skipped)."""
    inv = (invoices.select("invoice_id", "status", "total_usd", "issued_at")
           .dropDuplicates()
           .withColumn("issue_month", month_text(utc_date(F.col("issued_at")))))
    return (inv.groupBy("issue_month", "status")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.coalesce(F.sum("total_usd"), F.lit(0)).cast("decimal(18,2)").alias("total_usd")))


def ticket_words_before_downgrades(tickets: DataFrame, subscriptions: DataFrame, plans: DataFrame, days: int = 30) -> DataFrame:
    """Per word of ticket subjects, the tickets with it that came up to ``days`` before a downgrade
    of their customer (``early_tickets``), all others with it (``ordinary_tickets``), and the
    ``lift``: how much more often early tickets have the word than ordinary ones.

    A ticket counts once, however many downgrades follow it and however often it has the word.
    """
    named = tickets.where("subject is not null").select("ticket_id", "customer_id", "created_at", "subject")
    downgrades = downgrade_pairs(subscriptions, plans).select(F.col("customer_id").alias("_c"), "downgrade_date").distinct()
    day = date_midnight_utc(F.col("downgrade_date"))
    soon = (F.col("customer_id") == F.col("_c")) & (F.col("created_at") < day) & (
        F.col("created_at") >= day - F.expr(f"INTERVAL {days} DAYS"))
    early = named.join(downgrades, soon, "left_semi").select("ticket_id", F.lit(True).alias("_early"))
    told = named.join(early, "ticket_id", "left").select("subject", F.coalesce("_early", F.lit(False)).alias("_early"))
    kinds = F.count_if("_early"), F.count_if(~F.col("_early"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("subject"), F.lit(r"([\p{L}\p{Nd}]+)"), 1))
    counts = (told.select("_early", F.explode(words).alias("word")).groupBy("word")
              .agg(kinds[0].alias("early_tickets"), kinds[1].alias("ordinary_tickets")))
    totals = told.agg(kinds[0].alias("_all_early"), kinds[1].alias("_all_ordinary"))
    lift = F.try_divide(F.try_divide(F.col("early_tickets"), F.col("_all_early")),
                        F.try_divide(F.col("ordinary_tickets"), F.col("_all_ordinary")))
    return counts.crossJoin(F.broadcast(totals)).select("word", "early_tickets", "ordinary_tickets", lift.alias("lift"))
