"""Revenue and plan reports over the account tables.

Joins to ``plans`` carry no broadcast hint: the price list is small, so Spark's size
check (``spark.sql.autoBroadcastJoinThreshold``, and AQE at run time) broadcasts it, and
would fall back to a shuffled join should it ever outgrow the threshold. Every other
join first reduces its inputs to one row per key (per customer, per customer and day),
so no report multiplies rows through a join fan-out before aggregating; where a
report's definition counts a fan-out, the multiplicity is carried as a number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.dates import (as_datetime, date_midnight_utc, day_text,
                                        first_day_on_or_after, minus_months, month_text,
                                        utc_instant)
from churnscope.functions.numeric import WIDE, div_round
from churnscope.operators.ranking import rank_desc
from churnscope.operators.subscriptions import current_tiers, latest_subscription_per_customer
from churnscope.session import stored

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)


def _plans(plans: DataFrame, *cols: str) -> DataFrame:
    return plans.select("plan_id", *cols)


def recent_ticket_counts(customers: DataFrame, tickets: DataFrame, as_of,
                         months: int = 6) -> DataFrame:
    """Tickets per customer created in [as_of - months, as_of), 0 included."""
    as_of_dt = as_datetime(as_of)
    lo = minus_months(as_of_dt, months)
    counts = (tickets.where((F.col("created_at") >= utc_instant(lo))
                            & (F.col("created_at") < utc_instant(as_of_dt)))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("tickets_6m")))
    return (customers.select("customer_id").join(counts, "customer_id", "left")
            .select("customer_id", F.coalesce("tickets_6m", F.lit(0)).cast("long")
                    .alias("tickets_6m")))


def plan_measures(active: DataFrame, ticket_counts: DataFrame, months: int, by: Sequence[str] = (),
                  correct_fanout: bool = False) -> DataFrame:
    """The measures of ``plan_health`` per plan and ``by``, from active subscriptions and the
    tickets ``_t`` of each customer, both for the same ``by``."""
    per_customer = (active.groupBy("plan_id", "customer_id", *by)
                    .agg(F.sum("mrr_usd").alias("_mrr"), F.count("mrr_usd").alias("_nmrr"),
                         F.count(F.lit(1)).alias("_subs"))
                    .join(ticket_counts, ["customer_id", *by], "left")
                    .withColumn("_t", F.coalesce("_t", F.lit(0))))
    if correct_fanout:
        weight = F.lit(1)
        tickets_expr = F.sum("_t")
    else:
        weight = F.greatest(F.col("_t"), F.lit(1))
        tickets_expr = F.sum(F.col("_t") * F.col("_subs"))
    per_plan = per_customer.groupBy("plan_id", *by).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum(F.col("_mrr") * weight).alias("_wmrr"),
        F.sum(F.col("_nmrr") * weight).alias("_wn"),
        tickets_expr.alias("_tickets"))
    return per_plan.select(
        "plan_id", *by,
        F.col("active_customers").cast("long").alias("active_customers"),
        div_round(F.col("_wmrr"), F.col("_wn")).alias("avg_mrr_usd"),
        div_round(F.col("_tickets"), F.col("active_customers") * F.lit(months))
        .alias("ticket_rate_per_customer_per_month"))


def plan_health(subscriptions: DataFrame, plans: DataFrame, tickets: DataFrame, as_of,
                months: int = 6, correct_fanout: bool = False) -> DataFrame:
    """Per plan over the last ``months``: active customers, mean MRR and support tickets
    per customer per month.

    A subscription is active when it starts on or before ``as_of`` and ends on or after
    ``as_of - months`` (or is open); status is ignored. Tickets attach by customer from
    ``as_of - months`` on. By default each subscription is weighed once per ticket of
    its customer (at least once) and a ticket counts once per active subscription;
    ``correct_fanout=True`` gives a plain mean and counts each ticket once per plan.
    """
    as_of_dt = as_datetime(as_of)
    lo = minus_months(as_of_dt, months)
    active = (subscriptions
              .where((F.col("start_date") <= F.lit(as_of_dt.date()))
                     & (F.col("end_date").isNull()
                        | (F.col("end_date") >= F.lit(first_day_on_or_after(lo)))))
              .select("customer_id", "plan_id", "mrr_usd")
              .join(_plans(plans), "plan_id"))
    ticket_counts = (tickets.where(F.col("created_at") >= utc_instant(lo))
                     .groupBy("customer_id").agg(F.count("ticket_id").alias("_t")))
    out = plan_measures(active, ticket_counts, months, correct_fanout=correct_fanout).join(
        _plans(plans, "plan_name", "plan_tier"), "plan_id").select(
        "plan_name", "plan_tier", "active_customers", "avg_mrr_usd", "ticket_rate_per_customer_per_month")
    return out.orderBy(F.desc_nulls_first("avg_mrr_usd"))


def paid_totals(invoices: DataFrame) -> DataFrame:
    """Per customer id: distinct paid invoices and their total (copies counted once)."""
    paid = (invoices.where(F.col("status") == "paid")
            .select("customer_id", "invoice_id", "total_usd")
            .dropDuplicates(["invoice_id"]))
    return paid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("paid_invoices"),
        F.sum("total_usd").alias("paid_total_usd"))


def paid_revenue_per_customer(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every customer with its number of paid invoices and their total, 0.00 when none."""
    return (customers.select("customer_id").join(paid_totals(invoices), "customer_id", "left")
            .select("customer_id",
                    F.coalesce("paid_invoices", F.lit(0)).cast("long").alias("paid_invoices"),
                    F.coalesce("paid_total_usd", F.lit(0)).cast(TOTAL).alias("paid_total_usd")))


def lifetime_value_ranking(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                           invoices: DataFrame) -> DataFrame:
    """Customers ranked by lifetime paid revenue within the tier of their latest
    subscription, with the tier mean and the percentage difference from it.

    The rank is exact but computed by ``rank_desc``, which never sorts a whole tier in
    one task. Tier statistics are one row per tier and are broadcast.
    """
    tiers = (latest_subscription_per_customer(subscriptions).select("customer_id", "plan_id")
             .join(_plans(plans, "plan_tier"), "plan_id"))
    base = (customers.select("customer_id", "company_name")
            .join(tiers.select("customer_id", "plan_tier"), "customer_id")
            .join(paid_totals(invoices).select("customer_id", "paid_total_usd"),
                  "customer_id", "left")
            .withColumn("total_ltv", F.coalesce("paid_total_usd", F.lit(0)).cast(TOTAL))
            .drop("paid_total_usd"))
    stats = base.groupBy("plan_tier").agg(F.sum("total_ltv").alias("_s"),
                                          F.count(F.lit(1)).alias("_c"))
    ranked = rank_desc(base, ["plan_tier"], "total_ltv", "rank_in_tier")
    out = ranked.join(F.broadcast(stats), "plan_tier").select(
        "customer_id", "company_name", "plan_tier",
        F.round("total_ltv", 2).cast(TOTAL).alias("total_ltv_usd"),
        F.col("rank_in_tier").cast("int").alias("rank_in_tier"),
        div_round(F.col("_s"), F.col("_c")).alias("tier_avg_ltv_usd"),
        div_round((F.col("total_ltv") * F.col("_c") - F.col("_s")) * F.lit(100), F.col("_s"))
        .alias("pct_diff_from_tier_avg"))
    return out.orderBy("plan_tier", "rank_in_tier")


def downgrade_pairs(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """All (old, new) pairs of one customer's subscriptions where the old one ended on or
    before the new one started and the new list price is lower."""
    priced = (subscriptions.select("subscription_id", "customer_id", "plan_id",
                                   "start_date", "end_date")
              .join(plans.where(F.col("monthly_price_usd").isNotNull())
                    .select("plan_id", "monthly_price_usd"), "plan_id"))
    old = priced.where(F.col("end_date").isNotNull()).select(
        "customer_id", F.col("subscription_id").alias("old_subscription_id"),
        F.col("plan_id").alias("prev_plan_id"), F.col("end_date").alias("_old_end"),
        F.col("monthly_price_usd").alias("_old_price"))
    new = priced.where(F.col("start_date").isNotNull()).select(
        F.col("customer_id").alias("_c"), F.col("subscription_id").alias("new_subscription_id"),
        F.col("plan_id").alias("curr_plan_id"), F.col("start_date").alias("downgrade_date"),
        F.col("monthly_price_usd").alias("_new_price"))
    pairs = old.join(new, (old["customer_id"] == new["_c"])
                     & (new["downgrade_date"] >= old["_old_end"])
                     & (new["_new_price"] < old["_old_price"]))
    return pairs.select(
        "customer_id", "old_subscription_id", "new_subscription_id", "downgrade_date",
        "prev_plan_id", "curr_plan_id",
        (F.col("_old_price") - F.col("_new_price")).cast(MONEY).alias("monthly_revenue_lost_usd"))


def downgrades_after_tickets(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                             tickets: DataFrame, as_of, days: int = 90, lookback_days: int = 30,
                             min_tickets: int = 4, correct_fanout: bool = False) -> DataFrame:
    """Recent downgrades (new start within ``days`` of ``as_of``, no upper bound) whose
    customer opened many tickets in the ``lookback_days`` before the downgrade day.

    By default the ticket count is multiplied by the number of downgrade pairs sharing
    the customer and day (k); ``correct_fanout=True`` counts each ticket once. Tickets
    are counted once per distinct (customer, day) through a keyed range join.
    """
    as_of_dt = as_datetime(as_of)
    since = as_of_dt.date() - dt.timedelta(days=days)
    recent = downgrade_pairs(subscriptions, plans).where(F.col("downgrade_date") >= F.lit(since))
    anchors = recent.groupBy("customer_id", "downgrade_date").agg(
        F.count(F.lit(1)).alias("_k"))
    earliest = dt.datetime(since.year, since.month, since.day, tzinfo=dt.timezone.utc) \
        - dt.timedelta(days=lookback_days)
    t = (tickets.where(F.col("created_at") >= utc_instant(earliest))
         .select(F.col("customer_id").alias("_tc"), "ticket_id", "created_at"))
    day0 = date_midnight_utc(F.col("downgrade_date"))
    in_window = ((anchors["customer_id"] == t["_tc"])
                 & (t["created_at"] >= day0 - F.expr(f"INTERVAL {lookback_days} DAYS"))
                 & (t["created_at"] < day0))
    counted = (anchors.join(t, in_window)
               .groupBy("customer_id", "downgrade_date", "_k")
               .agg(F.count("ticket_id").alias("_t")))
    tb = F.col("_t") if correct_fanout else F.col("_t") * F.col("_k")
    counted = counted.select("customer_id", "downgrade_date",
                             tb.cast("long").alias("tickets_before_downgrade"))
    counted = counted.where(F.col("tickets_before_downgrade") >= min_tickets)
    prev = plans.select(F.col("plan_id").alias("prev_plan_id"),
                        F.col("plan_name").alias("prev_plan_name"),
                        F.col("plan_tier").alias("prev_plan_tier"),
                        F.col("monthly_price_usd").alias("prev_monthly_price_usd"))
    curr = plans.select(F.col("plan_id").alias("curr_plan_id"),
                        F.col("plan_name").alias("curr_plan_name"),
                        F.col("plan_tier").alias("curr_plan_tier"),
                        F.col("monthly_price_usd").alias("curr_monthly_price_usd"))
    # Few downgrades are left: once they are stored, Spark can send them to the accounts, which then
    # stay where they are.
    rows = (stored(recent.join(counted, ["customer_id", "downgrade_date"]))
            .join(customers.select("customer_id", "company_name", "contact_email",
                                   "industry", "company_size"), "customer_id")
            .join(prev, "prev_plan_id")
            .join(curr, "curr_plan_id"))
    out = rows.select(
        "customer_id", "company_name", "contact_email", "industry", "company_size",
        day_text(F.col("downgrade_date")).alias("downgrade_date"),
        "prev_plan_name", "prev_plan_tier",
        F.round("prev_monthly_price_usd", 2).cast(MONEY).alias("prev_monthly_price_usd"),
        "curr_plan_name", "curr_plan_tier",
        F.round("curr_monthly_price_usd", 2).cast(MONEY).alias("curr_monthly_price_usd"),
        F.round("monthly_revenue_lost_usd", 2).cast(MONEY).alias("monthly_revenue_lost_usd"),
        "tickets_before_downgrade")
    return out.orderBy(F.desc("tickets_before_downgrade"), F.desc("monthly_revenue_lost_usd"))


def monthly_new_and_churned(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """New subscriptions by start month and cancelled ones by end month, per tier.

    Both counts come from one aggregation over a union of the two events, rather than
    two aggregations and a full outer join.
    """
    s = subscriptions.select("plan_id", "status", "start_date", "end_date").join(
        _plans(plans, "plan_tier"), "plan_id")
    started = s.select("plan_tier", month_text(F.col("start_date")).alias("month"),
                       F.lit(1).alias("_n"), F.lit(0).alias("_c"))
    cancelled = (s.where((F.col("status") == "cancelled") & F.col("end_date").isNotNull())
                 .select("plan_tier", month_text(F.col("end_date")).alias("month"),
                         F.lit(0).alias("_n"), F.lit(1).alias("_c")))
    return (started.unionByName(cancelled).groupBy("plan_tier", "month")
            .agg(F.sum("_n").cast("long").alias("new_subscriptions"),
                 F.sum("_c").cast("long").alias("churned_subscriptions")))


def monthly_growth_and_churn(subscriptions: DataFrame, plans: DataFrame, periods: int = 3,
                             spike_factor: float = 2.0) -> DataFrame:
    """Per tier and month: growth over the previous row, churn rate
    churned / (new + churned), its rolling mean over ``periods`` rows and a spike flag.

    Months without events are skipped, not filled; the NULL month sorts last.
    """
    base = monthly_new_and_churned(subscriptions, plans)
    w = Window.partitionBy("plan_tier").orderBy(F.asc_nulls_last("month"))
    rolling = w.rowsBetween(-(periods - 1), Window.currentRow)
    prev = F.lag("new_subscriptions", 1, 0).over(w)
    rate = F.try_divide(F.col("churned_subscriptions").cast(WIDE) * F.lit(100),
                        F.col("new_subscriptions") + F.col("churned_subscriptions"))
    out = (base.withColumn("_rate", rate)
           .withColumn("mom_growth_rate_pct",
                       div_round((F.col("new_subscriptions") - prev) * F.lit(100), prev))
           .withColumn("_rsum", F.sum("_rate").over(rolling))
           .withColumn("_rcnt", F.count("_rate").over(rolling)))
    out = out.select(
        "plan_tier", "month", "new_subscriptions", "churned_subscriptions",
        "mom_growth_rate_pct",
        F.round("_rate", 2).cast(TOTAL).alias("churn_rate_pct"),
        div_round(F.col("_rsum"), F.col("_rcnt")).alias("rolling_3m_avg_churn_pct"))
    spike = F.col("churn_rate_pct") > F.lit(spike_factor) * F.col("rolling_3m_avg_churn_pct")
    out = out.withColumn("churn_spike_flag",
                         F.when(spike, "CHURN SPIKE").otherwise("Normal"))
    return out.orderBy("plan_tier", F.asc_nulls_last("month"))


def customer_360(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                 invoices: DataFrame, tickets: DataFrame, members: DataFrame,
                 engagement: DataFrame) -> DataFrame:
    """One profile row per account: current tier, paid revenue, tickets, team size,
    usage sessions and churn. Each input is reduced to one row per customer first, so
    every join is one-to-one on ``customer_id``."""
    ticket_n = tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("tickets"))
    member_n = members.groupBy("customer_id").agg(F.count(F.lit(1)).alias("team_members"))
    usage = engagement.groupBy("customer_id").agg(F.sum("sessions").alias("usage_sessions"))
    out = (customers.select("customer_id", "churned_at")
           .join(current_tiers(subscriptions, plans), "customer_id", "left")
           .join(paid_totals(invoices).select("customer_id", "paid_total_usd"),
                 "customer_id", "left")
           .join(ticket_n, "customer_id", "left")
           .join(member_n, "customer_id", "left")
           .join(usage, "customer_id", "left"))
    return out.select(
        "customer_id", "plan_tier",
        F.coalesce("paid_total_usd", F.lit(0)).cast(TOTAL).alias("paid_total_usd"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        F.coalesce("team_members", F.lit(0)).cast("long").alias("team_members"),
        F.coalesce("usage_sessions", F.lit(0)).cast("long").alias("usage_sessions"),
        F.col("churned_at").isNotNull().alias("churned"))
