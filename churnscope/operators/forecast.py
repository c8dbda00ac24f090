"""What accounts will pay in the months after a day, known from what came before it.

An account's running subscriptions tell what it will be billed if nothing changes: each bills
every month or year from its start on. How much of that is really paid was seen in the months
just before the forecast day, per billing interval and plan tier; that share covers churn,
changes of plan and bills that stay unpaid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.dates import as_datetime, minus_months, utc_instant

GROUP = ("billing_interval", "plan_tier")
# Sums of this type don't depend on the order of their rows, so forecasts repeat exactly.
EXACT = "decimal(28,6)"


def expected_bills(subscriptions: DataFrame, plans: DataFrame, day: dt.datetime, months: int) -> DataFrame:
    """``customer_id, billing_interval, plan_tier, expected``: what the subscriptions that run on
    ``day`` will bill in the ``months`` from then on. No later end is looked at."""
    first, until = (F.lit(d.date()) for d in (day, minus_months(day, -months)))
    every = F.when(F.col("billing_interval") == "year", 12).otherwise(1)

    def bills_before(date):
        return F.ceil(F.months_between(date, "start_date", False) / every)

    monthly = F.coalesce("mrr_usd", "monthly_price_usd", F.lit(0)).cast(EXACT)
    return (subscriptions.where((F.col("start_date") < first) & (F.col("end_date").isNull() | (F.col("end_date") >= first)))
            .join(plans.select("plan_id", "monthly_price_usd", *GROUP), "plan_id")
            .groupBy("customer_id", *GROUP)
            .agg(F.sum((monthly * every * (bills_before(until) - bills_before(first))).cast(EXACT)).alias("expected")))


def account_revenue_forecast(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, invoices: DataFrame,
                             day, months: int = 6) -> DataFrame:
    """Per account that is a customer on ``day``: the revenue predicted for the ``months`` from
    then on (``predicted_usd``), and what it has paid of their invoices by now (``actual_usd``).

    Predictions rest on subscriptions started and payments made before ``day`` only.
    """
    day = as_datetime(day)
    earlier, later = minus_months(day, months), minus_months(day, -months)
    now = utc_instant(day)
    paid = (invoices.where((F.col("status") == "paid") & (F.col("issued_at") >= utc_instant(earlier))
                           & (F.col("issued_at") < utc_instant(later))).dropDuplicates(["invoice_id"])
            .groupBy("customer_id")
            .agg(F.sum(F.when(F.col("issued_at") >= now, F.col("total_usd"))).alias("actual_usd"),
                 F.sum(F.when((F.col("issued_at") < now) & (F.col("paid_at") < now), F.col("total_usd"))).alias("_before")))
    # An account with several groups pays each its part of the expected sum.
    past = expected_bills(subscriptions, plans, earlier, months).where("expected > 0")
    total = past.groupBy("customer_id").agg(F.sum("expected").alias("_total"))
    part = (F.coalesce("_before", F.lit(0)).cast("double") * (F.col("expected") / F.col("_total")).cast("double")).cast(EXACT)
    shares = (past.join(total, "customer_id").join(paid.select("customer_id", "_before"), "customer_id", "left")
              .groupBy(*GROUP).agg((F.sum(part).cast("double") / F.sum("expected").cast("double")).alias("_share")))
    # Of a group that nobody had before, everything is expected to be paid.
    bill = (F.col("expected").cast("double") * F.coalesce("_share", F.lit(1.0))).cast(EXACT)
    predicted = (expected_bills(subscriptions, plans, day, months).join(shares, list(GROUP), "left")
                 .groupBy("customer_id").agg(F.greatest(F.sum(bill), F.lit(0)).cast("double").alias("predicted_usd")))
    return (customers.where((F.col("created_at") < now) & (F.col("churned_at").isNull() | (F.col("churned_at") >= now)))
            .select("customer_id").join(predicted, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", F.coalesce("predicted_usd", F.lit(0.0)).alias("predicted_usd"),
                    F.coalesce("actual_usd", F.lit(0)).cast("decimal(18,2)").alias("actual_usd")))
