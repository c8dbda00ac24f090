"""Subscription-level building blocks: latest subscription per account, validity
windows, merging the change feed, version history and cohort retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.dates import as_datetime, month_from_index, month_index
from churnscope.functions.numeric import pct_round

ROW_COLUMNS = ("customer_id", "plan_id", "status", "mrr_usd", "start_date", "end_date")


def latest_subscription_per_customer(subscriptions: DataFrame) -> DataFrame:
    """Each customer's most recently started subscription.

    A NULL start date counts as later than any date; ties go to the greatest
    ``subscription_id``. Computed as a ``max`` over an ordering struct, so the choice
    is made map-side and a customer with many subscriptions costs one row per task.
    """
    key = F.struct(F.col("start_date").isNull().alias("k0"), F.col("start_date").alias("k1"),
                   F.col("subscription_id").alias("k2"), F.col("plan_id").alias("plan_id"),
                   F.col("status").alias("status"))
    return (subscriptions.groupBy("customer_id").agg(F.max(key).alias("_m"))
            .select("customer_id",
                    F.col("_m.k2").alias("subscription_id"),
                    F.col("_m.plan_id").alias("plan_id"),
                    F.col("_m.k1").alias("start_date"),
                    F.col("_m.status").alias("status")))


def current_tiers(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """``customer_id, plan_tier`` from each customer's latest subscription; the tier is
    NULL when that subscription's plan is unknown."""
    latest = latest_subscription_per_customer(subscriptions)
    tiers = plans.select("plan_id", "plan_tier")
    return latest.join(tiers, "plan_id", "left").select("customer_id", "plan_tier")


def active_subscriptions_in_window(subscriptions: DataFrame, lo, hi) -> DataFrame:
    """Subscriptions whose [start, end] overlaps [lo, hi] (dates, both inclusive; an open
    end never stops). A NULL start never qualifies; status is ignored."""
    lo_d = as_datetime(lo).date()
    hi_d = as_datetime(hi).date()
    return (subscriptions
            .where((F.col("start_date") <= F.lit(hi_d))
                   & (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(lo_d))))
            .select("subscription_id", "customer_id", "plan_id", "start_date", "end_date"))


def subscription_versions(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """All versions of each subscription: its snapshot row (op ``snapshot`` at
    ``updated_at``) and each change (op and ``changed_at``), with ordering keys
    ``_kind`` (0 snapshot, 1 change) and ``change_id``."""
    snap = subscriptions.select(
        "subscription_id", F.lit("snapshot").alias("op"), F.col("updated_at").alias("time"),
        F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("change_id"), *ROW_COLUMNS)
    feed = changes.select(
        "subscription_id", "op", F.col("changed_at").alias("time"),
        F.lit(1).alias("_kind"), "change_id", *ROW_COLUMNS)
    return snap.unionByName(feed)


def with_stored_changes(versions: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``versions`` and the changes among ``stored`` ones; stored snapshot rows are outdated."""
    return versions.unionByName(stored.where("_kind = 1").select(versions.columns)) if stored else versions


def last_versions(versions: DataFrame, *per: str) -> DataFrame:
    """The last of each subscription's ``versions`` by (time, snapshot before change,
    change_id), with the same columns, or the last for each value of ``per``. Deletions stay,
    so that older changes which arrive later find them. Repeated versions make no difference."""
    last = F.max(F.struct("time", "_kind", "change_id", "op", *ROW_COLUMNS)).alias("_l")
    return versions.groupBy("subscription_id", *(F.col(c).alias(f"_per{c}") for c in per)).agg(last).select("subscription_id", "_l.*")


def current_subscriptions(last: DataFrame) -> DataFrame:
    """The subscriptions table that ``last_versions`` describe: those not deleted."""
    return last.where("op != 'delete'").select("subscription_id", *ROW_COLUMNS, F.col("time").alias("updated_at"))


def apply_subscription_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """The subscriptions table after merging the change feed; changes older than the
    snapshot lose to it."""
    return current_subscriptions(last_versions(subscription_versions(subscriptions, changes)))


HISTORY_COLUMNS = ("subscription_id", "version_no", "op", "valid_from", "valid_to",
                   "is_current", "customer_id", "plan_id", "status", "mrr_usd", "end_date")


def version_history(versions: DataFrame) -> DataFrame:
    """Number the versions of each subscription and give each its validity interval.

    ``versions`` has the columns of ``subscription_versions``. Redelivered copies of a
    change are dropped inside the per-subscription window, so the job uses one shuffle
    on ``subscription_id``. The result keeps the ordering keys and full row values, so
    it can later be extended with new changes (``with_stored_changes``).
    """
    order = Window.partitionBy("subscription_id").orderBy("time", "_kind", "change_id")
    repeated = F.coalesce(
        (F.lag("_kind").over(order) == F.col("_kind"))
        & F.lag("change_id").over(order).eqNullSafe(F.col("change_id"))
        & (F.col("_kind") == 1),
        F.lit(False))
    distinct_versions = versions.withColumn("_rep", repeated).where(~F.col("_rep")).drop("_rep")
    return (distinct_versions
            .withColumn("version_no", F.row_number().over(order).cast("int"))
            .withColumn("valid_to", F.lead("time").over(order)))


def history_view(history: DataFrame) -> DataFrame:
    """The published columns of a version history; values are NULL on delete versions."""
    is_delete = F.col("op") == "delete"

    def value(c: str):
        return F.when(~is_delete, F.col(c)).alias(c)

    return history.select(
        "subscription_id", "version_no", "op",
        F.col("time").alias("valid_from"), "valid_to",
        (F.col("valid_to").isNull() & ~is_delete).alias("is_current"),
        value("customer_id"), value("plan_id"), value("status"), value("mrr_usd"),
        value("end_date"))


def subscription_version_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each subscription with its validity interval (SCD type 2):
    version_no in order, valid_from its time, valid_to the next version's time."""
    return history_view(version_history(subscription_versions(subscriptions, changes)))


def subscription_cohort_retention(subscriptions: DataFrame, last_month: str | dt.date) -> DataFrame:
    """Share of each monthly signup cohort still subscribed in each later month.

    A customer's cohort is the month of its earliest start date; it is active in a month
    when a subscription starts on or before the month's last day and ends on or after
    its first day (or is open). Months run to ``last_month`` (``yyyy-MM``) inclusive.
    Each subscription is expanded to the months it covers, so work grows with
    subscriptions times their length, never with customers squared.
    """
    if isinstance(last_month, dt.date):
        last = last_month.year * 12 + last_month.month - 1
    else:
        year, month = str(last_month)[:7].split("-")
        last = int(year) * 12 + int(month) - 1
    s = subscriptions.where(F.col("start_date").isNotNull()).select(
        "customer_id", month_index(F.col("start_date")).alias("_a"),
        month_index(F.col("end_date")).alias("_e"))
    cohorts = s.groupBy("customer_id").agg(F.min("_a").alias("cohort"))
    spans = (s.select("customer_id", "_a",
                      F.least(F.coalesce("_e", F.lit(last)), F.lit(last)).alias("_b"))
             .where(F.col("_a") <= F.col("_b")))
    active = (spans.join(cohorts, "customer_id")
              .select("cohort", "customer_id",
                      F.explode(F.sequence("_a", "_b")).alias("_m"))
              .groupBy("cohort", "_m")
              .agg(F.count_distinct("customer_id").alias("active_customers")))
    sizes = (cohorts.where(F.col("cohort") <= last)
             .groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers")))
    grid = sizes.select("cohort", "cohort_customers",
                        F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("cohort")))
                        .alias("month_offset"))
    grid = grid.withColumn("_m", F.col("cohort") + F.col("month_offset"))
    out = (grid.join(active, ["cohort", "_m"], "left")
           .withColumn("active_customers", F.coalesce("active_customers", F.lit(0)).cast("long")))
    return out.select(
        F.date_format(month_from_index(F.col("cohort")), "yyyy-MM").alias("cohort_month"),
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_customers").cast("long").alias("cohort_customers"),
        "active_customers",
        pct_round(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct"))
