"""Account, revenue and churn-study reports over a folder of account tables.

Reports on the state of things take the instant they are run for as ``as_of``;
``REPORT_INSTANT``, the data's extract day, is its default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import engagement as eng
from churnscope.operators import churn_model
from churnscope.operators import forecast, history, matching, quality, revenue, subscriptions, support
from churnscope.operators.clusters import duplicate_account_clusters as _clusters
from churnscope.session import use_utc
from churnscope.sources.tables import Tables

REPORT_INSTANT = "2026-10-01 00:00:00"
WINDOW_LO, WINDOW_HI = "2026-04-01", "2026-10-01"
LAST_FULL_MONTH = "2026-09"
SPLIT_DAY = "2026-04-01"
FORECAST_DAY = "2026-04-01 00:00:00"
MONTH_STARTS = history.month_starts(dt.date(2021, 1, 1), dt.date(2026, 10, 1))


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def plan_health(spark: SparkSession, tables_dir: str,
                as_of: str = REPORT_INSTANT) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.plan_health(t.subscriptions, t.plans, t.support_tickets, as_of)


def plan_health_corrected(spark: SparkSession, tables_dir: str,
                          as_of: str = REPORT_INSTANT) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.plan_health(t.subscriptions, t.plans, t.support_tickets, as_of,
                               correct_fanout=True)


def latest_subscription_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.latest_subscription_per_customer(_t(spark, tables_dir).subscriptions)


def paid_revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.paid_revenue_per_customer(t.customers, t.billing_invoices)


def lifetime_value_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.lifetime_value_ranking(t.customers, t.subscriptions, t.plans,
                                          t.billing_invoices)


def downgrade_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.downgrade_pairs(t.subscriptions, t.plans)


def downgrades_after_tickets(spark: SparkSession, tables_dir: str,
                             as_of: str = REPORT_INSTANT) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.downgrades_after_tickets(t.customers, t.subscriptions, t.plans,
                                            t.support_tickets, as_of)


def downgrades_after_tickets_corrected(spark: SparkSession, tables_dir: str,
                                       as_of: str = REPORT_INSTANT) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.downgrades_after_tickets(t.customers, t.subscriptions, t.plans,
                                            t.support_tickets, as_of,
                                            correct_fanout=True)


def monthly_new_and_churned(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.monthly_new_and_churned(t.subscriptions, t.plans)


def monthly_growth_and_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.monthly_growth_and_churn(t.subscriptions, t.plans)


def active_subscriptions_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.active_subscriptions_in_window(
        _t(spark, tables_dir).subscriptions, WINDOW_LO, WINDOW_HI)


def recent_ticket_counts(spark: SparkSession, tables_dir: str,
                         as_of: str = REPORT_INSTANT) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.recent_ticket_counts(t.customers, t.support_tickets, as_of)


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return revenue.customer_360(t.customers, t.subscriptions, t.plans, t.billing_invoices,
                                t.support_tickets, t.team_members, t.engagement)


def subscription_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriptions.subscription_cohort_retention(
        _t(spark, tables_dir).subscriptions, LAST_FULL_MONTH)


def apply_subscription_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return subscriptions.apply_subscription_changes(t.subscriptions, t.subscription_changes)


def subscription_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return subscriptions.subscription_version_history(t.subscriptions, t.subscription_changes)


def account_data_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return quality.account_data_checks(t.customers, t.subscriptions, t.plans,
                                       t.billing_invoices, t.support_tickets, t.team_members)


def similar_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.similar_company_names(_t(spark, tables_dir).customers)


def shared_domain_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.shared_domain_pairs(_t(spark, tables_dir).customers)


def canonical_member_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.canonical_member_emails(_t(spark, tables_dir).team_members)


def shared_member_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.shared_member_pairs(_t(spark, tables_dir).team_members)


def duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return matching.duplicate_accounts(t.customers, t.team_members)


def duplicate_account_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return _clusters(matching.duplicate_accounts(t.customers, t.team_members))


def account_subscription_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.account_subscription_extract(t.customers, t.subscriptions, t.plans)


def customer_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.customer_engagement(t.customers, t.subscriptions, t.plans, t.engagement)


def customer_engagement_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.customer_engagement(t.customers, t.subscriptions, t.plans, t.engagement,
                                   correct_fanout=True)


def churn_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.churn_ttest(t.customers, t.subscriptions, t.plans, t.engagement)


def churn_ttest_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.churn_ttest(t.customers, t.subscriptions, t.plans, t.engagement,
                           per_customer=True)


def engagement_segment_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.engagement_segment_edges(customer_engagement(spark, tables_dir))


def engagement_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.engagement_segments(customer_engagement(spark, tables_dir))


def approx_engagement_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.approx_engagement_segments(customer_engagement(spark, tables_dir))


def segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.segment_sizes(engagement_segments(spark, tables_dir))


def analysis_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.analysis_dataset(t.customers, t.subscriptions, t.plans, t.engagement)


def churn_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.churn_by_tier(eng.study_tiers(t.customers, t.subscriptions, t.plans, t.engagement))


def engagement_vs_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.engagement_vs_churn(eng.study_customers(t.customers, t.subscriptions, t.plans, t.engagement))


def feature_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.feature_usage(_t(spark, tables_dir).engagement)


def activity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.activity_trend(_t(spark, tables_dir).engagement, "day")


def activity_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eng.activity_trend(_t(spark, tables_dir).engagement, "month")


def churn_risk_scores(spark: SparkSession, tables_dir: str,
                      as_of: str = REPORT_INSTANT) -> DataFrame:
    t = _t(spark, tables_dir)
    return churn_model.churn_risk_scores(t.customers, t.subscriptions, t.plans, t.billing_invoices,
                                         t.support_tickets, t.engagement, as_of)


def ticket_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.ticket_resolution_times(_t(spark, tables_dir).support_tickets)


def churn_by_signup_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.churn_by_signup_cohort(_t(spark, tables_dir).customers)


def invoice_collection_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return support.invoice_collection_by_month(_t(spark, tables_dir).billing_invoices)


def churn_risk_drivers(spark: SparkSession, tables_dir: str,
                       as_of: str = REPORT_INSTANT) -> DataFrame:
    t = _t(spark, tables_dir)
    return churn_model.churn_risk_drivers(t.customers, t.subscriptions, t.plans, t.billing_invoices,
                                          t.support_tickets, t.engagement, as_of)


def account_month_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.account_month_history(t.customers, t.subscriptions, t.plans, t.billing_invoices,
                                         t.support_tickets, t.engagement, LAST_FULL_MONTH)


def recurring_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.recurring_revenue_movements(_t(spark, tables_dir).subscriptions, LAST_FULL_MONTH)


def plan_health_history(spark: SparkSession, tables_dir: str, dates=tuple(MONTH_STARTS)) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.plan_health_history(t.subscriptions, t.plans, t.support_tickets, dates)


def feature_churn_comparison(spark: SparkSession, tables_dir: str,
                             split_day: str = SPLIT_DAY) -> DataFrame:
    t = _t(spark, tables_dir)
    return eng.feature_churn_comparison(t.customers, t.engagement, split_day)


def ticket_words_before_downgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return support.ticket_words_before_downgrades(t.support_tickets, t.subscriptions, t.plans)


def account_revenue_forecast(spark: SparkSession, tables_dir: str, day: str = FORECAST_DAY) -> DataFrame:
    t = _t(spark, tables_dir)
    return forecast.account_revenue_forecast(t.customers, t.subscriptions, t.plans, t.billing_invoices, day)
