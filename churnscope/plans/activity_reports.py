"""Product-activity reports over the raw activity documents of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.operators import activity as act
from churnscope.operators.sessions import activity_sessions as _sessions
from churnscope.operators.subscriptions import current_tiers
from churnscope.session import use_utc
from churnscope.sources.activity import read_activity
from churnscope.sources.tables import Tables


def raw_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_activity(spark, tables_dir)


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.normalize_activity(raw_activity(spark, tables_dir))


def delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.delivered_rows(raw_activity(spark, tables_dir))


def normalize_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity(spark, tables_dir)


def invalid_activity_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.invalid_activity_docs(raw_activity(spark, tables_dir))


def weekly_session_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.weekly_session_profile(activity(spark, tables_dir))


def weekly_session_profile_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.weekly_session_profile(activity(spark, tables_dir), by_year=True)


def user_weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.user_weekly_activity(activity(spark, tables_dir))


def feature_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.feature_daily_users(delivered(spark, tables_dir))


def onboarding_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.onboarding_journeys(
        act.onboarding_events(delivered(spark, tables_dir)).distinct())


def top_engaged_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.top_engaged_users(activity(spark, tables_dir))


def onboarding_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.onboarding_funnel(delivered(spark, tables_dir))


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sessions(activity(spark, tables_dir))


def feature_adoption_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return act.feature_adoption_by_tier(delivered(spark, tables_dir).where("feature is not null").distinct(),
                                        current_tiers(t.subscriptions, t.plans))


def approx_feature_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_feature_daily_users(delivered(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_daily_active_users(delivered(spark, tables_dir))


def approx_session_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_session_quartiles(activity(spark, tables_dir))
