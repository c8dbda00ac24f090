"""Streaming jobs over the landed activity table of a tables folder: the stream reads
the table's files, processes everything available, and stops; running again resumes
from the saved progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.plans.jobs import run_key
from churnscope.session import use_utc, work_dir
from churnscope.sources.tables import table_path
from churnscope.streaming import activity_streams as s
from churnscope.streaming.session_stream import activity_sessions_stream


def _setup(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None):
    use_utc(spark)
    source = table_path(tables_dir, "user_activity_logs")
    out = out_dir.rstrip("/") if out_dir else work_dir(spark, "streams", name, run_key(source))
    return source, out


def stream_activity_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    source, out = _setup(spark, tables_dir, "activity_ingest", out_dir)
    return s.ingest_stream(spark, source, out)


def stream_feature_daily_users(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    source, out = _setup(spark, tables_dir, "feature_daily_users", out_dir)
    return s.feature_daily_users_stream(spark, source, out)


def stream_user_engagement_totals(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    source, out = _setup(spark, tables_dir, "user_engagement_totals", out_dir)
    return s.user_engagement_totals_stream(spark, source, out)


def stream_onboarding_progress(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    source, out = _setup(spark, tables_dir, "onboarding_progress", out_dir)
    return s.onboarding_progress_stream(spark, source, out)


def stream_activity_sessions(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    source, out = _setup(spark, tables_dir, "activity_sessions", out_dir)
    return activity_sessions_stream(spark, source, out)
