"""Plan shape: every report stays in the JVM (no Python evaluation), never joins all
pairs (no nested-loop join except against a one-row side), and reads only the columns
it needs with filters pushed to the Parquet scan where it filters on dates."""

import pytest

from churnscope.plans import activity_reports, reports

REPORTS = sorted(
    [(n, getattr(reports, n)) for n in dir(reports)
     if callable(getattr(reports, n)) and not n.startswith("_")
     and getattr(getattr(reports, n), "__module__", "") == reports.__name__
     and n not in {"churn_risk_scores", "churn_risk_drivers", "duplicate_account_clusters"}]
    + [(n, getattr(activity_reports, n)) for n in dir(activity_reports)
       if callable(getattr(activity_reports, n)) and not n.startswith("_")
       and getattr(getattr(activity_reports, n), "__module__", "") == activity_reports.__name__
       and n not in {"raw_activity", "activity"}])


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", REPORTS, ids=[n for n, _ in REPORTS])
def test_no_python_and_no_all_pairs_join(spark, sf0001, name, fn):
    plan = plan_text(fn(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan
    if "BroadcastNestedLoopJoin" in plan:
        # Only one-row totals and edges are joined this way.
        assert name in {"engagement_segments", "segment_sizes", "approx_engagement_segments",
                        "analysis_dataset", "engagement_vs_churn",
                        "engagement_segment_edges", "feature_churn_comparison",
                        "ticket_words_before_downgrades"}


def test_date_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(reports.plan_health(spark, sf0001))
    assert "PushedFilters: [IsNotNull(start_date), LessThanOrEqual(start_date" in plan
    assert "GreaterThanOrEqual(created_at" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(reports.recent_ticket_counts(spark, sf0001))
    assert "ReadSchema: struct<customer_id:bigint,created_at:timestamp>" in plan


ACTIVITY_REPORTS = [(n, fn) for n, fn in REPORTS
                    if getattr(fn, "__module__", "") == activity_reports.__name__]


@pytest.mark.parametrize("name,fn", ACTIVITY_REPORTS, ids=[n for n, _ in ACTIVITY_REPORTS])
def test_documents_are_scanned_and_parsed_once(spark, sf0001, name, fn):
    plan = plan_text(fn(spark, sf0001))
    assert plan.count("FileScan parquet [log_id") == 1
    # A filter on parsed fields must not be pushed below the parse, where it would
    # parse each document again for every field it reads.
    for line in plan.splitlines():
        if "Filter " in line:
            assert "parseJson" not in line
