"""Operators on small hand-built inputs, against brute-force versions."""

import datetime as dt
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnscope.operators import activity as act
from churnscope.operators.clusters import connected_components
from churnscope.operators.engagement import engagement_segments, two_sample_t
from churnscope.operators import  revenue
from churnscope.operators.ranking import interpolated_quantiles, rank_desc
from churnscope.operators.sessions import activity_sessions, joined_sessions

UTC = dt.timezone.utc


def test_two_sample_t_example(spark):
    rows = [(1, 0), (2, 0), (3, 0), (4, 0), (3, 1), (5, 1), (7, 1), (9, 1), (11, 1)]
    df = spark.createDataFrame([(float(v), 1 - g) for v, g in rows], "value double, flag int")
    r = two_sample_t(df, "value", "flag").first()
    assert (r.n_churned, r.n_retained, r.df) == (4, 5, 7)
    assert abs(r.t_stat - (-2.645751)) < 1e-6
    assert abs(r.p_value - 0.033146) < 1e-6


def test_two_sample_t_weights_equal_repeated_rows(spark):
    weighted = spark.createDataFrame([(1.0, 1, 2), (4.0, 1, 1), (2.0, 0, 3), (8.0, 0, 1)],
                                     "value double, flag int, w long")
    repeated = spark.createDataFrame([(1.0, 1), (1.0, 1), (4.0, 1), (2.0, 0), (2.0, 0), (2.0, 0),
                                      (8.0, 0)], "value double, flag int")
    a = two_sample_t(weighted, "value", "flag", "w").first()
    b = two_sample_t(repeated, "value", "flag").first()
    assert a.n_churned == b.n_churned and a.df == b.df
    assert abs(a.t_stat - b.t_stat) < 1e-9 and abs(a.p_value - b.p_value) < 1e-9


def test_two_sample_t_empty_group_gives_nulls(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (float("nan"), 1)], "value double, flag int")
    r = two_sample_t(df, "value", "flag").first()
    assert (r.n_churned, r.n_retained, r.t_stat, r.df, r.p_value) == (0, 2, None, None, None)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 30)), min_size=1, max_size=60))
def test_rank_desc_equals_window_rank(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    ranked = rank_desc(df, ["g"], "v", "r", buckets=4)
    got = sorted(tuple(r) for r in ranked.collect())
    want = sorted((g, v, 1 + sum(1 for g2, v2 in rows if g2 == g and v2 > v)) for g, v in rows)
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-100, 100, allow_nan=False), min_size=1, max_size=50))
def test_interpolated_quantiles_equal_linear_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = interpolated_quantiles(df, "x", [1 / 3, 2 / 3], ["q1", "q2"], buckets=3).first()
    s = sorted(values)

    def linear(p):
        h = (len(s) - 1) * p
        lo = int(h // 1)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (h - lo) * (s[hi] - s[lo])

    assert r.n == len(s) and r.min_value == s[0] and r.max_value == s[-1]
    assert r.q1 == pytest.approx(linear(1 / 3), abs=1e-9)
    assert r.q2 == pytest.approx(linear(2 / 3), abs=1e-9)


def test_segments_fail_on_equal_edges(spark):
    scores = spark.createDataFrame([(i, 5.0) for i in range(6)], "customer_id long, engagement_score double")
    with pytest.raises(Exception, match="strictly increasing"):
        engagement_segments(scores).collect()


def test_segments_are_right_closed(spark):
    scores = spark.createDataFrame([(i, float(i)) for i in range(1, 8)],
                                   "customer_id long, engagement_score double")
    got = dict((r.customer_id, r.segment) for r in engagement_segments(scores).collect())
    # edges at 3.0 and 5.0: values on an edge belong to the lower segment
    assert [got[i] for i in range(1, 8)] == ["Low", "Low", "Low", "Medium", "Medium", "High", "High"]


def _sessions_brute(events, gap):
    out = []
    for user in sorted({u for u, _ in events}):
        times = sorted(t for u, t in events if u == user)
        sessions = []
        for t in times:
            if sessions and (t - sessions[-1][-1]).total_seconds() <= gap:
                sessions[-1].append(t)
            else:
                sessions.append([t])
        out += [(user, i + 1, s[0], s[-1], len(s)) for i, s in enumerate(sessions)]
    return sorted(out)


def test_sessions_equal_single_pass(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 6, 1, 23, 0)
    events = []
    for user in ("u1", "u2", "u3"):
        t = base
        for _ in range(80):
            t = t + dt.timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 3600, 5400, 86400]))
            events.append((user, t))
    df = spark.createDataFrame([(u, t, 1.0) for u, t in events],
                               "user_id string, event_time timestamp, session_duration_sec double")
    got = sorted((r.user_id, r.session_no, r.session_start, r.session_end, r.events)
                 for r in activity_sessions(df).collect())
    assert got == _sessions_brute(events, 1800)


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 30)]            # one long chain
    edges += [(rnd.randint(100, 160), rnd.randint(100, 160)) for _ in range(40)]
    edges = [(a, b) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = sorted((n, min(c)) for c in comps.values() for n in c)
    df = spark.createDataFrame(edges, "a long, b long")
    got = sorted(tuple(r) for r in connected_components(df, "a", "b").collect())
    assert got == want


def _raw(spark, docs):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [(f"{i:024x}", d, base + dt.timedelta(minutes=i)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "log_id string, doc string, ingested_at timestamp")


def test_normalize_activity_odd_documents(spark):
    # Made-up activity documents covering each key alias and time form.
    docs = [
        '{"member_id": 7, "customer_id": 3, "timestamp": {"$date": "2024-01-06T10:00:00Z"}, "event_type": "signup"}',
        '{"userId": "7", "customerId": "3", "timestamp": "2024-01-07 09:00:00", "feature": "search", "session_duration_sec": 250}',
        '{"userID": 8, "timestamp": "2024-01-06T23:30:00-02:00", "feature": null, "session_duration_sec": 2.5}',
        '{"user_id": 9, "timestamp": "31/02/2026 25:61", "session_duration_sec": -1}',
        '{"member_id": null, "userID": 5, "timestamp": null}',
        '{"userId": "6", "timestamp": 5',
        '[1, 2]',
    ]
    rows = {r.log_id: r for r in act.normalize_activity(_raw(spark, docs)).collect()}
    assert len(rows) == 5
    r0, r1, r2, r3, r4 = (rows[f"{i:024x}"] for i in range(5))
    assert (r0.user_id, r0.customer_id_clean, r0.has_feature) == ("7", "3", False)
    assert r0.event_time == dt.datetime(2024, 1, 6, 10, 0)
    assert (r1.user_id, r1.event_time, r1.feature, r1.session_duration_sec) == (
        "7", dt.datetime(2024, 1, 7, 9, 0), "search", 250.0)
    assert (r2.user_id, r2.event_time, r2.has_feature, r2.feature) == (
        "8", dt.datetime(2024, 1, 7, 1, 30), True, None)
    assert r2.session_duration_sec == 2.5
    assert (r3.user_id, r3.event_time, r3.session_duration_sec) == (None, None, -1.0)
    assert (r4.user_id, r4.event_time, r4.session_duration_sec) == ("5", None, 0.0)
    reasons = dict((r.log_id, r.reason) for r in act.invalid_activity_docs(_raw(spark, docs)).collect())
    assert reasons == {f"{3:024x}": "missing_user", f"{4:024x}": "missing_timestamp",
                       f"{5:024x}": "unparseable_json", f"{6:024x}": "unparseable_json"}


def _rows_shuffled(df):
    """Run ``df``; the number of rows that its shuffles wrote."""
    df.collect()

    def count(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count(plan.executedPlan())
        if "QueryStage" in plan.nodeName():
            return count(plan.plan())
        own = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        return (own.get().value() if own.isDefined() else 0) + sum(count(children.apply(i)) for i in range(children.size()))

    return count(df._jdf.queryExecution().executedPlan())


def _joins(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]


@pytest.fixture
def small_broadcasts(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "20000")
    yield
    spark.conf.set(key, old)


def test_few_downgrades_leave_the_accounts_where_they_are(spark, small_broadcasts):
    customers = spark.range(5000).selectExpr("id customer_id", "'a' company_name", "'b' contact_email", "'c' industry", "'d' company_size")
    plans = spark.sql("""select * from values (1L, 'Big', 'pro', 20L), (2L, 'Small', 'basic', 10L)
                         t(plan_id, plan_name, plan_tier, monthly_price_usd)""")
    subs = spark.sql("""select * from values (1L, 7L, 1L, date'2026-01-01', date'2026-09-01'), (2L, 7L, 2L, date'2026-09-02', null)
                        t(subscription_id, customer_id, plan_id, start_date, end_date)""")
    tickets = spark.range(5).selectExpr("id ticket_id", "7L customer_id", "timestamp'2026-08-30 00:00:00' created_at")
    found = revenue.downgrades_after_tickets(customers, subs, plans, tickets, "2026-10-01 00:00:00")
    assert [(r.customer_id, r.tickets_before_downgrade) for r in found.collect()] == [(7, 5)]
    assert not [join for join in _joins(found) if "SortMergeJoin" in join]


def test_sessions_join_what_a_longer_one_reaches(spark):
    minute = lambda m: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=m)
    found = [("a", 0, 100, 5), ("a", 10, 20, 2), ("a", 130, 130, 1), ("a", 161, 170, 3), ("b", 120, 125, 1)]
    df = spark.createDataFrame([(u, minute(s), minute(e), n, 1.0, minute(200 + s)) for u, s, e, n in found],
                               "user_id string, session_start timestamp, session_end timestamp, events long, "
                               "total_duration_sec double, arrived timestamp")
    got = sorted(tuple(r) for r in joined_sessions(df).collect())
    assert got == [("a", minute(0), minute(130), 8, 3.0, minute(330)), ("a", minute(161), minute(170), 3, 1.0, minute(361)),
                   ("b", minute(120), minute(125), 1, 1.0, minute(320))]
