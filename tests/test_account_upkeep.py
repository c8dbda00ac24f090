"""Jobs that keep account tables in order: following daily snapshots, erasing accounts that left,
publishing the dashboard; and the revenue forecast."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnscope.operators import engagement as eng
from churnscope.operators.forecast import account_revenue_forecast
from churnscope.plans import jobs, reports
from churnscope.sources.tables import SCHEMAS, Tables, table_path
from tests.compare import normalize

DAY = dt.date(2026, 10, 2)


def rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def test_snapshots_give_the_same_changes_daily_or_at_once(spark, tmp_path):
    # Made-up states of a few keys on six days; the third day has no snapshot, some rows come twice.
    dice = random.Random(5)
    states = [{k: dice.choice(["a", "A", "a ", None]) for k in range(40) if dice.random() < 0.7} for _ in range(7)]
    days = [DAY + dt.timedelta(days=i) for i in range(6) if i != 2]
    want, old = [], states[0]
    for day, new in zip(days, states[1:]):
        want += [(k, day, "insert") for k in new.keys() - old.keys()] + [(k, day, "delete") for k in old.keys() - new.keys()]
        want += [(k, day, "update") for k in new.keys() & old.keys() if new[k] != old[k]]
        old = new
    start = spark.createDataFrame(list(states[0].items()) * 2, "id long, name string")
    snapshots = [spark.createDataFrame([(k, v, day) for k, v in state.items() for _ in range(1 + k % 2)],
                                       "id long, name string, snapshot_date date") for day, state in zip(days, states[1:])]
    everything = snapshots[0]
    for snapshot in snapshots[1:]:
        everything = everything.unionByName(snapshot)
    arrivals = {"daily": snapshots, "at_once": [everything], "again": [everything, everything],
                "growing": [snapshots[0], snapshots[0].unionByName(snapshots[1]), everything]}
    for name, parts in arrivals.items():
        table = jobs.FollowedTable(spark, str(tmp_path / name), "id")
        table.begin(start)
        for part in parts:
            table.follow(part)
        assert rows(table.changes().select("id", "snapshot_date", "change")) == sorted(want, key=repr), name
        assert rows(table.current()) == sorted(old.items(), key=repr), name


def test_account_tables_end_as_their_last_snapshots(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    changes = jobs.merge_account_tables_incrementally(spark, sf0001, out)
    assert rows(changes) == rows(jobs.merge_account_tables_incrementally(spark, sf0001, out))
    assert changes.groupBy("table_name", "row_key", "snapshot_date").count().where("count > 1").count() == 0
    for name in ("customers", "support_tickets"):
        daily = spark.read.parquet(table_path(sf0001, f"{name}_daily"))
        last = daily.where(F.col("snapshot_date") == daily.agg(F.max("snapshot_date")).first()[0]).drop("snapshot_date").distinct()
        assert rows(jobs.followed_table(spark, sf0001, name, out).current()) == rows(last)


def test_erased_accounts_leave_nothing_behind(spark, sf0001, tmp_path):
    out, again, before = str(tmp_path / "out"), str(tmp_path / "again"), "2026-09-01 00:00:00"
    report = jobs.erase_churned_accounts(spark, sf0001, out, before)
    t, cleaned = Tables(spark, sf0001), Tables(spark, out)
    erased = {r[0] for r in t.customers.where(F.col("churned_at") < before).select("customer_id").collect()}
    seats = {str(r.member_id): r.customer_id for r in t.team_members.collect() if r.customer_id in erased}

    def owners(text):
        try:
            doc = json.loads(text)
        except ValueError:
            return set()
        user = next((str(doc[k]) for k in ("member_id", "userId", "userID") if doc.get(k) is not None), None)
        account = next((str(doc[k]) for k in ("customer_id", "customerId") if doc.get(k) is not None), None)
        return {c for c in erased if str(c) == account} | ({seats[user]} if user in seats else set())

    documents = t.user_activity_logs.collect()
    owned = {r.log_id: owners(r.doc) for r in documents}
    counts = Counter(c for found in owned.values() for c in found)
    tickets = Counter(r.customer_id for r in t.support_tickets.where("subject is not null").collect())
    assert erased and counts
    assert rows(report) == sorted(((c, list(seats.values()).count(c), tickets[c], counts[c]) for c in erased), key=repr)
    assert rows(cleaned.user_activity_logs) == sorted((tuple(normalize(v) for v in r) for r in documents if not owned[r.log_id]), key=repr)
    assert rows(cleaned.team_members) == rows(t.team_members.where(~F.col("customer_id").isin(*erased)))
    gone = F.col("customer_id").isin(*erased)
    for name, columns in (("customers", ["company_name", "contact_email"]), ("support_tickets", ["subject"])):
        table = getattr(t, name)
        want = table.withColumns({c: F.when(~F.coalesce(gone, F.lit(False)), F.col(c)) for c in columns})
        assert rows(getattr(cleaned, name)) == rows(want)
    second = jobs.erase_churned_accounts(spark, out, again, before)
    assert rows(second) == sorted(((c, 0, 0, 0) for c in erased), key=repr)
    for name in ("customers", "support_tickets", "team_members", "user_activity_logs"):
        assert rows(getattr(Tables(spark, again), name)) == rows(getattr(cleaned, name))


def test_dashboard_shows_all_new_panels_or_all_old_ones(spark, sf0001, tmp_path, monkeypatch):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name in ("customers", "subscriptions", "plans", "engagement"):
        spark.read.parquet(table_path(sf0001, name)).write.parquet(table_path(tables, name))

    def panels():
        return {name: rows(panel) for name, panel in jobs.dashboard_panels(spark, out).items()}

    assert panels() == {}
    counts = dict(jobs.dashboard_refresh(spark, tables, out).collect())
    first = panels()
    assert first == {name: rows(getattr(reports, name)(spark, tables)) for name in
                     ("churn_by_tier", "engagement_vs_churn", "segment_sizes", "feature_usage", "activity_trend")}
    assert counts == {name: len(panel) for name, panel in first.items()}

    def broken(_engagement):
        raise RuntimeError("made-up failure for the test")

    (spark.read.parquet(table_path(sf0001, "engagement")).where("feature is not null")
     .write.mode("overwrite").parquet(table_path(tables, "engagement")))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(eng, "activity_trend", broken)
        jobs.dashboard_refresh(spark, tables, out)
    assert panels() == first
    jobs.dashboard_refresh(spark, tables, out)
    assert panels()["feature_usage"] == rows(reports.feature_usage(spark, tables)) != first["feature_usage"]


def test_forecast_knows_only_the_past_and_beats_simple_guesses(spark, sf001):
    t, day = Tables(spark, sf001), "2026-04-01 00:00:00"
    forecast = account_revenue_forecast(t.customers, t.subscriptions, t.plans, t.billing_invoices, day)
    found = {r.customer_id: r for r in forecast.collect()}
    late = F.lit("2026-04-01")
    past = account_revenue_forecast(
        t.customers.withColumn("churned_at", F.when(F.col("churned_at") < late, F.col("churned_at"))),
        t.subscriptions.where(F.col("start_date") < late)
        .withColumns({"end_date": F.when(F.col("end_date") < late, F.col("end_date")), "status": F.lit("active")}), t.plans,
        t.billing_invoices.where(F.col("issued_at") < late)
        .withColumns({"status": F.when((F.col("status") == "paid") & (F.col("paid_at") >= late), "open").otherwise(F.col("status")),
                      "paid_at": F.when(F.col("paid_at") < late, F.col("paid_at"))}), day)
    assert {r.customer_id: r.predicted_usd for r in past.collect()} == {c: r.predicted_usd for c, r in found.items()}
    paid = (t.billing_invoices.where("status = 'paid' and issued_at >= '2025-10-01' and issued_at < '2026-04-01'")
            .dropDuplicates(["invoice_id"]).groupBy("customer_id").agg(F.sum("total_usd")))
    before = {c: float(v or 0) for c, v in paid.collect()}
    error = sum(abs(r.predicted_usd - float(r.actual_usd)) for r in found.values())
    assert len(found) >= 400
    assert error <= 0.9 * sum(abs(float(r.actual_usd)) for r in found.values())
    assert error <= 0.9 * sum(abs(before.get(c, 0) - float(r.actual_usd)) for c, r in found.items())
