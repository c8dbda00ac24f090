"""Jobs that write results: round trips, reruns after a stop, incremental updates,
streams fed in several arrivals, and the quality of approximate and learned outputs."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope.operators import activity as act
from churnscope.operators import subscriptions as subs_ops
from churnscope.operators.churn_model import churn_features
from churnscope.plans import activity_reports, jobs, reports
from churnscope.sources import store
from churnscope.sources.export import read_dataset, write_dataset
from churnscope.sources.tables import SCHEMAS, SchemaMismatch, Tables, conform, table_path
from churnscope.operators.sessions import activity_sessions
from churnscope.streaming import activity_streams as streams
from churnscope.streaming.keyed_table import KeyedTable, latest
from churnscope.streaming.session_stream import activity_sessions_stream
from tests.compare import normalize


def rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def test_export_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up values with commas, quotes, line breaks and outer spaces.
    df = spark.createDataFrame(
        [(1, ' lead, "quoted"\nline ', True, dt.datetime(2025, 1, 1, 4, 5, 6, 789000)),
         (2, "", None, None), (3, None, False, dt.datetime(2026, 9, 30, 23, 59, 59))],
        "id long, name string, flag boolean, ts timestamp")
    write_dataset(df, str(tmp_path / "out"))
    write_dataset(df, str(tmp_path / "out"))
    back = read_dataset(spark, str(tmp_path / "out"), df.schema)
    assert rows(back) == rows(df)
    text = "".join(spark.read.text(str(tmp_path / "out")).rdd.map(lambda r: r[0] + "\n").collect())
    assert "true" in text and "2025-01-01T04:05:06.789000Z" in text


def test_schema_check_fails_on_missing_or_wrong_column(spark):
    df = spark.createDataFrame([(1, "x")], "plan_id string, plan_name string")
    with pytest.raises(SchemaMismatch):
        conform(df, SCHEMAS["plans"], "plans")
    with pytest.raises(SchemaMismatch):
        conform(df.select(F.lit(1).cast("long").alias("plan_id"), "plan_name"), SCHEMAS["plans"], "plans")


def test_apply_changes_idempotent_and_resumable(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    once = subs_ops.apply_subscription_changes(t.subscriptions, t.subscription_changes)
    twice = subs_ops.apply_subscription_changes(once, t.subscription_changes)
    assert rows(once) == rows(twice)
    target = str(tmp_path / "current")
    first = jobs.merge_subscription_changes(spark, t.subscriptions, t.subscription_changes, target, "b1")
    again = jobs.merge_subscription_changes(spark, t.subscriptions, t.subscription_changes, target, "b1")
    assert rows(first) == rows(again) == rows(once)
    assert len(store.list_dirs(spark, target)) == 1


def test_version_history_extends_incrementally(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    changes = t.subscription_changes
    early = changes.where(F.col("change_id") % 2 == 0)
    late = changes.where(F.col("change_id") % 2 == 1)
    target = str(tmp_path / "versions")
    jobs.update_version_history(spark, t.subscriptions, early, target, "early")
    extended = jobs.update_version_history(spark, t.subscriptions, late, target, "late")
    full = subs_ops.subscription_version_history(t.subscriptions, changes)
    assert rows(subs_ops.history_view(extended)) == rows(full)


def test_report_run_resumes_only_missing_reports(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    first = dict(jobs.revenue_reports_run(spark, sf001, out_dir=out).collect())
    marker = f"{out}/plan_health/_SUCCESS"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(marker)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    second = dict(jobs.revenue_reports_run(spark, sf001, out_dir=out).collect())
    assert first == second
    assert first["plan_health"] == reports.plan_health(spark, sf001).count()


def test_activity_run_records_failures_and_continues(spark, sf001, tmp_path, monkeypatch):
    def broken(_activity):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(act, "feature_daily_users", broken)
    counts = dict(jobs.activity_reports_run(spark, sf001, out_dir=str(tmp_path / "a")).collect())
    assert counts["feature_daily_users"] is None
    assert counts["top_engaged_users"] == 20
    assert store.is_committed(spark, str(tmp_path / "a" / "_failures"))


def _split_arrivals(spark, sf001, folder, parts=4):
    raw = spark.read.parquet(table_path(sf001, "user_activity_logs"))
    ordered = raw.withColumn("_r", F.percent_rank().over(Window.orderBy("ingested_at", "log_id")))
    for i in range(parts):
        part = ordered.where((F.col("_r") >= i / parts) & (F.col("_r") < (i + 1) / parts)
                             if i < parts - 1 else F.col("_r") >= i / parts).drop("_r")
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def test_streams_survive_restarts_and_redelivery(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    staged = str(tmp_path / "staged")
    _split_arrivals(spark, sf001, staged)
    out = {name: str(tmp_path / name) for name in ("ingest", "dau", "totals", "steps", "sessions")}
    runners = {"ingest": streams.ingest_stream, "dau": streams.feature_daily_users_stream,
               "totals": streams.user_engagement_totals_stream,
               "steps": streams.onboarding_progress_stream, "sessions": activity_sessions_stream}
    results = {}
    for i in range(4):
        # Each arrival lands as new files; the second arrival also redelivers the first.
        spark.read.parquet(f"{staged}/part={i}").write.mode("overwrite").parquet(f"{landing}/a{i}")
        if i == 1:
            spark.read.parquet(f"{staged}/part=0").write.mode("overwrite").parquet(f"{landing}/again")
        for name, run in runners.items():
            results[name] = run(spark, landing, out[name], max_files_per_trigger=1)
    a = activity_reports.activity(spark, sf001)
    assert rows(results["ingest"]) == rows(a)
    assert rows(results["dau"]) == rows(act.feature_daily_users(a))
    assert rows(results["totals"]) == rows(act.user_engagement_totals(a))
    assert rows(results["sessions"]) == rows(activity_sessions(a).drop("session_no"))
    # The stored tables themselves hold one row per key after all restarts.
    stored = spark.read.parquet(f"{out['totals']}/totals/table/{store.list_dirs(spark, out['totals'] + '/totals/table')[-1]}")
    assert rows(stored) == rows(results["totals"])
    steps = (a.where(F.col("user_id").isNotNull() & F.col("event_type").isin(*act.ONBOARDING_STEPS))
             .groupBy("user_id").agg(F.min("event_time"), F.max("event_time")))
    assert results["steps"].count() == steps.count()


def test_late_documents_are_stored_once(spark, tmp_path):
    # Made-up documents; the second file holds a copy and one that arrives a month late.
    docs = {i: (str(i), '{"member_id": %d}' % i, dt.datetime(2026, month, 1)) for i, month in ((1, 3), (2, 2), (3, 3))}
    for batch, ids in enumerate([(1, 3), (1, 2), (2,)]):
        (spark.createDataFrame([docs[i] for i in ids], SCHEMAS["user_activity_logs"])
         .write.parquet(f"{tmp_path}/landing/{batch}"))
        stored = streams.ingest_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    assert sorted(r.log_id for r in stored.collect()) == ["1", "2", "3"]


def test_churn_scores_beat_chance_on_held_out_accounts(spark, sf001):
    scored = reports.churn_risk_scores(spark, sf001)
    labels = Tables(spark, sf001).customers.select(
        "customer_id", F.col("churned_at").isNotNull().alias("y"))
    held = [(r.churn_probability, r.y) for r in scored.join(labels, "customer_id")
            .where(F.col("customer_id") % 5 == 0).collect()]
    assert all(0.0 <= p <= 1.0 for p, _ in held)
    pos = [p for p, y in held if y]
    neg = [p for p, y in held if not y]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc >= 0.65
    again = dict(reports.churn_risk_scores(spark, sf001).collect())
    assert all(math.isclose(again[k], v, abs_tol=1e-12) for k, v in dict(scored.collect()).items())


def test_approximate_counts_and_quantiles_hold_their_bounds(spark, sf001):
    a = activity_reports.activity(spark, sf001)
    exact = dict(((r.feature, r.date), r.DAU) for r in act.feature_daily_users(a).collect())
    approx = dict(((r.feature, r.date), r.DAU_estimate)
                  for r in act.approx_feature_daily_users(a).collect())
    assert exact.keys() == approx.keys()
    ok = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    assert ok >= 0.95 * len(exact)
    durations = {}
    for r in a.select("user_id", "session_duration_sec").collect():
        durations.setdefault(r.user_id, []).append(r.session_duration_sec)
    for r in act.approx_session_quartiles(a).collect():
        values = durations[r.user_id]
        n = len(values)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert q in values
            assert sum(v <= q for v in values) >= (p - 0.01) * n
            assert sum(v >= q for v in values) >= (1 - p - 0.01) * n


def test_jobs_follow_changed_inputs_at_the_same_path(spark, sf0001, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name in SCHEMAS:
        spark.read.parquet(table_path(sf0001, name)).write.parquet(f"{tables}/{name}.parquet")

    def results():
        return {"load": rows(jobs.load_account_tables(spark, tables, f"{out}/load")),
                "ingest": rows(jobs.ingest_activity_logs(spark, tables, f"{out}/ingest")),
                "revenue": rows(jobs.revenue_reports_run(spark, tables, f"{out}/revenue")),
                "activity": rows(jobs.activity_reports_run(spark, tables, f"{out}/activity")),
                "study": rows(jobs.churn_study_run(spark, tables, f"{out}/study")),
                "current": rows(jobs.apply_subscription_changes(spark, tables, f"{out}/current"))}

    half = {"customers": "customer_id", "subscriptions": "subscription_id", "user_activity_logs": "log_id"}
    for name, key in half.items():
        (spark.read.parquet(table_path(sf0001, name)).where(F.xxhash64(key) % 2 == 0)
         .write.mode("overwrite").parquet(f"{tables}/{name}.parquet"))
    before = results()
    for name in half:
        spark.read.parquet(table_path(sf0001, name)).write.mode("overwrite").parquet(f"{tables}/{name}.parquet")
    after = results()
    assert all(before[job] != after[job] for job in before)
    t = Tables(spark, tables)
    assert after["current"] == rows(subs_ops.apply_subscription_changes(t.subscriptions, t.subscription_changes))
    assert dict(after["study"])["customer_engagement"] == reports.customer_engagement(spark, tables).count()


def test_redelivered_changes_do_not_undo_a_delete(spark, tmp_path):
    # Made-up rows: an update, a later delete, and the update once more in a third batch.
    snapshot = spark.createDataFrame([], SCHEMAS["subscriptions"])
    row = lambda change, op, day: (change, 7, op, dt.datetime(2026, 1, day), 1, 2, "active", None, None, None)
    update, delete = row(1, "update", 1), row(2, "delete", 2)
    for i, change in enumerate([update, delete, update]):
        feed = spark.createDataFrame([change], SCHEMAS["subscription_changes"])
        current = jobs.merge_subscription_changes(spark, snapshot, feed, str(tmp_path / "c"), f"b{i}")
        history = jobs.update_version_history(spark, snapshot, feed, str(tmp_path / "h"), f"b{i}")
        assert current.count() == (i == 0)
    assert [r.op for r in history.orderBy("version_no").collect()] == ["update", "delete"]


def test_churn_features_do_not_depend_on_the_churn_date(spark, sf0001):
    t = Tables(spark, sf0001)
    def features(customers):
        return rows(churn_features(customers, t.subscriptions, t.plans, t.billing_invoices.limit(0),
                                   t.support_tickets.limit(0), t.engagement.where("date < '2025-06-01'"), reports.REPORT_INSTANT))
    late = t.customers.where("churned_at >= '2025-06-02'")
    assert late.count() > 0
    assert features(late) == features(late.withColumn("churned_at", F.expr("churned_at + interval 40 days")))


def test_a_new_snapshot_replaces_the_stored_one(spark, sf0001, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    old, changes = (spark.read.parquet(table_path(sf0001, n)) for n in ("subscriptions", "subscription_changes"))
    changes.write.parquet(f"{tables}/subscription_changes.parquet")
    # Corrected without a new time, then half of the rows gone, then all rows back.
    corrected = old.withColumn("mrr_usd", F.lit(1).cast("decimal(12,2)"))
    for snapshot in (old, corrected, corrected.where("subscription_id % 2 = 0"), old):
        snapshot.write.mode("overwrite").parquet(f"{tables}/subscriptions.parquet")
        t = Tables(spark, tables)
        for _ in range(2):
            current = jobs.apply_subscription_changes(spark, tables, f"{out}/current")
            history = jobs.subscription_version_history(spark, tables, f"{out}/history")
            assert rows(current) == rows(subs_ops.apply_subscription_changes(t.subscriptions, t.subscription_changes))
            assert rows(history) == rows(subs_ops.subscription_version_history(t.subscriptions, t.subscription_changes))


def test_late_events_join_and_correct_sessions(spark, tmp_path):
    # Made-up events of one user, minutes after midnight: two sessions, then events that extend
    # the first, and one that joins both.
    def arrive(batch, minutes):
        docs = [(f"{batch}-{m}", '{"member_id": 7, "session_duration_sec": 1, "timestamp": "2026-01-01T%02d:%02d:00Z"}' % divmod(m, 60),
                 dt.datetime(2026, 1, 1, 2 + batch)) for m in minutes]
        spark.createDataFrame(docs, SCHEMAS["user_activity_logs"]).write.parquet(f"{tmp_path}/landing/{batch}")
        found = activity_sessions_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out").orderBy("session_start").collect()
        return [((r.session_start - dt.datetime(2026, 1, 1)).seconds // 60, (r.session_end - r.session_start).seconds // 60, r.events)
                for r in found]

    assert arrive(0, [10, 100]) == [(10, 0, 1), (100, 0, 1)]
    assert arrive(1, [0, 40]) == [(0, 40, 3), (100, 0, 1)]
    assert arrive(2, [70]) == [(0, 100, 5)]
    assert arrive(3, [290]) == [(0, 100, 5), (290, 0, 1)]
    stored = spark.read.parquet(f"{tmp_path}/out/sessions/table/batch=000000003").orderBy("session_start")
    assert [r.is_final for r in stored.collect()] == [True, False]


def test_keyed_table_folds_each_batch_once(spark, tmp_path):
    schema = "id int, value string"
    table = KeyedTable(spark, f"{tmp_path}/t", schema, latest("id"), fold_after=2)
    for batch, changed in enumerate([[(1, "a"), (2, "a")], [(2, "b")], [(None, "c")]]):
        table.write(spark.createDataFrame(changed, schema), batch)
    assert rows(table.read()) == [(1, "a"), (2, "b")]
    # Another run folds what is left; a batch that is written again changes nothing.
    again = KeyedTable(spark, f"{tmp_path}/t", schema, latest("id"))
    again.fold()
    again.write(spark.createDataFrame([(1, "old")], schema), 2)
    again.fold()
    assert rows(again.read()) == [(1, "a"), (2, "b"), (None, "c")]


def test_churn_drivers_tell_the_auc_of_held_out_accounts(spark, sf001):
    drivers = reports.churn_risk_drivers(spark, sf001).collect()
    assert [r.feature for r in drivers] == [r.feature for r in sorted(drivers, key=lambda r: -abs(r.coefficient))]
    labels = Tables(spark, sf001).customers.select("customer_id", F.col("churned_at").isNotNull().alias("y"))
    held = (reports.churn_risk_scores(spark, sf001).join(labels, "customer_id").where("customer_id % 5 = 0").collect())
    pairs = [(a.churn_probability > b.churn_probability) + 0.5 * (a.churn_probability == b.churn_probability)
             for a in held if a.y for b in held if not b.y]
    assert {round(r.held_out_auc, 9) for r in drivers} == {round(sum(pairs) / len(pairs), 9)}


def test_merged_accounts_keep_all_rows(spark, sf001, tmp_path):
    out, t = str(tmp_path / "merged"), Tables(spark, sf001)
    merged = jobs.merge_duplicate_accounts(spark, sf001, out)
    assert merged.agg(F.sum("merged_accounts")).first()[0] == t.customers.count() > merged.count()
    survivors = {r.customer_id: r.survivor_id for r in spark.read.parquet(f"{out}/accounts").collect()}
    for name, key in (("subscriptions", "subscription_id"), ("team_members", "member_id")):
        old = {r[key]: r.customer_id for r in getattr(t, name).collect()}
        new = {r[key]: r.customer_id for r in spark.read.parquet(f"{out}/{name}").collect()}
        assert new == {k: survivors.get(c, c) for k, c in old.items()}
    assert spark.read.parquet(f"{out}/to_investigate").where("signals_matched != 2").count() == 0


def test_only_merged_accounts_are_joined_with_the_tables(spark, sf001, tmp_path, monkeypatch):
    joined, real = [], jobs.clusters.under_survivors
    monkeypatch.setattr(jobs.clusters, "under_survivors", lambda rows, merged: joined.append(merged) or real(rows, merged))
    jobs.merge_duplicate_accounts(spark, sf001, str(tmp_path / "merged"))
    accounts = spark.read.parquet(f"{tmp_path}/merged/accounts")
    assert [m.count() for m in joined] == [accounts.where("customer_id != survivor_id").count()] * 4


def test_exported_documents_count_line_by_line(spark, tmp_path):
    # Made-up export: two equal lines, one without a known account, one broken.
    line = '{"customer_id": "3", "timestamp": "2026-01-02 03:04:05", "session_duration_sec": 2}'
    spark.createDataFrame([(line,), (line,), (line.replace("3", "4", 1),), ("{broken",)], "value string").write.text(f"{tmp_path}/export")
    spark.createDataFrame([(3,)], "customer_id long").select(
        *[F.col(f.name) if f.name == "customer_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["customers"]]
    ).write.parquet(f"{tmp_path}/tables/customers.parquet")
    usage = jobs.daily_usage_from_export(spark, f"{tmp_path}/export", f"{tmp_path}/tables", f"{tmp_path}/out")
    assert rows(usage) == [(3, dt.date(2026, 1, 2), None, 2, 4.0)]
    assert [r.doc for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == ["{broken"]


def test_an_export_is_parsed_once_for_both_outputs(spark, tmp_path, monkeypatch):
    # Made-up export with an empty line, a list, a text, and documents that lack an account or a time.
    known = '{"customerId": 3, "timestamp": "2026-01-02T23:30:00-02:00", "feature": "a b", "session_duration_sec": -1.5}'
    lines = [known, known, "", "[1]", '"text"', '{"timestamp": "2026-01-02 00:00:00"}', '{"customer_id": 3, "timestamp": null}']
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{tmp_path}/export")
    customers = spark.createDataFrame([(3,), (None,)], "customer_id long")
    conformed = [F.col(f.name) if f.name == "customer_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["customers"]]
    customers.select(*conformed).write.parquet(f"{tmp_path}/tables/customers.parquet")
    plans, real = [], store.write_once
    monkeypatch.setattr(store, "write_once", lambda df, *to: plans.append(df._jdf.queryExecution().executedPlan().toString()) or real(df, *to))
    usage = jobs.daily_usage_from_export(spark, f"{tmp_path}/export", f"{tmp_path}/tables", f"{tmp_path}/out")
    assert rows(usage) == [(3, dt.date(2026, 1, 3), "a b", 2, -3.0)]
    assert rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == sorted([("",), ("[1]",), ('"text"',)], key=repr)
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
