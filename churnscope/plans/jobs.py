"""Jobs that write their results: loading the account tables, ingesting activity,
turning exported activity into daily usage, merging duplicate accounts and the subscription
change feed, following daily snapshots, erasing accounts that left, exporting the analysis
dataset, the three report runs, and the dashboard.

Every job writes below a folder of its own for each tables folder, inside the shared
checkpoint folder of the session (``spark.checkpoint.dir``), unless ``out_dir`` is given.
Each output is committed as a whole together with a key of its input files: a rerun after a
stop skips what these inputs have given already, and changed inputs are worked through anew.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators import activity as act
from churnscope.operators import engagement as eng
from churnscope.operators import clusters, erasure, matching, revenue, snapshots
from churnscope.operators import subscriptions as subs_ops
from churnscope.plans import activity_reports, reports
from churnscope.session import cut_lineage, use_utc, work_dir
from churnscope.sources import store
from churnscope.sources.activity import read_activity, read_activity_export
from churnscope.sources.export import read_dataset, write_dataset
from churnscope.sources.tables import ACCOUNT_TABLES, SCHEMAS, Tables, conform, read_table, table_path

log = logging.getLogger(__name__)


def run_key(*parts: str) -> str:
    """A short stable name for one run's inputs."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of an input folder or file: paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    parts = []
    while files.hasNext():
        f = files.next()
        parts.append(f"{f.getPath().toString()}:{f.getLen()}:{f.getModificationTime()}")
    return run_key(*sorted(parts))


def inputs_key(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Identity of the contents of several tables."""
    return run_key(*(input_fingerprint(spark, table_path(tables_dir, name)) for name in names))


def _out(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None, *extra: str) -> str:
    if out_dir:
        return out_dir.rstrip("/")
    return work_dir(spark, job, run_key(tables_dir, *extra))


def _counts(spark: SparkSession, counts: list[tuple[str, int | None]]) -> DataFrame:
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def load_account_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the six account tables with their declared schemas (failing on a missing
    column or an incompatible type), store each key once as a curated Parquet table,
    and report rows read, rows written and duplicates dropped per table."""
    use_utc(spark)
    out = _out(spark, "curated", tables_dir, out_dir)
    rows = []
    for name in ACCOUNT_TABLES:
        df = read_table(spark, tables_dir, name)
        key = SCHEMAS[name].fields[0].name
        target = f"{out}/{name}"
        store.write_once(df.dropDuplicates([key]), target, inputs_key(spark, tables_dir, name))
        read = df.count()
        written = spark.read.parquet(target).count()
        rows.append((name, read, written, read - written))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, duplicates_dropped bigint")


def ingest_activity_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw activity documents once into the typed activity table, storing
    each ``log_id`` once, and quarantine unparseable documents with their reason.
    Rerunning on the same input rewrites the same table."""
    use_utc(spark)
    out = _out(spark, "activity_ingest", tables_dir, out_dir)
    target, quarantine = f"{out}/activity", f"{out}/quarantine"
    inputs = inputs_key(spark, tables_dir, "user_activity_logs")
    if not all(store.is_committed(spark, path, inputs) for path in (target, quarantine)):
        # Both outputs come from one parse. What is kept between the two writes is the
        # typed columns, plus the raw text only of documents that did not parse.
        parsed = (act.parse_documents(read_activity(spark, tables_dir))
                  .select(*act.NORMALIZED_COLUMNS, "is_object", "timestamp_present",
                          F.when(~F.col("is_object"), F.col("doc")).alias("doc"))
                  .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            store.write_parquet(act.typed_rows(parsed), target)
            store.write_parquet(act.unusable_rows(parsed.where(~F.col("is_object"))), quarantine)
            store.mark_inputs(spark, target, inputs)
            store.mark_inputs(spark, quarantine, inputs)
        finally:
            parsed.unpersist()
    return spark.read.parquet(target)


def daily_usage_from_export(spark: SparkSession, export: str, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily usage table per account and feature from an activity collection exported
    as text, one document per line, and put lines that are no JSON objects into quarantine."""
    use_utc(spark)
    out = _out(spark, "daily_usage", tables_dir, out_dir, export)
    inputs = run_key(input_fingerprint(spark, export), inputs_key(spark, tables_dir, "customers"))
    # Both outputs come from one pass over the export. What is kept between the two writes is what
    # they need of each document, on disk, so that memory is left to the aggregate.
    documents = (act.parse_documents(read_activity_export(spark, export))
                 .select("is_object", "customer_id_clean", "event_time", "feature", "session_duration_sec",
                         F.when(~F.col("is_object"), F.col("doc")).alias("doc"))
                 .persist(StorageLevel.DISK_ONLY))
    try:
        store.write_once(documents.where("not is_object").select("doc"), f"{out}/quarantine", inputs)
        store.write_once(act.daily_account_usage(documents.where("is_object"), Tables(spark, tables_dir).customers),
                         f"{out}/usage", inputs)
    finally:
        documents.unpersist()
    return spark.read.parquet(f"{out}/usage")


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts whose name, email domain and members all point to one company, and return
    one row per company.

    Written are which account each was merged into (``accounts``), the subscriptions, invoices,
    tickets and team members under the surviving accounts, and ``to_investigate``: pairs with two
    of the three signals, which are not merged.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    out = _out(spark, "merged_accounts", tables_dir, out_dir)
    inputs = inputs_key(spark, tables_dir, *ACCOUNT_TABLES)

    def written(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not store.is_committed(spark, f"{out}/{name}", inputs):
            store.write_once(build(), f"{out}/{name}", inputs)
        return spark.read.parquet(f"{out}/{name}")

    pairs = written("pairs", lambda: matching.duplicate_accounts(t.customers, t.team_members))
    written("to_investigate", lambda: pairs.where("signals_matched = 2"))
    survivors = written("accounts", lambda: clusters.account_survivors(t.customers, pairs.where("signals_matched = 3")))
    # Few accounts are merged: Spark can send these to the rows of the tables, which then stay where they are.
    merged = written("merged", lambda: survivors.where("customer_id != survivor_id"))
    subscriptions, invoices, tickets, _ = (
        written(name, lambda: clusters.under_survivors(getattr(t, name), merged))
        for name in ("subscriptions", "billing_invoices", "support_tickets", "team_members"))
    return clusters.merged_accounts(t.customers, survivors, subscriptions, invoices, tickets)


def _merged(spark: SparkSession, target: str, batch_id: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """The table that ``merge`` makes of the last one committed at ``target`` (None at first).

    It is committed as a new folder ``<seq>-<batch_id>``. A batch that gave the last table is not
    merged again, and an interrupted merge leaves no committed folder, so a rerun redoes it from
    the previous one.
    """
    committed = [d for d in store.list_dirs(spark, target) if store.is_committed(spark, f"{target}/{d}")]
    if not committed or committed[-1].split("-", 1)[1] != batch_id:
        merged = merge(spark.read.parquet(f"{target}/{committed[-1]}") if committed else None)
        committed.append(f"{len(committed) + 1:06d}-{batch_id}")
        store.write_parquet(merged, f"{target}/{committed[-1]}")
    return spark.read.parquet(f"{target}/{committed[-1]}")


def merge_subscription_changes(spark: SparkSession, snapshot: DataFrame, changes: DataFrame,
                               target: str, batch_id: str) -> DataFrame:
    """Merge a snapshot and one batch of the change feed into the stored subscriptions at
    ``target`` and return the current table.

    Stored are the snapshot and the last change of every subscription, deletions included, so
    that changes may arrive in any order and more than once. A new snapshot replaces the stored
    one: rows that it lacks are gone, unless a change holds them.
    """
    versions = subs_ops.subscription_versions(snapshot, changes)
    stored = _merged(spark, target, batch_id, lambda old: subs_ops.last_versions(
        subs_ops.with_stored_changes(versions, old), "_kind"))
    return subs_ops.current_subscriptions(subs_ops.last_versions(stored))


def apply_subscription_changes(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """The current subscriptions table: the snapshot with the change feed merged in."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    target = _out(spark, "subscriptions_current", tables_dir, out_dir)
    batch = inputs_key(spark, tables_dir, "subscriptions", "subscription_changes")
    return merge_subscription_changes(spark, t.subscriptions, t.subscription_changes,
                                      target, batch)


def update_version_history(spark: SparkSession, snapshot: DataFrame, changes: DataFrame,
                           target: str, batch_id: str) -> DataFrame:
    """Write the subscription version table at ``target``: the stored changes, those of
    ``changes`` that it lacks, and ``snapshot`` in place of the stored one."""
    versions = subs_ops.subscription_versions(snapshot, changes)
    return _merged(spark, target, batch_id, lambda old: subs_ops.version_history(
        subs_ops.with_stored_changes(versions, old)))


def subscription_version_history(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Every version of each subscription with its validity interval, stored as a
    version table that later change batches extend."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    target = _out(spark, "subscription_versions", tables_dir, out_dir)
    batch = inputs_key(spark, tables_dir, "subscriptions", "subscription_changes")
    history = update_version_history(spark, t.subscriptions, t.subscription_changes,
                                     target, batch)
    return subs_ops.history_view(history)


class FollowedTable:
    """A table that follows full snapshots. Stored at ``path`` are its first state (``start``)
    and, for each run that brought new snapshots, the rows that came, changed or went.

    A run's changes lie in a folder named after its last snapshot and count once it is complete.
    A stopped run is thus done again, and snapshots up to the last complete one are passed over.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def begin(self, state: DataFrame) -> None:
        """Store ``state``, each key once, as the first state unless there is one."""
        if not store.is_committed(self.spark, f"{self.path}/start"):
            store.write_parquet(state.dropDuplicates([self.key]), f"{self.path}/start")

    def _complete(self) -> list[str]:
        folder = f"{self.path}/changes"
        return [d for d in store.list_dirs(self.spark, folder) if store.is_committed(self.spark, f"{folder}/{d}")]

    def changes(self) -> DataFrame:
        """All changes so far, with ``snapshot_date`` and ``change``."""
        start = self.spark.read.parquet(f"{self.path}/start").schema
        schema = T.StructType([*start.fields, T.StructField("snapshot_date", T.DateType()), T.StructField("change", T.StringType())])
        folders = [f"{self.path}/changes/{d}" for d in self._complete()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """The table as of its latest snapshot."""
        return snapshots.with_changes(self.spark.read.parquet(f"{self.path}/start"), self.changes(), self.key)

    def follow(self, delivered: DataFrame) -> None:
        """Store what the snapshots in ``delivered`` change that are later than the last one."""
        done = self._complete()
        if done:
            delivered = delivered.where(F.col("snapshot_date") > F.lit(done[-1]).cast("date"))
        dates = sorted(row[0] for row in delivered.select("snapshot_date").distinct().collect())
        if dates:
            store.write_parquet(snapshots.snapshot_changes(self.current(), delivered, self.key, dates),
                                f"{self.path}/changes/{dates[-1]}")


def followed_table(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None) -> FollowedTable:
    """The stored account table ``name`` that ``merge_account_tables_incrementally`` keeps up to
    date; ``followed_table(...).current()`` reads it. A new first state starts a new one."""
    out = _out(spark, "followed_tables", tables_dir, out_dir)
    return FollowedTable(spark, f"{out}/{name}/{inputs_key(spark, tables_dir, name)}", SCHEMAS[name].fields[0].name)


def merge_account_tables_incrementally(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the six account tables up to their latest daily snapshot, and return every change
    that snapshots have made so far: ``table_name, row_key, snapshot_date, change``.

    A snapshot that arrives after a later one has been followed is passed over, as the later one
    holds the newer state.
    """
    use_utc(spark)
    found = None
    for name in ACCOUNT_TABLES:
        table = followed_table(spark, tables_dir, name, out_dir)
        table.begin(read_table(spark, tables_dir, name))
        daily = f"{name}_daily"
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("snapshot_date", T.DateType())])
        table.follow(conform(spark.read.parquet(table_path(tables_dir, daily)), schema, daily))
        changes = table.changes().select(F.lit(name).alias("table_name"), F.col(table.key).alias("row_key"), "snapshot_date", "change")
        found = changes if found is None else found.unionByName(changes)
    return found


def erase_churned_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           churned_before: str = "2025-10-01 00:00:00") -> DataFrame:
    """Erase the personal data of accounts that churned before an instant, and return what each
    of them had.

    Written are ``customers``, ``support_tickets``, ``team_members`` and ``user_activity_logs``
    without it, under the names that the tables are read by, so that the output folder can take
    the place of the old tables. The inputs stay as they are.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    out = _out(spark, "erased_accounts", tables_dir, out_dir, str(churned_before))
    inputs = run_key(inputs_key(spark, tables_dir, "customers", "team_members", "support_tickets", "user_activity_logs"),
                     str(churned_before))
    if not store.is_committed(spark, f"{out}/report", inputs):
        erased = cut_lineage(erasure.accounts_to_erase(t.customers, churned_before))
        owners = cut_lineage(erasure.document_owners(erased, t.team_members))
        # Read without their declared columns, so that further ones stay.
        customers, tickets, members = (spark.read.parquet(table_path(tables_dir, name))
                                       for name in ("customers", "support_tickets", "team_members"))
        documents = read_activity(spark, tables_dir)
        cleaned = {"customers": erasure.blanked(customers, erased, "company_name", "contact_email"),
                   "support_tickets": erasure.blanked(tickets, erased, "subject"),
                   "team_members": members.join(erased, "customer_id", "left_anti").select(members.columns),
                   "user_activity_logs": erasure.without_documents(documents, owners)}
        for name, rows in cleaned.items():
            store.write_once(rows, table_path(out, name), inputs)
        store.write_once(erasure.erasure_report(erased, t.team_members, t.support_tickets,
                                                erasure.documents_of_accounts(documents, owners)), f"{out}/report", inputs)
    return spark.read.parquet(f"{out}/report")


def export_analysis_dataset(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write the churn analysis dataset as CSV with a header (replacing any earlier
    export) and return it as read back from the export."""
    use_utc(spark)
    target = _out(spark, "analysis_export", tables_dir, out_dir)
    dataset = reports.analysis_dataset(spark, tables_dir)
    write_dataset(dataset, target)
    return read_dataset(spark, target, dataset.schema)


def _run_reports(spark: SparkSession, out: str,
                 steps: list[tuple[str, Callable[[], DataFrame]]],
                 inputs: str, keep_going: bool) -> DataFrame:
    counts = []
    failures = []
    for name, build in steps:
        target = f"{out}/{name}"
        try:
            store.write_once(build(), target, inputs)
            counts.append((name, spark.read.parquet(target).count()))
        except Exception as exc:
            if not keep_going:
                raise
            log.exception("report %s failed", name)
            failures.append((name, f"{type(exc).__name__}: {exc}"))
            counts.append((name, None))
    if keep_going:
        store.write_parquet(spark.createDataFrame(failures, "report_name string, error string"),
                            f"{out}/_failures")
    return _counts(spark, counts)


def revenue_reports_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        as_of: str = reports.REPORT_INSTANT) -> DataFrame:
    """Run the five account reports for one report instant and write each to its own
    table; a rerun writes only the reports not yet committed."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    out = _out(spark, "revenue_reports", tables_dir, out_dir, str(as_of))
    steps = [
        ("plan_health", lambda: revenue.plan_health(t.subscriptions, t.plans, t.support_tickets,
                                                    as_of)),
        ("lifetime_value_ranking", lambda: revenue.lifetime_value_ranking(
            t.customers, t.subscriptions, t.plans, t.billing_invoices)),
        ("downgrades_after_tickets", lambda: revenue.downgrades_after_tickets(
            t.customers, t.subscriptions, t.plans, t.support_tickets, as_of)),
        ("monthly_growth_and_churn", lambda: revenue.monthly_growth_and_churn(
            t.subscriptions, t.plans)),
        ("duplicate_accounts", lambda: matching.duplicate_accounts(t.customers, t.team_members)),
    ]
    return _run_reports(spark, out, steps, inputs_key(spark, tables_dir, *ACCOUNT_TABLES) + run_key(str(as_of)),
                        keep_going=False)


def activity_reports_run(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Parse the activity documents once, then write the four activity reports; a
    failing report is recorded and does not stop the others."""
    use_utc(spark)
    out = _out(spark, "activity_reports", tables_dir, out_dir)
    parsed, inputs = f"{out}/_activity", inputs_key(spark, tables_dir, "user_activity_logs")
    store.write_once(act.normalize_activity(activity_reports.raw_activity(spark, tables_dir)),
                     parsed, inputs)
    activity = spark.read.parquet(parsed)
    steps = [
        ("weekly_session_profile", lambda: act.weekly_session_profile(activity)),
        ("feature_daily_users", lambda: act.feature_daily_users(activity)),
        ("onboarding_journeys", lambda: act.onboarding_journeys(activity)),
        ("top_engaged_users", lambda: act.top_engaged_users(activity)),
    ]
    return _run_reports(spark, out, steps, inputs, keep_going=True)


def churn_study_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score customers, test churn, segment, count segments and export the dataset,
    writing each result; a rerun redoes only unfinished results."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    out = _out(spark, "churn_study", tables_dir, out_dir)
    scores_path = f"{out}/customer_engagement"
    inputs = inputs_key(spark, tables_dir, "customers", "subscriptions", "plans", "engagement")
    store.write_once(eng.customer_engagement(t.customers, t.subscriptions, t.plans,
                                             t.engagement), scores_path, inputs)
    scores = spark.read.parquet(scores_path)
    steps = [
        ("churn_ttest", lambda: eng.churn_ttest(t.customers, t.subscriptions, t.plans,
                                                t.engagement)),
        ("engagement_segments", lambda: eng.engagement_segments(scores)),
        ("segment_sizes", lambda: eng.segment_sizes(spark.read.parquet(f"{out}/engagement_segments"))),
    ]
    counts = _run_reports(spark, out, steps, inputs, keep_going=False).collect()
    export = f"{out}/analysis_export"
    if not store.is_committed(spark, export, inputs):
        write_dataset(eng.analysis_dataset(t.customers, t.subscriptions, t.plans, t.engagement),
                      export)
        store.mark_inputs(spark, export, inputs)
    exported = spark.read.options(header="true", multiLine="true", escape='"').csv(export).count()
    rows = [("customer_engagement", scores.count())] + [(r[0], r[1]) for r in counts]
    rows.append(("export_analysis_dataset", exported))
    return _counts(spark, rows)


def dashboard_panels(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The panels that ``dashboard_refresh`` published last below ``out_dir``, by name."""
    version = _published(spark, out_dir)
    return {name: spark.read.parquet(f"{out_dir}/{version}/{name}")
            for name in (store.list_dirs(spark, f"{out_dir}/{version}") if version else [])}


def _published(spark: SparkSession, out_dir: str) -> str | None:
    versions = [d for d in store.list_dirs(spark, out_dir) if store.is_committed(spark, f"{out_dir}/{d}")]
    return versions[-1] if versions else None


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the five panels of the churn dashboard from one state of the tables, publish them
    together, and return the rows of each.

    Each panel is a table in a folder of the new version. Readers (``dashboard_panels``) find the
    version once all five are written; until then, or if one fails, they find the old one.
    """
    use_utc(spark)
    out = _out(spark, "dashboard", tables_dir, out_dir)
    sources = ("customers", "subscriptions", "plans", "engagement")
    inputs = inputs_key(spark, tables_dir, *sources)
    last = _published(spark, out)
    if last is None or last.split("-")[1] != inputs:
        t = Tables(spark, tables_dir)
        study = t.customers, t.subscriptions, t.plans, t.engagement
        customers = cut_lineage(eng.study_customers(*study))
        panels = {"churn_by_tier": eng.churn_by_tier(eng.study_tiers(*study)),
                  "engagement_vs_churn": eng.engagement_vs_churn(customers),
                  "segment_sizes": eng.segment_sizes(customers),
                  "feature_usage": eng.feature_usage(t.engagement),
                  "activity_trend": eng.activity_trend(t.engagement)}
        version = f"{out}/{int(last.split('-')[0]) + 1 if last else 1:06d}-{inputs}"
        for name, panel in panels.items():
            store.write_parquet(panel, f"{version}/{name}")
        if inputs_key(spark, tables_dir, *sources) != inputs:
            raise RuntimeError("the tables changed while the dashboard was built; the old panels stay, run again")
        store.commit(spark, version)
    return _counts(spark, [(name, panel.count()) for name, panel in dashboard_panels(spark, out).items()])
