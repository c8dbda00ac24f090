"""Streaming activity jobs.

Raw documents arrive as Parquet files with the activity envelope schema, read in
arrival (``ingested_at``) order. Each job keeps its progress in a checkpoint folder, so
a restart resumes after the last committed micro-batch. The typed documents of a batch go to a
folder named after its batch id, so a batch replayed after a crash is written once; results per
user, day or session go to a ``KeyedTable``, which holds one row for each.

Redelivered copies of a document share its ``log_id``. Documents may arrive however late, so
the ids seen are never forgotten: they are kept in the state store, which holds them on disk
with the RocksDB provider that ``build_session`` selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.dates import day_text, utc_date
from churnscope.operators import activity as act
from churnscope.sources.activity import ENVELOPE
from churnscope.sources import store
from churnscope.streaming.keyed_table import KeyedTable, latest


def _stream_path(spark: SparkSession, source: str) -> str:
    """The file source reads folders or glob patterns; a table landed as one file is
    read through a pattern that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(source)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        name = p.getName()
        return f"{p.getParent().toString()}/[{name[0]}]{name[1:]}"
    return source


def read_arrivals(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw documents from Parquet files landing in ``source``."""
    source = _stream_path(spark, source)
    reader = spark.readStream.schema(ENVELOPE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["log_id"])


def _objects(raw: DataFrame) -> DataFrame:
    return act.parse_documents(raw).where("is_object").select(*act.NORMALIZED_COLUMNS)


def _parsed_narrow(raw: DataFrame) -> DataFrame:
    """Parsed documents with the raw text kept only where it is needed (unparseable
    documents), so the de-duplication shuffle carries typed columns."""
    p = act.parse_documents(raw)
    return p.select(*act.NORMALIZED_COLUMNS, "is_object",
                    F.when(~F.col("is_object"), F.col("doc")).alias("doc"))


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:09d}"


def read_batches(spark: SparkSession, base: str) -> DataFrame | None:
    """All committed micro-batch folders under ``base`` as one DataFrame (with ``batch``)."""
    done = [d for d in store.list_dirs(spark, base)
            if d.startswith("batch=") and store.is_committed(spark, f"{base}/{d}")]
    if not done:
        return None
    return spark.read.option("basePath", base).parquet(*[f"{base}/{d}" for d in done])


def ingest_stream(spark: SparkSession, source: str, out: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously store each arriving parseable document once in the typed activity
    table (``out/activity``) and unparseable ones in ``out/quarantine``."""
    table, quarantine = f"{out}/activity", f"{out}/quarantine"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.write_parquet(batch.where("is_object").select(*act.NORMALIZED_COLUMNS),
                                _batch_path(table, batch_id))
            store.write_parquet(batch.where(~F.col("is_object")).select(
                "log_id", F.lit("unparseable_json").alias("reason"), "doc"),
                _batch_path(quarantine, batch_id))
        finally:
            batch.unpersist()

    docs = _distinct(_parsed_narrow(read_arrivals(spark, source, max_files_per_trigger)))
    _run(docs.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    stored = read_batches(spark, table)
    if stored is None:
        return act.normalize_activity(spark.createDataFrame([], ENVELOPE))
    return stored.drop("batch")


def _kept(query_builder, table: KeyedTable, checkpoint: str) -> DataFrame:
    """Run a stream of changed rows into ``table`` and return the table."""
    _run(query_builder.foreachBatch(table.write), checkpoint)
    table.fold()
    return table.read()


def _added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("feature", "date").agg(F.sum("DAU").cast("long").alias("DAU"))


def feature_daily_users_stream(spark: SparkSession, source: str, out: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain daily active users per feature. The state holds each distinct
    (feature, day, user) once, so every micro-batch adds the users that are new for
    their day, late documents included; the table adds them up per day."""
    # Copies of a document add the same triple, so no log_id state is needed here.
    docs = _objects(read_arrivals(spark, source, max_files_per_trigger))
    triples = (docs.where("has_feature")
               .select("feature", day_text(utc_date(F.col("event_time"))).alias("date"),
                       "user_id")
               .dropDuplicates(["feature", "date", "user_id"]))
    table = KeyedTable(spark, f"{out}/daily_users", "feature string, date string, DAU bigint", _added_up)

    def count(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.groupBy("feature", "date").agg(F.count("user_id").alias("DAU")), batch_id)

    _run(triples.writeStream.outputMode("append").foreachBatch(count), f"{out}/_checkpoint")
    table.fold()
    return table.read()


def _distinct_objects(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return _distinct(_objects(read_arrivals(spark, source, max_files_per_trigger)))


def user_engagement_totals_stream(spark: SparkSession, source: str, out: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain per-user engagement totals: a streaming aggregation in update mode whose
    changed rows are upserted into a table with one row per user."""
    totals = act.user_engagement_totals(_distinct_objects(spark, source, max_files_per_trigger))
    table = KeyedTable(spark, f"{out}/totals", "user_id string, sessions bigint, feature_clicks bigint, "
                                               "total_duration double, engagement_score double", latest("user_id"))
    return _kept(totals.writeStream.outputMode("update"), table, f"{out}/_checkpoint")


def onboarding_progress_stream(spark: SparkSession, source: str, out: str,
                               max_files_per_trigger: int | None = None,
                               steps=act.ONBOARDING_STEPS) -> DataFrame:
    """Track the onboarding steps each user has completed, with the first and last
    step time. Per-user state (seen steps, earliest and latest time) lives in the
    streaming aggregation; each batch upserts the users it changed."""
    # Seen steps and first/last times are unchanged by copies: no log_id state.
    docs = _objects(read_arrivals(spark, source, max_files_per_trigger))
    seen = F.collect_set("event_type")
    progress = (docs.where(F.col("user_id").isNotNull() & F.col("event_type").isin(*steps))
                .groupBy("user_id")
                .agg(F.filter(F.array(*map(F.lit, steps)), lambda s: F.array_contains(seen, s)).alias("steps_done"),
                     F.min("event_time").alias("first_step_time"),
                     F.max("event_time").alias("last_step_time")))
    table = KeyedTable(spark, f"{out}/progress", "user_id string, steps_done array<string>, "
                                                 "first_step_time timestamp, last_step_time timestamp", latest("user_id"))
    return _kept(progress.writeStream.outputMode("update"), table, f"{out}/_checkpoint")
