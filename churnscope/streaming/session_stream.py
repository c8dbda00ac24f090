"""User sessions kept up to date while activity documents arrive, in any order.

Sessions are intervals: an event is one of length 0, and intervals of a user that are not more
than the gap apart belong together. So a late event, wherever it falls, adds to a session,
makes it longer or joins two, and the result never depends on the order of arrival. Each
micro-batch stores the sessions of its own documents; when they are folded into the table, they
join those already there. No state is held per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.sessions import joined_sessions
from churnscope.streaming.activity_streams import _distinct_objects, _run
from churnscope.streaming.keyed_table import KeyedTable

_TABLE = ("user_id string, session_start timestamp, session_end timestamp, events bigint, total_duration_sec double, "
          "arrived timestamp, is_final boolean")


def activity_sessions_stream(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None,
                             gap_minutes: int = 30) -> DataFrame:
    """Maintain one row per session, split by more than ``gap_minutes`` without an event.

    The stored table also tells whether a session ``is_final``: the gap had passed after its last
    event when the latest document arrived. Later documents correct final sessions as well.
    """
    def combine(rows: DataFrame) -> DataFrame:
        clock = rows.agg(F.max("arrived")).first()[0]
        passed = F.unix_micros(F.lit(clock)) - F.unix_micros("session_end") > gap_minutes * 60_000_000
        return joined_sessions(rows, gap_minutes).withColumn("is_final", passed)

    table = KeyedTable(spark, f"{out}/sessions", _TABLE, combine)

    def store_sessions(batch: DataFrame, batch_id: int) -> None:
        # Events meet within an hour first, so that a busy user's are not sorted in one task.
        by_hour = joined_sessions(batch.withColumn("_hour", F.date_trunc("hour", "session_start")), gap_minutes, "_hour")
        table.write(by_hour.withColumn("is_final", F.lit(False)), batch_id)

    events = (_distinct_objects(spark, source, max_files_per_trigger).where("user_id is not null and event_time is not null")
              .select("user_id", F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"),
                      F.lit(1).cast("long").alias("events"), F.col("session_duration_sec").alias("total_duration_sec"),
                      F.col("ingested_at").alias("arrived")))
    _run(events.writeStream.foreachBatch(store_sessions), f"{out}/_checkpoint")
    table.fold()
    return table.read().drop("arrived", "is_final")
