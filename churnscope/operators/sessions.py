"""Sessionisation of user activity: a new session starts after more than a gap of
inactivity (30 minutes by default).

A plain ``lag`` over each user's whole history would sort a heavy user's events in one
task. Instead the work runs in two levels:

1. Events are split by (user, UTC hour) and sessionised inside each hour bucket.
2. The per-bucket sessions (at most a few per hour for a user) are ordered per user,
   and a bucket's first session is joined to the previous bucket's last session when
   the gap between them is within the limit.

Both levels give exactly the sessions of a single pass over the user's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def activity_sessions(activity: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: user, 1-based session number, first and last event time,
    documents and total duration. Documents without a user or time are left out."""
    gap_us = gap_minutes * 60 * 1_000_000
    events = (activity.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
              .select("user_id",
                      F.unix_micros("event_time").alias("_t"),
                      "session_duration_sec")
              .withColumn("_bucket", F.floor(F.col("_t") / F.lit(MICROS_PER_HOUR))))

    # Level 1: sessions inside each (user, hour) bucket.
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("_t")
    starts = (F.lag("_t").over(in_bucket).isNull()
              | (F.col("_t") - F.lag("_t").over(in_bucket) > F.lit(gap_us)))
    local = (events.withColumn("_start", starts.cast("int"))
             .withColumn("_local", F.sum("_start").over(
                 in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("user_id", "_bucket", "_local")
             .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"),
                  F.count(F.lit(1)).alias("events"),
                  F.sum("session_duration_sec").cast("double").alias("total_duration_sec")))

    # Level 2: join bucket sessions across bucket edges, per user, in time order.
    per_user = Window.partitionBy("user_id").orderBy("_bucket", "_local")
    prev_last = F.lag("_last").over(per_user)
    new_session = (prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap_us)))
    numbered = (local.withColumn("_new", new_session.cast("int"))
                .withColumn("session_no", F.sum("_new").over(
                    per_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                    .cast("int")))
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.timestamp_micros(F.min("_first")).alias("session_start"),
                 F.timestamp_micros(F.max("_last")).alias("session_end"),
                 F.sum("events").cast("long").alias("events"),
                 F.sum("total_duration_sec").cast("double").alias("total_duration_sec")))


def joined_sessions(sessions: DataFrame, gap_minutes: int = 30, *within: str) -> DataFrame:
    """Sessions of a user not more than the gap apart as one, with their summed events and
    durations and the latest ``arrived``. They may overlap. Sessions that differ in the columns
    ``within`` stay apart."""
    user = ["user_id", *within]
    in_order = Window.partitionBy(*user).orderBy("session_start")
    reach = F.max(F.unix_micros("session_end")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reach.isNull() | (F.unix_micros("session_start") - reach > gap_minutes * 60_000_000)
    return (sessions.withColumn("_begins", begins.cast("long"))
            .withColumn("_no", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*user, "_no")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("events").alias("events"), F.sum("total_duration_sec").alias("total_duration_sec"),
                 F.max("arrived").alias("arrived"))
            .drop("_no", *within))
