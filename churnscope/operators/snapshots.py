"""What changed between full snapshots of a table, and the table that such changes make."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_changes(state: DataFrame, snapshots: DataFrame, key: str, dates: Sequence[dt.date]) -> DataFrame:
    """Every row that came, changed or went as the ``snapshots`` of ``dates``, in ascending order,
    replaced ``state`` one after the other.

    ``snapshots`` has the columns of ``state`` and ``snapshot_date``; rows of equal key and date
    are copies. The result has them too, and ``change``: ``insert``, ``update`` or ``delete``. A
    deleted row is given as it last was. All dates are compared in one pass that groups the rows
    by key.
    """
    days = F.array(*[F.lit(date) for date in dates])
    columns = F.struct(*state.columns).alias("_row")
    # The state is day 0, so a row stays if it is found again on the next day.
    rows = (state.select(key, columns, F.lit(0).cast("long").alias("_day"))
            .unionByName(snapshots.select(key, columns, F.array_position(days, F.col("snapshot_date")).cast("long").alias("_day"))))
    by_key = Window.partitionBy(key).orderBy("_day")
    day, before, after = F.col("_day"), F.col("_before"), F.col("_after")
    came = (F.when((day > 0) & (before.isNull() | (before < day - 1)), "insert")
            .when((before == day - 1) & ~F.col("_row").eqNullSafe(F.col("_old")), "update"))
    gone = F.when((day < len(dates)) & (after.isNull() | (after > day + 1)), "delete")
    both = F.array(F.struct(day.alias("_at"), came.alias("change")), F.struct((day + 1).alias("_at"), gone.alias("change")))
    return (rows.withColumns({"_before": F.lag("_day").over(by_key), "_after": F.lead("_day").over(by_key),
                              "_old": F.lag("_row").over(by_key)})
            .select("_row", F.inline(F.filter(both, lambda c: c["change"].isNotNull())))
            .select("_row.*", F.get(days, F.col("_at").cast("int") - 1).alias("snapshot_date"), "change"))


def with_changes(start: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``start`` after all ``changes``. Only the changes are grouped by key, not the table."""
    last = (changes.groupBy(key).agg(F.max_by(F.struct(*start.columns, "change"), "snapshot_date").alias("_last"))
            .select("_last.*"))
    return (start.join(last.select(key), key, "left_anti").select(start.columns)
            .unionByName(last.where("change != 'delete'").drop("change")))
