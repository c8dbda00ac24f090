"""A stored table with one row per key that micro-batches keep up to date.

A micro-batch writes only the rows it changed, into a folder named after its batch id. From
time to time, and when a run ends, the changes are folded into the table: a new folder, named
after the last batch in it, replaces the one before. Readers of the table find one row per key
and never half a change. A batch replayed after a crash writes the same rows to the same
folder, and one that the table already holds is passed over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources import store

#: Takes the table's rows and all changes since, with the column ``batch``; gives the new table.
Combine = Callable[[DataFrame], DataFrame]


def latest(*keys: str) -> Combine:
    """Of each key's rows, the one written last."""
    def combine(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "batch")]
        last = F.max_by(F.struct(*values), "batch").alias("_last")
        return rows.groupBy(*keys).agg(last).select(*keys, "_last.*")

    return combine


class KeyedTable:
    """The table at ``path``. ``schema`` is that of its rows and of the changed rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Combine, fold_after: int = 50):
        self.spark, self.path, self.schema, self.combine = spark, path, schema, combine
        self.fold_after = fold_after
        # Folders written by this run, which it removes once their rows have moved on.
        self._changes, self._tables = [], []

    def _committed(self, kind: str) -> list[int]:
        base = f"{self.path}/{kind}"
        return [int(d.split("=")[1]) for d in store.list_dirs(self.spark, base)
                if "=" in d and store.is_committed(self.spark, f"{base}/{d}")]

    def _folder(self, kind: str, batch: int) -> str:
        return f"{self.path}/{kind}/batch={batch:09d}"

    def write(self, changed: DataFrame, batch: int) -> None:
        """Store the rows that a micro-batch changed."""
        folder = self._folder("changes", batch)
        store.write_parquet(changed, folder)
        self._changes.append(folder)
        if len(self._changes) >= self.fold_after:
            self.fold()

    def fold(self) -> None:
        """Bring the table up to the last change."""
        upto = max(self._committed("table"), default=-1)
        news = [batch for batch in self._committed("changes") if batch > upto]
        if news:
            found = self.spark.read.schema(f"{self.schema}, batch int").option("basePath", f"{self.path}/changes").parquet(
                *(self._folder("changes", batch) for batch in news))
            rows = self.read().withColumn("batch", F.lit(upto)).unionByName(found)
            target = self._folder("table", max(news))
            store.write_parquet(self.combine(rows), target)
            store.remove(self.spark, self._changes + self._tables)
            self._changes, self._tables = [], [target]

    def read(self) -> DataFrame:
        """The table as of the last fold."""
        upto = max(self._committed("table"), default=None)
        if upto is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder("table", upto))
