"""Committed outputs for jobs that must survive a stop.

Spark's file commit writes a ``_SUCCESS`` marker only after every part of a job's
output is in place, so a folder with the marker holds a complete result and a folder
without it is an interrupted attempt that the next run overwrites. An output may also be
marked with a key of the inputs it came from; it then counts for these inputs only. Paths go through
the Hadoop file system of the session, so they may be on HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_committed(spark: SparkSession, path: str, inputs: str | None = None) -> bool:
    """True when ``path`` holds a completely written output (of the given inputs)."""
    fs, p = _fs(spark, path)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return bool(fs.exists(new_path(p, MARKER))) and (
        inputs is None or bool(fs.exists(new_path(p, f"_inputs-{inputs}"))))


def mark_inputs(spark: SparkSession, path: str, inputs: str) -> None:
    """Note on a completely written output which inputs it came from."""
    fs, p = _fs(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"_inputs-{inputs}"), True).close()


def commit(spark: SparkSession, path: str) -> None:
    """Mark a folder of several outputs as complete, which makes all of them valid at once."""
    fs, p = _fs(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, MARKER), True).close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as the complete content of ``path``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(path)


def write_once(df: DataFrame, path: str, inputs: str) -> bool:
    """Write ``df`` to ``path`` unless a committed output of the same inputs is already
    there. Returns True when it wrote."""
    if is_committed(df.sparkSession, path, inputs):
        return False
    write_parquet(df, path)
    mark_inputs(df.sparkSession, path, inputs)
    return True


def remove(spark: SparkSession, written: list[str]) -> None:
    """Delete outputs that the caller itself has written in this run."""
    for path in written:
        fs, p = _fs(spark, path)
        fs.delete(p, True)
