"""Input columns and intermediate tables shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import stored as stored, work_dir


def row_key() -> Column:
    """Identifies a document by its id and text, so that rows sharing an id (or having
    none) are told apart unless they are copies of each other."""
    return F.xxhash64("doc_id", "text")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``key, doc_id, text`` of every row of ``docs``, whatever other columns it has."""
    return docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the columns ``used`` and all others in one struct, and what to select from
    a result to have the columns of ``docs`` again. An operator's own columns then can't clash
    with any of the others, whatever their names."""
    others = [c for c in docs.columns if c not in used]
    packed = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("others")
    back = [F.col(c) if c in used else F.col(f"others.c{others.index(c)}").alias(c) for c in docs.columns]
    return docs.select(*used, *([packed] if others else [])), back


def write_bytes(spark: SparkSession, data: bytes, name: str) -> str:
    """Write a file below the shared checkpoint folder and return its path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(work_dir(spark, "files", name))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    return path.toString()
