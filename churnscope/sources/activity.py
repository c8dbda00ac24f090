"""Raw activity documents: one JSON object per row, as exported from a document store.

The envelope (``log_id``, ``doc``, ``ingested_at``) has an explicit schema; the
document itself is parsed into Spark's VARIANT type, which keeps key spelling and
case (``userId`` and ``userID`` are different keys), tells a missing key from a JSON
null, and keeps each value's own type. A text reader is offered for JSON-lines
exports that were not already landed as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.sources.tables import SCHEMAS, conform, table_path

ENVELOPE = SCHEMAS["user_activity_logs"]


def read_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed activity table with its envelope schema checked."""
    return conform(spark.read.parquet(table_path(tables_dir, "user_activity_logs")),
                   ENVELOPE, "user_activity_logs")


def read_activity_export(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an exported collection, one document each, in the envelope. Equal lines
    are different documents. ``log_id`` is the document's ``_id``, NULL if it has none, and
    ``ingested_at`` the time of its file."""
    document = F.try_parse_json("value")
    log_id = F.coalesce(F.try_variant_get(document, "$._id['$oid']", "string"), F.try_variant_get(document, "$._id", "string"))
    return spark.read.text(path).select(log_id.alias("log_id"), F.col("value").alias("doc"),
                                        F.col("_metadata.file_modification_time").cast(T.TimestampType()).alias("ingested_at"))
