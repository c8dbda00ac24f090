"""Delimited-text export of a dataset, with a header line, that reads back unchanged.

Values are quoted when they contain the delimiter, a quote or a line break (quotes are
doubled), Booleans are written as true/false, timestamps as ISO-8601 in UTC, and
leading or trailing spaces are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_dataset(df: DataFrame, path: str) -> None:
    """Replace the export folder ``path`` with ``df`` as CSV part files with a header."""
    # An empty string is written as "" so that it reads back apart from NULL.
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').csv(path)


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by ``write_dataset`` back with its schema."""
    # The parser hands back its null marker for an unquoted empty field and the empty
    # value for a quoted one; a marker that never occurs in text keeps the two apart.
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("nullValue", "\u0001").option("emptyValue", "")
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
