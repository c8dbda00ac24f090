"""Typed readers for the relational account tables.

Each table has a declared schema. Reading checks the stored schema against it (a
missing column or an incompatible type fails at once) and casts to the declared
types, so every operator downstream sees one stable schema. The projection is lazy:
Catalyst prunes the columns an operator does not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "plans": T.StructType([
        T.StructField("plan_id", T.LongType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("plan_tier", T.StringType()),
        T.StructField("monthly_price_usd", MONEY),
        T.StructField("billing_interval", T.StringType()),
        T.StructField("is_public", T.BooleanType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("contact_email", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("company_size", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("churned_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "subscriptions": T.StructType([
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("mrr_usd", MONEY),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "subscription_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("mrr_usd", MONEY),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "billing_invoices": T.StructType([
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("total_usd", MONEY),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("paid_at", T.TimestampType()),
    ]),
    "support_tickets": T.StructType([
        T.StructField("ticket_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("resolved_at", T.TimestampType()),
    ]),
    "team_members": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("invited_at", T.TimestampType()),
        T.StructField("joined_at", T.TimestampType()),
    ]),
    "user_activity_logs": T.StructType([
        T.StructField("log_id", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]),
    "engagement": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("feature", T.StringType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("session_duration_sec", T.LongType()),
    ]),
}

# The six relational tables of the account database, in load order.
ACCOUNT_TABLES = ("plans", "customers", "subscriptions", "billing_invoices",
                  "support_tickets", "team_members")


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it in an incompatible type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(stored, integral):
        return True
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return (stored.scale <= declared.scale
                    and stored.precision - stored.scale <= declared.precision - declared.scale)
        return isinstance(stored, integral)
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampNTZType, T.DateType))
    return False


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and project it to exactly the declared columns and types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if not _compatible(stored[field.name], field.dataType):
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        # A zone-less stored timestamp is read in the session zone, UTC under use_utc().
        columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table stored as Parquet under ``tables_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), SCHEMAS[name], name)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).customers``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
