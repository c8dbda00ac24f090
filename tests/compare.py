"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from churnscope.sources.tables import SCHEMAS, table_path


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def _coarse(row):
    return tuple(f"{v:.5g}" if isinstance(v, float) else ("" if v is None else str(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _close(got: Counter, want: Counter) -> bool:
    """Same rows up to floating-point summation order."""
    left = sorted(got.elements(), key=_coarse)
    right = sorted(want.elements(), key=_coarse)
    return all(_same(a, b) for a, b in zip(left, right))


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Problems found, empty when both sides hold the same rows and column names."""
    problems = []
    cols, expected = duckdb_rows(tables_dir, sql)
    if list(cols) != list(spark_df.columns):
        problems.append(f"columns {spark_df.columns} != {list(cols)}")
    got = Counter(tuple(normalize(v) for v in r) for r in spark_df.collect())
    want = Counter(tuple(normalize(v) for v in r) for r in expected)
    if got != want and sum(got.values()) == sum(want.values()) and _close(got, want):
        return problems
    if got != want:
        extra = list((got - want).elements())[:limit]
        missing = list((want - got).elements())[:limit]
        problems.append(f"rows: spark {sum(got.values())} duckdb {sum(want.values())}; "
                        f"only in spark {extra}; only in duckdb {missing}")
    return problems
