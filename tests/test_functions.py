"""Column helpers on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnscope.functions.dates import minus_months, sunday_week, utc_date
from churnscope.functions.numeric import div_round, student_t_two_sided


def test_sunday_week_matches_strftime_u(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(0, 800, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(sunday_week(F.col("d"))).collect()]
    assert got == [int(d.strftime("%U")) for d in days]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_div_round_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 200), (-1, 200), (1, 3), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(div_round(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.33"), None]


def test_student_t_tail_known_value(spark):
    df = spark.createDataFrame([(-2.6457513110645907, 7)], "t double, df long")
    p = df.select(student_t_two_sided(F.col("t"), F.col("df"))).first()[0]
    assert abs(p - 0.033146) < 1e-6


def test_minus_months_clamps_to_month_end():
    assert minus_months(dt.datetime(2026, 10, 1), 6) == dt.datetime(2026, 4, 1)
    assert minus_months(dt.datetime(2026, 8, 31), 6) == dt.datetime(2026, 2, 28)
    assert minus_months(dt.datetime(2026, 3, 15), 15) == dt.datetime(2024, 12, 15)
