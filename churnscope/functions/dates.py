"""Calendar helpers that do not depend on the session time zone.

Instants are turned into UTC calendar days through their epoch value, so a report
gives the same days whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_instant(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock value such as ``'2026-10-01 00:00:00'``."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
    if isinstance(value, dt.date):
        value = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
        return utc_instant(value)
    parsed = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return utc_instant(parsed)


def as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse a report instant given as text, date or datetime into an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def date_midnight_utc(d: Column) -> Column:
    """Midnight UTC at the start of a calendar day, as an instant."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86_400))


def sunday_week(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def month_text(d: Column) -> Column:
    """``yyyy-MM`` of a calendar day."""
    return F.date_format(F.trunc(d, "month"), "yyyy-MM")


def day_text(d: Column) -> Column:
    """``yyyy-MM-dd`` of a calendar day."""
    return F.date_format(d, "yyyy-MM-dd")


def minus_months(value: dt.datetime, months: int) -> dt.datetime:
    """Calendar subtraction of whole months, clamping the day to the month's end."""
    total = value.year * 12 + (value.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return value.replace(year=year, month=month, day=min(value.day, last_day))


def first_day_on_or_after(value: dt.datetime) -> dt.date:
    """The first calendar day whose UTC midnight is at or after ``value``."""
    day = value.astimezone(dt.timezone.utc).date()
    midnight = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return day if midnight >= value else day + dt.timedelta(days=1)


def month_index(d: Column) -> Column:
    """Months since year 0 of a calendar day: ``year * 12 + month - 1``."""
    return F.year(d) * 12 + F.month(d) - 1


def month_from_index(i: Column) -> Column:
    """The first day of the month with index ``i`` (see ``month_index``)."""
    return F.make_date(F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"),
                       F.lit(1))
