"""Calendar expressions: week numbers, week-ending Fridays, seasonal windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-ended validity bound of a current dimension version.
OPEN_END = "9999-12-31"
FRIDAY = 6  # dayofweek numbering: Sunday 1 ... Saturday 7


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_week(d: str | Column) -> Column:
    """Sunday-based week of the year, 0-53; days before the first Sunday are week 0."""
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name ('Friday')."""
    return F.date_format(_col(d), "EEEE")


def friday_on_or_after(d: str | Column) -> Column:
    """The first Friday on or after a date: the end of its Saturday-Friday week."""
    d = _col(d)
    return F.date_add(d, ((F.lit(FRIDAY) - F.dayofweek(d) + 7) % 7).cast("int"))


def month_day(d: str | Column) -> Column:
    """month * 100 + day, for same-window-every-year filters."""
    d = _col(d)
    return F.month(d) * 100 + F.dayofmonth(d)


def in_season(d: str | Column, start_mmdd: int, end_mmdd: int) -> Column:
    """True when the date's month-day lies in [start, end] of its own year."""
    return month_day(d).between(start_mmdd, end_mmdd)


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def date_spine(spark, start: str, end: str, name: str = "date_id"):
    """One row per day from start to end, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                             F.expr("INTERVAL 1 DAY"))).alias(name))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
