"""Calendar expressions: Sunday-start weeks, months and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """The Sunday on or before ``d`` (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_no(d: Column) -> Column:
    """Week number with Sunday-start weeks, week 1 holding 1 January."""
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def day_type(d: Column, weekend_days: tuple[int, ...] = (1, 7)) -> Column:
    """'weekend' on the given ``dayofweek`` numbers (Sunday 1, Saturday 7)."""
    return F.when(F.dayofweek(d).isin(*weekend_days), F.lit("weekend")).otherwise(F.lit("weekday"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)
