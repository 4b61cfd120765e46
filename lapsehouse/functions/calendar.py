"""Calendar attributes of a date and the warehouse calendar range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

#: First and last day of the calendar dimension.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2026, 12, 31)


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd; NULL for a NULL date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column, pad: bool = True) -> Column:
    """English month name; padded with spaces to nine characters by default."""
    name = F.date_format(d, "MMMM")
    return F.rpad(name, 9, " ") if pad else name


def is_weekend(d: Column) -> Column:
    """True on Saturdays and Sundays."""
    return F.dayofweek(d).isin(1, 7)


def in_calendar(d: Column, start: date = CALENDAR_START, end: date = CALENDAR_END) -> Column:
    """True when the date lies within the calendar; NULL dates give false."""
    return F.coalesce(d.between(F.lit(start), F.lit(end)), F.lit(False))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
