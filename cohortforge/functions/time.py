"""Calendar arithmetic on zone-free timestamps.

Differences count calendar boundaries crossed, not elapsed time: 23:59 to
00:01 on the next day is one day and one hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_days(start: Column, end: Column) -> Column:
    """Number of calendar dates crossed from ``start`` to ``end`` as a long."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def calendar_hours(start: Column, end: Column) -> Column:
    """Hour boundaries crossed: 24 per calendar date plus the hour-of-day change.

    Minutes are ignored, so 10:59 to 11:01 counts one hour.
    """
    return (F.datediff(F.to_date(end), F.to_date(start)) * F.lit(24)
            + F.hour(end) - F.hour(start)).cast("long")


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the calendar date of a timestamp."""
    return F.unix_date(F.to_date(ts))


def minus_days(ts: Column, days: int) -> Column:
    """``ts`` moved back by whole 24-hour days, keeping the time of day."""
    return ts - F.expr(f"INTERVAL {int(days)} DAYS")


def plus_hours(ts: Column, hours: int) -> Column:
    """``ts`` moved forward by whole hours, keeping the zone-free type."""
    return ts + F.expr(f"INTERVAL {int(hours)} HOURS")
