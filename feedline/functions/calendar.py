"""Calendar expressions: ISO-8601 weeks, month starts and yyyyMMdd keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_monday(d: Column | str) -> Column:
    """Monday of the ISO week containing the date (date arithmetic only, no time zone)."""
    return F.next_day(F.date_sub(_col(d), 7), "Mon")


def iso_year(d: Column | str) -> Column:
    """ISO-8601 week-numbering year: the year of the week's Thursday."""
    return F.year(F.date_add(week_monday(d), 3))


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number (1-53)."""
    return F.weekofyear(_col(d))


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def date_code(d: Column | str) -> Column:
    """Date as the integer yyyyMMdd used by the calendar dimension."""
    dd = _col(d)
    return F.year(dd) * 10000 + F.month(dd) * 100 + F.dayofmonth(dd)
