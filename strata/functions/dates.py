"""Date rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_timestamp(as_of: str) -> Column:
    """The load time as a zone-free timestamp, so no session time zone shifts it."""
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz").cast("date")


def parse_yyyymmdd(c: Column) -> Column:
    """``yyyyMMdd`` integer to date; NULL unless it has 8 digits and names a real calendar day.

    Checked with integer arithmetic (month in 1..12, day up to the month's last day)
    and built with ``make_date`` only then, which is much cheaper than parsing text.
    """
    n = c.cast("long")
    year, month, day = (n / 10000).cast("int"), ((n / 100) % 100).cast("int"), (n % 100).cast("int")
    return F.when(n.between(10_000_000, 99_999_999), calendar_date(year, month, day))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of (year, month, day), or NULL when that day does not exist.

    ``make_date`` is only evaluated on valid parts, so it cannot raise under ANSI mode.
    """
    plausible = month.between(1, 12) & (day >= 1)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day <= last_day, F.make_date(year, month, day)))


def parse_iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL if it names no real day (the shape is checked elsewhere)."""
    part = lambda start, length: F.substring(text, start, length).try_cast("int")
    return calendar_date(part(1, 4), part(6, 2), part(9, 2))


def null_after(c: Column, as_of: str) -> Column:
    """The date unless it lies after the load date."""
    return F.when(c <= as_of_date(as_of), c)


def completed_years(birth: Column, at: Column) -> Column:
    """Whole years from ``birth`` to ``at``."""
    before_birthday = (F.month(at) < F.month(birth)) | (
        (F.month(at) == F.month(birth)) & (F.dayofmonth(at) < F.dayofmonth(birth))
    )
    return F.year(at) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")
