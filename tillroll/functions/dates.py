"""Calendar helpers on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def invoice_month(c: Column | str) -> Column:
    """Calendar month of a timestamp as 'YYYY-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end`` (26 hours is 1).

    The day field of the day-time interval counts full days; calendar-date
    differences would count date boundaries instead.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("long")


def add_one_day(c: Column | str) -> Column:
    """The same time of day, one day later."""
    return F.timestamp_add("DAY", F.lit(1), _col(c))
