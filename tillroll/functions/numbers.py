"""Lenient parsing of numeric and date cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_text

# A plain decimal number: optional sign, digits with an optional point, optional
# exponent. Thousands separators, suffixes such as 'd', words, NaN and infinity
# do not match and read as null.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Workbook day serials count days from this midnight (1900 date system).
SERIAL_ORIGIN = "1899-12-30 00:00:00"

# Timestamps outside these years are not representable by the loader.
FIRST_YEAR, LAST_YEAR = 1677, 2262


def parse_number(c: Column | str) -> Column:
    """Stripped text read as a double; unreadable text and infinities give null."""
    text = strip_text(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value)


def excel_serial_to_timestamp(c: Column | str) -> Column:
    """Day serial text to a zone-less timestamp rounded to the nearest second.

    Non-numeric text and results outside the representable years give null.
    """
    days = parse_number(c)
    # A guard well beyond the representable years keeps the multiplication and
    # the cast far from overflow.
    seconds = F.when(F.abs(days) < 1.0e6, F.bround(days * 86400.0).cast("long"))
    ts = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_ORIGIN).cast("timestamp_ntz"))
    return F.when(F.year(ts).between(FIRST_YEAR, LAST_YEAR), ts)
