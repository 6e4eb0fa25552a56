"""Text normalisation of identifiers, as the cleaning rules define it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: all Unicode white space
# (tab, line feed, space, no-break space, em space, ideographic space, ...).
WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Text that stands for a missing invoice number or stock code after cleaning.
MISSING_ID = "None"

# Leading letter of a cancellation invoice number.
CANCEL_PREFIX = "C"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_id(c: Column | str, placeholder: str = MISSING_ID) -> Column:
    """Stripped identifier text, case kept; a null becomes ``placeholder``."""
    return F.coalesce(strip_text(c), F.lit(placeholder))


def is_cancelled(c: Column | str, prefix: str = CANCEL_PREFIX) -> Column:
    """True when the stripped, upper-cased invoice number starts with ``prefix``.

    A null invoice number reads as the missing-id text and is never a
    cancellation, so the result is never null.
    """
    return F.upper(normalize_id(c)).startswith(prefix)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that missing numbers fail every comparison."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
