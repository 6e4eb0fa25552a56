"""Column expressions and distributed statistics shared by the operators."""

from tillroll.functions.text import (
    WHITESPACE,
    is_cancelled,
    nan_to_null,
    normalize_id,
    strip_text,
)
from tillroll.functions.numbers import excel_serial_to_timestamp, parse_number
from tillroll.functions.dates import add_one_day, invoice_month, whole_days
from tillroll.functions.ranking import with_global_rank
from tillroll.functions.quantiles import exact_percentiles
from tillroll.functions.storage import checkpoint_dir, output_dir, reliable_checkpoint

__all__ = [
    "WHITESPACE",
    "add_one_day",
    "checkpoint_dir",
    "exact_percentiles",
    "excel_serial_to_timestamp",
    "invoice_month",
    "is_cancelled",
    "nan_to_null",
    "normalize_id",
    "output_dir",
    "parse_number",
    "reliable_checkpoint",
    "strip_text",
    "whole_days",
    "with_global_rank",
]
