"""Reading transaction tables and workbook deliveries; writing result tables."""

from tillroll.sources.transactions import (
    TRANSACTION_COLUMNS,
    MissingColumnsError,
    read_table,
    transactions_scan,
)

__all__ = ["TRANSACTION_COLUMNS", "MissingColumnsError", "read_table", "transactions_scan"]
