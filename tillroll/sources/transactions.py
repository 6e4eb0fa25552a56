"""The fixed schema of transaction lines and the scan that enforces it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight transaction columns, in canonical order, with their Spark types.
TRANSACTION_COLUMNS = [
    ("InvoiceNo", "string"),
    ("StockCode", "string"),
    ("Description", "string"),
    ("Quantity", "double"),
    ("InvoiceDate", "timestamp_ntz"),
    ("UnitPrice", "double"),
    ("CustomerID", "double"),
    ("Country", "string"),
]
TRANSACTION_NAMES = [name for name, _ in TRANSACTION_COLUMNS]

# Where a line came from: the extract file and its row; used to order lines.
LINE_POSITION = ["source_file", "sheet_row"]


class MissingColumnsError(ValueError):
    """Raised when a transaction table lacks required columns."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, names: list[str] = TRANSACTION_NAMES) -> None:
    missing = sorted(set(names) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)


def transactions_scan(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The eight transaction columns in canonical order, values untouched.

    Columns named in ``keep`` (for example the line position) follow them.
    Fails with the sorted list of missing names if any of the eight is absent.
    """
    require_columns(df)
    cols = [df[name].cast(kind).alias(name) for name, kind in TRANSACTION_COLUMNS]
    extra = [df[c] for c in (keep or []) if c in df.columns]
    return df.select(*cols, *extra)
