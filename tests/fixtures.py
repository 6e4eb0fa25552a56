"""Small inputs built by the tests, with one edge case per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity double, InvoiceDate timestamp_ntz, "
    "UnitPrice double, CustomerID double, Country string, source_file string, sheet_row bigint, "
    "extracted_at timestamp_ntz"
)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


# (InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country);
# rows 3 and 8 carry a leading space.
EDGE_ROWS = [
    ("1001", "A", "MUG", 2.0, "2011-01-01 23:00:00", 2.5, 1.0, "UK"),
    ("1001", "A", "MUG", 2.0, "2011-01-01 23:00:00", 2.5, 1.0, "UK"),
    (" 1001", "A", "MUG", 2.0, "2011-01-01 23:00:00", 2.5, 1.0, "UK"),
    ("1002", "B", "PLATE", 1.0, "2011-01-03 01:00:00", 10.0, 1.0, "UK"),
    ("1003", "B", "BOWL", 3.0, "2011-02-01 09:00:00", 10.0, 2.0, None),
    ("1003", "D", None, 4.0, "2011-02-01 09:05:00", 0.5, 2.0, "FR"),
    ("C1004", "A", "MUG", -2.0, "2011-02-02 10:00:00", 2.5, 1.0, "UK"),
    (" c1005", "A", "MUG", 1.0, "2011-02-02 11:00:00", 2.5, 3.0, "UK"),
    ("1006", "A", "MUG", 0.0, "2011-02-03 10:00:00", 2.5, 3.0, "UK"),
    ("1007", "A", "MUG", 1.0, "2011-02-03 10:00:00", 0.0, 3.0, "UK"),
    ("A1008", "E", "ADJUST", 1.0, "2011-02-03 10:00:00", -5.0, None, "UK"),
    ("1009", "A", "MUG", 1.0, None, 2.5, 3.0, "UK"),
    ("1010", "A", "CUP", 8.0, "2011-03-01 12:00:00", 2.5, None, "DE"),
    (None, "A", "MUG", 1.0, "2011-01-15 12:00:00", 2.5, 4.0, "UK"),
    ("1011", "A", "MUG", None, "2011-02-04 10:00:00", 2.5, 3.0, "UK"),
]


def edge_lines(spark: SparkSession) -> DataFrame:
    rows = [
        (*r[:4], ts(r[4]), *r[5:], "extract_1.xlsx", i + 2, ts("2011-03-02 00:00:00"))
        for i, r in enumerate(EDGE_ROWS)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
