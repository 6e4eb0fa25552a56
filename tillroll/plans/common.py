"""Shared loading for the named jobs, and the shared part of their expected-result SQL.

Every job reads its tables from one folder holding ``<name>.parquet`` files.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.storage import output_dir
from tillroll.functions.text import WHITESPACE
from tillroll.operators.cleaning import (
    clean_from_dedup,
    customer_lines,
    deduplicate,
    raw_lines,
    sale_lines,
)
from tillroll.sources.transactions import read_table

LINES_TABLE = "invoice_lines"


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw transaction lines (NaN as null) with their source position."""
    return raw_lines(lines_table(spark, tables_dir))


@dataclass
class Tiers:
    raw: DataFrame
    dedup: DataFrame
    clean: DataFrame
    sales: DataFrame
    customers: DataFrame


def load_tiers(spark: SparkSession, tables_dir: str) -> Tiers:
    """The cleaning tiers of the lines table, as lazy DataFrames."""
    raw = load_raw(spark, tables_dir)
    dedup = deduplicate(raw)
    clean = clean_from_dedup(dedup)
    sales = sale_lines(clean)
    return Tiers(raw, dedup, clean, sales, customer_lines(sales))


def job_dir(spark: SparkSession, job: str, out_dir: str | None, source: str | None = None) -> str:
    """Where a job writes: ``out_dir`` if given, else its folder in the shared folder.

    The default folder is keyed by the input folder, so that state kept for one
    set of tables (a resumable ingest, a saved model) never meets another.
    """
    if out_dir:
        return out_dir.rstrip("/")
    key = hashlib.sha1((source or "").rstrip("/").encode()).hexdigest()[:12]
    return output_dir(spark, job, key)


# --- expected results as DuckDB SQL, shared by the relational jobs -----------

WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip_sql(col: str) -> str:
    return f"coalesce(trim({col}, {WHITESPACE_SQL}), 'None')"


# Raw rows, the deduplicated lines, the clean lines, the sale lines and the
# customer lines, as DuckDB common table expressions over ``invoice_lines``.
TIERS_SQL = f"""
raw AS (
  SELECT InvoiceNo, StockCode, Description,
         CASE WHEN isnan(Quantity) THEN NULL ELSE Quantity END AS Quantity,
         InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END AS CustomerID,
         Country, source_file, sheet_row
  FROM invoice_lines
),
dedup AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         count(*) AS Copies, min({{'f': source_file, 'r': sheet_row}}) AS FirstLine
  FROM raw
  GROUP BY ALL
),
clean AS (
  SELECT {strip_sql('InvoiceNo')} AS InvoiceNo, {strip_sql('StockCode')} AS StockCode,
         Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         upper({strip_sql('InvoiceNo')}) LIKE 'C%' AS IsCancelled, Copies, FirstLine
  FROM dedup
),
sales AS (
  SELECT *, Quantity * UnitPrice AS Revenue FROM clean
  WHERE NOT IsCancelled AND Quantity > 0 AND UnitPrice > 0 AND InvoiceDate IS NOT NULL
),
cust AS (
  SELECT * REPLACE (CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR) AS CustomerID)
  FROM sales WHERE CustomerID IS NOT NULL
),
features AS (
  SELECT CustomerID,
         greatest(1, date_sub('day', max(InvoiceDate), (SELECT max(InvoiceDate) FROM cust) + INTERVAL 1 DAY)) AS RecencyDays,
         count(DISTINCT InvoiceNo) AS FrequencyOrders,
         sum(Revenue) AS MonetaryRevenue,
         count(DISTINCT StockCode) AS ProductDiversity,
         sum(Quantity) AS TotalQuantity,
         sum(Revenue) / count(DISTINCT InvoiceNo) AS AverageOrderValue,
         date_sub('day', min(InvoiceDate), max(InvoiceDate)) AS CustomerTenureDays,
         min(InvoiceDate) AS FirstPurchaseDate,
         max(InvoiceDate) AS LastPurchaseDate
  FROM cust GROUP BY CustomerID
)
"""


def with_tiers(select_sql: str) -> str:
    """A DuckDB query over the cleaning tiers."""
    return "WITH " + TIERS_SQL.strip() + "\n" + select_sql.strip() + "\n"
