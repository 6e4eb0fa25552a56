"""Named jobs of the cleaning stage: scan, deduplication, tiers and their checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, quality
from tillroll.operators.cleaning import CLEAN_COLUMNS
from tillroll.plans.common import WHITESPACE_SQL, job_dir, lines_table, load_raw, load_tiers, with_tiers
from tillroll.sources.export import write_and_reload
from tillroll.sources.transactions import TRANSACTION_NAMES, transactions_scan

log = logging.getLogger(__name__)

SALE_COLUMNS = [*CLEAN_COLUMNS, "Revenue"]
_COLS = ", ".join(TRANSACTION_NAMES)


def transactions_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines table reduced to the eight transaction columns, values untouched."""
    return transactions_scan(lines_table(spark, tables_dir))


def deduplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct eight-column combinations of the raw lines with their copy count."""
    dedup = cleaning.deduplicate(load_raw(spark, tables_dir))
    return dedup.select(*TRANSACTION_NAMES, F.col("Copies").cast("long"))


def normalize_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw invoice numbers and stock codes with their stripped text."""
    return quality.normalized_ids(load_raw(spark, tables_dir))


def flag_cancellations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw invoice numbers with their cancellation flag."""
    return quality.cancellation_flags(load_raw(spark, tables_dir))


def completed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines that are completed sales."""
    return load_tiers(spark, tables_dir).sales.select(*CLEAN_COLUMNS)


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed sale lines with their revenue."""
    return load_tiers(spark, tables_dir).sales.select(*SALE_COLUMNS)


def customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines of identified customers, CustomerID as integer text."""
    return load_tiers(spark, tables_dir).customers.select(*SALE_COLUMNS)


def clean_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean, sale and customer tiers; return the sale lines.

    Each tier is written once and the next one is read from the written table,
    so no tier is computed twice and a lost executor never restarts the
    deduplication. The row counts and revenue of the tiers are in the
    ``cleaning_funnel`` job, and logged here.
    """
    tiers = load_tiers(spark, tables_dir)
    base = job_dir(spark, "clean_transactions", out_dir, tables_dir)
    clean = write_and_reload(tiers.clean, f"{base}/clean")
    sales = write_and_reload(cleaning.sale_lines(clean), f"{base}/sales")
    customers = write_and_reload(cleaning.customer_lines(sales), f"{base}/customer_sales")
    report = cleaning.cleaning_funnel(clean).first()
    log.info(
        "tiers written to %s: raw=%s clean=%s sales=%s customer lines=%s revenue=%s",
        base, report["RawRows"], report["CleanRows"], report["SaleLines"],
        report["CustomerLines"], report["Revenue"],
    )
    return sales.select(*SALE_COLUMNS)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning step, orders, customers and revenue."""
    return cleaning.cleaning_funnel(load_tiers(spark, tables_dir).clean)


def line_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the clean lines that are not sales, with their reason."""
    tiers = load_tiers(spark, tables_dir)
    held = cleaning.quarantined_lines(tiers.clean).select(*CLEAN_COLUMNS, "Reason")
    return write_and_reload(held, f"{job_dir(spark, 'line_quarantine', out_dir, tables_dir)}/quarantined_lines")


def description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose sale lines carry more than one description."""
    return cleaning.description_conflicts(load_tiers(spark, tables_dir).sales)


def invoice_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders whose lines name more than one country."""
    return cleaning.invoice_country_conflicts(load_tiers(spark, tables_dir).sales)


# --- expected results as DuckDB SQL, used by the tests -------------------------

TRANSACTIONS_SCAN_SQL = f"SELECT {_COLS} FROM invoice_lines"

DEDUPLICATE_SQL = with_tiers(f"SELECT {_COLS}, Copies::BIGINT AS Copies FROM dedup")

NORMALIZE_IDS_SQL = f"""
SELECT 'InvoiceNo' AS ColumnName, v AS RawValue, coalesce(trim(v, {WHITESPACE_SQL}), 'None') AS Normalized
FROM (SELECT DISTINCT InvoiceNo AS v FROM invoice_lines)
UNION ALL
SELECT 'StockCode', v, coalesce(trim(v, {WHITESPACE_SQL}), 'None')
FROM (SELECT DISTINCT StockCode AS v FROM invoice_lines)
"""

FLAG_CANCELLATIONS_SQL = f"""
SELECT v AS InvoiceNo, upper(coalesce(trim(v, {WHITESPACE_SQL}), 'None')) LIKE 'C%' AS IsCancelled
FROM (SELECT DISTINCT InvoiceNo AS v FROM invoice_lines)
"""

_CLEAN_COLS = f"{_COLS}, IsCancelled"

COMPLETED_SALES_SQL = with_tiers(f"SELECT {_CLEAN_COLS} FROM sales")
LINE_REVENUE_SQL = with_tiers(f"SELECT {_CLEAN_COLS}, Revenue FROM sales")
CUSTOMER_SALES_SQL = with_tiers(f"SELECT {_CLEAN_COLS}, Revenue FROM cust")
CLEAN_TRANSACTIONS_SQL = LINE_REVENUE_SQL

CLEANING_FUNNEL_SQL = with_tiers("""
SELECT (SELECT count(*) FROM raw) AS RawRows,
       (SELECT count(*) FROM clean) AS CleanRows,
       (SELECT count(*) FROM sales) AS SaleLines,
       (SELECT count(*) FROM cust) AS CustomerLines,
       (SELECT count(DISTINCT InvoiceNo) FROM sales) AS CompletedOrders,
       (SELECT count(DISTINCT CustomerID) FROM cust) AS Customers,
       (SELECT coalesce(sum(Revenue), 0) FROM sales) AS Revenue
""")

LINE_QUARANTINE_SQL = with_tiers(f"""
SELECT {_CLEAN_COLS},
       CASE WHEN IsCancelled THEN 'cancelled'
            WHEN InvoiceDate IS NULL THEN 'missing date'
            WHEN Quantity IS NULL THEN 'missing quantity'
            WHEN Quantity <= 0 THEN 'non-positive quantity'
            WHEN UnitPrice IS NULL THEN 'missing price'
            WHEN UnitPrice <= 0 THEN 'non-positive price' END AS Reason
FROM clean
WHERE IsCancelled OR InvoiceDate IS NULL OR Quantity IS NULL OR Quantity <= 0
   OR UnitPrice IS NULL OR UnitPrice <= 0
""")

DESCRIPTION_CONFLICTS_SQL = with_tiers("""
SELECT StockCode, count(*)::BIGINT AS Descriptions,
       first(Description ORDER BY n DESC, Description) AS ChosenDescription
FROM (SELECT StockCode, Description, count(*) AS n FROM sales
      WHERE Description IS NOT NULL GROUP BY ALL)
GROUP BY StockCode HAVING count(*) >= 2
""")

INVOICE_COUNTRY_CONFLICTS_SQL = with_tiers("""
SELECT InvoiceNo, count(DISTINCT Country)::BIGINT AS Countries, count(*)::BIGINT AS Lines
FROM sales GROUP BY InvoiceNo HAVING count(DISTINCT Country) >= 2
""")
