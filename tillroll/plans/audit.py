"""Named jobs of the raw-line audit: missing values, duplicates, cancellations,
sign problems, numeric profiles and per-file load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.plans.common import WHITESPACE_SQL, job_dir, lines_table, load_raw, with_tiers
from tillroll.sources.export import write_and_reload, write_csv
from tillroll.sources.transactions import TRANSACTION_NAMES
from tillroll.operators.cleaning import deduplicate

_COLS = ", ".join(TRANSACTION_NAMES)


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate(load_raw(spark, tables_dir))


def missing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percentage for each transaction column."""
    return quality.missing_summary(load_raw(spark, tables_dir))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that repeat an earlier line, and their share."""
    return quality.duplicate_summary(_dedup(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical raw lines occurring more than once."""
    return quality.duplicate_groups(_dedup(spark, tables_dir)).withColumn("Copies", F.col("Copies").cast("long"))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight overlapping issue counts."""
    return quality.quality_summary(_dedup(spark, tables_dir)).select("Issue", "Count")


def cancelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of cancelled invoices."""
    return quality.cancelled_rows(load_raw(spark, tables_dir))


def cancelled_invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cancelled invoice numbers, compared unstripped."""
    return quality.cancelled_invoice_count(load_raw(spark, tables_dir))


def quantity_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of Quantity over the raw lines."""
    return quality.numeric_profile(load_raw(spark, tables_dir), "Quantity")


def price_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of UnitPrice over the raw lines."""
    return quality.numeric_profile(load_raw(spark, tables_dir), "UnitPrice")


def quantity_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interquartile fences and outlier count of Quantity."""
    return quality.iqr_outliers(load_raw(spark, tables_dir), "Quantity")


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interquartile fences and outlier count of UnitPrice."""
    return quality.iqr_outliers(load_raw(spark, tables_dir), "UnitPrice")


def file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, loads, date range and late lines per extract file."""
    return quality.file_load_summary(lines_table(spark, tables_dir))


# Audit tables written by the full audit, with their file names.
AUDIT_TABLES = {
    "missing_value_summary": missing_summary,
    "data_quality_summary": quality_summary,
    "cancelled_transactions": cancelled_rows,
    "quantity_statistics": quantity_statistics,
    "unit_price_statistics": price_statistics,
}


def quality_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the audit tables and return the eight issue rows with their order.

    The raw table is deduplicated once and that result feeds every count; the
    outlier fences and the cancelled-invoice count are computed alongside and
    written too.
    """
    base = job_dir(spark, "quality_audit", out_dir, tables_dir)
    # The raw scan is cheap to repeat; the deduplication is written once.
    raw = load_raw(spark, tables_dir)
    dedup = write_and_reload(deduplicate(raw), f"{base}/deduplicated")
    issues = quality.quality_summary(dedup)
    write_csv(quality.missing_summary(load_raw(spark, tables_dir)).orderBy(F.desc("MissingValues"), "Variable"), f"{base}/missing_value_summary")
    write_csv(issues.orderBy("IssueOrder").select("Issue", "Count"), f"{base}/data_quality_summary")
    write_csv(quality.cancelled_rows(raw), f"{base}/cancelled_transactions")
    write_csv(quality.numeric_profile(raw, "Quantity"), f"{base}/quantity_statistics")
    write_csv(quality.numeric_profile(raw, "UnitPrice"), f"{base}/unit_price_statistics")
    fences = quality.iqr_outliers(raw, "Quantity").withColumn("Column", F.lit("Quantity")).unionByName(
        quality.iqr_outliers(raw, "UnitPrice").withColumn("Column", F.lit("UnitPrice"))
    )
    write_csv(fences, f"{base}/outlier_fences")
    write_csv(quality.cancelled_invoice_count(raw), f"{base}/cancelled_invoice_count")
    return issues


# --- expected results as DuckDB SQL, used by the tests -------------------------

_CANCELLED = f"upper(coalesce(trim(InvoiceNo, {WHITESPACE_SQL}), 'None')) LIKE 'C%'"

MISSING_SUMMARY_SQL = with_tiers(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS Variable, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS MissingValues, "
        f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END::DOUBLE "
        f"AS MissingPercentage FROM raw"
        for c in TRANSACTION_NAMES
    )
)

DUPLICATE_SUMMARY_SQL = with_tiers("""
SELECT ((SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup))::BIGINT AS DuplicateRows,
       CASE WHEN (SELECT count(*) FROM raw) > 0 THEN
         100.0 * ((SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup)) / (SELECT count(*) FROM raw)
       END::DOUBLE AS DuplicatePercentage
""")

DUPLICATE_GROUPS_SQL = with_tiers(f"SELECT {_COLS}, Copies::BIGINT AS Copies FROM dedup WHERE Copies >= 2")

_ISSUES = [
    ("Missing CustomerID", "CustomerID IS NULL"),
    ("Missing Description", "Description IS NULL"),
    ("Exact duplicate rows", None),
    ("Cancelled transaction rows", _CANCELLED),
    ("Negative quantity rows", "Quantity < 0"),
    ("Zero quantity rows", "Quantity = 0"),
    ("Negative UnitPrice rows", "UnitPrice < 0"),
    ("Zero UnitPrice rows", "UnitPrice = 0"),
]

_ISSUE_ROWS = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS IssueOrder, '{label}' AS Issue, "
    + (
        "((SELECT count(*) FROM raw) - (SELECT count(*) FROM dedup))::BIGINT AS Count"
        if rule is None
        else f"(SELECT count(*) FROM raw WHERE {rule})::BIGINT AS Count"
    )
    for i, (label, rule) in enumerate(_ISSUES)
)

QUALITY_SUMMARY_SQL = with_tiers(f"SELECT Issue, Count FROM ({_ISSUE_ROWS})")
QUALITY_AUDIT_SQL = with_tiers(f"SELECT IssueOrder::BIGINT AS IssueOrder, Issue, Count FROM ({_ISSUE_ROWS})")

CANCELLED_ROWS_SQL = with_tiers(f"SELECT {_COLS} FROM raw WHERE {_CANCELLED}")

CANCELLED_INVOICE_COUNT_SQL = with_tiers(
    f"SELECT count(DISTINCT InvoiceNo)::BIGINT AS CancelledInvoices FROM raw WHERE {_CANCELLED}"
)


def _profile_sql(column: str) -> str:
    stats = [
        ("count", f"count({column})::DOUBLE"),
        ("mean", f"avg({column})"),
        ("std", f"CASE WHEN count({column}) >= 2 THEN stddev_samp({column}) END"),
        ("min", f"min({column})"),
        ("1%", f"quantile_cont({column}, 0.01)"),
        ("25%", f"quantile_cont({column}, 0.25)"),
        ("50%", f"quantile_cont({column}, 0.5)"),
        ("75%", f"quantile_cont({column}, 0.75)"),
        ("95%", f"quantile_cont({column}, 0.95)"),
        ("99%", f"quantile_cont({column}, 0.99)"),
        ("max", f"max({column})"),
    ]
    return with_tiers(
        "\nUNION ALL\n".join(f"SELECT '{s}' AS Statistic, ({e})::DOUBLE AS {column} FROM raw" for s, e in stats)
    )


QUANTITY_STATISTICS_SQL = _profile_sql("Quantity")
PRICE_STATISTICS_SQL = _profile_sql("UnitPrice")


def _outliers_sql(column: str) -> str:
    return with_tiers(f"""
SELECT Q1, Q3, Q3 - Q1 AS IQR, Q1 - 1.5 * (Q3 - Q1) AS LowerLimit, Q3 + 1.5 * (Q3 - Q1) AS UpperLimit,
       (SELECT count(*) FROM raw WHERE {column} < Q1 - 1.5 * (Q3 - Q1) OR {column} > Q3 + 1.5 * (Q3 - Q1))::BIGINT
         AS OutlierCount
FROM (SELECT quantile_cont({column}, 0.25) AS Q1, quantile_cont({column}, 0.75) AS Q3 FROM raw)
""")


QUANTITY_OUTLIERS_SQL = _outliers_sql("Quantity")
PRICE_OUTLIERS_SQL = _outliers_sql("UnitPrice")

FILE_LOAD_SUMMARY_SQL = """
SELECT source_file, min(extracted_at) AS extracted_at, sum(n)::BIGINT AS Lines,
       count(*)::BIGINT AS SheetRows, max(n)::BIGINT AS Loads,
       min(f) AS FirstInvoiceDate, max(l) AS LastInvoiceDate, sum(late)::BIGINT AS LateLines
FROM (SELECT source_file, sheet_row, count(*) AS n, min(extracted_at) AS extracted_at,
             min(InvoiceDate) AS f, max(InvoiceDate) AS l,
             count(*) FILTER (WHERE InvoiceDate < extracted_at - INTERVAL 7 DAY) AS late
      FROM invoice_lines GROUP BY source_file, sheet_row)
GROUP BY source_file
"""
