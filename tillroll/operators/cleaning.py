"""From raw invoice lines to the three cleaning tiers.

raw ──> deduplicate ──> clean (ids stripped, IsCancelled)
                         └─> sales (completed, with Revenue)
                               └─> customer lines (identified customers only)

Deduplication runs on the values as loaded, before stripping, so ' 1001' and
'1001' stay two lines. It is one aggregation keyed by all eight columns; the
partial aggregation on the map side collapses repeated copies before the
shuffle, so even a group of copies holding a large share of the table costs no
more than one row per task. Long blocks of a file are dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.slices import in_slices
from tillroll.functions.text import is_cancelled, nan_to_null, normalize_id
from tillroll.sources.transactions import LINE_POSITION, TRANSACTION_NAMES, transactions_scan

NUMERIC_COLUMNS = ["Quantity", "UnitPrice", "CustomerID"]

# Column holding a line's source position: (source_file, sheet_row) of its
# first copy. It orders lines wherever "first" matters.
FIRST_LINE = "FirstLine"

# Reasons a clean line is not a completed sale, in the order they are tested.
QUARANTINE_REASONS = [
    "cancelled",
    "missing date",
    "missing quantity",
    "non-positive quantity",
    "missing price",
    "non-positive price",
]


def raw_lines(df: DataFrame) -> DataFrame:
    """The eight transaction columns as loaded, NaN read as null.

    The line position (``source_file``, ``sheet_row``) is kept when present.
    """
    scanned = transactions_scan(df, keep=LINE_POSITION)
    return scanned.select(
        *[nan_to_null(c).alias(c) if c in NUMERIC_COLUMNS else F.col(c) for c in scanned.columns]
    )


def _position(df: DataFrame):
    if all(c in df.columns for c in LINE_POSITION):
        return F.struct(*[F.col(c) for c in LINE_POSITION])
    return F.lit(None).cast("struct<source_file:string,sheet_row:bigint>")


def deduplicate(raw: DataFrame) -> DataFrame:
    """One row per distinct eight-column combination, with ``Copies``.

    Nulls compare equal; values are untouched. ``FirstLine`` is the earliest
    source position among the copies.
    """
    return in_slices(raw, TRANSACTION_NAMES).groupBy(*TRANSACTION_NAMES).agg(
        F.count(F.lit(1)).alias("Copies"), F.min(_position(raw)).alias(FIRST_LINE)
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Deduplicated lines with stripped ids (null -> 'None') and IsCancelled.

    ``Copies`` (raw rows folded into the line) and ``FirstLine`` ride along so
    that raw-row counts and line order stay available without a second scan.
    """
    return clean_from_dedup(deduplicate(raw))


def clean_from_dedup(dedup: DataFrame) -> DataFrame:
    """The clean tier from an already deduplicated table."""
    return dedup.select(
        normalize_id("InvoiceNo").alias("InvoiceNo"),
        normalize_id("StockCode").alias("StockCode"),
        *TRANSACTION_NAMES[2:],
        is_cancelled("InvoiceNo").alias("IsCancelled"),
        "Copies",
        FIRST_LINE,
    )


CLEAN_COLUMNS = [*TRANSACTION_NAMES, "IsCancelled"]


def is_sale() -> F.Column:
    """A completed sale: not cancelled, positive quantity and price, dated."""
    return (
        ~F.col("IsCancelled")
        & (F.col("Quantity") > 0)
        & (F.col("UnitPrice") > 0)
        & F.col("InvoiceDate").isNotNull()
    )


def line_revenue(lines: DataFrame) -> DataFrame:
    """Revenue = Quantity x UnitPrice, unrounded."""
    return lines.withColumn("Revenue", F.col("Quantity") * F.col("UnitPrice"))


def sale_lines(clean: DataFrame) -> DataFrame:
    """Completed sale lines with Revenue; anonymous sales stay."""
    return line_revenue(clean.where(is_sale()))


def customer_id_text() -> F.Column:
    """The customer number as the text of its integer part ('19999')."""
    return F.col("CustomerID").try_cast("long").cast("string")


def customer_lines(sales: DataFrame) -> DataFrame:
    """Sale lines of identified customers, CustomerID as integer text."""
    return sales.where(F.col("CustomerID").isNotNull()).withColumn("CustomerID", customer_id_text())


def quarantine_reason() -> F.Column:
    """The first reason a clean line is not a completed sale, else null."""
    checks = [
        F.col("IsCancelled"),
        F.col("InvoiceDate").isNull(),
        F.col("Quantity").isNull(),
        F.col("Quantity") <= 0,
        F.col("UnitPrice").isNull(),
        F.col("UnitPrice") <= 0,
    ]
    reason = None
    for check, label in zip(checks, QUARANTINE_REASONS):
        reason = F.when(check, label) if reason is None else reason.when(check, label)
    return reason


def quarantined_lines(clean: DataFrame) -> DataFrame:
    """Clean lines that are not completed sales, with the first failing reason."""
    return clean.withColumn("Reason", quarantine_reason()).where(F.col("Reason").isNotNull())


def cleaning_funnel(clean: DataFrame) -> DataFrame:
    """One row: rows per tier, completed orders, customers and sale revenue.

    Lines are first summed up by invoice and customer; what is then counted
    apart is far smaller than the lines.
    """
    sale = is_sale()
    identified = sale & F.col("CustomerID").isNotNull()
    orders = clean.groupBy(
        F.when(sale, F.col("InvoiceNo")).alias("order"), F.when(identified, customer_id_text()).alias("customer")
    ).agg(
        F.sum("Copies").alias("RawRows"),
        F.count(F.lit(1)).alias("CleanRows"),
        F.count_if(sale).alias("SaleLines"),
        F.count_if(identified).alias("CustomerLines"),
        F.sum(F.when(sale, F.col("Quantity") * F.col("UnitPrice"))).alias("Revenue"),
    )
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("RawRows", "CleanRows", "SaleLines", "CustomerLines")]
    tiers = orders.agg(
        *counts, F.count_distinct("order").alias("CompletedOrders"), F.count_distinct("customer").alias("Customers"), F.sum("Revenue").alias("Revenue")
    )
    return tiers.select(
        "RawRows",
        "CleanRows",
        "SaleLines",
        "CustomerLines",
        "CompletedOrders",
        "Customers",
        F.coalesce("Revenue", F.lit(0.0)).alias("Revenue"),
    )


def description_conflicts(sales: DataFrame) -> DataFrame:
    """Products whose sale lines carry two or more distinct descriptions."""
    from tillroll.operators.sales import description_counts, most_frequent_description

    counts = description_counts(sales)
    return (
        counts.groupBy("StockCode")
        .agg(F.count(F.lit(1)).alias("Descriptions"), most_frequent_description().alias("ChosenDescription"))
        .where(F.col("Descriptions") >= 2)
    )


def invoice_country_conflicts(sales: DataFrame) -> DataFrame:
    """Completed orders whose lines name two or more distinct countries."""
    return (
        sales.groupBy("InvoiceNo")
        .agg(
            F.count_distinct("Country").alias("Countries"),
            F.count(F.lit(1)).alias("Lines"),
        )
        .where(F.col("Countries") >= 2)
    )
