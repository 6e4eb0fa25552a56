"""Audit of the raw lines before cleaning.

Counts over raw rows are taken from the deduplicated table weighted by
``Copies``: a rule that depends only on the eight columns holds for every copy
of a line, so one shuffle (the deduplication) answers the duplicate count and
all the per-rule counts together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.quantiles import exact_percentiles
from tillroll.functions.text import is_cancelled
from tillroll.sources.transactions import TRANSACTION_NAMES

# Issue labels of the quality summary, in report order.
QUALITY_ISSUES = [
    "Missing CustomerID",
    "Missing Description",
    "Exact duplicate rows",
    "Cancelled transaction rows",
    "Negative quantity rows",
    "Zero quantity rows",
    "Negative UnitPrice rows",
    "Zero UnitPrice rows",
]

# Statistic labels of a numeric profile, in report order, and the percentiles.
PROFILE_PERCENTILES = [0.01, 0.25, 0.5, 0.75, 0.95, 0.99]
PROFILE_STATISTICS = ["count", "mean", "std", "min", "1%", "25%", "50%", "75%", "95%", "99%", "max"]

# Fence multiplier of the interquartile outlier rule.
IQR_MULTIPLIER = 1.5


def _issue_rules() -> list:
    """Per-line tests of the issues, duplicates excluded (None marks its slot)."""
    return [
        F.col("CustomerID").isNull(),
        F.col("Description").isNull(),
        None,
        F.col("InvoiceNo").isNotNull() & is_cancelled("InvoiceNo"),
        F.col("Quantity") < 0,
        F.col("Quantity") == 0,
        F.col("UnitPrice") < 0,
        F.col("UnitPrice") == 0,
    ]


def _weighted(rule) -> F.Column:
    return F.coalesce(F.sum(F.when(rule, F.col("Copies"))), F.lit(0)).cast("long")


def quality_summary(dedup: DataFrame) -> DataFrame:
    """Eight overlapping issue counts over raw rows (IssueOrder, Issue, Count)."""
    aggs = []
    for i, rule in enumerate(_issue_rules()):
        if rule is None:
            value = F.coalesce(F.sum(F.col("Copies") - 1), F.lit(0)).cast("long")
        else:
            value = _weighted(rule)
        aggs.append(value.alias(f"c{i}"))
    counts = dedup.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(i + 1).cast("long").alias("IssueOrder"), F.lit(label).alias("Issue"), F.col(f"c{i}").alias("Count"))
            for i, label in enumerate(QUALITY_ISSUES)
        ]
    )
    return counts.select(F.inline(pairs))


def missing_summary(raw: DataFrame) -> DataFrame:
    """Missing count and percentage per transaction column, in one pass over the raw rows."""
    missing = [F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(TRANSACTION_NAMES)]
    counts = raw.agg(F.count("*").alias("_rows"), *missing)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("Variable"), F.col(f"m{i}").alias("MissingValues"))
            for i, c in enumerate(TRANSACTION_NAMES)
        ]
    )
    exploded = counts.select("_rows", F.inline(rows))
    pct = F.when(F.col("_rows") > 0, F.col("MissingValues") * 100.0 / F.col("_rows"))
    return exploded.select("Variable", "MissingValues", pct.cast("double").alias("MissingPercentage"))


def duplicate_summary(dedup: DataFrame) -> DataFrame:
    """Raw rows beyond the first of each identical group, and their share."""
    counts = dedup.agg(
        F.coalesce(F.sum(F.col("Copies") - 1), F.lit(0)).cast("long").alias("DuplicateRows"),
        F.coalesce(F.sum("Copies"), F.lit(0)).cast("long").alias("_rows"),
    )
    pct = F.when(F.col("_rows") > 0, F.col("DuplicateRows") * 100.0 / F.col("_rows"))
    return counts.select("DuplicateRows", pct.cast("double").alias("DuplicatePercentage"))


def duplicate_groups(dedup: DataFrame) -> DataFrame:
    """Each eight-column combination found on two or more raw rows."""
    return dedup.where(F.col("Copies") >= 2).select(*TRANSACTION_NAMES, "Copies")


def cancelled_rows(raw: DataFrame) -> DataFrame:
    """Raw rows of cancelled invoices, repeats and padding kept."""
    return raw.where(F.col("InvoiceNo").isNotNull() & is_cancelled("InvoiceNo")).select(*TRANSACTION_NAMES)


def cancelled_invoice_count(raw: DataFrame) -> DataFrame:
    """Distinct unstripped invoice numbers among cancelled raw rows."""
    return cancelled_rows(raw).agg(F.count_distinct("InvoiceNo").alias("CancelledInvoices"))


def numeric_profile(raw: DataFrame, column: str) -> DataFrame:
    """count, mean, sample std, min, six exact percentiles and max of a column.

    The moments are one aggregation; the percentiles come from the distributed
    exact percentile job. Eleven rows (Statistic, <column>) are returned.
    """
    spark: SparkSession = raw.sparkSession
    v = F.col(column)
    m = raw.where(v.isNotNull()).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
    ).collect()[0]
    n = int(m["n"])
    pct = exact_percentiles(raw, column, PROFILE_PERCENTILES) if n else {}
    std = m["std"] if n >= 2 else None
    values = [float(n), m["mean"], std, m["min"]]
    values += [pct.get((None, p)) for p in PROFILE_PERCENTILES]
    values.append(m["max"])
    rows = [(label, None if x is None else float(x)) for label, x in zip(PROFILE_STATISTICS, values)]
    schema = T.StructType([T.StructField("Statistic", T.StringType()), T.StructField(column, T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def iqr_outliers(raw: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Quartiles, fences at ``multiplier`` IQR and the count of rows outside."""
    spark: SparkSession = raw.sparkSession
    pct = exact_percentiles(raw, column, [0.25, 0.75])
    q1, q3 = pct.get((None, 0.25)), pct.get((None, 0.75))
    schema = T.StructType(
        [T.StructField(c, T.DoubleType()) for c in ["Q1", "Q3", "IQR", "LowerLimit", "UpperLimit"]]
        + [T.StructField("OutlierCount", T.LongType())]
    )
    if q1 is None:
        return spark.createDataFrame([(None, None, None, None, None, 0)], schema)
    iqr = q3 - q1
    lower, upper = q1 - multiplier * iqr, q3 + multiplier * iqr
    v = F.col(column)
    outside = raw.agg(F.count_if((v < lower) | (v > upper)).alias("OutlierCount"))
    return outside.select(
        F.lit(q1).alias("Q1"), F.lit(q3).alias("Q3"), F.lit(iqr).alias("IQR"),
        F.lit(lower).alias("LowerLimit"), F.lit(upper).alias("UpperLimit"),
        F.col("OutlierCount").cast("long").alias("OutlierCount"),
    )


def file_load_summary(lines: DataFrame, late_days: int = 7) -> DataFrame:
    """Per extract file: rows, distinct sheet rows, loads, date range, late lines.

    Two aggregations: per (file, sheet row) and then per file, so a file loaded
    twice shows 2 as its largest number of rows sharing one sheet row.
    """
    late = F.col("InvoiceDate") < F.timestamp_add("DAY", F.lit(-late_days), F.col("extracted_at"))
    per_row = lines.groupBy("source_file", "sheet_row").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("extracted_at").alias("extracted_at"),
        F.min("InvoiceDate").alias("first"),
        F.max("InvoiceDate").alias("last"),
        F.count_if(late).alias("late"),
    )
    return per_row.groupBy("source_file").agg(
        F.min("extracted_at").alias("extracted_at"),
        F.sum("n").cast("long").alias("Lines"),
        F.count("sheet_row").alias("SheetRows"),
        F.max("n").cast("long").alias("Loads"),
        F.min("first").alias("FirstInvoiceDate"),
        F.max("last").alias("LastInvoiceDate"),
        F.sum("late").cast("long").alias("LateLines"),
    )


def normalized_ids(raw: DataFrame, columns: Sequence[str] = ("InvoiceNo", "StockCode")) -> DataFrame:
    """Each distinct raw value of the id columns with its normalised text."""
    from tillroll.functions.text import normalize_id

    parts = [
        raw.select(F.col(c).alias("RawValue")).distinct().select(
            F.lit(c).alias("ColumnName"), "RawValue", normalize_id("RawValue").alias("Normalized")
        )
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cancellation_flags(raw: DataFrame) -> DataFrame:
    """Each distinct raw invoice number with its cancellation flag."""
    return raw.select("InvoiceNo").distinct().select("InvoiceNo", is_cancelled("InvoiceNo").alias("IsCancelled"))
