"""Customer-level features and customer analyses over customer lines.

Customer lines are completed sale lines of identified customers (CustomerID as
integer text). One trade account may hold a large share of all lines, so every
analysis here aggregates lines per customer (or per customer and month) first;
later steps then work on at most one row per customer and month.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import add_one_day, invoice_month, whole_days
from tillroll.functions.ranking import with_global_rank
from tillroll.functions.storage import reliable_checkpoint

FEATURE_COLUMNS = [
    "CustomerID",
    "RecencyDays",
    "FrequencyOrders",
    "MonetaryRevenue",
    "ProductDiversity",
    "TotalQuantity",
    "AverageOrderValue",
    "CustomerTenureDays",
    "FirstPurchaseDate",
    "LastPurchaseDate",
]


def recency_anchor(customer_lines: DataFrame) -> DataFrame:
    """One row: the latest identified-customer sale plus one day."""
    return customer_lines.agg(add_one_day(F.max("InvoiceDate")).alias("Anchor"))


def customer_totals(customer_lines: DataFrame) -> DataFrame:
    """Per customer: purchase dates, distinct orders and products, sums."""
    return customer_lines.groupBy("CustomerID").agg(
        F.min("InvoiceDate").alias("FirstPurchaseDate"),
        F.max("InvoiceDate").alias("LastPurchaseDate"),
        F.count_distinct("InvoiceNo").alias("FrequencyOrders"),
        F.sum("Revenue").alias("MonetaryRevenue"),
        F.count_distinct("StockCode").alias("ProductDiversity"),
        F.sum("Quantity").alias("TotalQuantity"),
    )


def features_from_totals(totals: DataFrame, anchor) -> DataFrame:
    """Recency, tenure and average order value from per-customer totals.

    ``anchor`` is a timestamp value or column; recency is the whole days from
    the last purchase to it, at least 1.
    """
    anchor_col = anchor if isinstance(anchor, F.Column) else F.lit(anchor).cast("timestamp_ntz")
    return totals.select(
        "CustomerID",
        F.greatest(F.lit(1).cast("long"), whole_days("LastPurchaseDate", anchor_col)).alias("RecencyDays"),
        F.col("FrequencyOrders").cast("long").alias("FrequencyOrders"),
        "MonetaryRevenue",
        F.col("ProductDiversity").cast("long").alias("ProductDiversity"),
        "TotalQuantity",
        (F.col("MonetaryRevenue") / F.col("FrequencyOrders")).alias("AverageOrderValue"),
        whole_days("FirstPurchaseDate", "LastPurchaseDate").alias("CustomerTenureDays"),
        "FirstPurchaseDate",
        "LastPurchaseDate",
    )


def customer_features(customer_lines: DataFrame) -> DataFrame:
    """Recency, frequency, monetary value, diversity and tenure per customer.

    The anchor is the latest purchase among the customers' totals plus a day; it
    is read as one scalar, which keeps the plan free of a one-row join. The totals
    are checkpointed first, so that the lines are read only once.
    """
    totals = reliable_checkpoint(customer_totals(customer_lines))
    latest = totals.agg(F.max("LastPurchaseDate").alias("m")).collect()[0]["m"]
    if latest is None:
        return features_from_totals(totals, F.lit(None).cast("timestamp_ntz"))
    return features_from_totals(totals, latest + datetime.timedelta(days=1))


def features_as_of(customer_lines: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Customer features of a snapshot taken at ``cutoff``.

    Only lines strictly before the cutoff count, and recency runs to the cutoff
    itself, so the result is what :func:`customer_features` would have shown
    at that moment. Customers without a purchase before it have no row.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    earlier = customer_lines.where(F.col("InvoiceDate") < at)
    return features_from_totals(customer_totals(earlier), at)


def revenue_rank(features: DataFrame) -> DataFrame:
    """Customers ranked 1..n by MonetaryRevenue descending, then CustomerID."""
    return with_global_rank(
        features, [F.col("MonetaryRevenue").desc(), F.col("CustomerID").asc()], "RevenueRank"
    )


def revenue_concentration(features: DataFrame, buckets: int = 10) -> DataFrame:
    """Revenue by spending decile (largest spenders first) with cumulative shares."""
    ranked = revenue_rank(features)
    n = ranked.count()
    decile = F.ceil(F.col("RevenueRank") * buckets / F.lit(n)).cast("long")
    per = ranked.groupBy(decile.alias("Decile")).agg(
        F.count(F.lit(1)).alias("Customers"), F.sum("MonetaryRevenue").alias("Revenue")
    )
    # At most ``buckets`` rows: a single-partition window is bounded here.
    upto = Window.orderBy("Decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return per.select(
        "Decile",
        "Customers",
        "Revenue",
        (F.sum("Customers").over(upto) * 100.0 / F.sum("Customers").over(total)).alias("CumulativeCustomerPct"),
        (F.sum("Revenue").over(upto) * 100.0 / F.sum("Revenue").over(total)).alias("CumulativeRevenuePct"),
    )


def customer_months(customer_lines: DataFrame) -> DataFrame:
    """Revenue per (customer, month): at most one row per customer and month."""
    return customer_lines.groupBy("CustomerID", invoice_month("InvoiceDate").alias("ActiveMonth")).agg(
        F.sum("Revenue").alias("Revenue")
    )


def customer_cohorts(customer_lines: DataFrame) -> DataFrame:
    """Active customers and revenue per first-purchase month and active month."""
    months = customer_months(customer_lines)
    # Per customer the window sees one row per active month only.
    cohort = F.min("ActiveMonth").over(Window.partitionBy("CustomerID"))
    tagged = months.withColumn("CohortMonth", cohort)
    return tagged.groupBy("CohortMonth", "ActiveMonth").agg(
        F.count(F.lit(1)).alias("Customers"), F.sum("Revenue").alias("Revenue")
    )


def customer_retention(customer_lines: DataFrame) -> DataFrame:
    """Month-over-month retention of identified customers.

    For every month with active customers before the latest one: those customers,
    how many of them buy again in the next calendar month, and that share in
    percent. The latest month has no observed next month and gets no row.
    Lines are reduced to one row per (customer, month) first and read once; the
    next active month of each customer comes from a window per customer, which
    holds at most one row per calendar month however many lines it has.
    """
    active = customer_lines.select(
        "CustomerID", F.trunc(F.col("InvoiceDate").cast("date"), "month").alias("Month")
    ).distinct()
    following = F.lead("Month").over(Window.partitionBy("CustomerID").orderBy("Month"))
    flagged = active.withColumn("Again", following == F.add_months("Month", 1))
    per = flagged.groupBy("Month").agg(
        F.count(F.lit(1)).alias("ActiveCustomers"), F.count_if("Again").alias("RetainedCustomers")
    )
    # One row per month: the whole-table window covers the months only.
    latest = F.max("Month").over(Window.partitionBy())
    return per.withColumn("_latest", latest).where(F.col("Month") < F.col("_latest")).select(
        F.date_format("Month", "yyyy-MM").alias("Month"),
        F.date_format(F.add_months("Month", 1), "yyyy-MM").alias("NextMonth"),
        "ActiveCustomers",
        "RetainedCustomers",
        (F.col("RetainedCustomers") * 100.0 / F.col("ActiveCustomers")).alias("RetentionPct"),
    )
