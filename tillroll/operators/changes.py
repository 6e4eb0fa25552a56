"""How monthly figures change: from month to month by kind of customer, and as late invoices arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month
from tillroll.functions.storage import reliable_checkpoint
from tillroll.functions.text import is_cancelled, nan_to_null, normalize_id
from tillroll.operators.cleaning import NUMERIC_COLUMNS, is_sale
from tillroll.sources.transactions import TRANSACTION_NAMES, transactions_scan

KINDS = ["New", "Returning", "Growth", "Shrinking", "Lost"]


def _month(timestamp: str) -> F.Column:
    return F.trunc(F.to_date(timestamp), "month")


def revenue_bridge(customer_lines: DataFrame) -> DataFrame:
    """Per month after the first: the revenue of the month before, what each kind of customer
    added or took away, and the revenue that this comes to."""
    monthly = reliable_checkpoint(customer_lines.groupBy("CustomerID", _month("InvoiceDate").alias("Month")).agg(F.sum("Revenue").alias("Now")))
    own = Window.partitionBy("CustomerID").orderBy("Month")
    following = F.add_months("Month", 1)
    placed = monthly.select(
        "Month", "Now", F.lag("Month").over(own).alias("LastMonth"), F.lag("Now").over(own).alias("LastNow"),
        F.coalesce(F.lead("Month").over(own) == following, F.lit(False)).alias("Stays"),
    )
    stayed = F.add_months("LastMonth", 1) == F.col("Month")
    kind = F.when(F.col("LastMonth").isNull(), "New").when(~stayed, "Returning").when(F.col("Now") >= F.col("LastNow"), "Growth").otherwise("Shrinking")
    before = F.when(stayed, F.col("LastNow")).otherwise(0.0)
    bought = F.struct(F.col("Month"), kind.alias("Kind"), before.alias("Before"), F.col("Now"))
    lost = F.struct(following.alias("Month"), F.lit("Lost").alias("Kind"), F.col("Now").alias("Before"), F.lit(0.0).alias("Now"))
    changes = placed.select(F.inline(F.when(F.col("Stays"), F.array(bought)).otherwise(F.array(bought, lost))))
    sums = changes.groupBy("Month").agg(
        F.sum("Before").alias("PreviousRevenue"),
        *[F.sum(F.when(F.col("Kind") == k, F.col("Now") - F.col("Before"))).alias(f"{k}Revenue") for k in KINDS],
        F.sum("Now").alias("Revenue"),
    )
    span = monthly.agg(F.min("Month").alias("First"), F.max("Month").alias("Last"))
    months = span.select("First", F.explode(F.expr("sequence(First, Last, interval 1 month)")).alias("Month")).where("Month > First")
    figures = ["PreviousRevenue", *[f"{k}Revenue" for k in KINDS], "Revenue"]
    return months.join(sums, "Month", "left").select(
        invoice_month("Month").alias("InvoiceMonth"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in figures]
    )


def sales_restatements(lines: DataFrame) -> DataFrame:
    """Revenue and orders of each month as they were known at the end of every month since.

    ``lines`` is the table as delivered, with ``extracted_at``. A line is known from its first
    delivery on; a file that is loaded again changes nothing."""
    scanned = transactions_scan(lines, keep=["extracted_at"])
    loaded = scanned.select(*[nan_to_null(c).alias(c) if c in NUMERIC_COLUMNS else F.col(c) for c in scanned.columns])
    known = loaded.groupBy(*TRANSACTION_NAMES).agg(F.min("extracted_at").alias("Known"), F.max("extracted_at").alias("Latest"))
    clean = known.withColumn("IsCancelled", is_cancelled("InvoiceNo")).withColumn("InvoiceNo", normalize_id("InvoiceNo"))
    # Lines that are no sales only tell how far deliveries go: they fall into one group without a month.
    orders = clean.groupBy(
        F.when(is_sale(), _month("InvoiceDate")).alias("Month"), F.when(is_sale(), F.col("InvoiceNo")).alias("InvoiceNo"),
        F.when(is_sale(), _month("Known")).alias("Known"),
    ).agg(F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("Revenue"), F.max("Latest").alias("Latest"))
    first = F.row_number().over(Window.partitionBy("Month", "InvoiceNo").orderBy("Known")) == 1
    arrived = reliable_checkpoint(
        orders.withColumn("First", first).groupBy("Month", "Known")
        .agg(F.sum("Revenue").alias("Revenue"), F.count_if("First").alias("Orders"), F.max("Latest").alias("Latest"))
    )
    end = F.lit(arrived.agg(F.max(_month("Latest"))).first()[0]).cast("date")
    month = Window.partitionBy("Month")
    so_far = month.orderBy("Known")
    until = F.coalesce(F.add_months(F.lead("Known").over(so_far), -1), end)
    stated = arrived.where("Month is not null").select(
        "Month", "Known", until.alias("Until"), F.sum("Revenue").over(so_far).alias("Revenue"), F.sum("Orders").over(so_far).alias("Orders"),
        F.sum("Revenue").over(month).alias("Final"),
    )
    return stated.withColumn("AsOf", F.explode(F.expr("sequence(Known, Until, interval 1 month)"))).select(
        invoice_month("Month").alias("InvoiceMonth"), invoice_month("AsOf").alias("AsOfMonth"), "Revenue", "Orders",
        (100 * F.col("Revenue") / F.col("Final")).alias("RevenuePct"),
    )
