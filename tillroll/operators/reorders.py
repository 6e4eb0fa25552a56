"""When customers will need products again that they buy regularly."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import MISSING_ID

FEWEST_DAYS = 3


def reorder_dates(customer_lines: DataFrame, today: datetime.date | None) -> DataFrame:
    """Per customer and product bought on three or more days: the day it is due again and the usual quantity.

    Several orders on one day count as one purchase. The usual gap and quantity are medians, so one
    long holiday or bulk order hardly moves them. ``OverdueDays`` counts from the due day to ``today``.
    """
    own = Window.partitionBy("CustomerID", "StockCode").orderBy("Day")
    days = (
        customer_lines.where(~F.col("StockCode").isin("", MISSING_ID))
        .groupBy("CustomerID", "StockCode", F.to_date("InvoiceDate").alias("Day"))
        .agg(F.sum("Quantity").alias("Units"))
        .withColumn("Gap", F.date_diff("Day", F.lag("Day").over(own)))
    )
    usual = days.groupBy("CustomerID", "StockCode").agg(
        F.count(F.lit(1)).alias("PurchaseDays"),
        F.max("Day").alias("LastPurchaseDay"),
        F.median("Gap").alias("UsualGapDays"),
        F.median("Units").alias("UsualQuantity"),
    ).where(F.col("PurchaseDays") >= FEWEST_DAYS)
    due = F.date_add("LastPurchaseDay", F.floor(F.col("UsualGapDays") + 0.5).cast("int"))
    return usual.withColumn("DueDay", due).withColumn("OverdueDays", F.date_diff(F.lit(today).cast("date"), "DueDay").cast("long"))
