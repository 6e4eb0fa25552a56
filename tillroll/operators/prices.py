"""What each product cost, and from when to when.

Lines are summed up by product, day and price before anything is compared in order, so that the
window of a product holds at most one row per calendar day, however many lines the product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_prices(sales: DataFrame) -> DataFrame:
    """Per product and sale day: its most frequent price (the lowest if tied), and since when that applied.

    ``ValidFrom`` is the first of the successive sale days with the same price."""
    counted = sales.groupBy("StockCode", F.to_date("InvoiceDate").alias("Day"), "UnitPrice").agg(
        F.count(F.lit(1)).alias("PriceLines"), F.sum("Revenue").alias("PriceRevenue")
    )
    usual = F.max(F.struct("PriceLines", (-F.col("UnitPrice")).alias("Negative")))
    daily = counted.groupBy("StockCode", "Day").agg(
        usual.alias("usual"), F.sum("PriceLines").alias("Lines"), F.sum("PriceRevenue").alias("Revenue")
    ).withColumn("UnitPrice", -F.col("usual.Negative"))
    days = Window.partitionBy("StockCode").orderBy("Day")
    starts = F.when(F.lag("UnitPrice").over(days).eqNullSafe(F.col("UnitPrice")), None).otherwise(F.col("Day"))
    return daily.withColumn("Start", starts).select(
        "StockCode", "Day", "UnitPrice", F.last("Start", ignorenulls=True).over(days).alias("ValidFrom"),
        "Lines", "Revenue", (F.col("Lines") - F.col("usual.PriceLines")).alias("OtherPriceLines"),
    )


def price_periods(daily: DataFrame) -> DataFrame:
    """One row per product and run of days with one price, without gaps; the last has no end."""
    periods = daily.groupBy("StockCode", "ValidFrom").agg(
        F.first("UnitPrice").alias("UnitPrice"), *[F.sum(c).alias(c) for c in ("Lines", "Revenue", "OtherPriceLines")]
    )
    following = F.lead("ValidFrom").over(Window.partitionBy("StockCode").orderBy("ValidFrom"))
    return periods.withColumn("ValidTo", F.date_sub(following, 1)).select(
        "StockCode", "ValidFrom", "ValidTo", "UnitPrice", "Lines", "Revenue", "OtherPriceLines"
    )


def with_period_price(sales: DataFrame, daily: DataFrame) -> DataFrame:
    """Sale lines with the price of their period and its first day.

    Every sale line has its day in ``daily``, so an equality join does, where a join by the
    periods' borders would compare each line with all periods of its product."""
    prices = daily.select("StockCode", "Day", F.col("UnitPrice").alias("PeriodPrice"), "ValidFrom")
    return sales.withColumn("Day", F.to_date("InvoiceDate")).join(prices, ["StockCode", "Day"]).drop("Day")
