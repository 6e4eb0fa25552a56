"""Units of each product to expect in the coming weeks.

The forecast is the median of the product's last eight weeks. Most products sell in few weeks and
now and then in bulk; a mean would follow each bulk order for weeks, while the median has the least
absolute error. A product that is younger than eight weeks is judged by the weeks since its first sale.

What is learned of a product is therefore no more than its last weeks. It is kept as a table,
from which later weeks are forecast and which takes in each new week without the older lines.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS = 8  # that a forecast looks back, and that are tested


def daily_units(sales: DataFrame) -> DataFrame:
    """Units sold per product and day."""
    return sales.groupBy("StockCode", F.to_date("InvoiceDate").alias("Day")).agg(F.sum("Quantity").alias("Units"))


def expected_units(recent: Column) -> Column:
    """Median of the units of recent weeks; 0 if there are none."""
    ordered, n = F.sort_array(recent), F.size(recent)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    return F.when(n > 0, middle / 2).otherwise(0.0)


def weekly_history(daily: DataFrame, last_day: datetime.date) -> DataFrame:
    """Per product the units of the last sixteen weeks, the latest first, as ``Units``.

    Weeks are seven days, the latest ends on ``last_day``. Weeks without sales have 0, those before
    the product's first sale are left out."""
    weekly = daily.groupBy("StockCode", F.floor(F.datediff(F.lit(last_day), "Day") / 7).cast("int").alias("Age")).agg(F.sum("Units").alias("Units"))
    held = F.collect_list(F.when(F.col("Age") < 2 * WEEKS, F.struct("Age", "Units")))  # nulls are not collected
    products = weekly.groupBy("StockCode").agg(F.map_from_entries(held).alias("ByAge"), F.max("Age").alias("Oldest"))
    ages = F.sequence(F.lit(0), F.least(F.col("Oldest"), F.lit(2 * WEEKS - 1)))
    return products.select("StockCode", F.transform(ages, lambda age: F.coalesce(F.col("ByAge")[age], F.lit(0.0))).alias("Units"))


def learned(history: DataFrame, last_day: datetime.date) -> DataFrame:
    """What later forecasts need: each product's last eight weeks and the day on which they end."""
    return history.select("StockCode", F.lit(last_day).alias("LastDay"), F.slice("Units", 1, WEEKS).alias("Recent"))


def take_in(known: DataFrame, daily: DataFrame) -> DataFrame:
    """``known`` moved on by one week, with the units sold in the seven days after it.

    Days outside that week are ignored. Products without sales get a week of 0, new ones begin with it."""
    last_day = F.lit(known.agg(F.max("LastDay")).first()[0]).cast("date")
    fresh = daily.where(F.datediff("Day", last_day).between(1, 7)).groupBy("StockCode").agg(F.sum("Units").alias("Units"))
    week = F.array(F.coalesce("Units", F.lit(0.0)))
    recent = F.slice(F.concat(week, F.coalesce("Recent", F.array().cast("array<double>"))), 1, WEEKS)
    return known.drop("LastDay").join(fresh, "StockCode", "full").select("StockCode", F.date_add(last_day, 7).alias("LastDay"), recent.alias("Recent"))


def coming_weeks(known: DataFrame, weeks: int = 4) -> DataFrame:
    """The forecast of each product for the weeks after what is known."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))
    return known.withColumn("Ahead", ahead).select(
        "StockCode", F.date_add("LastDay", 7 * F.col("Ahead") + 1).alias("WeekStart"),
        F.lit(None).cast("double").alias("ActualUnits"), expected_units(F.col("Recent")).alias("ForecastUnits"),
    )


def tested_weeks(history: DataFrame, last_day: datetime.date) -> DataFrame:
    """The last eight weeks of each product beside forecasts that know only the weeks before."""
    past = history.withColumn("Age", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
    return past.select(
        "StockCode", F.date_sub(F.lit(last_day), 7 * F.col("Age") + 6).alias("WeekStart"),
        F.coalesce(F.get("Units", F.col("Age")), F.lit(0.0)).alias("ActualUnits"),
        expected_units(F.slice("Units", F.col("Age") + 2, WEEKS)).alias("ForecastUnits"),
    )
