"""Customer counts of any period from small daily summaries.

A summary is a HyperLogLog sketch of the customers of one country and day. Sketches merge without
counting anyone twice, so a period is answered from its days, without the lines. Repeated lines
change nothing, which is why the lines need no de-duplication.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^15 registers: a standard error of about 0.6 percent, at most 32 KB a sketch. Small sets take less and are exact.
PRECISION = 15


def daily_sketches(customer_lines: DataFrame) -> DataFrame:
    """One sketch per country and day with customer lines; lines without a country are left out."""
    placed = customer_lines.where(F.col("Country").isNotNull())
    return placed.groupBy("Country", F.to_date("InvoiceDate").alias("Day")).agg(F.hll_sketch_agg("CustomerID", PRECISION).alias("Sketch"))


def merge_sketches(*tables: DataFrame) -> DataFrame:
    """One table of daily sketches from several, such as those of two deliveries."""
    together = tables[0]
    for other in tables[1:]:
        together = together.unionByName(other)
    return together.groupBy("Country", "Day").agg(F.hll_union_agg("Sketch").alias("Sketch"))


def customers_between(
    sketches: DataFrame, first: datetime.date, last: datetime.date, countries: Iterable[str] | None = None
) -> DataFrame:
    """One row: about how many different customers bought from ``first`` to ``last``, in all or in the given countries."""
    wanted = sketches.where(F.col("Day").between(F.lit(first), F.lit(last)))
    if countries is not None:
        wanted = wanted.where(F.col("Country").isin(list(countries)))
    return wanted.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("Sketch")), F.lit(0)).cast("long").alias("Customers"))


def customer_counts(sketches: DataFrame, days: int = 90) -> DataFrame:
    """Per country and day: customers of that day, and of the ``days`` days that end with it."""
    recent = Window.partitionBy("Country").orderBy(F.unix_date("Day")).rangeBetween(1 - days, 0)
    return sketches.select(
        "Country", "Day", F.hll_sketch_estimate("Sketch").alias("Customers"),
        F.hll_sketch_estimate(F.hll_union_agg("Sketch").over(recent)).alias(f"Customers{days}"),
    )
