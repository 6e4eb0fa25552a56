"""Named jobs over time: prices, changes of revenue, late invoices, customers per period and demand."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint
from tillroll.functions.text import is_cancelled
from tillroll.operators import changes, demand, prices, reorders, sketches
from tillroll.operators.cleaning import customer_lines, sale_lines
from tillroll.plans.common import job_dir, lines_table, load_raw, load_tiers, strip_sql, with_tiers
from tillroll.sources.export import write_and_reload, write_parquet


def price_periods(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From when to when each price of a product applied, and what was sold at it.

    Also writes every sale line with the price of its period, as ``priced_lines``."""
    base = job_dir(spark, "price_periods", out_dir, tables_dir)
    sales = reliable_checkpoint(load_tiers(spark, tables_dir).sales.drop("IsCancelled", "Copies", "FirstLine"))
    daily = write_and_reload(prices.daily_prices(sales), f"{base}/daily_prices")
    write_parquet(prices.with_period_price(sales, daily), f"{base}/priced_lines")
    return prices.price_periods(daily)


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in revenue by new, returning, growing, shrinking and lost customers."""
    return changes.revenue_bridge(load_tiers(spark, tables_dir).customers)


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue and orders as they were known at the end of every month since."""
    return changes.sales_restatements(lines_table(spark, tables_dir))


def customer_sketches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Different customers per country on each day and in the 90 days that end with it.

    Writes a small summary per country and day, ``daily_sketches``, and counts from these alone;
    ``sketches.customers_between`` answers any other period from the same table."""
    lines = load_raw(spark, tables_dir).withColumn("IsCancelled", is_cancelled("InvoiceNo"))
    base = job_dir(spark, "customer_sketches", out_dir, tables_dir)
    return sketches.customer_counts(write_and_reload(sketches.daily_sketches(customer_lines(sale_lines(lines))), f"{base}/daily_sketches"))


def demand_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units of each product expected in the next four weeks, and a test over the last eight.

    Writes what was learned per product, ``learned``, for later forecasts."""
    daily = reliable_checkpoint(demand.daily_units(load_tiers(spark, tables_dir).sales))
    last_day = daily.agg(F.max("Day")).first()[0] or datetime.date(1970, 1, 1)
    history = demand.weekly_history(daily, last_day)
    known = write_and_reload(demand.learned(history, last_day), f"{job_dir(spark, 'demand_forecast', out_dir, tables_dir)}/learned")
    return demand.tested_weeks(history, last_day).union(demand.coming_weeks(known))


def reorder_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each customer will need a product again that it buys regularly, and how much of it."""
    lines = load_tiers(spark, tables_dir).customers
    latest = lines.agg(F.max("InvoiceDate")).first()[0]
    return reorders.reorder_dates(lines, latest and latest.date())


# --- expected results as DuckDB SQL, used by the tests -------------------------

PRICE_PERIODS_SQL = with_tiers("""
, usual AS (
  SELECT StockCode, CAST(InvoiceDate AS DATE) AS d, first(UnitPrice ORDER BY n DESC, UnitPrice) AS price
  FROM (SELECT StockCode, InvoiceDate::DATE AS InvoiceDate, UnitPrice, count(*) AS n FROM sales GROUP BY ALL) GROUP BY 1, 2
), borders AS (
  SELECT StockCode, d, price FROM usual
  QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY StockCode ORDER BY d)
), periods AS (
  SELECT StockCode, d AS ValidFrom, lead(d) OVER (PARTITION BY StockCode ORDER BY d) - 1 AS ValidTo, price FROM borders
)
SELECT p.StockCode, ValidFrom, ValidTo, price AS UnitPrice, count(*) AS Lines, sum(Revenue) AS Revenue,
       count(*) FILTER (UnitPrice <> price) AS OtherPriceLines
FROM periods p JOIN sales s ON s.StockCode = p.StockCode AND InvoiceDate::DATE BETWEEN ValidFrom AND coalesce(ValidTo, DATE '9999-12-31')
GROUP BY ALL
""")

REVENUE_BRIDGE_SQL = with_tiers("""
, monthly AS (
  SELECT CustomerID, date_trunc('month', InvoiceDate)::DATE AS m, sum(Revenue) AS r FROM cust GROUP BY 1, 2
), months AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM monthly
), pairs AS (
  SELECT months.m, c.began, coalesce(b.r, 0) AS b, coalesce(n.r, 0) AS r, b.r IS NOT NULL AS had, n.r IS NOT NULL AS has
  FROM months CROSS JOIN (SELECT CustomerID, min(m) AS began FROM monthly GROUP BY 1) c
  LEFT JOIN monthly b ON b.CustomerID = c.CustomerID AND b.m = months.m - INTERVAL 1 MONTH
  LEFT JOIN monthly n ON n.CustomerID = c.CustomerID AND n.m = months.m
)
SELECT strftime(m, '%Y-%m') AS InvoiceMonth, sum(b) AS PreviousRevenue,
       coalesce(sum(r) FILTER (has AND began = m), 0) AS NewRevenue,
       coalesce(sum(r) FILTER (has AND NOT had AND began < m), 0) AS ReturningRevenue,
       coalesce(sum(r - b) FILTER (has AND had AND r > b), 0) AS GrowthRevenue,
       coalesce(sum(r - b) FILTER (has AND had AND r < b), 0) AS ShrinkingRevenue,
       coalesce(sum(-b) FILTER (had AND NOT has), 0) AS LostRevenue, sum(r) AS Revenue
FROM pairs WHERE m > (SELECT min(m) FROM months) GROUP BY m
""")

SALES_RESTATEMENTS_SQL = with_tiers("""
, arrivals AS (
  SELECT InvoiceNo, StockCode, Description, CASE WHEN isnan(Quantity) THEN NULL ELSE Quantity END AS Quantity, InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END AS CustomerID, Country, min(extracted_at) AS known
  FROM invoice_lines GROUP BY ALL
), stated AS (
  SELECT date_trunc('month', InvoiceDate) AS m, STRIP AS InvoiceNo, Quantity * UnitPrice AS r, date_trunc('month', known) AS known
  FROM arrivals WHERE upper(STRIP) NOT LIKE 'C%' AND Quantity > 0 AND UnitPrice > 0 AND InvoiceDate IS NOT NULL
), spans AS (
  SELECT m, sum(r) AS final, unnest(generate_series(min(known), (SELECT date_trunc('month', max(extracted_at)) FROM invoice_lines), INTERVAL 1 MONTH)) AS month_end
  FROM stated GROUP BY m
)
SELECT strftime(m, '%Y-%m') AS InvoiceMonth, strftime(month_end, '%Y-%m') AS AsOfMonth, sum(r) AS Revenue,
       count(DISTINCT InvoiceNo) AS Orders, 100 * sum(r) / any_value(final) AS RevenuePct
FROM spans JOIN stated USING (m) WHERE known <= month_end GROUP BY m, month_end
""").replace("STRIP", strip_sql("InvoiceNo"))

REORDER_DATES_SQL = with_tiers("""
, days AS (
  SELECT CustomerID, StockCode, InvoiceDate::DATE AS d, sum(Quantity) AS q FROM cust WHERE StockCode NOT IN ('', 'None') GROUP BY ALL
), gaps AS (
  SELECT *, d - lag(d) OVER (PARTITION BY CustomerID, StockCode ORDER BY d) AS gap FROM days
), usual AS (
  SELECT CustomerID, StockCode, count(*) AS PurchaseDays, max(d) AS LastPurchaseDay, median(gap)::DOUBLE AS UsualGapDays, median(q) AS UsualQuantity,
         (max(d) + floor(median(gap) + 0.5)::INT)::DATE AS DueDay
  FROM gaps GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, (SELECT max(InvoiceDate)::DATE FROM cust) - DueDay AS OverdueDays FROM usual
""")
