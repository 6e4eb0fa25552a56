"""Named jobs of the sales summaries over completed sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import sales as ops
from tillroll.plans.common import job_dir, load_tiers, with_tiers
from tillroll.sources.export import write_and_reload


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_tiers(spark, tables_dir).sales


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and units per calendar month."""
    return ops.monthly_sales(_sales(spark, tables_dir))


def product_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual description of each product."""
    return ops.product_descriptions(_sales(spark, tables_dir))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and orders per product."""
    return ops.product_totals(_sales(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product's totals with its usual description."""
    return ops.top_products(_sales(spark, tables_dir))


def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and identified customers per country."""
    return ops.country_sales(_sales(spark, tables_dir))


def approx_country_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country sales with an estimated distinct-customer count."""
    return ops.approx_country_sales(_sales(spark, tables_dir))


def order_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value, units, time and country of each completed order."""
    return ops.order_values(_sales(spark, tables_dir))


def top_k_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most units sold."""
    return ops.top_k_products(_sales(spark, tables_dir), n)


def top_k_countries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest revenue."""
    return ops.top_k_countries(_sales(spark, tables_dir), n)


def monthly_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and customers per month and country."""
    return ops.monthly_country_sales(_sales(spark, tables_dir))


def product_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold, units and value cancelled, and the return rate per product."""
    return ops.product_returns(load_tiers(spark, tables_dir).clean)


def sales_summaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four summaries in display order; return rows and revenue of each.

    The sale lines are written once and the four aggregations read them.
    """
    base = job_dir(spark, "sales_summaries", out_dir, tables_dir)
    sales = write_and_reload(_sales(spark, tables_dir), f"{base}/sale_lines")
    rows = []
    for name, table in ops.sales_summaries(sales).items():
        written = write_and_reload(table, f"{base}/{name}")
        stats = written.agg(F.count(F.lit(1)).alias("n"), F.sum(ops.SUMMARY_REVENUE[name]).alias("r")).first()
        rows.append((name, stats["n"], stats["r"]))
    return spark.createDataFrame(rows, "Summary string, Rows bigint, Revenue double")


# --- expected results as DuckDB SQL, used by the tests -------------------------

MONTHLY_SALES_SQL = with_tiers("""
SELECT strftime(InvoiceDate, '%Y-%m') AS InvoiceMonth, sum(Revenue) AS Revenue,
       count(DISTINCT InvoiceNo)::BIGINT AS Orders, sum(Quantity) AS Quantity
FROM sales GROUP BY 1
""")

_DESCRIPTIONS = """
descriptions AS (
  SELECT StockCode, first(Description ORDER BY n DESC, Description) AS Description
  FROM (SELECT StockCode, Description, count(*) AS n FROM sales
        WHERE Description IS NOT NULL GROUP BY ALL)
  GROUP BY StockCode
),
totals AS (
  SELECT StockCode, sum(Quantity) AS TotalQuantity, sum(Revenue) AS Revenue,
         count(DISTINCT InvoiceNo)::BIGINT AS Orders
  FROM sales GROUP BY StockCode
),
products AS (
  SELECT t.StockCode, d.Description, t.TotalQuantity, t.Revenue, t.Orders
  FROM totals t LEFT JOIN descriptions d USING (StockCode)
),
countries AS (
  SELECT Country, sum(Revenue) AS Revenue, count(DISTINCT InvoiceNo)::BIGINT AS Orders,
         count(DISTINCT CustomerID)::BIGINT AS Customers
  FROM sales WHERE Country IS NOT NULL GROUP BY Country
),
orders AS (
  SELECT InvoiceNo, sum(Revenue) AS OrderValue, sum(Quantity) AS OrderQuantity,
         max(InvoiceDate) AS InvoiceDate,
         arg_min(Country, FirstLine) FILTER (WHERE Country IS NOT NULL) AS Country
  FROM sales GROUP BY InvoiceNo
)
"""


def _with_summaries(select_sql: str) -> str:
    return with_tiers("").rstrip() + ",\n" + _DESCRIPTIONS.strip() + "\n" + select_sql.strip() + "\n"


PRODUCT_DESCRIPTIONS_SQL = _with_summaries(
    "SELECT t.StockCode, d.Description FROM totals t LEFT JOIN descriptions d USING (StockCode)"
)
PRODUCT_TOTALS_SQL = _with_summaries("SELECT * FROM totals")
TOP_PRODUCTS_SQL = _with_summaries("SELECT * FROM products")
COUNTRY_SALES_SQL = _with_summaries("SELECT * FROM countries")
ORDER_VALUES_SQL = _with_summaries("SELECT * FROM orders")

TOP_K_PRODUCTS_SQL = _with_summaries("""
SELECT row_number() OVER (ORDER BY TotalQuantity DESC, StockCode)::BIGINT AS Rank, StockCode,
       substring(coalesce(Description, StockCode), 1, 40) AS ProductLabel, TotalQuantity
FROM products ORDER BY TotalQuantity DESC, StockCode LIMIT 10
""")

TOP_K_COUNTRIES_SQL = _with_summaries("""
SELECT row_number() OVER (ORDER BY Revenue DESC, Country)::BIGINT AS Rank, Country, Revenue
FROM countries ORDER BY Revenue DESC, Country LIMIT 10
""")

MONTHLY_COUNTRY_SALES_SQL = with_tiers("""
SELECT strftime(InvoiceDate, '%Y-%m') AS InvoiceMonth, Country, sum(Revenue) AS Revenue,
       count(DISTINCT InvoiceNo)::BIGINT AS Orders, count(DISTINCT CustomerID)::BIGINT AS Customers
FROM sales WHERE Country IS NOT NULL GROUP BY 1, 2
""")

SALES_SUMMARIES_SQL = _with_summaries("""
SELECT 'monthly_sales' AS Summary, (SELECT count(DISTINCT strftime(InvoiceDate, '%Y-%m')) FROM sales)::BIGINT AS Rows,
       (SELECT sum(Revenue) FROM sales) AS Revenue
UNION ALL SELECT 'top_products', (SELECT count(*) FROM products)::BIGINT, (SELECT sum(Revenue) FROM products)
UNION ALL SELECT 'country_sales', (SELECT count(*) FROM countries)::BIGINT, (SELECT sum(Revenue) FROM countries)
UNION ALL SELECT 'order_values', (SELECT count(*) FROM orders)::BIGINT, (SELECT sum(OrderValue) FROM orders)
""")

PRODUCT_RETURNS_SQL = with_tiers("""
SELECT StockCode, coalesce(SoldUnits, 0.0) AS SoldUnits, coalesce(ReturnedUnits, 0.0) AS ReturnedUnits,
       coalesce(ReturnedValue, 0.0) AS ReturnedValue, CancelledInvoices,
       CASE WHEN SoldUnits <> 0 THEN ReturnedUnits / SoldUnits END AS ReturnRate
FROM (
  SELECT StockCode,
         sum(Quantity) FILTER (WHERE NOT IsCancelled AND Quantity > 0 AND UnitPrice > 0
                               AND InvoiceDate IS NOT NULL) AS SoldUnits,
         sum(-Quantity) FILTER (WHERE IsCancelled AND Quantity < 0 AND UnitPrice IS NOT NULL) AS ReturnedUnits,
         sum(-Quantity * UnitPrice) FILTER (WHERE IsCancelled AND Quantity < 0 AND UnitPrice IS NOT NULL)
           AS ReturnedValue,
         count(DISTINCT InvoiceNo) FILTER (WHERE IsCancelled AND Quantity < 0 AND UnitPrice IS NOT NULL)::BIGINT
           AS CancelledInvoices
  FROM clean GROUP BY StockCode
)
WHERE SoldUnits IS NOT NULL OR ReturnedUnits IS NOT NULL
""")
