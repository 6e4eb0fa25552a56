"""Named jobs over what is bought together, offered and taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, cancellations
from tillroll.plans.common import load_tiers, with_tiers


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share at least one percent of all orders, and how much more often than by chance."""
    return baskets.product_affinity(baskets.frequent_pairs(load_tiers(spark, tables_dir).sales))


def cross_sell_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each customer up to five products it never bought that go best with what it bought."""
    tiers = load_tiers(spark, tables_dir)
    return baskets.cross_sell_offers(tiers.customers, baskets.frequent_pairs(tiers.sales))


def cancellation_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cancelled line of an identified customer with the purchase that it most likely undoes."""
    tiers = load_tiers(spark, tables_dir)
    return cancellations.cancellation_matches(tiers.clean, tiers.customers)


# --- expected results as DuckDB SQL, used by the tests -------------------------

_PAIRS = """
, items AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM sales WHERE InvoiceNo NOT IN ('', 'None') AND StockCode NOT IN ('', 'None')
), own AS (
  SELECT StockCode, count(*) AS c FROM items GROUP BY 1
), pairs AS (
  SELECT a.StockCode, b.StockCode AS OtherStockCode, count(*) AS Orders, (SELECT count(DISTINCT InvoiceNo) FROM items) AS n
  FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode
  GROUP BY 1, 2
), counted AS (
  SELECT p.*, x.c AS ca, y.c AS cb
  FROM pairs p JOIN own x ON x.StockCode = p.StockCode JOIN own y ON y.StockCode = p.OtherStockCode
  WHERE 100 * Orders >= n
)
"""

PRODUCT_AFFINITY_SQL = with_tiers(_PAIRS + """
SELECT StockCode, OtherStockCode, Orders, Orders / n AS Support, Orders / ca AS Confidence, Orders * n / (ca * cb) AS Lift
FROM counted
""").replace("\n, items AS", ",\nitems AS")

# Lifts of few orders are told apart by doubles that are rounded a little.
CROSS_SELL_OFFERS_SQL = with_tiers(_PAIRS + """
, bought AS (
  SELECT DISTINCT CustomerID, StockCode FROM cust
), best AS (
  SELECT CustomerID, OtherStockCode, StockCode, round(Orders * n / (ca * cb), 9) AS r, Orders * n / (ca * cb) AS Lift,
         row_number() OVER (PARTITION BY CustomerID, OtherStockCode ORDER BY r DESC, StockCode) AS place
  FROM bought JOIN counted USING (StockCode)
  WHERE (CustomerID, OtherStockCode) NOT IN (SELECT (CustomerID, StockCode) FROM bought)
), offers AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY r DESC, OtherStockCode) AS OfferRank FROM best WHERE place = 1
)
SELECT CustomerID, OfferRank, OtherStockCode AS OfferStockCode, StockCode AS BoughtStockCode, Lift FROM offers WHERE OfferRank <= 5
""").replace("\n, items AS", ",\nitems AS")

CANCELLATION_MATCHES_SQL = with_tiers("""
, cancelled AS (
  SELECT row_number() OVER () AS i, * REPLACE (CAST(CAST(trunc(CustomerID) AS BIGINT) AS VARCHAR) AS CustomerID)
  FROM clean WHERE IsCancelled AND Quantity < 0 AND CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
), matched AS (
  SELECT c.*, s.InvoiceNo AS SaleInvoiceNo, s.InvoiceDate AS SaleDate, s.Quantity AS SaleQuantity, s.UnitPrice AS SaleUnitPrice,
         row_number() OVER (PARTITION BY i ORDER BY s.InvoiceDate DESC NULLS LAST, s.InvoiceNo DESC, s.Quantity DESC, s.UnitPrice DESC) AS place
  FROM cancelled c LEFT JOIN cust s ON s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode AND c.StockCode <> 'None'
       AND s.InvoiceDate <= c.InvoiceDate AND s.Quantity >= -c.Quantity
)
SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate, Quantity, SaleInvoiceNo, SaleDate, SaleQuantity, SaleUnitPrice,
       date_sub('day', SaleDate, InvoiceDate) AS DaysToCancel
FROM matched WHERE place = 1
""").replace("\n, cancelled AS", ",\ncancelled AS")
