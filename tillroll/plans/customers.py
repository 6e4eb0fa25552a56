"""Named jobs over customers and order distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint
from tillroll.operators import customers as ops
from tillroll.operators import distributions, sales
from tillroll.plans.common import job_dir, load_tiers, with_tiers
from tillroll.sources.export import manifest, write_and_reload

# Bin counts of the distribution charts.
ORDER_VALUE_BINS, QUANTITY_BINS, FREQUENCY_BINS = 50, 40, 30
APPROX_PERCENTS = [1, 25, 50, 75, 95, 99]


def features_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer features, checkpointed: many later stages start from them."""
    tiers = load_tiers(spark, tables_dir)
    return reliable_checkpoint(ops.customer_features(tiers.customers).select(*ops.FEATURE_COLUMNS))


def customer_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the customer feature table."""
    tiers = load_tiers(spark, tables_dir)
    features = ops.customer_features(tiers.customers).select(*ops.FEATURE_COLUMNS)
    return write_and_reload(features, f"{job_dir(spark, 'customer_features', out_dir, tables_dir)}/customer_features")


def recency_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest identified-customer sale plus one day."""
    return ops.recency_anchor(load_tiers(spark, tables_dir).customers)


def revenue_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and cumulative shares by customer decile."""
    return ops.revenue_concentration(features_of(spark, tables_dir))


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity and revenue of first-purchase-month cohorts."""
    return ops.customer_cohorts(load_tiers(spark, tables_dir).customers)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's customers who buy again the next month."""
    return ops.customer_retention(load_tiers(spark, tables_dir).customers)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reliable_checkpoint(sales.order_values(load_tiers(spark, tables_dir).sales))


def percentile_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed orders at or below the 99th percentile of order value."""
    return distributions.percentile_trim(_orders(spark, tables_dir), "OrderValue").select("InvoiceNo", "OrderValue")


def order_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed order values in 50 equal-width bins."""
    return distributions.histogram(_orders(spark, tables_dir), "OrderValue", ORDER_VALUE_BINS)


def quantity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed sale-line quantities in 40 equal-width bins."""
    # Cut, range and bins are read from the one column, not from the lines cleaned anew.
    lines = reliable_checkpoint(load_tiers(spark, tables_dir).sales.select("Quantity"))
    return distributions.histogram(lines, "Quantity", QUANTITY_BINS)


def frequency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed orders per customer in 30 equal-width bins."""
    return distributions.histogram(features_of(spark, tables_dir), "FrequencyOrders", FREQUENCY_BINS)


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of completed order values."""
    return distributions.approx_quantiles(_orders(spark, tables_dir), "OrderValue", APPROX_PERCENTS)


def sales_chart_data(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the data of the sales charts; return a manifest of what was written.

    Charts: monthly revenue, the ten products with most units, the ten
    countries with most revenue, the order-value and line-quantity histograms.
    """
    base = job_dir(spark, "sales_chart_data", out_dir, tables_dir)
    tiers = load_tiers(spark, tables_dir)
    lines = write_and_reload(tiers.sales, f"{base}/sale_lines")
    tables = {
        "monthly_revenue": sales.monthly_sales(lines).select("InvoiceMonth", "Revenue").orderBy("InvoiceMonth"),
        "top_products": sales.top_k_products(lines, 10),
        "top_countries": sales.top_k_countries(lines, 10),
        "order_value_histogram": distributions.histogram(
            reliable_checkpoint(sales.order_values(lines)), "OrderValue", ORDER_VALUE_BINS
        ),
        "quantity_histogram": distributions.histogram(lines.select("Quantity"), "Quantity", QUANTITY_BINS),
    }
    counts = [(name, write_and_reload(df, f"{base}/{name}").count()) for name, df in tables.items()]
    return manifest(spark, counts)


# --- expected results as DuckDB SQL, used by the tests -------------------------

_FEATURE_COLS = (
    "CustomerID, RecencyDays::BIGINT AS RecencyDays, FrequencyOrders::BIGINT AS FrequencyOrders, "
    "MonetaryRevenue, ProductDiversity::BIGINT AS ProductDiversity, TotalQuantity, AverageOrderValue, "
    "CustomerTenureDays::BIGINT AS CustomerTenureDays, FirstPurchaseDate, LastPurchaseDate"
)

CUSTOMER_FEATURES_SQL = with_tiers(f"SELECT {_FEATURE_COLS} FROM features")

RECENCY_ANCHOR_SQL = with_tiers("SELECT max(InvoiceDate) + INTERVAL 1 DAY AS Anchor FROM cust")

REVENUE_CONCENTRATION_SQL = with_tiers("""
, ranked AS (
  SELECT MonetaryRevenue, row_number() OVER (ORDER BY MonetaryRevenue DESC, CustomerID) AS r,
         count(*) OVER () AS n
  FROM features
), deciles AS (
  SELECT ceil(10.0 * r / n)::BIGINT AS Decile, count(*)::BIGINT AS Customers, sum(MonetaryRevenue) AS Revenue
  FROM ranked GROUP BY 1
)
SELECT Decile, Customers, Revenue,
       100.0 * sum(Customers) OVER (ORDER BY Decile) / sum(Customers) OVER () AS CumulativeCustomerPct,
       100.0 * sum(Revenue) OVER (ORDER BY Decile) / sum(Revenue) OVER () AS CumulativeRevenuePct
FROM deciles
""").replace("\n, ranked AS", ",\nranked AS")

CUSTOMER_COHORTS_SQL = with_tiers("""
, months AS (
  SELECT CustomerID, strftime(InvoiceDate, '%Y-%m') AS ActiveMonth, sum(Revenue) AS Revenue
  FROM cust GROUP BY 1, 2
)
SELECT CohortMonth, ActiveMonth, count(*)::BIGINT AS Customers, sum(Revenue) AS Revenue
FROM (SELECT *, min(ActiveMonth) OVER (PARTITION BY CustomerID) AS CohortMonth FROM months)
GROUP BY 1, 2
""").replace("\n, months AS", ",\nmonths AS")

CUSTOMER_RETENTION_SQL = with_tiers("""
, active AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m FROM cust
),
per AS (
  SELECT a.m, count(*) AS Active, count(n.CustomerID) AS Retained
  FROM active a LEFT JOIN active n ON n.CustomerID = a.CustomerID AND n.m = a.m + INTERVAL 1 MONTH
  GROUP BY a.m
)
SELECT strftime(m, '%Y-%m') AS Month, strftime(m + INTERVAL 1 MONTH, '%Y-%m') AS NextMonth,
       Active::BIGINT AS ActiveCustomers, Retained::BIGINT AS RetainedCustomers,
       Retained * 100.0 / Active AS RetentionPct
FROM per WHERE m < (SELECT max(m) FROM active)
""").replace("\n, active AS", ",\nactive AS")

_ORDERS = """
orders AS (
  SELECT InvoiceNo, sum(Revenue) AS OrderValue FROM sales GROUP BY InvoiceNo
)
"""

PERCENTILE_TRIM_SQL = with_tiers("").rstrip() + ",\n" + _ORDERS.strip() + """
SELECT InvoiceNo, OrderValue FROM orders
WHERE OrderValue <= (SELECT quantile_cont(OrderValue, 0.99) FROM orders)
"""


def _histogram_sql(values_sql: str, bins: int) -> str:
    return with_tiers("").rstrip() + f""",
vals AS ({values_sql}),
kept AS (SELECT v FROM vals WHERE v <= (SELECT quantile_cont(v, 0.99) FROM vals)),
span AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM kept
),
binned AS (
  SELECT (SELECT count(*) FROM range(1, {bins}) e(i), span
          WHERE span.lo + e.i * ((span.hi - span.lo) / {bins}) <= kept.v) AS b
  FROM kept
)
SELECT r.i::BIGINT AS Bin, span.lo + r.i * ((span.hi - span.lo) / {bins}) AS Lower,
       span.lo + (r.i + 1) * ((span.hi - span.lo) / {bins}) AS Upper,
       (SELECT count(*) FROM binned WHERE b = r.i)::BIGINT AS Count
FROM range(0, {bins}) r(i), span
"""


ORDER_VALUE_HISTOGRAM_SQL = _histogram_sql(
    "SELECT sum(Revenue) AS v FROM sales GROUP BY InvoiceNo", ORDER_VALUE_BINS
)
QUANTITY_HISTOGRAM_SQL = _histogram_sql("SELECT Quantity AS v FROM sales", QUANTITY_BINS)
FREQUENCY_HISTOGRAM_SQL = _histogram_sql("SELECT FrequencyOrders::DOUBLE AS v FROM features", FREQUENCY_BINS)
