"""Sales summaries over completed sale lines: month, product, country, order.

Every summary is one aggregation keyed by its grouping column. Sums, maxima and
first-by aggregates combine on the map side; exact distinct counts are planned
by Spark as an aggregation on (key, value) first, so a dominant key (one
country with most of the lines, the anonymous invoice 'None') is spread over
tasks by its distinct values before the final count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month
from tillroll.operators.cleaning import FIRST_LINE

# Display label length of a product in the top-product chart.
LABEL_LENGTH = 40


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per calendar month ('YYYY-MM')."""
    return sales.groupBy(invoice_month("InvoiceDate").alias("InvoiceMonth")).agg(
        F.sum("Revenue").alias("Revenue"),
        F.count_distinct("InvoiceNo").alias("Orders"),
        F.sum("Quantity").alias("Quantity"),
    )


def description_counts(sales: DataFrame) -> DataFrame:
    """Sale lines per (StockCode, non-null Description)."""
    return (
        sales.where(F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )


def most_frequent_description() -> Column:
    """Over description counts: most lines first, ties to the smallest text."""
    return F.min(F.struct((-F.col("_lines")).alias("_rank"), F.col("Description").alias("_d")))["_d"]


def product_descriptions(sales: DataFrame) -> DataFrame:
    """The most frequent non-null description per product (null if none).

    Counting (product, description) pairs first keeps every group small, however
    popular a product is.
    """
    chosen = description_counts(sales).groupBy("StockCode").agg(
        most_frequent_description().alias("Description")
    )
    products = sales.select("StockCode").distinct()
    return products.join(chosen, "StockCode", "left")


def product_totals(sales: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per product."""
    return sales.groupBy("StockCode").agg(
        F.sum("Quantity").alias("TotalQuantity"),
        F.sum("Revenue").alias("Revenue"),
        F.count_distinct("InvoiceNo").alias("Orders"),
    )


def top_products(sales: DataFrame) -> DataFrame:
    """Every product's totals with its usual description.

    Both sides are aggregates keyed by StockCode, so the join reuses their
    partitioning instead of shuffling again.
    """
    chosen = description_counts(sales).groupBy("StockCode").agg(
        most_frequent_description().alias("Description")
    )
    totals = product_totals(sales)
    return totals.join(chosen, "StockCode", "left").select(
        "StockCode", "Description", "TotalQuantity", "Revenue", "Orders"
    )


def country_sales(sales: DataFrame) -> DataFrame:
    """Revenue, orders and identified customers per non-null country text."""
    return (
        sales.where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(
            F.sum("Revenue").alias("Revenue"),
            F.count_distinct("InvoiceNo").alias("Orders"),
            F.count_distinct("CustomerID").alias("Customers"),
        )
    )


def approx_country_sales(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Country sales with a HyperLogLog++ estimate of distinct customers.

    Exact revenue and orders; the customer count is estimated with relative
    standard deviation ``rsd`` and needs no per-country set of customers.
    Next to an exact distinct count Spark would keep an estimate's registers for
    every order, so each order and each customer of a country first gets one row.
    """
    order = F.struct("InvoiceNo", F.lit(None).cast(sales.schema["CustomerID"].dataType).alias("CustomerID"), "Revenue")
    customer = F.struct(F.lit(None).cast("string").alias("InvoiceNo"), "CustomerID", F.lit(None).cast("double").alias("Revenue"))
    return (
        sales.where(F.col("Country").isNotNull())
        .select("Country", F.inline(F.array(order, customer)))
        .groupBy("Country", "InvoiceNo", "CustomerID")
        .agg(F.sum("Revenue").alias("Revenue"))
        .groupBy("Country")
        .agg(
            F.sum("Revenue").alias("Revenue"),
            F.count("InvoiceNo").alias("Orders"),
            F.approx_count_distinct("CustomerID", rsd).alias("CustomersEstimate"),
        )
    )


def monthly_country_sales(sales: DataFrame) -> DataFrame:
    """Revenue, orders and identified customers per month and country."""
    return (
        sales.where(F.col("Country").isNotNull())
        .groupBy(invoice_month("InvoiceDate").alias("InvoiceMonth"), "Country")
        .agg(
            F.sum("Revenue").alias("Revenue"),
            F.count_distinct("InvoiceNo").alias("Orders"),
            F.count_distinct("CustomerID").alias("Customers"),
        )
    )


def order_values(sales: DataFrame) -> DataFrame:
    """Value, units, latest time and first non-null country of each order.

    "First" follows the source position of the lines (file, then row).
    """
    first_country = F.min_by(
        F.col("Country"), F.when(F.col("Country").isNotNull(), F.col(FIRST_LINE))
    )
    return sales.groupBy("InvoiceNo").agg(
        F.sum("Revenue").alias("OrderValue"),
        F.sum("Quantity").alias("OrderQuantity"),
        F.max("InvoiceDate").alias("InvoiceDate"),
        first_country.alias("Country"),
    )


def product_returns(clean: DataFrame) -> DataFrame:
    """Per product: units sold, units and value cancelled, and the return rate.

    Sold units come from completed sale lines; cancelled units from cancellation
    lines with a negative quantity (their units count as positive returns) and
    a price present. ReturnRate is cancelled units over sold units, null when
    nothing was sold. One aggregation over the clean lines.
    """
    from tillroll.operators.cleaning import is_sale

    returned = F.col("IsCancelled") & (F.col("Quantity") < 0) & F.col("UnitPrice").isNotNull()
    per = (
        clean.groupBy("StockCode")
        .agg(
            F.sum(F.when(is_sale(), F.col("Quantity"))).alias("SoldUnits"),
            F.sum(F.when(returned, -F.col("Quantity"))).alias("ReturnedUnits"),
            F.sum(F.when(returned, -F.col("Quantity") * F.col("UnitPrice"))).alias("ReturnedValue"),
            F.count_distinct(F.when(returned, F.col("InvoiceNo"))).alias("CancelledInvoices"),
        )
        .where(F.col("SoldUnits").isNotNull() | F.col("ReturnedUnits").isNotNull())
    )
    return per.select(
        "StockCode",
        F.coalesce("SoldUnits", F.lit(0.0)).alias("SoldUnits"),
        F.coalesce("ReturnedUnits", F.lit(0.0)).alias("ReturnedUnits"),
        F.coalesce("ReturnedValue", F.lit(0.0)).alias("ReturnedValue"),
        "CancelledInvoices",
        F.try_divide(F.col("ReturnedUnits"), F.col("SoldUnits")).alias("ReturnRate"),
    )


def top_k(summary: DataFrame, measure: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``measure``, ties by ``key``, ranked 1..n.

    The limit runs as a per-task top-n followed by one merge of n rows per task;
    the rank is then numbered over those n rows only.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    best = summary.orderBy(*order).limit(n)
    return best.withColumn("Rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Products with the most units sold, labelled for display."""
    ranked = top_k(top_products(sales), "TotalQuantity", "StockCode", n)
    label = F.substring(F.coalesce("Description", "StockCode"), 1, LABEL_LENGTH)
    return ranked.select("Rank", "StockCode", label.alias("ProductLabel"), "TotalQuantity")


def top_k_countries(sales: DataFrame, n: int = 10) -> DataFrame:
    """Countries with the highest completed-sales revenue."""
    ranked = top_k(country_sales(sales), "Revenue", "Country", n)
    return ranked.select("Rank", "Country", "Revenue")


# Display orders of the written summaries, as (column, descending) pairs.
SUMMARY_ORDER = {
    "monthly_sales": [("InvoiceMonth", False)],
    "top_products": [("TotalQuantity", True), ("StockCode", False)],
    "country_sales": [("Revenue", True), ("Country", False)],
    "order_values": [("OrderValue", True), ("InvoiceNo", False)],
}


def display_order(name: str) -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in SUMMARY_ORDER[name]]


SUMMARY_REVENUE = {
    "monthly_sales": "Revenue",
    "top_products": "Revenue",
    "country_sales": "Revenue",
    "order_values": "OrderValue",
}


def sales_summaries(sales: DataFrame) -> dict[str, DataFrame]:
    """The four summary tables, each in its display order."""
    tables = {
        "monthly_sales": monthly_sales(sales),
        "top_products": top_products(sales),
        "country_sales": country_sales(sales),
        "order_values": order_values(sales),
    }
    return {name: df.orderBy(*display_order(name)) for name, df in tables.items()}
