import datetime as dt

import pytest

from fixtures import edge_lines, write_tables
from tillroll.plans import audit, cleaning, customers, sales


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    return write_tables(spark, folder, invoice_lines=edge_lines(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tier_counts_and_revenue(spark, edge_dir):
    f = cleaning.cleaning_funnel(spark, edge_dir).first()
    assert (f["RawRows"], f["CleanRows"], f["SaleLines"], f["CustomerLines"]) == (15, 14, 7, 6)
    assert f["Revenue"] == 74.5
    assert f["CompletedOrders"] == 5 and f["Customers"] == 3
    assert audit.cancelled_invoice_count(spark, edge_dir).first()[0] == 2


def test_quality_counts(spark, edge_dir):
    got = {r["Issue"]: r["Count"] for r in audit.quality_summary(spark, edge_dir).collect()}
    assert [got[k] for k in [
        "Missing CustomerID", "Missing Description", "Exact duplicate rows", "Cancelled transaction rows",
        "Negative quantity rows", "Zero quantity rows", "Negative UnitPrice rows", "Zero UnitPrice rows",
    ]] == [2, 1, 1, 2, 1, 1, 1, 1]


def test_monthly_sales(spark, edge_dir):
    got = rows(sales.monthly_sales(spark, edge_dir), "InvoiceMonth", "Revenue", "Orders", "Quantity")
    assert got == [("2011-01", 22.5, 3, 6.0), ("2011-02", 32.0, 1, 7.0), ("2011-03", 20.0, 1, 8.0)]


def test_top_products_tie_and_missing_description(spark, edge_dir):
    got = rows(sales.top_products(spark, edge_dir), "StockCode", "Description", "TotalQuantity", "Revenue", "Orders")
    assert got == [("A", "MUG", 13.0, 32.5, 3), ("B", "BOWL", 4.0, 40.0, 2), ("D", None, 4.0, 2.0, 1)]


def test_country_sales_drops_null_country(spark, edge_dir):
    got = rows(sales.country_sales(spark, edge_dir), "Country", "Revenue", "Orders", "Customers")
    assert got == [("DE", 20.0, 1, 0), ("FR", 2.0, 1, 1), ("UK", 22.5, 3, 2)]


def test_order_values_first_non_null_country(spark, edge_dir):
    got = rows(sales.order_values(spark, edge_dir), "InvoiceNo", "OrderValue", "OrderQuantity", "Country")
    assert got == [("1001", 10.0, 4.0, "UK"), ("1002", 10.0, 1.0, "UK"), ("1003", 32.0, 7.0, "FR"),
                   ("1010", 20.0, 8.0, "DE"), ("None", 2.5, 1.0, "UK")]


def test_customer_features_and_anchor(spark, edge_dir):
    assert customers.recency_anchor(spark, edge_dir).first()[0] == dt.datetime(2011, 2, 2, 9, 5)
    got = rows(customers.customer_features(spark, edge_dir), "CustomerID", "RecencyDays", "FrequencyOrders",
               "MonetaryRevenue", "ProductDiversity", "TotalQuantity", "AverageOrderValue", "CustomerTenureDays")
    assert got == [("1", 30, 2, 20.0, 2, 5.0, 10.0, 1), ("2", 1, 1, 32.0, 2, 7.0, 32.0, 0),
                   ("4", 17, 1, 2.5, 1, 1.0, 2.5, 0)]


def test_quarantine_partitions_clean_lines(spark, edge_dir):
    held = cleaning.line_quarantine(spark, edge_dir)
    reasons = sorted(r["Reason"] for r in held.collect())
    assert reasons == sorted(["cancelled", "cancelled", "non-positive quantity", "non-positive price",
                              "non-positive price", "missing date", "missing quantity"])
    assert held.count() + cleaning.completed_sales(spark, edge_dir).count() == 14


def test_dedup_keeps_padded_copy(spark, edge_dir):
    got = cleaning.deduplicate_job(spark, edge_dir)
    assert got.count() == 14
    assert got.where("InvoiceNo = '1001' AND StockCode = 'A'").first()["Copies"] == 2


def test_transactions_scan_rejects_missing_columns(spark, edge_dir, tmp_path):
    from tillroll.sources.transactions import MissingColumnsError, transactions_scan

    lines = spark.read.parquet(f"{edge_dir}/invoice_lines.parquet").drop("Country", "Description")
    with pytest.raises(MissingColumnsError) as err:
        transactions_scan(lines)
    assert err.value.missing == ["Country", "Description"]
