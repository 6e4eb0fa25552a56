import datetime

from tillroll.operators.customers import customer_retention


def test_retention_pairs_each_month_with_the_next_calendar_month(spark):
    # Made-up customer lines for the test.
    t = datetime.datetime
    rows = [
        ("1", t(2010, 11, 3, 9, 0), 5.0),
        ("1", t(2010, 11, 30, 23, 59), 5.0),  # same month twice
        ("1", t(2010, 12, 1, 0, 0), 5.0),
        ("1", t(2011, 1, 15, 8, 0), 5.0),     # across the year end
        ("2", t(2010, 11, 20, 10, 0), 1.0),
        ("2", t(2011, 1, 2, 10, 0), 1.0),     # skips December
        ("3", t(2010, 12, 31, 23, 59, 59), 1.0),
        ("3", t(2011, 3, 1, 0, 0), 1.0),      # no one buys in February
    ]
    lines = spark.createDataFrame(rows, "CustomerID string, InvoiceDate timestamp_ntz, Revenue double")
    got = sorted(tuple(r) for r in customer_retention(lines).collect())
    assert got == [
        ("2010-11", "2010-12", 2, 1, 50.0),
        ("2010-12", "2011-01", 2, 1, 50.0),
        ("2011-01", "2011-02", 2, 0, 0.0),
    ]
