"""Which purchase a cancelled line undoes.

The purchase is the customer's latest of the same product, not after the cancellation, with at least
as many units. One sweep over the lines of each customer and product, in order of time, finds it. It
keeps only purchases that a later cancellation can still need: one that is followed by a purchase of
as many units or more is dropped. What is left falls in units from the oldest to the latest, so the
match is found by bisection, and no pairs of lines are formed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import whole_days
from tillroll.functions.text import MISSING_ID
from tillroll.operators.cleaning import customer_id_text

_LINE = "InvoiceNo string, StockCode string, CustomerID string, InvoiceDate timestamp_ntz, Quantity double"
_MATCH = "SaleInvoiceNo string, SaleDate timestamp_ntz, SaleQuantity double, SaleUnitPrice double"
_FIELDS = [part.split()[0] for part in f"{_LINE}, {_MATCH}".split(", ")]
_TYPES = [pa.string(), pa.string(), pa.string(), pa.timestamp("us"), pa.float64()] + [pa.string(), pa.timestamp("us"), pa.float64(), pa.float64()]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, units, sales = None, [], []  # units: negative, so that they rise
    for batch in batches:
        found = []
        for invoice, stock, customer, date, quantity, price, cancels in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (customer, stock):
                key, units, sales = (customer, stock), [], []
            if cancels:
                at = bisect_right(units, quantity)
                found.append((invoice, stock, customer, date, quantity, *(sales[at - 1] if at else (None,) * 4)))
                continue
            while units and -units[-1] <= quantity:
                units.pop()
                sales.pop()
            units.append(-quantity)
            sales.append((invoice, date, quantity, price))
        columns = zip(*found, strict=True) if found else [[]] * len(_FIELDS)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _FIELDS)


def cancellation_matches(clean: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """One row per cancelled line of an identified customer, with the sale that it undoes, if there is one."""
    wanted = F.col("IsCancelled") & (F.col("Quantity") < 0) & F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull()
    columns = ["InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity", "UnitPrice"]
    cancelled = clean.where(wanted).withColumn("CustomerID", customer_id_text()).select(*columns, F.lit(True).alias("Cancels"))
    named = F.col("StockCode") != MISSING_ID
    keys = ["CustomerID", "StockCode"]
    # Only what was cancelled at some time needs its purchases.
    sales = customer_lines.where(named).join(cancelled.select(keys).distinct(), keys, "left_semi").select(*columns, F.lit(False).alias("Cancels"))
    order = [*keys, "InvoiceDate", "Cancels", "InvoiceNo", "Quantity", "UnitPrice"]
    swept = cancelled.where(named).union(sales).repartition(*keys).sortWithinPartitions(*order).mapInArrow(_sweep, f"{_LINE}, {_MATCH}")
    unnamed = cancelled.where(~named).select(*columns[:5], *[F.lit(None).cast(part.split()[1]).alias(part.split()[0]) for part in _MATCH.split(", ")])
    return swept.union(unnamed).withColumn("DaysToCancel", whole_days("SaleDate", "InvoiceDate"))
