import datetime
import os

import numpy as np
import pandas as pd
import pytest

from tillroll.operators.customers import features_as_of
from tillroll.operators.features import CLUSTER_FEATURES
from tillroll.plans import segmentation
from tillroll.plans.common import load_tiers

CUTOFF = datetime.datetime(2011, 6, 1, 12, 0, 0)


def _lines(spark):
    # Made-up customer lines for the test.
    t = datetime.datetime
    rows = [
        # customer 1: before and after the cutoff
        ("1", "500001", "A", 2.0, t(2011, 5, 1, 9, 0), 10.0),
        ("1", "500002", "B", 1.0, t(2011, 5, 20, 8, 0), 5.0),
        ("1", "500009", "A", 3.0, t(2011, 7, 1, 9, 0), 30.0),
        # customer 2: only after the cutoff
        ("2", "500010", "C", 1.0, t(2011, 6, 2, 0, 0), 7.0),
        # customer 3: one line exactly at the cutoff (excluded) and one before
        ("3", "500003", "A", 1.0, t(2011, 5, 31, 12, 0, 1), 4.0),
        ("3", "500004", "D", 9.0, CUTOFF, 90.0),
        # customer 4: two identical lines of one invoice, both counted
        ("4", "500005", "E", 1.0, t(2010, 12, 1, 8, 0), 2.5),
        ("4", "500005", "E", 1.0, t(2010, 12, 1, 8, 0), 2.5),
        # customer 5: only exactly at the cutoff
        ("5", "500006", "F", 1.0, CUTOFF, 1.0),
    ]
    return spark.createDataFrame(
        rows, "CustomerID string, InvoiceNo string, StockCode string, Quantity double, "
              "InvoiceDate timestamp_ntz, Revenue double")


def test_features_as_of_counts_only_earlier_lines(spark):
    got = {r["CustomerID"]: r for r in features_as_of(_lines(spark), CUTOFF).collect()}
    assert sorted(got) == ["1", "3", "4"]
    one = got["1"]
    assert (one["FrequencyOrders"], one["MonetaryRevenue"], one["ProductDiversity"], one["TotalQuantity"]) == (2, 15.0, 2, 3.0)
    # 2011-05-20 08:00 to the cutoff is 12 days and 4 hours.
    assert one["RecencyDays"] == 12 and one["CustomerTenureDays"] == 18
    # 23 h 59 min 59 s before the cutoff still counts as one day.
    assert got["3"]["RecencyDays"] == 1 and got["3"]["MonetaryRevenue"] == 4.0
    four = got["4"]
    assert (four["FrequencyOrders"], four["MonetaryRevenue"], four["TotalQuantity"]) == (1, 5.0, 2.0)
    assert four["RecencyDays"] == 182


def _score(model, features: pd.DataFrame) -> pd.Series:
    """The saved model's stages, applied with NumPy from their parameters."""
    cap, _, scaler, projection, centroid, label = model.stages
    x = features[CLUSTER_FEATURES].to_numpy(float)
    z = np.log1p(np.minimum(x, np.asarray(cap.getCaps())))
    stds = np.asarray(scaler.getOrDefault(scaler.stds))
    z = (z - np.asarray(scaler.getOrDefault(scaler.means))) / np.where(stds > 0, stds, 1.0)
    p = z @ np.asarray(projection.getComponents()).T
    centers = np.asarray(centroid.getCenters())
    cluster = ((p[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    names = label.getClusterNames()
    return pd.Series([names[int(c)] for c in cluster], index=features.index)


def _brute_force(lines: pd.DataFrame, model, now: pd.DataFrame, days: int) -> pd.DataFrame:
    anchor = lines["InvoiceDate"].max() + pd.Timedelta(days=1)
    cutoff = anchor - pd.Timedelta(days=days)
    before = lines[lines["InvoiceDate"] < cutoff]
    per = before.groupby("CustomerID").agg(
        last=("InvoiceDate", "max"), FrequencyOrders=("InvoiceNo", "nunique"),
        MonetaryRevenue=("Revenue", "sum"), ProductDiversity=("StockCode", "nunique"))
    per["RecencyDays"] = np.maximum(1, ((cutoff - per["last"]) // pd.Timedelta(days=1)).astype(int))
    earlier = _score(model, per) if len(per) else pd.Series(dtype=object)
    spend = lines[lines["InvoiceDate"] >= cutoff].groupby("CustomerID")["Revenue"].sum()
    out = now[["CustomerID", "SegmentName"]].rename(columns={"SegmentName": "ToSegment"}).set_index("CustomerID")
    out["FromSegment"] = earlier.reindex(out.index)
    out["WindowRevenue"] = spend.reindex(out.index)
    rows = []
    for (src, dst), g in out.groupby(["FromSegment", "ToSegment"], dropna=False):
        total = (out["FromSegment"].isna() if pd.isna(src) else out["FromSegment"] == src).sum()
        rows.append((None if pd.isna(src) else src, dst, len(g), round(len(g) * 100.0 / total, 6),
                     int(g["WindowRevenue"].notna().sum()), round(float(g["WindowRevenue"].fillna(0).sum()), 6)))
    return sorted(rows, key=lambda r: (r[0] or "", r[1]))


def _tables(data_root):
    folders = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.isdir(candidate):
            folders.append(candidate)
            break
    return folders


@pytest.mark.parametrize("which", [0, 1])
def test_transitions_match_brute_force(spark, data_root, which):
    folders = _tables(data_root)
    if which >= len(folders):
        pytest.skip("no table folder with odd rows")
    tables = folders[which]
    seg = segmentation.segment(spark, tables)
    lines = load_tiers(spark, tables).customers.select(
        "CustomerID", "InvoiceNo", "StockCode", "InvoiceDate", "Revenue").toPandas()
    want = _brute_force(lines, seg.model, seg.customers.toPandas(), segmentation.TRANSITION_DAYS)
    got = sorted(
        ((r[0], r[1], r[2], round(r[3], 6), r[4], round(r[5], 6))
         for r in segmentation.segment_transitions(spark, tables).collect()),
        key=lambda r: (r[0] or "", r[1]))
    assert got == want
    assert sum(r[2] for r in got) == len(seg.customers.toPandas())


def test_zero_lookback_keeps_every_customer_in_place(spark, small_tables):
    got = segmentation.segment_transitions(spark, small_tables, lookback_days=0).collect()
    sizes = segmentation.segment(spark, small_tables).customers.groupBy("SegmentName").count().collect()
    assert all(r["FromSegment"] == r["ToSegment"] and r["ShareOfFromPct"] == 100.0 for r in got)
    assert sorted((r["ToSegment"], r["Customers"]) for r in got) == sorted((r[0], r[1]) for r in sizes)
    assert all(r["ActiveCustomers"] == 0 and r["WindowRevenue"] == 0.0 for r in got)
