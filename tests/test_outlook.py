import datetime as dt
import os
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fixtures import LINES_SCHEMA, write_tables
from tillroll.operators import outlook as models
from tillroll.operators.customers import customer_features
from tillroll.plans import outlook
from tillroll.plans.common import load_tiers


def test_risks_beat_the_share_of_lapsed_customers_and_the_model_scores_again(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    rows = outlook.churn_risk(spark, tables, scratch).collect()
    assert all(0 <= r["ChurnRisk"] <= 1 and (r["Lapsed"] is None) == (r["BacktestRisk"] is None) for r in rows)
    known = [r for r in rows if r["Lapsed"] is not None]
    share = sum(r["Lapsed"] for r in known) / len(known)
    assert min(share, 1 - share) * len(known) >= 300
    assert sum((r["BacktestRisk"] - r["Lapsed"]) ** 2 for r in known) / len(known) < 0.95 * share * (1 - share)
    features = customer_features(load_tiers(spark, tables).customers)
    again = {r["CustomerID"]: r["ChurnRisk"] for r in models.churn_risk(PipelineModel.load(f"{scratch}/model"), features).collect()}
    assert len(again) == len(rows) and all(abs(again[r["CustomerID"]] - r["ChurnRisk"]) < 1e-9 for r in rows)


def test_expected_revenue_ranks_customers_and_the_model_scores_again(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.1")
    rows = outlook.customer_lifetime_value(spark, tables, scratch).collect()
    assert all(r["ExpectedRevenue"] >= 0 and abs(r["LifetimeValue"] - r["MonetaryRevenue"] - r["ExpectedRevenue"]) < 1e-6 * r["LifetimeValue"] for r in rows)
    known = sorted((r for r in rows if r["ActualRevenue"] is not None), key=lambda r: r["BacktestRevenue"])
    half = len(known) // 2
    assert half >= 500 and sum(r["ActualRevenue"] for r in known[half:]) > 2 * sum(r["ActualRevenue"] for r in known[:half])
    features = customer_features(load_tiers(spark, tables).customers)
    again = {r["CustomerID"]: r["ExpectedRevenue"] for r in models.expected_revenue(PipelineModel.load(f"{scratch}/model"), features).collect()}
    assert all(abs(again[r["CustomerID"]] - r["ExpectedRevenue"]) <= 1e-6 * (1 + r["ExpectedRevenue"]) for r in rows)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(f"{i}", "A", "MUG", q, date, 2.0, c, "UK", "extract_1.xlsx", i, date) for i, (c, date, q) in enumerate(rows)], LINES_SCHEMA)


def test_later_lines_do_not_change_what_the_backtest_knows_of_a_customer(spark, scratch):
    """Only whether the others lapsed may matter, not how much they bought later."""
    rng, day = random.Random(4), lambda n: dt.datetime(2011, 1, 1) + dt.timedelta(days=n)
    early = [(float(c), day(rng.randrange(100)), float(rng.randint(1, 9))) for c in range(80) for _ in range(rng.randint(1, 6))]
    later = [(float(c), day(150 + c), 1.0) for c in range(0, 40)] + [(999.0, day(200), 1.0)]
    found = []
    for name, more in (("a", later), ("b", later + [(float(c), day(195), 500.0) for c in range(40)])):
        folder = write_tables(spark, f"{scratch}/{name}", invoice_lines=_lines(spark, early + more))
        found.append({r["CustomerID"]: (r["Lapsed"], r["BacktestRisk"]) for r in outlook.churn_risk(spark, folder, f"{scratch}/{name}/out").collect()})
    assert found[0].keys() == found[1].keys() and found[0]["999"] == (None, None) and sum(bool(v[0]) for v in found[0].values()) == 40
    assert all(a[0] == b[0] and (a[1] is None or abs(a[1] - b[1]) < 1e-6) for a, b in zip(found[0].values(), (found[1][k] for k in found[0])))


def test_few_customers_and_none(spark, scratch):
    day = lambda n: dt.datetime(2011, 1, 1) + dt.timedelta(days=n)
    for name, rows in (("none", []), ("new", [(1.0, day(1), 1.0)]), ("one", [(1.0, day(1), 1.0), (1.0, day(300), 1.0)]), ("lapsed", [(1.0, day(1), 1.0), (2.0, day(1), 1.0), (3.0, day(300), 1.0)])):
        folder = write_tables(spark, f"{scratch}/{name}", invoice_lines=_lines(spark, rows))
        risks = outlook.churn_risk(spark, folder, f"{scratch}/{name}/churn").collect()
        values = outlook.customer_lifetime_value(spark, folder, f"{scratch}/{name}/value").collect()
        assert len(risks) == len(values) == len({c for c, _, _ in rows})
        assert all(0 <= r["ChurnRisk"] <= 1 for r in risks) and all(r["ExpectedRevenue"] >= 0 for r in values)
