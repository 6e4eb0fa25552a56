"""Named jobs that look ahead: the risk that customers lapse and the revenue to expect from them."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint
from tillroll.operators import outlook
from tillroll.operators.customers import customer_features, recency_anchor
from tillroll.operators.model import save_model
from tillroll.plans.common import job_dir, load_tiers

CHURN_DAYS, VALUE_DAYS = 90, 180


def _known(spark: SparkSession, tables_dir: str, days: int) -> tuple[DataFrame, DataFrame]:
    """Customers as they stand now, and as they stood ``days`` days earlier with what they did since."""
    lines = reliable_checkpoint(load_tiers(spark, tables_dir).customers.select("CustomerID", "InvoiceNo", "StockCode", "InvoiceDate", "Quantity", "Revenue"))
    anchor = recency_anchor(lines).first()["Anchor"]
    cutoff = (anchor or datetime.datetime(1970, 1, 1)) - datetime.timedelta(days=days)
    return reliable_checkpoint(customer_features(lines)), reliable_checkpoint(outlook.outcomes(lines, cutoff))


def churn_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each customer's risk not to buy again within 90 days, with a backtest; saves the model.

    The backtest asks the same question 90 days ago, of customers who had bought by then."""
    now, known = _known(spark, tables_dir, CHURN_DAYS)
    if known.isEmpty():
        return now.select("CustomerID", F.lit(0.5).alias("ChurnRisk"), F.lit(None).cast("boolean").alias("Lapsed"), F.lit(None).cast("double").alias("BacktestRisk"))
    model = outlook.fit_churn(known)
    save_model(model, f"{job_dir(spark, 'churn_risk', out_dir, tables_dir)}/model")
    tested = outlook.backtest(known, outlook.fit_churn, outlook.churn_risk).withColumnRenamed("ChurnRisk", "BacktestRisk")
    # A customer that no other can be compared with gets an even chance.
    tested = known.select("CustomerID", "Lapsed").join(tested, "CustomerID", "left").fillna(0.5, ["BacktestRisk"])
    return outlook.churn_risk(model, now).join(tested, "CustomerID", "left").select("CustomerID", "ChurnRisk", "Lapsed", "BacktestRisk")


def customer_lifetime_value(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each customer's revenue so far plus that expected over the next 180 days, with a backtest; saves the model."""
    now, known = _known(spark, tables_dir, VALUE_DAYS)
    if known.isEmpty():
        none = F.lit(None).cast("double")
        return _values(now.withColumn("ExpectedRevenue", F.lit(0.0)), now.select("CustomerID", none.alias("ActualRevenue"), none.alias("BacktestRevenue")))
    model = outlook.fit_revenue(known)
    save_model(model, f"{job_dir(spark, 'customer_lifetime_value', out_dir, tables_dir)}/model")
    tested = outlook.backtest(known, outlook.fit_revenue, outlook.expected_revenue).withColumnRenamed("ExpectedRevenue", "BacktestRevenue")
    tested = known.select("CustomerID", F.col("LaterRevenue").alias("ActualRevenue")).join(tested, "CustomerID", "left").fillna(0.0, ["BacktestRevenue"])
    return _values(outlook.expected_revenue(model, now).join(now, "CustomerID"), tested)


def _values(expected: DataFrame, tested: DataFrame) -> DataFrame:
    return expected.join(tested, "CustomerID", "left").select(
        "CustomerID", "MonetaryRevenue", "ExpectedRevenue", (F.col("MonetaryRevenue") + F.col("ExpectedRevenue")).alias("LifetimeValue"),
        "ActualRevenue", "BacktestRevenue",
    )
