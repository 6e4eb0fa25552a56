"""What customers will do next, learned from what they did after an earlier date.

Customers are described as they stood at a cutoff, by lines before it only; what they did since is
the outcome. A model learned from all outcomes is then applied to customers as they stand now. For the
backtest customers are dealt into folds, and each fold is estimated by a model of the others, so that
no estimate has seen the customer's own outcome.

The models are Spark ML pipelines that read the columns of a customer feature table. Saved and loaded
again they score new features without the lines that they were learned from.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint
from tillroll.operators.customers import FEATURE_COLUMNS, features_as_of

FOLDS = 3
# Skewed amounts and counts count by their logarithm. The last two say how overdue a customer is.
_SIGNALS = {
    "recency": "ln(1 + RecencyDays)", "orders": "ln(1 + FrequencyOrders)", "revenue": "ln(1 + greatest(MonetaryRevenue, 0))",
    "products": "ln(1 + ProductDiversity)", "order_value": "ln(1 + greatest(AverageOrderValue, 0))", "tenure": "ln(1 + CustomerTenureDays)",
    "gap": "ln(1 + CustomerTenureDays / greatest(FrequencyOrders - 1, 1))",
    "overdue": "ln((1 + RecencyDays) / (1 + (CustomerTenureDays + RecencyDays) / FrequencyOrders))",
}


def _described() -> list:
    """Stages from the columns of a feature table to standardised signals."""
    columns = ", ".join(f"{sql} AS signal_{name}" for name, sql in _SIGNALS.items())
    return [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=[f"signal_{name}" for name in _SIGNALS], outputCol="raw_signals"),
        StandardScaler(inputCol="raw_signals", outputCol="signals", withMean=True),
    ]


def outcomes(customer_lines: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Features of all customers with lines before the cutoff, ``LaterRevenue`` (0 if none) and ``Lapsed``."""
    later = customer_lines.where(F.col("InvoiceDate") >= F.lit(cutoff).cast("timestamp_ntz")).groupBy("CustomerID").agg(F.sum("Revenue").alias("LaterRevenue"))
    joined = features_as_of(customer_lines, cutoff).select(*FEATURE_COLUMNS).join(later, "CustomerID", "left")
    return joined.select(*FEATURE_COLUMNS, F.coalesce("LaterRevenue", F.lit(0.0)).alias("LaterRevenue"), F.col("LaterRevenue").isNull().alias("Lapsed"))


def fit_churn(known: DataFrame) -> PipelineModel:
    """A model of the probability to lapse, from customers with known outcomes."""
    labelled = known.withColumn("label", F.col("Lapsed").cast("double"))
    return Pipeline(stages=[*_described(), LogisticRegression(featuresCol="signals", regParam=1e-3, maxIter=50)]).fit(labelled)


def churn_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(CustomerID, ChurnRisk) for a customer feature table, by a fitted or loaded model."""
    return model.transform(features).select("CustomerID", F.get(vector_to_array("probability"), F.lit(1)).alias("ChurnRisk"))


def fit_revenue(known: DataFrame) -> PipelineModel:
    """A model of the revenue in the following period, from customers with known outcomes.

    Most customers buy little or nothing and few buy very much. So the logarithm of the revenue is
    learned, and estimates are never negative. Turned back they would be too low in total; one factor
    makes their sum that of the known revenue."""
    labelled = known.withColumn("label", F.log1p("LaterRevenue"))
    fitted = Pipeline(stages=[*_described(), LinearRegression(featuresCol="signals", regParam=1e-3)]).fit(labelled)
    turned_back = "expm1(least(greatest(prediction, 0), 50))"
    total, estimated = fitted.transform(labelled).agg(F.sum("LaterRevenue"), F.sum(F.expr(turned_back))).first()
    factor = total / estimated if estimated else 1.0
    return PipelineModel([*fitted.stages, SQLTransformer(statement=f"SELECT *, {factor!r}D * {turned_back} AS ExpectedRevenue FROM __THIS__")])


def expected_revenue(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(CustomerID, ExpectedRevenue) for a customer feature table, by a fitted or loaded model."""
    return model.transform(features).select("CustomerID", "ExpectedRevenue")


def backtest(known: DataFrame, fit: Callable[[DataFrame], PipelineModel], estimate: Callable[[PipelineModel, DataFrame], DataFrame]) -> DataFrame:
    """What ``estimate`` gives for all customers of ``known``, each by a model that has not seen it.

    With customers in one fold only there is nothing to learn from, and the result is empty."""
    dealt = reliable_checkpoint(known.withColumn("fold", F.pmod(F.xxhash64("CustomerID"), F.lit(FOLDS))))
    folds = [r["fold"] for r in dealt.select("fold").distinct().orderBy("fold").collect()]
    if len(folds) < 2:
        return estimate(fit(known), known.where("false"))
    return reduce(DataFrame.union, [estimate(fit(dealt.where(F.col("fold") != fold)), dealt.where(F.col("fold") == fold)) for fold in folds])
