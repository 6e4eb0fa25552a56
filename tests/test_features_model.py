import datetime

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tillroll.operators.customers import customer_features
from tillroll.operators.features import CLUSTER_FEATURES, PopulationScaler, preparation_stages
from tillroll.operators.model import load_model, save_model, segmentation_model


def _features(spark, n=400, seed=2):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        rows.append((f"{10000 + i}", int(rng.integers(1, 700)), int(rng.integers(1, 60)),
                     float(rng.lognormal(7, 1.5)), int(rng.integers(1, 300))))
    return spark.createDataFrame(rows, "CustomerID string, RecencyDays long, FrequencyOrders long, "
                                       "MonetaryRevenue double, ProductDiversity long")


def test_population_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (4.0, 0.0), (4.0, 2.0), (10.0, 0.0), (10.0, 4.0), (20.0, 1.0)],
                               "a double, b double")
    model = PopulationScaler(["a", "b"]).fit(df)
    stds = model.getOrDefault(model.stds)
    assert abs(stds[0] - 6.577637) < 1e-6 and abs(stds[1] - 1.385051) < 1e-6


def test_preparation_matches_numpy(spark):
    df = _features(spark)
    model = Pipeline(stages=preparation_stages()).fit(df)
    got = model.transform(df).select("CustomerID", "PC1", "PC2").toPandas().sort_values("CustomerID")
    pdf = df.toPandas().sort_values("CustomerID")
    x = pdf[CLUSTER_FEATURES].to_numpy(float)
    z = np.log1p(np.minimum(x, np.percentile(x, 99, axis=0)))
    z = (z - z.mean(0)) / z.std(0)
    w, v = np.linalg.eigh(np.cov(z.T, bias=True))
    order = np.argsort(w)[::-1]
    comps = v[:, order[:2]].T
    for row in comps:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    assert np.abs(got[["PC1", "PC2"]].to_numpy() - z @ comps.T).max() < 1e-9
    ratios = model.stages[3].getVarianceRatios()
    assert abs(ratios[0] - w[order[0]] / w.sum()) < 1e-12


def test_saved_model_scores_like_the_fitted_one(spark, scratch):
    df = _features(spark)
    prep = Pipeline(stages=preparation_stages()).fit(df)
    names = {0: "a", 1: "b", 2: "c"}
    model = segmentation_model(prep, [[-1.0, 0.0], [0.0, 1.0], [1.5, -0.5]], names, {"a": "x", "b": "y"})
    before = model.transform(df).select("CustomerID", "Cluster", "SegmentName", "RecommendedMarketingAction")
    save_model(model, f"{scratch}/model")
    after = load_model(f"{scratch}/model").transform(df).select(
        "CustomerID", "Cluster", "SegmentName", "RecommendedMarketingAction")
    assert before.exceptAll(after).count() == 0 and after.count() == df.count()
    assert after.where(F.col("SegmentName") == "c").where(F.col("RecommendedMarketingAction").isNotNull()).count() == 0


def test_customer_features_read_the_lines_once(spark):
    day = datetime.datetime(2011, 5, 1)
    rows = [(f"C{i % 3}", f"I{i}", f"S{i % 4}", day + datetime.timedelta(days=i), 2.0, 1.0) for i in range(12)]
    lines = spark.createDataFrame(rows, "CustomerID string, InvoiceNo string, StockCode string, InvoiceDate timestamp_ntz, Revenue double, Quantity double")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    features = customer_features(lines.mapInArrow(counted, lines.schema)).orderBy("CustomerID").collect()
    assert [(r["CustomerID"], r["RecencyDays"], r["FrequencyOrders"]) for r in features] == [("C0", 3, 4), ("C1", 2, 4), ("C2", 1, 4)]
    assert read.value == len(rows)
