import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import kmeans, metrics
from tillroll.plans import analysis, customers, sales, segmentation
from tillroll.plans.cleaning import customer_sales


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def run(spark, tables):
    """One whole analysis, with the manifest of what it wrote."""
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return out, analysis.retail_analysis_run(spark, tables, out).collect()


def test_fitted_points_are_nearest_their_own_mean(spark, tables):
    found = segmentation.kmeans_fit(spark, tables).toPandas()
    means = found.groupby("Cluster")[["PC1", "PC2"]].mean()
    assert list(means.index) == [0, 1, 2, 3]
    apart = ((found[["PC1", "PC2"]].to_numpy()[:, None] - means.to_numpy()[None]) ** 2).sum(axis=2)
    assert (apart.argmin(axis=1) == found["Cluster"]).all()


def test_every_label_is_used_with_repeated_points(spark):
    places = [(0.0, 0.0), (0.0, 0.1), (5.0, 5.0), (9.0, 0.0)]
    df = spark.createDataFrame([(str(i), *places[0 if i < 400 else i % 4]) for i in range(420)], "CustomerID string, PC1 double, PC2 double")
    fit = kmeans.fit_kmeans(df, [4], restarts=5)[4]
    assert fit.inertia < 1e-12 and len(df.select(kmeans.nearest_center(fit.centers)).distinct().collect()) == 4


def test_jobs_reuse_the_stored_fit(spark, tables, monkeypatch):
    scores = {r["NumberOfClusters"]: r for r in segmentation.cluster_sweep(spark, tables).collect()}
    monkeypatch.setattr(kmeans, "fit_kmeans", lambda *a, **k: pytest.fail("fitted again"))
    customers_ = segmentation.final_segmentation(spark, tables)
    points = segmentation.segment_points(spark, tables)
    final = {r["Metric"]: r["Value"] for r in segmentation.final_evaluation(spark, tables).collect()}
    assert abs(final["Silhouette Score"] - scores[4]["SilhouetteScore"]) < 1e-9
    assert customers_.join(points, ["CustomerID", "Cluster", "SegmentName"]).count() == customers_.count() == points.count()
    x = points.toPandas()
    means = x.groupby("Cluster")[["PC1", "PC2"]].transform("mean")
    assert abs(((x[["PC1", "PC2"]] - means) ** 2).to_numpy().sum() - scores[4]["Inertia"]) < 1e-6

    listed = segmentation.model_save(spark, tables)
    applied = segmentation.model_apply(spark, tables)
    same = ["CustomerID", "Cluster", "SegmentName", "RecommendedMarketingAction"]
    assert listed.count() > 4 and applied.select(same).exceptAll(customers_.select(same)).count() == 0

    monthly, mix = segmentation.segment_monthly_revenue(spark, tables), segmentation.segment_country_mix(spark, tables)
    lines = customer_sales(spark, tables)
    for table, placed in ((monthly, lines), (mix, lines.where("Country is not null"))):
        revenue = next(c for c in table.columns if "Revenue" in c and "Pct" not in c)
        assert abs(table.agg(F.sum(revenue)).first()[0] - placed.agg(F.sum("Revenue")).first()[0]) < 1e-3


def test_applying_needs_a_saved_model(spark, tables, scratch):
    with pytest.raises(Exception, match="(?i)exist"):
        segmentation.model_apply(spark, tables, f"{scratch}/none")


def test_a_sample_copies_each_point_once_per_tile_of_the_sample(spark, monkeypatch):
    rng = np.random.default_rng(0)
    rows = [(str(i), float(x), float(y), int(x > 0)) for i, (x, y) in enumerate(rng.normal(size=(2000, 2)))]
    df = spark.createDataFrame(rows, "CustomerID string, PC1 double, PC2 double, Cluster int")
    exact = metrics.silhouette(df, "Cluster", 2)
    size, estimate = metrics.sampled_silhouette(df, "Cluster", 2, sample=500, tile_size=250)
    assert size == 500 and abs(estimate - exact) < 0.05
    assert abs(metrics.silhouette(df, "Cluster", 2, tile_size=300) - exact) < 1e-9


def test_the_whole_run_writes_what_it_lists(spark, tables, run):
    out, manifest = run
    listed = {(r["Output"], r["TableName"]): r["Rows"] for r in manifest}
    results = [name for kind, name in listed if kind == "results"]
    assert len(results) == 16 and sum(kind == "report" for kind, _ in listed) == 11
    for name in results:
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/results/{name}")
        assert written.count() == listed["results", name], name
    for (kind, name), rows in listed.items():
        if kind == "report":
            assert spark.read.parquet(f"{out}/report/{analysis._dataset_folder(name)}").count() == rows


def test_exports_and_figures_of_the_run(spark, tables, scratch):
    figures = analysis.headline_kpis(spark, tables, f"{scratch}/a").first()
    orders = sales.order_values(spark, tables).agg(F.count("*"), F.sum("OrderValue")).first()
    assert figures["CompletedOrders"] == orders[0] and abs(figures["Revenue"] - orders[1]) < 1e-3
    assert analysis.report_export(spark, tables, f"{scratch}/b").count() == 11
    assert analysis.result_export(spark, tables, f"{scratch}/c").count() == 16
    assert customers.sales_chart_data(spark, tables, f"{scratch}/d").count() > 3


def test_approximate_figures_are_close(spark, tables):
    exact = {r["Country"]: r for r in sales.country_sales(spark, tables).collect()}
    for r in sales.approx_country_customers(spark, tables).collect():
        counts = [r[c] for c in r.asDict() if "Customer" in c]
        own = [exact[r["Country"]][c] for c in exact[r["Country"]].asDict() if "Customer" in c]
        assert abs(counts[0] - own[0]) <= max(2, 0.1 * own[0])
    values = sorted(r["OrderValue"] for r in sales.order_values(spark, tables).collect())
    for r in customers.approx_order_value_quantiles(spark, tables).collect():
        percent, value = (float(v) for v in list(r)[:2])
        assert abs(np.searchsorted(values, value) / len(values) - percent / 100) < 0.03
