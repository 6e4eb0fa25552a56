"""Named jobs of the customer segmentation: clustering input, k-means, scores,
profiles, segment names and actions, and the saved model."""

from __future__ import annotations

import datetime
import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import read_stored, reliable_checkpoint
from tillroll.operators import campaigns, density, hierarchy, kmeans, metrics, mixture, segments
from tillroll.operators.customers import FEATURE_COLUMNS, customer_features, features_as_of
from tillroll.operators.features import CLUSTER_FEATURES, preparation_stages
from tillroll.operators.model import load_model, save_model, segmentation_model
from tillroll.plans.common import job_dir, load_tiers, with_tiers
from tillroll.plans.customers import features_of
from tillroll.sources.export import write_and_reload, write_csv
from tillroll.sources.transactions import read_table

CHOSEN_K = 4
SWEEP_KS = list(range(2, 9))
ACTIONS_TABLE = "segment_actions"
# Days between the two snapshots compared by segment_transitions: one quarter.
TRANSITION_DAYS = 90

# Descriptions of the final quality metrics.
METRIC_DESCRIPTIONS = {
    "Silhouette Score": "Mean over customers of how much closer they are to their own segment than to the next one; from -1 to 1, higher is better separated.",
    "Calinski-Harabasz Score": "Ratio of between-segment to within-segment dispersion, adjusted for the numbers of segments and customers; higher is better separated.",
    "Davies-Bouldin Index": "Mean over segments of the worst ratio of combined spread to centre distance; 0 is best, lower is better separated.",
    "PCA Variance Retained": "Share of the standardised feature variance kept by the two principal components, as a fraction.",
}


@dataclass
class Prepared:
    features: DataFrame
    preparation: PipelineModel
    points: DataFrame


def prepare(spark: SparkSession, tables_dir: str) -> Prepared:
    """Customer features, the fitted preparation chain and the PCA points."""
    return prepare_from(features_of(spark, tables_dir))


def prepare_from(features: DataFrame) -> Prepared:
    """Fit the preparation chain on materialised features and project them."""
    preparation = Pipeline(stages=preparation_stages()).fit(features)
    points = reliable_checkpoint(preparation.transform(features).select("CustomerID", "PC1", "PC2"))
    return Prepared(features, preparation, points)


def _stage(prepared: Prepared, i: int):
    return prepared.preparation.stages[i]


def _transformed(prepared: Prepared, upto: int) -> DataFrame:
    df = prepared.features
    for stage in prepared.preparation.stages[:upto]:
        df = stage.transform(df)
    return df


# --- clustering input ---------------------------------------------------------

def feature_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 99th-percentile cap of each clustering feature."""
    from tillroll.operators.features import FeatureCapper

    model = FeatureCapper().fit(features_of(spark, tables_dir))
    return spark.createDataFrame(list(zip(model.getFeatureCols(), model.getCaps())), "Feature string, Cap double")


def log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped clustering features on a log scale."""
    from tillroll.operators.features import FeatureCapper, Log1pTransformer

    features = features_of(spark, tables_dir)
    capped = FeatureCapper().fit(features).transform(features)
    return Log1pTransformer().transform(capped).select("CustomerID", *CLUSTER_FEATURES)


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped, logged and standardised clustering features."""
    prepared = prepare(spark, tables_dir)
    return _transformed(prepared, 3).select("CustomerID", *CLUSTER_FEATURES)


def pca_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first two principal-component coordinates."""
    return prepare(spark, tables_dir).points


def _loadings(spark: SparkSession, prepared: Prepared) -> DataFrame:
    projection = _stage(prepared, 3)
    comps = projection.getComponents()
    rows = [(f, float(comps[0][i]), float(comps[1][i])) for i, f in enumerate(projection.getFeatureCols())]
    return spark.createDataFrame(rows, "Feature string, PC1 double, PC2 double")


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings of the four features on the two components."""
    return _loadings(spark, prepare(spark, tables_dir))


def _variance(spark: SparkSession, prepared: Prepared) -> DataFrame:
    ratios = _stage(prepared, 3).getVarianceRatios()
    return spark.createDataFrame([(ratios[0], ratios[1], ratios[0] + ratios[1])],
                                 "PC1Ratio double, PC2Ratio double, VarianceRetained double")


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance share kept by the two components."""
    return _variance(spark, prepare(spark, tables_dir))


def clustering_preparation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write caps and loadings, save the fitted chain, return the PCA points."""
    base = job_dir(spark, "clustering_preparation", out_dir, tables_dir)
    prepared = prepare(spark, tables_dir)
    caps = _stage(prepared, 0)
    write_csv(spark.createDataFrame(list(zip(caps.getFeatureCols(), caps.getCaps())), "Feature string, Cap double"),
              f"{base}/clustering_feature_caps")
    write_csv(_loadings(spark, prepared), f"{base}/pca_loadings")
    prepared.preparation.write().overwrite().save(f"{base}/preparation_model")
    return prepared.points


# --- scores and profiles of the revenue-band labelling -------------------------

def _banded(spark: SparkSession, tables_dir: str) -> tuple[Prepared, DataFrame]:
    prepared = prepare(spark, tables_dir)
    banded = segments.revenue_quartile_labels(prepared.features, CHOSEN_K)
    labelled = reliable_checkpoint(banded.join(prepared.points, "CustomerID"))
    return prepared, labelled


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with their PCA coordinates and revenue-band cluster."""
    _, labelled = _banded(spark, tables_dir)
    return labelled.select("CustomerID", "MonetaryRevenue", "FrequencyOrders", "RecencyDays",
                           "ProductDiversity", "PC1", "PC2", "Cluster")


def cluster_inertia(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster sum of squares of the revenue-band labelling."""
    _, labelled = _banded(spark, tables_dir)
    return spark.createDataFrame([(metrics.inertia(labelled),)], "Inertia double")


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact silhouette of the revenue-band labelling."""
    _, labelled = _banded(spark, tables_dir)
    return spark.createDataFrame([(metrics.silhouette(labelled, "Cluster", CHOSEN_K),)], "SilhouetteScore double")


def calinski_harabasz(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calinski-Harabasz score of the revenue-band labelling."""
    _, labelled = _banded(spark, tables_dir)
    return spark.createDataFrame([(metrics.calinski_harabasz(labelled),)], "CalinskiHarabaszScore double")


def davies_bouldin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Davies-Bouldin index of the revenue-band labelling."""
    _, labelled = _banded(spark, tables_dir)
    return spark.createDataFrame([(metrics.davies_bouldin(labelled),)], "DaviesBouldinIndex double")


def sampled_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the revenue-band labelling estimated from a point sample."""
    _, labelled = _banded(spark, tables_dir)
    m, value = metrics.sampled_silhouette(labelled, "Cluster", CHOSEN_K)
    return spark.createDataFrame([(m, value)], "SampledPoints bigint, SilhouetteEstimate double")


def _banded_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reliable_checkpoint(segments.revenue_quartile_labels(features_of(spark, tables_dir), CHOSEN_K))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles and segment names of the revenue-band clusters."""
    profiles, _ = segments.cluster_profiles(_banded_features(spark, tables_dir))
    return profiles


def segment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and revenue shares of the revenue-band clusters."""
    return segments.segment_shares(_banded_features(spark, tables_dir))


def segment_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment name of each revenue-band cluster."""
    profiles, names = segments.cluster_profiles(_banded_features(spark, tables_dir))
    return segments.segment_name_table(spark, names)


def segment_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's revenue-band cluster and its segment name."""
    banded = _banded_features(spark, tables_dir)
    _, names = segments.cluster_profiles(banded)
    return segments.attach_names(banded, names).select("CustomerID", "Cluster", "SegmentName")


def marketing_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's segment and recommended action (revenue-band clusters)."""
    banded = _banded_features(spark, tables_dir)
    _, names = segments.cluster_profiles(banded)
    named = segments.attach_names(banded, names)
    actions = read_table(spark, tables_dir, ACTIONS_TABLE)
    return segments.attach_actions(named, actions).select("CustomerID", "SegmentName", "RecommendedMarketingAction")


# --- fitted clustering ----------------------------------------------------------

FITS_SCHEMA = "k int, restarts int, restart int, iterations int, inertia double, centers string, points string"


def _fits_dir(spark: SparkSession, tables_dir: str) -> str:
    return f"{job_dir(spark, 'cluster_sweep', None, tables_dir)}/fits"


def _identity(points: DataFrame) -> str:
    """Tells whether a stored fit belongs to these points."""
    place = F.xxhash64("CustomerID", F.round("PC1", 6), F.round("PC2", 6)).cast("decimal(38,0)")
    return "/".join(str(v) for v in points.agg(F.count("*"), F.sum(place)).first())


def store_fits(spark: SparkSession, tables_dir: str, prepared: Prepared, fits: dict[int, kmeans.KMeansFit], restarts: int) -> None:
    """Keep fits for the jobs that use the chosen number of clusters."""
    points = _identity(prepared.points)
    rows = [(k, restarts, f.restart, f.iterations, f.inertia, json.dumps(f.centers.tolist()), points) for k, f in fits.items()]
    spark.createDataFrame(rows, FITS_SCHEMA).coalesce(1).write.mode("append").parquet(_fits_dir(spark, tables_dir))


def stored_fits(spark: SparkSession, tables_dir: str, prepared: Prepared, ks: list[int], restarts: int = kmeans.DEFAULT_RESTARTS) -> dict[int, kmeans.KMeansFit]:
    """The sweep's fits over the same points; those that no sweep has stored are fitted now."""
    own = F.col("k").isin(*ks) & (F.col("restarts") == restarts) & (F.col("points") == _identity(prepared.points))
    rows = read_stored(spark, _fits_dir(spark, tables_dir), FITS_SCHEMA).where(own).dropDuplicates(["k"]).collect()
    fits = {r["k"]: kmeans.KMeansFit(r["k"], np.array(json.loads(r["centers"])), r["inertia"], r["restart"], r["iterations"]) for r in rows}
    missing = [k for k in ks if k not in fits]
    if missing:
        fitted = kmeans.fit_kmeans(prepared.points, missing, restarts=restarts)
        store_fits(spark, tables_dir, prepared, fitted, restarts)
        fits |= fitted
    return fits


def chosen_fit(spark: SparkSession, tables_dir: str, prepared: Prepared, restarts: int = kmeans.DEFAULT_RESTARTS) -> kmeans.KMeansFit:
    """The four-cluster fit."""
    return stored_fits(spark, tables_dir, prepared, [CHOSEN_K], restarts)[CHOSEN_K]


def label_points(prepared: Prepared, fit: kmeans.KMeansFit) -> DataFrame:
    return prepared.points.withColumn("Cluster", kmeans.nearest_center(fit.centers))


def kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-cluster k-means labelling of the PCA points, best of 50 restarts."""
    prepared = prepare(spark, tables_dir)
    fit = kmeans.fit_kmeans(prepared.points, [CHOSEN_K])[CHOSEN_K]
    return label_points(prepared, fit).select("CustomerID", "PC1", "PC2", "Cluster")


def sweep(prepared: Prepared, ks=SWEEP_KS, restarts: int = kmeans.DEFAULT_RESTARTS):
    """Fits for every k and their scores; the silhouettes share one tiled pass."""
    fits = kmeans.fit_kmeans(prepared.points, ks, restarts=restarts)
    labelled = prepared.points.withColumns(
        {f"L{k}": kmeans.nearest_center(fits[k].centers) for k in ks}
    )
    labelled = reliable_checkpoint(labelled)
    names = [f"L{k}" for k in ks]
    sils = metrics.silhouettes(labelled, names, list(ks))
    scores = metrics.centroid_scores(labelled, names)
    rows = []
    for k, name, sil in zip(ks, names, sils):
        sc = scores[name]
        rows.append((k, sc["inertia"], sil, sc["calinski_harabasz"], sc["davies_bouldin"]))
    return fits, labelled, rows


SWEEP_SCHEMA = ("NumberOfClusters bigint, Inertia double, SilhouetteScore double, "
                "CalinskiHarabaszScore double, DaviesBouldinIndex double")


def cluster_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and score k = 2..8; keep each k's centers and write the table."""
    base = job_dir(spark, "cluster_sweep", out_dir, tables_dir)
    prepared = prepare(spark, tables_dir)
    fits, _, rows = sweep(prepared)
    table = spark.createDataFrame(rows, SWEEP_SCHEMA)
    store_fits(spark, tables_dir, prepared, fits, kmeans.DEFAULT_RESTARTS)
    write_csv(table, f"{base}/cluster_number_evaluation")
    return table


def _final_metrics(spark: SparkSession, labelled: DataFrame, prepared: Prepared) -> DataFrame:
    sil = metrics.silhouette(labelled, "Cluster", CHOSEN_K)
    ch = metrics.calinski_harabasz(labelled)
    db = metrics.davies_bouldin(labelled)
    ratios = _stage(prepared, 3).getVarianceRatios()
    values = [("Silhouette Score", sil), ("Calinski-Harabasz Score", ch), ("Davies-Bouldin Index", db),
              ("PCA Variance Retained", ratios[0] + ratios[1])]
    return spark.createDataFrame([(m, float(v), METRIC_DESCRIPTIONS[m]) for m, v in values],
                                 "Metric string, Value double, Interpretation string")


def final_evaluation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality of the four-cluster segmentation, written as a table."""
    prepared = prepare(spark, tables_dir)
    labelled = reliable_checkpoint(label_points(prepared, chosen_fit(spark, tables_dir, prepared)))
    table = _final_metrics(spark, labelled, prepared)
    write_csv(table, f"{job_dir(spark, 'final_evaluation', out_dir, tables_dir)}/final_model_evaluation")
    return table


def mixture_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers by a four-part Gaussian mixture; its scores and those of the k-means segments are written side by side."""
    base = job_dir(spark, "mixture_segments", out_dir, tables_dir)
    prepared = prepare(spark, tables_dir)
    clustered = reliable_checkpoint(label_points(prepared, chosen_fit(spark, tables_dir, prepared)))
    soft = write_and_reload(mixture.soft_segments(clustered, mixture.fit_mixture(clustered, CHOSEN_K)), f"{base}/mixture_segments")
    both = reliable_checkpoint(clustered.join(soft.select("CustomerID", "Component"), "CustomerID"))
    labels = ["Cluster", "Component"]
    scores = metrics.centroid_scores(both, labels)
    rows = [("Silhouette Score", *metrics.silhouettes(both, labels, [CHOSEN_K] * 2))]
    # Null for fewer than two segments, or no more customers than segments.
    rows += [(name, *(scores[label][key] for label in labels)) for name, key in
             (("Calinski-Harabasz Score", "calinski_harabasz"), ("Davies-Bouldin Index", "davies_bouldin"))]
    write_csv(spark.createDataFrame(rows, "Metric string, KMeans double, Mixture double"), f"{base}/segmentation_comparison")
    return soft


def _scores(labelled: DataFrame, labels: list[str], ks: list[int]) -> list[list[float | None]]:
    """Silhouette, Calinski-Harabasz and Davies-Bouldin score of each labelling; null for fewer than two clusters."""
    others = metrics.centroid_scores(labelled, labels)
    rows = []
    for label, silhouette in zip(labels, metrics.silhouettes(labelled, labels, ks), strict=True):
        several = others[label]["davies_bouldin"] is not None
        rows.append([silhouette if several else None, others[label]["calinski_harabasz"], others[label]["davies_bouldin"]])
    return rows


SCORE_NAMES = ["Silhouette Score", "Calinski-Harabasz Score", "Davies-Bouldin Index"]


def segment_hierarchy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers in two to eight nested clusters; the scores of every level and of k-means are written side by side."""
    base = job_dir(spark, "segment_hierarchy", out_dir, tables_dir)
    prepared = prepare(spark, tables_dir)
    cuts = hierarchy.nested_cuts(prepared.points, SWEEP_KS[-1])
    fits = stored_fits(spark, tables_dir, prepared, SWEEP_KS)
    levels, means = [f"Cluster{k}" for k in SWEEP_KS], [f"KMeans{k}" for k in SWEEP_KS]
    labels = {f"Cluster{k}": hierarchy.cluster_after(cuts[: k - 1]) for k in SWEEP_KS}
    labels |= {f"KMeans{k}": kmeans.nearest_center(fits[k].centers) for k in SWEEP_KS}
    labelled = reliable_checkpoint(prepared.points.withColumns(labels))
    found = _scores(labelled, means + levels, SWEEP_KS * 2)
    rows = [(k, name, found[i][j], found[i + len(SWEEP_KS)][j]) for i, k in enumerate(SWEEP_KS) for j, name in enumerate(SCORE_NAMES)]
    write_csv(spark.createDataFrame(rows, "NumberOfClusters int, Metric string, KMeans double, Hierarchy double"), f"{base}/level_comparison")
    return labelled.select("CustomerID", *levels)


def density_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense groups of similar customers and the outliers; scores of the groups and of k-means are written side by side."""
    base = job_dir(spark, "density_segments", out_dir, tables_dir)
    prepared = prepare(spark, tables_dir)
    found = write_and_reload(density.density_segments(prepared.points), f"{base}/density_segments")
    clustered = reliable_checkpoint(label_points(prepared, chosen_fit(spark, tables_dir, prepared)))
    grouped = found.where(F.col("DensityGroup").isNotNull())
    groups = (grouped.agg(F.max("DensityGroup")).first()[0] or 0) + 1
    own = _scores(grouped, ["DensityGroup"], [groups])[0] if groups > 1 else [None] * 3
    rows = list(zip(SCORE_NAMES, _scores(clustered, ["Cluster"], [CHOSEN_K])[0], own, strict=True))
    write_csv(spark.createDataFrame(rows, "Metric string, KMeans double, DensityGroups double"), f"{base}/segmentation_comparison")
    return found


@dataclass
class Segmentation:
    prepared: Prepared
    fit: kmeans.KMeansFit
    customers: DataFrame
    profiles: DataFrame
    names: dict[int, str]
    actions: dict[str, str]
    model: PipelineModel


def segment(spark: SparkSession, tables_dir: str, fit: kmeans.KMeansFit | None = None,
            prepared: Prepared | None = None) -> Segmentation:
    """The four-cluster segmentation: labels, profiles, names, actions, model."""
    prepared = prepared or prepare(spark, tables_dir)
    fit = fit or chosen_fit(spark, tables_dir, prepared)
    clusters = label_points(prepared, fit).select("CustomerID", "Cluster")
    labelled = reliable_checkpoint(prepared.features.join(clusters, "CustomerID"))
    profiles, names = segments.cluster_profiles(labelled)
    actions_df = read_table(spark, tables_dir, ACTIONS_TABLE)
    customers = segments.attach_actions(segments.attach_names(labelled, names), actions_df)
    customers = customers.select(*FEATURE_COLUMNS, "Cluster", "SegmentName", "RecommendedMarketingAction")
    action_map = {r["segment_name"]: r["action"] for r in actions_df.select("segment_name", "action")
                  .where(F.col("segment_name").isin(list(names.values()))).collect()}
    model = segmentation_model(prepared.preparation, fit.centers.tolist(), names, action_map)
    return Segmentation(prepared, fit, customers, profiles, names, action_map, model)


def final_segmentation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segmented customers; profiles and the two lookup maps are written too."""
    base = job_dir(spark, "final_segmentation", out_dir, tables_dir)
    seg = segment(spark, tables_dir)
    customers = write_and_reload(seg.customers, f"{base}/customer_segments")
    write_and_reload(seg.profiles, f"{base}/cluster_profiles")
    maps = [("cluster_to_segment", json.dumps({str(k): v for k, v in seg.names.items()})),
            ("segment_to_action", json.dumps(seg.actions))]
    write_and_reload(spark.createDataFrame(maps, "Map string, Entries string"), f"{base}/lookup_maps")
    return customers


def campaign_groups(spark: SparkSession, tables_dir: str, out_dir: str | None = None, campaign: str = "") -> DataFrame:
    """Customers with their segment's action, a tenth of each segment held back as a control group that spends alike.

    Also writes how both groups compare, as ``group_balance``. Another name of the ``campaign`` draws other customers."""
    base = job_dir(spark, "campaign_groups", out_dir, tables_dir)
    grouped = campaigns.campaign_groups(segment(spark, tables_dir).customers, campaign)
    columns = ["CustomerID", "SegmentName", "RecommendedMarketingAction", "MonetaryRevenue", "CampaignGroup"]
    stored = write_and_reload(grouped.select(*columns, "FrequencyOrders"), f"{base}/campaign_groups")
    write_csv(campaigns.group_balance(stored), f"{base}/group_balance")
    return stored.select(*columns)


def segment_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PCA coordinates, cluster and segment name of every customer."""
    seg = segment(spark, tables_dir)
    labelled = label_points(seg.prepared, seg.fit)
    return segments.attach_names(labelled, seg.names).select("CustomerID", "PC1", "PC2", "Cluster", "SegmentName")


def segment_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and customers of each segment per month."""
    seg = segment(spark, tables_dir)
    lines = load_tiers(spark, tables_dir).customers
    return segments.segment_monthly_revenue(lines, seg.customers)


def segment_country_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue of each segment per country."""
    seg = segment(spark, tables_dir)
    lines = load_tiers(spark, tables_dir).customers
    return segments.segment_country_mix(lines, seg.customers)


SNAPSHOT_COLUMNS = ["CustomerID", "InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "Revenue"]
TRANSITIONS_SCHEMA = ("FromSegment string, ToSegment string, Customers bigint, ShareOfFromPct double, "
                      "ActiveCustomers bigint, WindowRevenue double")


def segment_transitions(spark: SparkSession, tables_dir: str, lookback_days: int = TRANSITION_DAYS) -> DataFrame:
    """How customers moved between segments over the last ``lookback_days``.

    The fitted four-cluster model scores two snapshots: the customers as they
    stood ``lookback_days`` before the recency anchor (lines before that moment
    only, recency counted to it) and as they stand now. Nothing is refitted
    for the earlier snapshot, so caps, scaling, components, centers and names
    are the same and a change of segment is a change of behaviour. One row per
    (FromSegment, ToSegment) pair: customers, their share of the origin
    segment, how many bought in between and what they spent then. FromSegment
    is null for customers whose first purchase falls after the earlier snapshot.
    """
    # The customer lines are cleaned once and read by every step below.
    lines = reliable_checkpoint(load_tiers(spark, tables_dir).customers.select(*SNAPSHOT_COLUMNS))
    features = reliable_checkpoint(customer_features(lines).select(*FEATURE_COLUMNS))
    latest = features.agg(F.max("LastPurchaseDate").alias("m")).first()["m"]
    if latest is None:
        return spark.createDataFrame([], TRANSITIONS_SCHEMA)
    seg = segment(spark, tables_dir, prepared=prepare_from(features))
    cutoff = latest + datetime.timedelta(days=1) - datetime.timedelta(days=lookback_days)
    earlier = seg.model.transform(features_as_of(lines, cutoff)).select("CustomerID", "SegmentName")
    between = lines.where(F.col("InvoiceDate") >= F.lit(cutoff).cast("timestamp_ntz"))
    return segments.segment_transitions(earlier, seg.customers, between)


def model_save(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the segmentation, save it as a PipelineModel, list its stages."""
    base = job_dir(spark, "segmentation_model", out_dir, tables_dir)
    seg = segment(spark, tables_dir)
    save_model(seg.model, f"{base}/model")
    rows = [(i, type(s).__name__, json.dumps({p.name: v for p, v in s.extractParamMap().items()}, default=str))
            for i, s in enumerate(seg.model.stages)]
    return spark.createDataFrame(rows, "Stage bigint, Kind string, Params string")


def model_apply(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score every customer with the saved model, fitting nothing.

    Without ``model_dir`` the model is the one that :func:`model_save` saved for
    these tables. It is an error if there is none.
    """
    model = load_model(model_dir or f"{job_dir(spark, 'segmentation_model', None, tables_dir)}/model")
    scored = model.transform(features_of(spark, tables_dir))
    return scored.select("CustomerID", "PC1", "PC2", "Cluster", "SegmentName", "RecommendedMarketingAction")


# --- expected results as DuckDB SQL, used by the tests -------------------------

_BANDED = """
, banded AS (
  SELECT *, floor(4.0 * (row_number() OVER (ORDER BY MonetaryRevenue DESC, CustomerID) - 1)
                / count(*) OVER ())::BIGINT AS Cluster
  FROM features
)
"""


def _with_banded(select_sql: str) -> str:
    return with_tiers(_BANDED + select_sql).replace("\n, banded AS", ",\nbanded AS")


FEATURE_CAPS_SQL = with_tiers(
    "\nUNION ALL\n".join(f"SELECT '{c}' AS Feature, quantile_cont({c}, 0.99)::DOUBLE AS Cap FROM features"
                         for c in CLUSTER_FEATURES)
)

LOG_FEATURES_SQL = with_tiers(
    "SELECT CustomerID, "
    + ", ".join(f"ln(1 + least({c}, (SELECT quantile_cont({c}, 0.99) FROM features)))::DOUBLE AS {c}"
                for c in CLUSTER_FEATURES)
    + " FROM features"
)

SEGMENT_SHARES_SQL = _with_banded("""
SELECT Cluster, count(*)::BIGINT AS Customers, 100.0 * count(*) / sum(count(*)) OVER () AS CustomerSharePct,
       sum(MonetaryRevenue) AS TotalRevenue,
       100.0 * sum(MonetaryRevenue) / sum(sum(MonetaryRevenue)) OVER () AS RevenueSharePct
FROM banded GROUP BY Cluster
""")

SCALE_FEATURES_SQL = with_tiers(
    ", logged AS (SELECT CustomerID, "
    + ", ".join(f"ln(1 + least({c}, (SELECT quantile_cont({c}, 0.99) FROM features))) AS {c}"
                for c in CLUSTER_FEATURES)
    + " FROM features)\nSELECT CustomerID, "
    + ", ".join(f"CASE WHEN (SELECT stddev_pop({c}) FROM logged) > 0 THEN ({c} - (SELECT avg({c}) FROM logged))"
                f" / (SELECT stddev_pop({c}) FROM logged) ELSE 0.0 END AS {c}" for c in CLUSTER_FEATURES)
    + " FROM logged"
).replace("\n, logged AS", ",\nlogged AS")

_PROFILES = """
, prof AS (
  SELECT Cluster, count(*)::BIGINT AS Customers,
         100.0 * count(*) / sum(count(*)) OVER () AS CustomerSharePct,
         avg(RecencyDays) AS MeanRecency, median(RecencyDays)::DOUBLE AS MedianRecency,
         avg(FrequencyOrders) AS MeanFrequency, median(FrequencyOrders)::DOUBLE AS MedianFrequency,
         avg(MonetaryRevenue) AS MeanMonetaryValue, median(MonetaryRevenue)::DOUBLE AS MedianMonetaryValue,
         avg(ProductDiversity) AS MeanProductDiversity, median(ProductDiversity)::DOUBLE AS MedianProductDiversity,
         100.0 * sum(MonetaryRevenue) / sum(sum(MonetaryRevenue)) OVER () AS RevenueSharePct,
         sum(MonetaryRevenue) AS TotalRevenue
  FROM banded GROUP BY Cluster
),
champ AS (
  SELECT Cluster FROM prof
  ORDER BY -MeanRecency + 20 * MeanFrequency + MeanMonetaryValue / 100 + MeanProductDiversity DESC, Cluster LIMIT 1
),
lapsed AS (
  SELECT Cluster FROM prof WHERE Cluster NOT IN (SELECT Cluster FROM champ)
  ORDER BY MeanRecency DESC, Cluster LIMIT 1
),
regular AS (
  SELECT Cluster FROM prof
  WHERE Cluster NOT IN (SELECT Cluster FROM champ) AND Cluster NOT IN (SELECT Cluster FROM lapsed)
  ORDER BY MeanMonetaryValue DESC, Cluster LIMIT 1
),
names AS (
  SELECT Cluster,
         CASE WHEN Cluster IN (SELECT Cluster FROM champ) THEN 'Champions / Loyal High-Value'
              WHEN Cluster IN (SELECT Cluster FROM lapsed) THEN 'At-Risk / Lapsed'
              WHEN Cluster IN (SELECT Cluster FROM regular) THEN 'Regular / Promising'
              ELSE 'Recent Occasional / Low-Value' END AS SegmentName
  FROM prof
)
"""


def _with_profiles(select_sql: str) -> str:
    return _with_banded(_PROFILES + select_sql).replace("\n, prof AS", ",\nprof AS")


SEGMENT_NAMES_SQL = _with_profiles("SELECT Cluster, SegmentName FROM names")

CLUSTER_PROFILES_SQL = _with_profiles("""
SELECT p.Cluster, n.SegmentName, Customers, CustomerSharePct, MeanRecency, MedianRecency, MeanFrequency,
       MedianFrequency, MeanMonetaryValue, MedianMonetaryValue, MeanProductDiversity, MedianProductDiversity,
       RevenueSharePct, TotalRevenue
FROM prof p JOIN names n USING (Cluster)
""")

SEGMENT_LOOKUP_SQL = _with_profiles(
    "SELECT b.CustomerID, b.Cluster, n.SegmentName FROM banded b LEFT JOIN names n USING (Cluster)"
)

MARKETING_ACTIONS_SQL = _with_profiles("""
SELECT b.CustomerID, n.SegmentName, a.action AS RecommendedMarketingAction
FROM banded b LEFT JOIN names n USING (Cluster) LEFT JOIN segment_actions a ON a.segment_name = n.SegmentName
""")

# Principal components by power iteration and deflation on the 4x4 covariance
# of the standardised features, then the scores of the revenue-band labelling.
_F = CLUSTER_FEATURES
_Z = ", ".join(
    f"CASE WHEN (SELECT stddev_pop({c}) FROM logged) > 0 THEN ({c} - (SELECT avg({c}) FROM logged))"
    f" / (SELECT stddev_pop({c}) FROM logged) ELSE 0.0 END AS z{i}" for i, c in enumerate(_F)
)
_COV = ", ".join(f"covar_pop(z{i}, z{j}) AS c{i}{j}" for i in range(4) for j in range(4))


def _power(name: str, matrix: str) -> str:
    rows = ", ".join(
        f"{' + '.join(f'{matrix}{i}{j} * v{j}' for j in range(4))} AS w{i}" for i in range(4)
    )
    return f"""
{name}(i, v0, v1, v2, v3) AS (
  SELECT 0, 0.5::DOUBLE, 0.5::DOUBLE, 0.5::DOUBLE, 0.5::DOUBLE
  UNION ALL
  SELECT i + 1, w0 / nrm, w1 / nrm, w2 / nrm, w3 / nrm FROM (
    SELECT i, w0, w1, w2, w3, sqrt(w0 * w0 + w1 * w1 + w2 * w2 + w3 * w3) AS nrm FROM (
      SELECT i, {rows} FROM {name}, {matrix}_t WHERE i < 300))
)"""


def _signed(src: str, out: str) -> str:
    big = "greatest(abs(v0), abs(v1), abs(v2), abs(v3))"
    sign = (f"CASE WHEN abs(v0) = {big} THEN sign(v0) WHEN abs(v1) = {big} THEN sign(v1) "
            f"WHEN abs(v2) = {big} THEN sign(v2) ELSE sign(v3) END")
    return f"""
{out} AS (SELECT v0 * s AS e0, v1 * s AS e1, v2 * s AS e2, v3 * s AS e3
          FROM (SELECT *, {sign} AS s FROM {src} WHERE i = 300))"""


_QUAD = " + ".join(f"c{i}{j} * a.e{i} * a.e{j}" for i in range(4) for j in range(4))
_DEFLATED = ", ".join(f"c{i}{j} - lam1 * a.e{i} * a.e{j} AS d{i}{j}" for i in range(4) for j in range(4))
_QUAD2 = " + ".join(f"c{i}{j} * b.e{i} * b.e{j}" for i in range(4) for j in range(4))

_PCA = f"""
, logged AS (SELECT CustomerID, {", ".join(f"ln(1 + least({c}, (SELECT quantile_cont({c}, 0.99) FROM features))) AS {c}" for c in _F)}
             FROM features),
z AS (SELECT CustomerID, {_Z} FROM logged),
c_t AS (SELECT {_COV} FROM z),
{_power("p1", "c").strip()},
{_signed("p1", "e1").strip()},
lam AS (SELECT ({_QUAD}) AS lam1, c00 + c11 + c22 + c33 AS trace FROM c_t, e1 a),
d_t AS (SELECT {_DEFLATED} FROM c_t, e1 a, lam),
{_power("p2", "d").strip()},
{_signed("p2", "e2").strip()},
lam2 AS (SELECT ({_QUAD2}) AS lam2 FROM c_t, e2 b),
points AS (
  SELECT CustomerID, {" + ".join(f"z{i} * a.e{i}" for i in range(4))} AS PC1,
         {" + ".join(f"z{i} * b.e{i}" for i in range(4))} AS PC2
  FROM z, e1 a, e2 b
)
"""


def _with_pca(select_sql: str) -> str:
    sql = with_tiers(_PCA + select_sql).replace("\n, logged AS", ",\nlogged AS")
    return "WITH RECURSIVE " + sql[len("WITH "):]


PCA_POINTS_SQL = _with_pca("SELECT CustomerID, PC1, PC2 FROM points")
CLUSTERING_PREPARATION_SQL = PCA_POINTS_SQL

PCA_LOADINGS_SQL = _with_pca(
    "\nUNION ALL\n".join(f"SELECT '{c}' AS Feature, a.e{i} AS PC1, b.e{i} AS PC2 FROM e1 a, e2 b" for i, c in enumerate(_F))
)

PCA_VARIANCE_SQL = _with_pca(
    "SELECT lam1 / trace AS PC1Ratio, lam2 / trace AS PC2Ratio, (lam1 + lam2) / trace AS VarianceRetained FROM lam, lam2"
)

_LABELLED = """
, banded AS (
  SELECT *, floor(4.0 * (row_number() OVER (ORDER BY MonetaryRevenue DESC, CustomerID) - 1)
                / count(*) OVER ())::BIGINT AS Cluster
  FROM features
),
lp AS (SELECT p.CustomerID, p.PC1, p.PC2, b.Cluster FROM points p JOIN banded b USING (CustomerID)),
cm AS (SELECT Cluster, count(*) AS n, avg(PC1) AS mx, avg(PC2) AS my FROM lp GROUP BY Cluster),
own AS (SELECT lp.*, cm.mx, cm.my, (PC1 - mx) ^ 2 + (PC2 - my) ^ 2 AS d2 FROM lp JOIN cm USING (Cluster)),
pairs AS (
  SELECT a.CustomerID, a.Cluster AS own, b.Cluster AS other,
         sum(sqrt((a.PC1 - b.PC1) ^ 2 + (a.PC2 - b.PC2) ^ 2)) AS total
  FROM lp a JOIN lp b ON a.CustomerID <> b.CustomerID GROUP BY 1, 2, 3
),
sil AS (
  SELECT c.CustomerID,
         CASE WHEN (SELECT n FROM cm WHERE cm.Cluster = c.Cluster) <= 1 THEN 0.0
              ELSE coalesce((bb - aa) / nullif(greatest(aa, bb), 0), 0.0) END AS s
  FROM (
    SELECT lp.CustomerID, lp.Cluster,
           (SELECT total FROM pairs p WHERE p.CustomerID = lp.CustomerID AND p.other = lp.Cluster)
             / ((SELECT n FROM cm WHERE cm.Cluster = lp.Cluster) - 1) AS aa,
           (SELECT min(total / cm.n) FROM pairs p JOIN cm ON cm.Cluster = p.other
             WHERE p.CustomerID = lp.CustomerID AND p.other <> lp.Cluster) AS bb
    FROM lp) c
),
spread AS (SELECT Cluster, avg(sqrt(d2)) AS s FROM own GROUP BY Cluster),
db AS (
  SELECT avg(worst) AS v FROM (
    SELECT i.Cluster, max(CASE WHEN sqrt((i.mx - j.mx) ^ 2 + (i.my - j.my) ^ 2) = 0 THEN 0.0
                           ELSE (si.s + sj.s) / sqrt((i.mx - j.mx) ^ 2 + (i.my - j.my) ^ 2) END) AS worst
    FROM cm i JOIN cm j ON i.Cluster <> j.Cluster JOIN spread si ON si.Cluster = i.Cluster
         JOIN spread sj ON sj.Cluster = j.Cluster
    GROUP BY i.Cluster)
)
"""


def _with_labelled(select_sql: str) -> str:
    return _with_pca(_LABELLED + select_sql).replace("\n, banded AS", ",\nbanded AS")


ASSIGN_CLUSTERS_SQL = _with_labelled("""
SELECT b.CustomerID, b.MonetaryRevenue, b.FrequencyOrders::BIGINT AS FrequencyOrders,
       b.RecencyDays::BIGINT AS RecencyDays, b.ProductDiversity::BIGINT AS ProductDiversity, lp.PC1, lp.PC2, b.Cluster
FROM banded b JOIN lp USING (CustomerID)
""")
CLUSTER_INERTIA_SQL = _with_labelled("SELECT sum(d2) AS Inertia FROM own")
SILHOUETTE_SCORE_SQL = _with_labelled("SELECT avg(s) AS SilhouetteScore FROM sil")
SAMPLED_SILHOUETTE_SQL = _with_labelled("SELECT count(*)::BIGINT AS SampledPoints, avg(s) AS SilhouetteEstimate FROM sil")
CALINSKI_HARABASZ_SQL = _with_labelled("""
SELECT CASE WHEN w = 0 THEN 1.0 ELSE (b / (k - 1)) / (w / (n - k)) END AS CalinskiHarabaszScore
FROM (SELECT (SELECT sum(d2) FROM own) AS w,
             (SELECT sum(cm.n * ((cm.mx - g.gx) ^ 2 + (cm.my - g.gy) ^ 2))
                FROM cm, (SELECT avg(PC1) AS gx, avg(PC2) AS gy FROM lp) g) AS b,
             (SELECT count(*) FROM cm) AS k, (SELECT count(*) FROM lp) AS n)
""")
DAVIES_BOULDIN_SQL = _with_labelled("SELECT v AS DaviesBouldinIndex FROM db")
