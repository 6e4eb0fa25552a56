"""The whole analysis in one run, and the reports built from it.

One run computes every stage once: the deduplicated lines and each cleaning
tier are written and read back (later stages start from the written tables,
not from the lineage), the k sweep fits all k together, the chosen k reuses
the sweep's fit, and the final scores reuse the sweep's scores of that k.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint
from tillroll.operators import cleaning, customers, quality, sales
from tillroll.operators.model import save_model
from tillroll.plans import segmentation as seg
from tillroll.plans.common import job_dir, load_raw
from tillroll.sources.export import manifest, write_and_reload, write_csv, write_parquet

log = logging.getLogger(__name__)

# Rows of the top-product report.
REPORT_TOP_PRODUCTS = 100


@dataclass
class Analysis:
    base: str
    raw: DataFrame
    dedup: DataFrame
    clean: DataFrame
    sales: DataFrame
    customer_lines: DataFrame
    features: DataFrame
    prepared: seg.Prepared | None = None
    sweep_rows: list = field(default_factory=list)
    segmentation: seg.Segmentation | None = None
    evaluation: DataFrame | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)


def run_analysis(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    sweep: bool = True,
    restarts: int = seg.kmeans.DEFAULT_RESTARTS,
) -> Analysis:
    """Clean, build features, fit and segment; every stage computed once."""
    base = job_dir(spark, "retail_analysis", out_dir, tables_dir)
    raw = load_raw(spark, tables_dir)
    dedup = write_and_reload(cleaning.deduplicate(raw), f"{base}/tiers/deduplicated")
    clean = write_and_reload(cleaning.clean_from_dedup(dedup), f"{base}/tiers/clean")
    sale = write_and_reload(cleaning.sale_lines(clean), f"{base}/tiers/sales")
    cust = write_and_reload(cleaning.customer_lines(sale), f"{base}/tiers/customer_sales")
    feats = write_and_reload(
        customers.customer_features(cust).select(*customers.FEATURE_COLUMNS), f"{base}/customer_features"
    )
    a = Analysis(base, raw, dedup, clean, sale, cust, feats)
    prepared = seg.prepare_from(feats)
    a.prepared = prepared
    if sweep:
        fits, labelled, rows = seg.sweep(prepared, restarts=restarts)
        a.sweep_rows = rows
        fit = fits[seg.CHOSEN_K]
    else:
        fit = seg.chosen_fit(spark, tables_dir, prepared, restarts)
    a.segmentation = seg.segment(spark, tables_dir, fit=fit, prepared=prepared)
    chosen = next((r for r in a.sweep_rows if r[0] == seg.CHOSEN_K), None)
    if chosen is not None:
        ratios = seg._stage(prepared, 3).getVarianceRatios()
        values = [("Silhouette Score", chosen[2]), ("Calinski-Harabasz Score", chosen[3]),
                  ("Davies-Bouldin Index", chosen[4]), ("PCA Variance Retained", ratios[0] + ratios[1])]
        a.evaluation = spark.createDataFrame(
            [(m, float(v), seg.METRIC_DESCRIPTIONS[m]) for m, v in values],
            "Metric string, Value double, Interpretation string",
        )
    else:
        labelled = reliable_checkpoint(seg.label_points(prepared, fit))
        a.evaluation = seg._final_metrics(spark, labelled, prepared)
    return a


def _table_makers(a: Analysis) -> dict[str, Callable[[], DataFrame]]:
    """How each of the sixteen result tables is made, by file name."""
    spark = a.raw.sparkSession
    prep = a.prepared
    caps = seg._stage(prep, 0)
    seg_ = a.segmentation
    return {
        "missing_value_summary": lambda: quality.missing_summary(a.raw).orderBy(F.desc("MissingValues"), "Variable"),
        "data_quality_summary": lambda: quality.quality_summary(a.dedup).orderBy("IssueOrder").select("Issue", "Count"),
        "cancelled_transactions": lambda: quality.cancelled_rows(a.raw),
        "quantity_statistics": lambda: quality.numeric_profile(a.raw, "Quantity"),
        "unit_price_statistics": lambda: quality.numeric_profile(a.raw, "UnitPrice"),
        "monthly_sales": lambda: sales.monthly_sales(a.sales).orderBy("InvoiceMonth"),
        "product_performance": lambda: sales.top_products(a.sales).orderBy(*sales.display_order("top_products")),
        "country_performance": lambda: sales.country_sales(a.sales).orderBy(*sales.display_order("country_sales")),
        "order_values": lambda: sales.order_values(a.sales).orderBy(*sales.display_order("order_values")),
        "customer_features": lambda: a.features,
        "pca_loadings": lambda: seg._loadings(spark, prep),
        "clustering_feature_caps": lambda: spark.createDataFrame(
            list(zip(caps.getFeatureCols(), caps.getCaps())), "Feature string, Cap double"
        ),
        "cluster_number_evaluation": lambda: spark.createDataFrame(a.sweep_rows, seg.SWEEP_SCHEMA),
        "final_model_evaluation": lambda: a.evaluation,
        "customer_segments": lambda: seg_.customers,
        "cluster_profiles": lambda: seg_.profiles,
    }


def result_table(a: Analysis, name: str) -> DataFrame:
    """A result table; it is computed when first asked for and then kept, in its order."""
    if name not in a.tables:
        a.tables[name] = reliable_checkpoint(_table_makers(a)[name]())
    return a.tables[name]


def result_tables(a: Analysis) -> dict[str, DataFrame]:
    """The sixteen result tables of an analysis, by file name."""
    return {name: result_table(a, name) for name in _table_makers(a)}


def result_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sixteen result tables as headed CSV folders; list rows written."""
    a = run_analysis(spark, tables_dir, out_dir)
    return export_results(a)


def export_results(a: Analysis) -> DataFrame:
    spark = a.raw.sparkSession
    counts = []
    for name, table in result_tables(a).items():
        write_csv(table, f"{a.base}/results/{name}")
        counts.append((name, table.count()))
    return manifest(spark, counts)


def _dataset_folder(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def report_tables(a: Analysis) -> dict[str, DataFrame]:
    """The eleven report datasets, by display name."""
    top = sales.top_k(result_table(a, "product_performance"), "TotalQuantity", "StockCode", REPORT_TOP_PRODUCTS).drop("Rank")
    return {
        "Missing Values": result_table(a, "missing_value_summary"),
        "Data Quality": result_table(a, "data_quality_summary"),
        "Monthly Sales": result_table(a, "monthly_sales"),
        "Top Products": top,
        "Country Sales": result_table(a, "country_performance"),
        "Order Values": result_table(a, "order_values"),
        "Customer Features": result_table(a, "customer_features"),
        "Customer Segments": result_table(a, "customer_segments"),
        "Cluster Profiles": result_table(a, "cluster_profiles"),
        "Cluster Evaluation": result_table(a, "cluster_number_evaluation"),
        "Final Evaluation": result_table(a, "final_model_evaluation"),
    }


def report_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the eleven report datasets as Parquet; list rows written."""
    a = run_analysis(spark, tables_dir, out_dir)
    return export_report(a)


def export_report(a: Analysis) -> DataFrame:
    spark = a.raw.sparkSession
    counts = []
    for name, table in report_tables(a).items():
        write_parquet(table, f"{a.base}/report/{_dataset_folder(name)}")
        counts.append((name, table.count()))
    return manifest(spark, counts)


KPI_SCHEMA = (
    "RawRows bigint, SaleLines bigint, CompletedOrders bigint, Revenue double, CustomersModelled bigint, "
    "ChampionCustomerPct double, ChampionRevenuePct double, Silhouette double, CalinskiHarabasz double, "
    "DaviesBouldin double, PcaVarianceRetained double"
)


def kpis(a: Analysis) -> DataFrame:
    spark = a.raw.sparkSession
    funnel = cleaning.cleaning_funnel(a.clean).first()
    champion = a.segmentation.profiles.where(F.col("SegmentName") == seg.segments.CHAMPIONS).first()
    ev = {r["Metric"]: r["Value"] for r in a.evaluation.collect()}
    row = (
        funnel["RawRows"], funnel["SaleLines"], funnel["CompletedOrders"], funnel["Revenue"],
        a.features.count(),
        champion["CustomerSharePct"] if champion else None,
        champion["RevenueSharePct"] if champion else None,
        ev["Silhouette Score"], ev["Calinski-Harabasz Score"], ev["Davies-Bouldin Index"],
        ev["PCA Variance Retained"],
    )
    return spark.createDataFrame([row], KPI_SCHEMA)


def headline_kpis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row of headline figures of the four-cluster analysis."""
    a = run_analysis(spark, tables_dir, out_dir, sweep=False)
    return kpis(a)


def retail_analysis_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run everything: audit, clean, summarise, features, sweep, segment,
    evaluate, write result tables and report datasets, save the model.

    Returns the list of written outputs with their row counts.
    """
    a = run_analysis(spark, tables_dir, out_dir)
    results = export_results(a)
    report = export_report(a)
    model_path = save_model(a.segmentation.model, f"{a.base}/model")
    summary = kpis(a)
    write_csv(summary, f"{a.base}/results/headline_kpis")
    log.info("analysis written to %s; model saved to %s", a.base, model_path)
    extra = manifest(spark, [("headline_kpis", 1), ("model", len(a.segmentation.model.stages))])
    return results.withColumn("Output", F.lit("results")).unionByName(
        report.withColumn("Output", F.lit("report"))
    ).unionByName(extra.withColumn("Output", F.lit("other")))
