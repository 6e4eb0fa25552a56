"""Cluster profiles, segment names, marketing actions and segment breakdowns.

Profiles have one row per cluster; naming reads those k rows on the driver and
returns a k-row map. Per-customer results join that map (k rows, broadcast).
Breakdowns by segment aggregate customer lines per customer first, so a
dominant customer contributes one row per month or country to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_month
from tillroll.functions.quantiles import exact_percentiles
from tillroll.functions.ranking import with_global_rank

# Segment names, in the order the naming rule assigns them.
CHAMPIONS = "Champions / Loyal High-Value"
LAPSED = "At-Risk / Lapsed"
REGULAR = "Regular / Promising"
OCCASIONAL = "Recent Occasional / Low-Value"
SEGMENT_NAMES = [CHAMPIONS, LAPSED, REGULAR, OCCASIONAL]

# Weights of the champion score: -recency + 20 x frequency + monetary / 100 + diversity.
CHAMPION_WEIGHTS = {"MeanRecency": -1.0, "MeanFrequency": 20.0, "MeanMonetaryValue": 0.01, "MeanProductDiversity": 1.0}

# Profile statistics: (output name prefix, feature column).
PROFILE_FEATURES = [
    ("Recency", "RecencyDays"),
    ("Frequency", "FrequencyOrders"),
    ("MonetaryValue", "MonetaryRevenue"),
    ("ProductDiversity", "ProductDiversity"),
]

PROFILE_COLUMNS = [
    "Cluster", "SegmentName", "Customers", "CustomerSharePct",
    "MeanRecency", "MedianRecency", "MeanFrequency", "MedianFrequency",
    "MeanMonetaryValue", "MedianMonetaryValue", "MeanProductDiversity", "MedianProductDiversity",
    "RevenueSharePct", "TotalRevenue",
]


def revenue_quartile_labels(features: DataFrame, k: int = 4) -> DataFrame:
    """A fixed labelling: customers by revenue rank split into k equal bands.

    Rank r = 1..n by MonetaryRevenue descending, then CustomerID; the label is
    floor(k (r - 1) / n). It gives the scores and profiles a deterministic
    labelling to work on, independent of any fitted clustering.
    """
    ranked = with_global_rank(features, [F.col("MonetaryRevenue").desc(), F.col("CustomerID").asc()], "_r")
    n = ranked.count()
    label = F.floor(F.lit(k) * (F.col("_r") - 1) / F.lit(max(n, 1))).cast("long")
    return ranked.withColumn("Cluster", label).drop("_r")


def segment_shares(labelled: DataFrame) -> DataFrame:
    """Customers and revenue of each cluster with their percentage shares."""
    per = labelled.groupBy("Cluster").agg(
        F.count(F.lit(1)).alias("Customers"), F.sum("MonetaryRevenue").alias("TotalRevenue")
    )
    # One row per cluster: the whole-table window covers k rows.
    whole = Window.partitionBy()
    return per.select(
        F.col("Cluster").cast("long"),
        "Customers",
        (F.col("Customers") * 100.0 / F.sum("Customers").over(whole)).alias("CustomerSharePct"),
        "TotalRevenue",
        (F.col("TotalRevenue") * 100.0 / F.sum("TotalRevenue").over(whole)).alias("RevenueSharePct"),
    )


def cluster_statistics(labelled: DataFrame) -> DataFrame:
    """Per cluster: size, shares, means, exact medians and revenue (no names)."""
    spark: SparkSession = labelled.sparkSession
    shares = segment_shares(labelled)
    means = labelled.groupBy(F.col("Cluster").cast("long").alias("Cluster")).agg(
        *[F.avg(col).alias(f"Mean{name}") for name, col in PROFILE_FEATURES]
    )
    pairs = F.array(
        *[F.struct(F.concat(F.col("Cluster").cast("string"), F.lit("|" + name)).alias("g"), F.col(col).cast("double").alias("v"))
          for name, col in PROFILE_FEATURES]
    )
    medians = exact_percentiles(labelled.select("Cluster", F.inline(pairs)), "v", [0.5], by="g")
    rows = {}
    for (g, _), v in medians.items():
        cluster, name = g.split("|")
        rows.setdefault(int(cluster), {})[f"Median{name}"] = v
    med_rows = [(c, *[vals.get(f"Median{n}") for n, _ in PROFILE_FEATURES]) for c, vals in rows.items()]
    med = spark.createDataFrame(
        med_rows, "Cluster long, " + ", ".join(f"Median{n} double" for n, _ in PROFILE_FEATURES)
    )
    return shares.join(means, "Cluster").join(med, "Cluster")


def name_segments(stats: list[dict]) -> dict[int, str]:
    """Successive picks over cluster profiles; ties go to the lowest cluster.

    1. champions: highest weighted score of the four means;
    2. lapsed: highest mean recency among the rest;
    3. regular: highest mean monetary value among the rest;
    4. occasional: the cluster left.
    """
    if len(stats) != 4:
        raise ValueError(f"segment naming needs exactly four clusters, got {len(stats)}")
    left = sorted(stats, key=lambda r: r["Cluster"])
    names: dict[int, str] = {}

    def pick(score) -> dict:
        best = left[0]
        for r in left[1:]:
            if score(r) > score(best):
                best = r
        left.remove(best)
        return best

    champion = pick(lambda r: sum(w * r[c] for c, w in CHAMPION_WEIGHTS.items()))
    names[int(champion["Cluster"])] = CHAMPIONS
    names[int(pick(lambda r: r["MeanRecency"])["Cluster"])] = LAPSED
    names[int(pick(lambda r: r["MeanMonetaryValue"])["Cluster"])] = REGULAR
    names[int(left[0]["Cluster"])] = OCCASIONAL
    return names


def segment_name_table(spark: SparkSession, names: dict[int, str]) -> DataFrame:
    return spark.createDataFrame(sorted(names.items()), "Cluster long, SegmentName string")


def cluster_profiles(labelled: DataFrame, names: dict[int, str] | None = None) -> tuple[DataFrame, dict[int, str]]:
    """Profiles of every cluster with its segment name (null when unnamed).

    Without ``names`` the naming rule runs on these profiles; it needs k = 4.
    """
    spark: SparkSession = labelled.sparkSession
    stats = cluster_statistics(labelled)
    rows = [r.asDict() for r in stats.collect()]
    if names is None:
        names = name_segments(rows)
    profiles = spark.createDataFrame(
        [{**r, "SegmentName": names.get(int(r["Cluster"]))} for r in rows],
        "Cluster long, SegmentName string, Customers long, CustomerSharePct double, "
        "MeanRecency double, MedianRecency double, MeanFrequency double, MedianFrequency double, "
        "MeanMonetaryValue double, MedianMonetaryValue double, MeanProductDiversity double, "
        "MedianProductDiversity double, RevenueSharePct double, TotalRevenue double",
    ) if rows else spark.createDataFrame([], stats.schema)
    return profiles.select(*PROFILE_COLUMNS), names


def attach_names(labelled: DataFrame, names: dict[int, str]) -> DataFrame:
    """Add SegmentName by cluster; a cluster without a name gives null."""
    table = segment_name_table(labelled.sparkSession, names)
    # The name table has one row per cluster.
    return labelled.join(F.broadcast(table), "Cluster", "left")


def attach_actions(named: DataFrame, actions: DataFrame) -> DataFrame:
    """Add RecommendedMarketingAction: the action whose segment name matches exactly."""
    lookup = actions.select(
        F.col("segment_name").alias("SegmentName"), F.col("action").alias("RecommendedMarketingAction")
    ).dropDuplicates(["SegmentName"])
    return named.join(lookup, "SegmentName", "left")


def segment_monthly_revenue(customer_lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, orders and active customers of each segment per month.

    Lines are reduced to (customer, month, invoice) before the join, so the join
    carries one row per order and month, not per line.
    """
    orders = customer_lines.groupBy(
        "CustomerID", invoice_month("InvoiceDate").alias("InvoiceMonth"), "InvoiceNo"
    ).agg(F.sum("Revenue").alias("Revenue"))
    tagged = orders.join(segments.select("CustomerID", "SegmentName"), "CustomerID")
    return tagged.groupBy("SegmentName", "InvoiceMonth").agg(
        F.sum("Revenue").alias("Revenue"),
        F.count_distinct("InvoiceNo").alias("Orders"),
        F.count_distinct("CustomerID").alias("Customers"),
    )


def segment_country_mix(customer_lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers and revenue of each segment per non-null country."""
    per = (
        customer_lines.where(F.col("Country").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(F.sum("Revenue").alias("Revenue"))
    )
    tagged = per.join(segments.select("CustomerID", "SegmentName"), "CustomerID")
    return tagged.groupBy("SegmentName", "Country").agg(
        F.count(F.lit(1)).alias("Customers"), F.sum("Revenue").alias("Revenue")
    )


def segment_transitions(earlier: DataFrame, later: DataFrame, window_lines: DataFrame) -> DataFrame:
    """Customers and revenue per (FromSegment, ToSegment) pair of two snapshots.

    ``earlier`` and ``later`` hold (CustomerID, SegmentName) of the same model
    applied to two snapshots; a customer missing from ``earlier`` (first
    purchase after it) has a null FromSegment. ``window_lines`` are the customer
    lines between the snapshots: they are reduced to one row per customer
    before the joins, so both joins are one-to-one on CustomerID.
    """
    spend = window_lines.groupBy("CustomerID").agg(F.sum("Revenue").alias("WindowRevenue"))
    pairs = (
        later.select("CustomerID", F.col("SegmentName").alias("ToSegment"))
        .join(earlier.select("CustomerID", F.col("SegmentName").alias("FromSegment")), "CustomerID", "left")
        .join(spend, "CustomerID", "left")
    )
    per = pairs.groupBy("FromSegment", "ToSegment").agg(
        F.count(F.lit(1)).alias("Customers"),
        F.count(F.col("WindowRevenue")).alias("ActiveCustomers"),
        F.coalesce(F.sum("WindowRevenue"), F.lit(0.0)).alias("WindowRevenue"),
    )
    # At most (segments + 1) x segments rows: the window per origin is small.
    origin = Window.partitionBy("FromSegment")
    return per.select(
        "FromSegment",
        "ToSegment",
        "Customers",
        (F.col("Customers") * 100.0 / F.sum("Customers").over(origin)).alias("ShareOfFromPct"),
        "ActiveCustomers",
        "WindowRevenue",
    )
