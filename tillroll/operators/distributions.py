"""Distributions behind the charts: percentile trims and equal-width histograms.

A histogram needs three scalars (the trim cut, then the least and greatest kept
value) and one aggregation that counts values per bin. The bin of a value is
the number of inner edges ``lo + i * w`` at or below it, so bins are half-open
and the last one includes ``hi``. Empty bins are produced from a generated
sequence of bin numbers, not from the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.quantiles import exact_percentiles

TRIM_QUANTILE = 0.99


def percentile_cut(df: DataFrame, column: str, q: float = TRIM_QUANTILE) -> float | None:
    """Exact ``q`` percentile of a column (nulls skipped), or None if empty."""
    return exact_percentiles(df, column, [q]).get((None, q))


def percentile_trim(df: DataFrame, column: str, q: float = TRIM_QUANTILE) -> DataFrame:
    """Rows whose ``column`` is at or below its exact ``q`` percentile."""
    cut = percentile_cut(df, column, q)
    if cut is None:
        return df.limit(0)
    return df.where(F.col(column) <= F.lit(cut))


def _bin_of(value: Column, lo: float, width: float, bins: int) -> Column:
    """Number of inner edges lo + i*width (i = 1..bins-1) at or below ``value``.

    A first guess from division is corrected by comparing with the two
    neighbouring edges computed exactly as the edge formula gives them.
    """
    guess = F.least(F.greatest(F.floor((value - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("long")
    up = F.when(
        (guess + 1 <= bins - 1) & (F.lit(lo) + (guess + 1).cast("double") * width <= value), guess + 1
    ).otherwise(guess)
    return F.when((up >= 1) & (F.lit(lo) + up.cast("double") * width > value), up - 1).otherwise(up)


def histogram(
    df: DataFrame, column: str, bins: int, trim_quantile: float | None = TRIM_QUANTILE
) -> DataFrame:
    """Equal-width histogram (Bin, Lower, Upper, Count) of a column.

    With ``trim_quantile`` only values at or below that exact percentile count.
    A constant column spans lo - 0.5 to hi + 0.5.
    """
    spark: SparkSession = df.sparkSession
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    if trim_quantile is not None:
        cut = percentile_cut(values, "v", trim_quantile)
        if cut is not None:
            values = values.where(F.col("v") <= F.lit(cut))
    span = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n")).first()
    if not span["n"]:
        lo, hi = 0.0, 1.0
    else:
        lo, hi = float(span["lo"]), float(span["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = values.groupBy(_bin_of(F.col("v"), lo, width, bins).alias("Bin")).agg(
        F.count(F.lit(1)).alias("Count")
    )
    frame = spark.range(bins).select(F.col("id").alias("Bin"))
    edges = frame.select(
        "Bin",
        (F.lit(lo) + F.col("Bin").cast("double") * width).alias("Lower"),
        (F.lit(lo) + (F.col("Bin") + 1).cast("double") * width).alias("Upper"),
    )
    return edges.join(F.broadcast(counts), "Bin", "left").select(
        F.col("Bin").cast("long"), "Lower", "Upper", F.coalesce("Count", F.lit(0)).cast("long").alias("Count")
    )


def approx_quantiles(df: DataFrame, column: str, percents: list[int], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Percentile, Value) from a mergeable sketch.

    ``percentile_approx`` returns actual values whose rank is within
    n / ``accuracy`` of the exact rank, with memory independent of n.
    """
    spark: SparkSession = df.sparkSession
    probs = [p / 100.0 for p in percents]
    got = df.agg(F.percentile_approx(column, probs, accuracy).alias("q")).first()["q"] or [None] * len(probs)
    rows = [(int(p), None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)) for p, v in zip(percents, got)]
    return spark.createDataFrame(rows, "Percentile bigint, Value double")
