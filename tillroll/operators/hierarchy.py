"""Nested clusters of two-dimensional points, made by one straight cut after the other.

Each step makes the cut that lowers the summed squared distance to the clusters' means the most. The best
division of a cluster in two is always a straight line, so cuts across a fan of directions are compared.
For each direction Spark counts and adds up the points of a cluster in narrow strips. These few thousand
sums are all that reaches the driver, however many points there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIPS = 512
# Rounded, so that the two axes are exact: different points then differ along at least one of them.
DIRECTIONS = [(round(float(np.cos(a)), 12), round(float(np.sin(a)), 12)) for a in np.arange(16) * np.pi / 16]


def _strip(x: Column, y: Column, low: Column, high: Column) -> Column:
    """Which strip between ``low`` and ``high`` a point lies in, along direction (x, y)."""
    along = F.col("PC1") * x + F.col("PC2") * y
    return F.least(F.floor((along - low) / (high - low) * STRIPS), F.lit(STRIPS - 1))


@dataclass(frozen=True)
class Cut:
    """Parts ``cluster`` behind strip ``last`` along direction (x, y); ``gain`` is what the squared distances lose."""

    cluster: int
    x: float
    y: float
    low: float
    high: float
    last: int
    gain: float

    def beyond(self) -> Column:
        return _strip(F.lit(self.x), F.lit(self.y), F.lit(self.low), F.lit(self.high)) > self.last


def cluster_after(cuts: Sequence[Cut]) -> Column:
    """A point's cluster once these cuts are made: the part beyond cut i (from 1) gets number i."""
    cluster = F.lit(0).cast("long")
    for number, cut in enumerate(cuts, start=1):
        cluster = F.when((cluster == cut.cluster) & cut.beyond(), F.lit(number).cast("long")).otherwise(cluster)
    return cluster


def best_cuts(points: DataFrame, cuts: Sequence[Cut], clusters: Sequence[int]) -> list[Cut]:
    """The best cut of each of these clusters; none for clusters whose points are all the same."""
    own = points.select("PC1", "PC2", cluster_after(cuts).alias("Cluster")).where(F.col("Cluster").isin(*clusters))
    along = [F.col("PC1") * x + F.col("PC2") * y for x, y in DIRECTIONS]
    ends = own.groupBy("Cluster").agg(F.array(*map(F.min, along)).alias("low"), F.array(*map(F.max, along)).alias("high")).collect()
    fans = [(r["Cluster"], i, *DIRECTIONS[i], low, high) for r in ends for i, (low, high) in enumerate(zip(r["low"], r["high"], strict=True)) if low < high]
    if not fans:
        return []
    fan = points.sparkSession.createDataFrame(fans, "Cluster long, Fan int, x double, y double, low double, high double")
    strip = _strip(F.col("x"), F.col("y"), F.col("low"), F.col("high")).alias("Strip")
    sums = own.join(F.broadcast(fan), "Cluster").groupBy("Cluster", "Fan", strip).agg(F.count(F.lit(1)).alias("n"), F.sum("PC1").alias("sx"), F.sum("PC2").alias("sy"))
    table = sums.toPandas().sort_values(["Cluster", "Fan", "Strip"])
    best: dict[int, Cut] = {}
    for (cluster, i), strips in table.groupby(["Cluster", "Fan"]):
        before = strips[["n", "sx", "sy"]].to_numpy(float).cumsum(axis=0)
        total, before = before[-1], before[:-1]
        gain = sum((part[:, 1:] ** 2).sum(axis=1) / part[:, 0] for part in (before, total - before)) - (total[1:] ** 2).sum() / total[0]
        at = int(gain.argmax())
        if cluster not in best or gain[at] > best[cluster].gain:
            low, high = next(f[4:] for f in fans if f[:2] == (cluster, i))
            best[cluster] = Cut(int(cluster), *DIRECTIONS[i], low, high, int(strips["Strip"].iloc[at]), float(gain[at]))
    return list(best.values())


def nested_cuts(points: DataFrame, most: int) -> list[Cut]:
    """The cuts that lead from one to ``most`` clusters; fewer if all points left together are the same."""
    cuts: list[Cut] = []
    open_cuts = best_cuts(points, cuts, [0])
    while open_cuts and len(cuts) < most - 1:
        cut = max(open_cuts, key=lambda c: (c.gain, -c.cluster))
        open_cuts.remove(cut)
        cuts.append(cut)
        if len(cuts) < most - 1:
            open_cuts += best_cuts(points, cuts, [cut.cluster, len(cuts)])
    return cuts
