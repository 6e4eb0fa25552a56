"""Clustering input as Spark ML stages: cap, log, standardise, project.

Each stage is an Estimator or Transformer with its fitted state held in Params,
so the whole chain saves and loads as a ``PipelineModel``. Fitting reads only
model-sized statistics back to the driver: four percentile caps, four means and
deviations, one 4x4 covariance matrix. Transforming is plain column arithmetic
that stays inside whole-stage code generation.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.quantiles import exact_percentiles

# The clustering features, in matrix order.
CLUSTER_FEATURES = ["RecencyDays", "FrequencyOrders", "MonetaryRevenue", "ProductDiversity"]

CAP_QUANTILE = 0.99
COMPONENTS = 2


class _HasFeatures(Params):
    featureCols = Param(Params._dummy(), "featureCols", "feature columns, transformed in place",
                        typeConverter=TypeConverters.toListString)

    def getFeatureCols(self) -> list[str]:
        return self.getOrDefault(self.featureCols)


class FeatureCapModel(Model, _HasFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """Clips each feature at its fitted cap, upper side only."""

    caps = Param(Params._dummy(), "caps", "upper cap of each feature", typeConverter=TypeConverters.toListFloat)

    def __init__(self, featureCols: list[str] | None = None, caps: list[float] | None = None):
        super().__init__()
        self._setDefault(featureCols=list(CLUSTER_FEATURES), caps=[])
        if featureCols is not None:
            self._set(featureCols=featureCols)
        if caps is not None:
            self._set(caps=caps)

    def getCaps(self) -> list[float]:
        return self.getOrDefault(self.caps)

    def _transform(self, df: DataFrame) -> DataFrame:
        caps = dict(zip(self.getFeatureCols(), self.getCaps()))
        return df.withColumns({c: F.least(F.col(c).cast("double"), F.lit(cap)) for c, cap in caps.items()})


class FeatureCapper(Estimator, _HasFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each feature's exact ``quantile`` percentile as its cap."""

    quantile = Param(Params._dummy(), "quantile", "cap percentile", typeConverter=TypeConverters.toFloat)

    def __init__(self, featureCols: list[str] | None = None, quantile: float = CAP_QUANTILE):
        super().__init__()
        self._setDefault(featureCols=list(CLUSTER_FEATURES), quantile=CAP_QUANTILE)
        if featureCols is not None:
            self._set(featureCols=featureCols)
        self._set(quantile=quantile)

    def _fit(self, df: DataFrame) -> FeatureCapModel:
        cols = self.getFeatureCols()
        q = self.getOrDefault(self.quantile)
        pairs = F.array(*[F.struct(F.lit(c).alias("Feature"), F.col(c).cast("double").alias("v")) for c in cols])
        long = df.select(F.inline(pairs))
        # One range-partitioned job for all features together.
        got = exact_percentiles(long, "v", [q], by="Feature")
        return FeatureCapModel(cols, [float(got[(c, q)]) for c in cols])


class Log1pTransformer(Transformer, _HasFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each feature x by ln(1 + x)."""

    def __init__(self, featureCols: list[str] | None = None):
        super().__init__()
        self._setDefault(featureCols=list(CLUSTER_FEATURES))
        if featureCols is not None:
            self._set(featureCols=featureCols)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.log1p(F.col(c).cast("double")) for c in self.getFeatureCols()})


class PopulationScalerModel(Model, _HasFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / population deviation; a constant feature becomes 0."""

    means = Param(Params._dummy(), "means", "feature means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population standard deviations", typeConverter=TypeConverters.toListFloat)

    def __init__(self, featureCols=None, means=None, stds=None):
        super().__init__()
        self._setDefault(featureCols=list(CLUSTER_FEATURES), means=[], stds=[])
        if featureCols is not None:
            self._set(featureCols=featureCols)
        if means is not None:
            self._set(means=means)
        if stds is not None:
            self._set(stds=stds)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, m, s in zip(self.getFeatureCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            out[c] = (F.col(c) - F.lit(m)) / F.lit(s if s > 0 else 1.0)
        return df.withColumns(out)


class PopulationScaler(Estimator, _HasFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """Fits means and population deviations in one aggregation."""

    def __init__(self, featureCols: list[str] | None = None):
        super().__init__()
        self._setDefault(featureCols=list(CLUSTER_FEATURES))
        if featureCols is not None:
            self._set(featureCols=featureCols)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getFeatureCols()
        row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"]) for i in range(len(cols))]
        stds = [float(row[f"s{i}"] or 0.0) for i in range(len(cols))]
        return PopulationScalerModel(cols, means, stds)


class PrincipalProjectionModel(Model, _HasFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """Dots the feature vector with each unit component: PC1, PC2, ..."""

    components = Param(Params._dummy(), "components", "components as JSON rows", typeConverter=TypeConverters.toString)
    varianceRatios = Param(Params._dummy(), "varianceRatios", "explained variance ratio of every eigenvalue",
                           typeConverter=TypeConverters.toListFloat)

    def __init__(self, featureCols=None, components=None, varianceRatios=None):
        super().__init__()
        self._setDefault(featureCols=list(CLUSTER_FEATURES), components="[]", varianceRatios=[])
        if featureCols is not None:
            self._set(featureCols=featureCols)
        if components is not None:
            self._set(components=json.dumps(components))
        if varianceRatios is not None:
            self._set(varianceRatios=varianceRatios)

    def getComponents(self) -> list[list[float]]:
        return json.loads(self.getOrDefault(self.components))

    def getVarianceRatios(self) -> list[float]:
        return self.getOrDefault(self.varianceRatios)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getFeatureCols()
        out = {}
        for j, comp in enumerate(self.getComponents()):
            expr = None
            for c, w in zip(cols, comp):
                term = F.col(c) * F.lit(float(w))
                expr = term if expr is None else expr + term
            out[f"PC{j + 1}"] = expr
        return df.withColumns(out)


def sign_fixed_components(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-``k`` unit eigenvectors (rows) and all variance ratios, descending.

    Each component is signed so that its largest-magnitude entry is positive.
    """
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    comps = vectors[:, :k].T.copy()
    for row in comps:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    total = values.sum()
    ratios = values / total if total > 0 else np.zeros_like(values)
    return comps, ratios


class PrincipalProjection(Estimator, _HasFeatures, DefaultParamsReadable, DefaultParamsWritable):
    """Fits principal components from the covariance matrix of the features.

    The covariance is one aggregation of pairwise ``covar_pop``; its
    eigen-decomposition runs on the driver, being d x d for d features.
    """

    k = Param(Params._dummy(), "k", "number of components", typeConverter=TypeConverters.toInt)

    def __init__(self, featureCols: list[str] | None = None, k: int = COMPONENTS):
        super().__init__()
        self._setDefault(featureCols=list(CLUSTER_FEATURES), k=COMPONENTS)
        if featureCols is not None:
            self._set(featureCols=featureCols)
        self._set(k=k)

    def _fit(self, df: DataFrame) -> PrincipalProjectionModel:
        cols = self.getFeatureCols()
        d = len(cols)
        pairs = [(i, j) for i in range(d) for j in range(i, d)]
        row = df.agg(*[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
        cov = np.zeros((d, d))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"] or 0.0)
        comps, ratios = sign_fixed_components(cov, self.getOrDefault(self.k))
        return PrincipalProjectionModel(cols, comps.tolist(), ratios.tolist())


def preparation_stages(features: list[str] | None = None, k: int = COMPONENTS) -> list:
    """The unfitted chain: cap, log, standardise, project."""
    cols = list(features or CLUSTER_FEATURES)
    return [FeatureCapper(cols), Log1pTransformer(cols), PopulationScaler(cols), PrincipalProjection(cols, k)]
