"""Soft segments: a mixture of two-dimensional Gaussians with full covariances.

Expectation-maximisation starts from given clusters. Each step is one pass over the points: tasks sum
up, for every component, the weights, coordinates and their products, and a handful of sums reach the
driver. It ends when a further step hardly changes any point's probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 500
SETTLED = 5e-4  # mean change of a probability in a step
RAISED = 1e-6  # added to variances, so that they stay positive


@dataclass
class Mixture:
    """Weights (k), means (k x 2) and covariances (k x 2 x 2)."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> Mixture:
        """From each component's sums of 1, x, y, xx, xy and yy. A component without points gets no weight."""
        count = np.maximum(sums[:, :1], 1e-300)
        mean, square = sums[:, 1:3] / count, sums[:, 3:] / count
        covariance = square[:, [0, 1, 1, 2]].reshape(-1, 2, 2) - mean[:, :, None] * mean[:, None, :]
        # Rounding may leave a flat component a negative variance.
        values, axes = np.linalg.eigh(covariance)
        covariance = (axes * np.maximum(values, 0)[:, None, :]) @ axes.transpose(0, 2, 1) + RAISED * np.eye(2)
        return cls(sums[:, 0] / max(sums[:, 0].sum(), 1e-300), mean, covariance)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Of each row of ``x`` to belong to each component."""
        with np.errstate(divide="ignore"):
            heights = np.log(self.weights) - 0.5 * np.log(np.linalg.det(self.covariances))
        # One component after the other: whole columns are much faster than small matrices for each point.
        density = np.empty((len(self.weights), len(x)))
        for own, height, mean, inverse in zip(density, heights, self.means, np.linalg.inv(self.covariances), strict=True):
            across, up = (x - mean).T
            own[:] = height - 0.5 * (inverse[0, 0] * across**2 + 2 * inverse[0, 1] * across * up + inverse[1, 1] * up**2)
        density = np.exp(density - density.max(axis=0))
        return (density / density.sum(axis=0)).T


def _coordinates(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column("PC1").to_numpy(), batch.column("PC2").to_numpy()], axis=1)


def _sums(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights.T @ np.stack([np.ones(len(x)), x[:, 0], x[:, 1], x[:, 0] ** 2, x[:, 0] * x[:, 1], x[:, 1] ** 2], axis=1)


def fit_mixture(clustered: DataFrame, k: int) -> Mixture:
    """Fit to points (PC1, PC2), starting from their ``Cluster`` (0 to k - 1)."""
    # Many short passes: one task per core each, however many partitions the points came in.
    cores = clustered.sparkSession.sparkContext.defaultParallelism
    points = clustered.select("PC1", "PC2", F.col("Cluster").cast("int").alias("Cluster")).coalesce(cores)
    columns = [f"s{i}" for i in range(6 * k + 1)]

    def total(now: Mixture | None, before: Mixture | None) -> np.ndarray:
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(6 * k + 1)
            for batch in batches:
                x, start = _coordinates(batch), np.eye(k)[batch.column("Cluster").to_numpy()]
                weights = now.probabilities(x) if now else start
                last = before.probabilities(x) if before else start
                found += np.r_[_sums(x, weights).ravel(), np.abs(weights - last).sum()]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in found], columns)

        summed = points.mapInArrow(step, ", ".join(f"{c} double" for c in columns)).agg(*[F.sum(c) for c in columns]).first()
        return np.array([v or 0.0 for v in summed])

    before, now = None, None
    for _ in range(MOST_STEPS):
        found = total(now, before)
        count = found[: 6 * k : 6].sum()
        if now and found[-1] <= SETTLED * k * count:
            break
        before, now = now, Mixture.from_sums(found[:-1].reshape(k, 6))
    return now


def soft_segments(points: DataFrame, mixture: Mixture) -> DataFrame:
    """CustomerID, PC1, PC2, the likeliest ``Component`` and the ``Probabilities`` of all."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = mixture.probabilities(_coordinates(batch))
            own = pa.ListArray.from_arrays(pa.array(np.arange(len(p) + 1) * p.shape[1], pa.int32()), pa.array(p.ravel()))
            columns = [*(batch.column(c) for c in ("CustomerID", "PC1", "PC2")), pa.array(p.argmax(axis=1), pa.int64()), own]
            yield pa.RecordBatch.from_arrays(columns, ["CustomerID", "PC1", "PC2", "Component", "Probabilities"])

    schema = "CustomerID string, PC1 double, PC2 double, Component bigint, Probabilities array<double>"
    return points.select("CustomerID", "PC1", "PC2").mapInArrow(assign, schema)
