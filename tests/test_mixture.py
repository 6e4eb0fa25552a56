import glob
import os

import numpy as np
import pytest

from tillroll.operators.mixture import Mixture, fit_mixture, soft_segments
from tillroll.plans import segmentation


def log_likelihood(x, weights, means, covariances):
    away = x[:, None, :] - means
    distance = np.einsum("nki,kij,nkj->nk", away, np.linalg.inv(covariances), away)
    return np.log((weights * np.exp(-0.5 * distance) / (2 * np.pi * np.sqrt(np.linalg.det(covariances)))).sum(axis=1)).sum()


def implied(x, p):
    """Weights, means and covariances that the probabilities imply as point weights."""
    n = p.sum(axis=0)
    means = p.T @ x / n[:, None]
    away = x[:, None, :] - means
    return n / len(x), means, np.einsum("nk,nki,nkj->kij", p, away, away) / n[:, None, None] + 1e-6 * np.eye(2)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_probabilities_are_those_of_a_fitted_mixture(spark, data_root, scratch, size):
    rows = segmentation.mixture_segments(spark, os.path.join(data_root, size), scratch).collect()
    x, p = np.array([[r["PC1"], r["PC2"]] for r in rows]), np.array([r["Probabilities"] for r in rows])
    assert np.allclose(p.sum(axis=1), 1) and [r["Component"] for r in rows] == p.argmax(axis=1).tolist()
    weights, means, covariances = implied(x, p)
    again = Mixture(weights, means, covariances).probabilities(x)
    assert np.abs(again - p).mean() < 0.01
    single = implied(x, np.ones((len(x), 1)))
    assert log_likelihood(x, weights, means, covariances) > log_likelihood(x, *single)
    table = "".join(open(f).read() for f in glob.glob(f"{scratch}/segmentation_comparison/*.csv"))
    assert all(name in table for name in ("KMeans,Mixture", "Silhouette", "Calinski", "Davies"))


def test_planted_parts_are_told_apart_and_flat_ones_do_no_harm(spark):
    rng = np.random.default_rng(2)
    parts = [rng.normal(size=(300, 2)) * scale + center for scale, center in (((1, 0.1), (0, 0)), ((0.1, 1), (8, 0)), ((1, 0), (0, 9)))]
    rows = [(str(i), *map(float, x), int(rng.integers(3)) if i % 4 == 0 else i // 300) for i, x in enumerate(np.concatenate(parts))]
    df = spark.createDataFrame(rows, "CustomerID string, PC1 double, PC2 double, Cluster long")
    found = sorted((int(r["CustomerID"]), r["Component"]) for r in soft_segments(df, fit_mixture(df, 4)).collect())
    assert [c for _, c in found] == [i // 300 for i in range(900)]
    one = df.limit(1)
    assert soft_segments(one, fit_mixture(one, 4)).count() == 1
    assert soft_segments(df.where("false"), fit_mixture(df.where("false"), 4)).collect() == []
