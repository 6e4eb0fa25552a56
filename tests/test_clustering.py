import json
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tillroll.operators import kmeans, metrics, segments

# Points (PC1, PC2) by cluster, the last one a singleton.
SCORE_POINTS = [((0, 0), 0), ((0, 2), 0), ((4, 0), 1), ((4, 2), 1), ((10, 0), 2), ((10, 4), 2), ((20, 1), 3)]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(f"c{i}", float(x), float(y), c) for i, ((x, y), c) in enumerate(SCORE_POINTS)]
    return spark.createDataFrame(rows, "CustomerID string, PC1 double, PC2 double, Cluster long")


def test_cluster_scores(scored):
    assert abs(metrics.inertia(scored) - 12.0) < 1e-9
    assert abs(metrics.silhouette(scored, "Cluster", 4) - 0.410188) < 1e-6
    assert abs(metrics.calinski_harabasz(scored) - 25.357143) < 1e-6
    assert abs(metrics.davies_bouldin(scored) - 0.423051) < 1e-6
    together = metrics.centroid_scores(scored.withColumn("Twice", scored["Cluster"]), ["Cluster", "Twice"])
    for name in ["Cluster", "Twice"]:
        assert abs(together[name]["inertia"] - 12.0) < 1e-9
        assert abs(together[name]["calinski_harabasz"] - 25.357143) < 1e-6
        assert abs(together[name]["davies_bouldin"] - 0.423051) < 1e-6


def test_silhouette_tiles_agree_with_single_tile(spark):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(700, 2)) + np.repeat([[0, 0], [4, 4], [0, 5]], [300, 300, 100], axis=0)
    lab = np.repeat([0, 1, 2], [300, 300, 100])
    df = spark.createDataFrame([(f"p{i}", float(x), float(y), int(c)) for i, ((x, y), c) in enumerate(zip(pts, lab))],
                               "CustomerID string, PC1 double, PC2 double, Cluster long")
    d = np.sqrt(((pts[:, None] - pts[None]) ** 2).sum(2))
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in range(3) if k != lab[i])
        s.append((b - a) / max(a, b))
    exact = float(np.mean(s))
    assert abs(metrics.silhouette(df, "Cluster", 3, tile_size=128) - exact) < 1e-9
    assert abs(metrics.silhouette(df, "Cluster", 3) - exact) < 1e-9
    m, est = metrics.sampled_silhouette(df, "Cluster", 3, sample=300, tile_size=128)
    assert m == 300 and abs(est - exact) < 0.05
    m, est = metrics.sampled_silhouette(df, "Cluster", 3, sample=5000)
    assert m == 700 and abs(est - exact) < 1e-9


def test_segment_naming_rule():
    profiles = [
        {"Cluster": 0, "MeanRecency": 250, "MeanFrequency": 1, "MeanMonetaryValue": 9000, "MeanProductDiversity": 15},
        {"Cluster": 1, "MeanRecency": 30, "MeanFrequency": 2, "MeanMonetaryValue": 400, "MeanProductDiversity": 20},
        {"Cluster": 2, "MeanRecency": 10, "MeanFrequency": 12, "MeanMonetaryValue": 7000, "MeanProductDiversity": 160},
        {"Cluster": 3, "MeanRecency": 70, "MeanFrequency": 4, "MeanMonetaryValue": 1500, "MeanProductDiversity": 60},
    ]
    assert segments.name_segments(profiles) == {
        0: segments.LAPSED, 1: segments.OCCASIONAL, 2: segments.CHAMPIONS, 3: segments.REGULAR,
    }
    with pytest.raises(ValueError):
        segments.name_segments(profiles[:3])


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    centers = np.array([[0, 0], [6, 0], [0, 6], [6, 6]])
    pts = np.vstack([c + rng.normal(scale=0.5, size=(150, 2)) for c in centers])
    truth = np.repeat(np.arange(4), 150)
    df = spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(pts)],
                               "CustomerID string, PC1 double, PC2 double").cache()
    return df, pts, truth


def test_kmeans_recovers_planted_clusters(planted):
    df, pts, truth = planted
    fit = kmeans.fit_kmeans(df, [4], restarts=5)[4]
    labels = {r["CustomerID"]: r["Cluster"] for r in df.withColumn("Cluster", kmeans.nearest_center(fit.centers)).collect()}
    got = np.array([labels[f"p{i}"] for i in range(len(pts))])
    for c in range(4):
        assert len(set(got[truth == c])) == 1
    # Each point is nearest its own cluster's mean, and the inertia is that labelling's.
    means = np.array([pts[got == c].mean(0) for c in range(4)])
    nearest = ((pts[:, None] - means[None]) ** 2).sum(2).argmin(1)
    assert (nearest == got).all()
    assert abs(fit.inertia - ((pts - means[got]) ** 2).sum()) < 1e-6


def test_more_restarts_never_raise_inertia_and_runs_are_reproducible(planted):
    df, _, _ = planted
    few = kmeans.fit_kmeans(df, [3], restarts=2)[3]
    many = kmeans.fit_kmeans(df, [3], restarts=8)[3]
    assert many.inertia <= few.inertia + 1e-9
    alone = kmeans.fit_kmeans(df, [5], restarts=3)[5]
    swept = kmeans.fit_kmeans(df, [2, 5, 6], restarts=3)[5]
    assert json.dumps(alone.centers.tolist()) == json.dumps(swept.centers.tolist())


def test_a_kmeans_pass_needs_little_memory_for_many_points():
    rng = np.random.default_rng(3)
    batch = pd.DataFrame({"x": rng.normal(size=10000), "y": rng.normal(size=10000), "_id": np.arange(10000)})
    centers = rng.normal(size=(50, 4, 2))
    tracemalloc.start()
    (sums,) = kmeans._lloyd_pass({4: (list(range(50)), centers)}, True)(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6
    squared = ((batch[["x", "y"]].to_numpy()[:, None] - centers[7]) ** 2).sum(axis=2)
    own = sums[sums["m"] == 7]
    assert own["n"].tolist() == np.bincount(squared.argmin(axis=1), minlength=4).tolist()
    assert abs(own["sse"].sum() - squared.min(axis=1).sum()) < 1e-6


def test_silhouette_on_a_grid_equals_comparing_all_pairs(spark):
    rng = np.random.default_rng(5)
    spots = np.concatenate([rng.normal(size=(1500, 2)), rng.normal(size=(500, 2)) * [0.2, 3.0] + [4.0, 1.0], np.ones((300, 2))])
    rows = [(str(i), float(x), float(y), int(x > 2), i % 3) for i, (x, y) in enumerate(spots)]
    points = spark.createDataFrame(rows, "CustomerID string, PC1 double, PC2 double, A long, B long")
    exact = metrics.silhouettes(points, ["A", "B"], [2, 3])
    gridded = metrics.silhouettes(points, ["A", "B"], [2, 3], few=100, tile_size=200)
    assert np.allclose(gridded, exact, rtol=0, atol=1e-9)


def test_crowded_spots_are_quartered_until_few_points_are_compared(spark):
    rng = np.random.default_rng(8)
    spots = np.concatenate([rng.normal(size=(3000, 2)) * 1e-3, rng.normal(size=(300, 2)), [[9.0, 9.0]]])
    low = spots.min(axis=0)
    spots = (spots - low) / (spots - low).max()
    places = spark.createDataFrame(spots.tolist(), "x double, y double")
    squares = metrics.divide(places, few=200)
    near = {s: sum(squares.sizes.get((s[0], s[1] + a, s[2] + u), 0) for a in (-1, 0, 1) for u in (-1, 0, 1)) for s in squares.scored}
    assert max(near.values()) <= 200
    assert sum(squares.sizes[s] for s in squares.scored) == len(spots)

    labels = (np.arange(len(spots)) % 3, (spots[:, 0] > spots[0, 0]).astype(int))
    rows = [(str(i), *map(float, spot), *map(int, own)) for i, (spot, own) in enumerate(zip(spots, zip(*labels)))]
    points = spark.createDataFrame(rows, "CustomerID string, PC1 double, PC2 double, A long, B long")
    exact = metrics.silhouettes(points, ["A", "B"], [3, 2], few=10000)
    assert np.allclose(metrics.silhouettes(points, ["A", "B"], [3, 2], few=200, tile_size=70), exact, rtol=0, atol=1e-9)
