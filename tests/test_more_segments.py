import glob
import os
from collections import defaultdict

import numpy as np
import pytest

from tillroll.operators import density, hierarchy
from tillroll.operators.campaigns import campaign_groups
from tillroll.plans import segmentation

POINT = "CustomerID string, PC1 double, PC2 double"


def _frame(spark, x):
    return spark.createDataFrame([(str(i), *map(float, p)) for i, p in enumerate(x)], POINT)


def _spread(x, labels):
    return sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in set(labels))


def _levels(df, most=8):
    cuts = hierarchy.nested_cuts(df, most)
    rows = df.select("CustomerID", *[hierarchy.cluster_after(cuts[: k - 1]).alias(f"c{k}") for k in range(2, most + 1)]).collect()
    return np.array([r[1:] for r in sorted(rows, key=lambda r: int(r[0]))])


def _written(folder):
    return "".join(open(f).read() for f in glob.glob(f"{folder}/*.csv"))


def test_each_cut_is_as_good_as_the_best_straight_line(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2)) * [2, 1]
    cut = _levels(_frame(spark, x), 2)[:, 0]
    best = np.inf
    for angle in np.linspace(0, np.pi, 180, endpoint=False):
        along = x @ [np.cos(angle), np.sin(angle)]
        best = min(best, *(_spread(x, along > t) for t in np.sort(along)[:-1:4]))
    assert _spread(x, cut) <= 1.02 * best


def test_levels_are_nested_and_stop_when_all_points_left_together_are_the_same(spark):
    different = np.array([[0, 0], [0, 1e-9], [5, 0], [5, 5], [-3, 2]])
    x = np.repeat(different, 3, axis=0)
    levels = _levels(_frame(spark, x))
    for k, labels in enumerate(levels.T, start=2):
        assert set(labels) == set(range(min(k, 5)))
    for k, (before, after) in enumerate(zip(levels.T, levels.T[1:], strict=False), start=2):
        moved = before != after
        assert set(after[moved]) <= {k} and len(set(before[moved])) <= 1
    assert hierarchy.nested_cuts(_frame(spark, x[:3]), 8) == []
    assert hierarchy.nested_cuts(_frame(spark, x).where("false"), 8) == []


def test_hierarchy_stays_close_to_k_means(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    found = segmentation.segment_hierarchy(spark, folder, scratch)
    prepared = segmentation.prepare(spark, folder)
    rows = prepared.points.join(found, "CustomerID").collect()
    x = np.array([[r["PC1"], r["PC2"]] for r in rows])
    assert len(rows) == found.count() == prepared.features.count()
    for k, fit in segmentation.stored_fits(spark, folder, prepared, segmentation.SWEEP_KS).items():
        labels = np.array([r[f"Cluster{k}"] for r in rows])
        assert set(labels) == set(range(k)) and _spread(x, labels) <= 1.25 * fit.inertia
    assert _written(f"{scratch}/level_comparison").count("Silhouette Score") == 7


def _check_density(x, rows, near=0.3):
    """Roles and groups against all distances."""
    distance = np.hypot(*(x[:, None] - x).transpose(2, 0, 1))
    core = (distance <= near).sum(axis=1) >= max(5, -(-len(x) // 100))
    group, left = np.full(len(x), -1), set(np.flatnonzero(core).tolist())
    while left:
        reached = [left.pop()]
        number = group.max() + 1
        while reached:
            i = reached.pop()
            group[i] = number
            close = {j for j in left if distance[i, j] <= near}
            left -= close
            reached += close
    to_core = np.where(core, distance, np.inf)
    for i in np.flatnonzero(~core):
        if to_core[i].min() <= near:
            group[i] = group[to_core[i].argmin()]
    roles = ["core" if c else "border" if g >= 0 else "outlier" for c, g in zip(core, group, strict=True)]
    assert [r["Role"] for r in rows] == roles
    pairs = {(r["DensityGroup"], g) for r, g in zip(rows, group.tolist(), strict=True)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert {a for a, _ in pairs if a is not None} == set(range(group.max() + 1)) and all((a is None) == (b == -1) for a, b in pairs)


@pytest.mark.parametrize("block", [50, density.BLOCK])
def test_density_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(density, "BLOCK", block)
    rng = np.random.default_rng(3)
    ring = np.linspace(0, 2 * np.pi, 500)
    x = np.concatenate([rng.normal(size=(300, 2)) * 0.3, np.stack([2 * np.cos(ring), 2 * np.sin(ring)], axis=1), rng.uniform(-4, 4, size=(250, 2)), np.full((40, 2), 3.5)])
    rows = sorted(density.density_segments(_frame(spark, x)).collect(), key=lambda r: int(r["CustomerID"]))
    _check_density(x, rows)
    assert {r["Role"] for r in rows} == {"core", "border", "outlier"}


def test_density_of_few_or_no_points(spark):
    few = _frame(spark, [[0, 0]] * 4)
    assert [tuple(r)[3:] for r in density.density_segments(few).collect()] == [("outlier", None)] * 4
    assert density.density_segments(few.where("false")).collect() == []


def test_few_customers_are_compared_one_by_one(spark, monkeypatch):
    compared, counts = density._compared, []

    def counting(own, others, *rest):
        counts.append(own.count())
        return compared(own, others, *rest)

    monkeypatch.setattr(density, "_compared", counting)
    x = np.concatenate([np.random.default_rng(6).normal(size=(4000, 2)), [[20.0, 20.0]]])
    rows = density.density_segments(_frame(spark, x)).collect()
    assert sum(counts) < len(x) / 2
    by_id = sorted(rows, key=lambda r: int(r["CustomerID"]))
    _check_density(np.array([[r["PC1"], r["PC2"]] for r in by_id]), by_id)


def test_density_segments_of_customers(spark, data_root, scratch):
    rows = segmentation.density_segments(spark, os.path.join(data_root, "sf0.1"), scratch).collect()
    _check_density(np.array([[r["PC1"], r["PC2"]] for r in rows]), rows)
    table = _written(f"{scratch}/segmentation_comparison")
    assert all(name in table for name in ("KMeans,DensityGroups", *segmentation.SCORE_NAMES))


def _blocks(rows):
    """Which places of each full block of ten are held back, per segment."""
    segments = defaultdict(list)
    for r in sorted(rows, key=lambda r: (-r["MonetaryRevenue"], r["CustomerID"])):
        segments[r["SegmentName"]].append(r["CampaignGroup"])
    for groups in segments.values():
        for at in range(0, len(groups), 10):
            held = [i for i, g in enumerate(groups[at : at + 10]) if g == "control"]
            assert len(held) == (at + 10 <= len(groups))
            yield from held


def test_one_customer_of_each_ten_is_held_back_by_chance(spark):
    customers = spark.range(30_007).selectExpr(
        "cast(id as string) as CustomerID", "if(id % 5 = 0, 'small', 'large') as SegmentName", "cast(id * 7919 % 1000 as double) as MonetaryRevenue")
    grouped = campaign_groups(customers, "spring").collect()
    places = list(_blocks(grouped))
    assert len(places) == 6002 // 10 + 24005 // 10
    assert all(0.07 < places.count(i) / len(places) < 0.13 for i in range(10))
    assert sorted(grouped) == sorted(campaign_groups(customers.repartition(3), "spring").collect())
    assert places != list(_blocks(campaign_groups(customers, "autumn").collect()))
    assert campaign_groups(customers.where("false")).collect() == []


def test_campaign_groups_of_customers(spark, data_root, scratch):
    rows = segmentation.campaign_groups(spark, os.path.join(data_root, "sf0.01"), scratch).collect()
    assert len(rows) > 100 and list(_blocks(rows)) and all(r["RecommendedMarketingAction"] for r in rows)
    assert "MeanRevenue,MeanOrders" in _written(f"{scratch}/group_balance")
