"""Euclidean k-means with many seeded restarts, all advanced together.

Choosing k from 2 to 8 with 50 restarts each is 350 k-means runs. Running them
one after another would cost 350 times the per-run job overhead; instead every
pass over the points serves all runs at once:

* seeding (k-means++) takes one pass per center: each run draws its next
  center by D^2 weighting with an exponential race, i.e. the point with the
  least -ln(u)/D^2, where u is a hash of (seed, k, restart, round, point).
  The draw is exact and distributed: every task proposes its best point per
  run and a grouped minimum keeps the winner;
* each Lloyd iteration is one pass in which every task sums, per run and
  cluster, the coordinates and counts of its points (a few thousand numbers),
  and a grouped sum combines the tasks;
* runs that have converged drop out of later passes.

Only centers and per-cluster sums reach the driver; their size depends on k
and the number of restarts, never on the number of points. The random stream
of one run depends only on (seed, k, restart), so fitting k = 4 alone gives
exactly the k = 4 run of a full sweep.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_RESTARTS = 50
DEFAULT_MAX_ITER = 300
DEFAULT_TOL = 1e-4
# Centers whose squared movement is below this share of the variance moved by rounding only.
UNMOVED = 1e-22
# Points compared with the centers of all runs at a time: few enough for a processor's cache.
ROWS_AT_ONCE = 512

_MASK64 = (1 << 64) - 1


@dataclass
class KMeansFit:
    """The best run for one k: centers ordered by (x, y), inertia, run number."""

    k: int
    centers: np.ndarray
    inertia: float
    restart: int
    iterations: int


def _mix(z: int) -> int:
    """splitmix64 finaliser on a Python int."""
    z = (z + 0x9E3779B97F4A7C15) & _MASK64
    z = ((z ^ (z >> 30)) * 0xBF58476D1CE4E5B9) & _MASK64
    z = ((z ^ (z >> 27)) * 0x94D049BB133111EB) & _MASK64
    return z ^ (z >> 31)


def _salt(seed: int, k: int, restart: int, round_: int) -> int:
    return _mix(_mix(_mix(_mix(seed) ^ k) ^ restart) ^ round_)


def _uniform(ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Uniform (0, 1) draws for every (point id, salt) pair, shape (n, m)."""
    with np.errstate(over="ignore"):
        z = ids[:, None] ^ salts[None, :]
        z = z + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _frame(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pts = np.column_stack([batch["x"].to_numpy(np.float64), batch["y"].to_numpy(np.float64)])
    ids = batch["_id"].to_numpy(np.int64).astype(np.uint64)
    return pts, ids


def _nearest(x: np.ndarray, y: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per run (row) the nearest center of every point, ties to the first, and its squared distance."""
    labels, nearest = np.zeros((len(centers), x.shape[1]), np.int64), np.full((len(centers), x.shape[1]), np.inf)
    for c in range(centers.shape[1]):
        d2 = (x - centers[:, c, :1]) ** 2 + (y - centers[:, c, 1:]) ** 2
        np.copyto(labels, c, where=d2 < nearest)
        np.minimum(nearest, d2, out=nearest)
    return labels, nearest


def _seed_round(runs: list[tuple[int, int]], chosen: list[np.ndarray], salts: np.ndarray):
    """Task code of one seeding round: each task's best proposal per run."""

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best_score = np.full(len(runs), np.inf)
        best_xy = np.zeros((len(runs), 2))
        for batch in batches:
            if batch.empty:
                continue
            pts, ids = _frame(batch)
            u = _uniform(ids, salts)
            for m, centers in enumerate(chosen):
                if centers.shape[0] == 0:
                    score = u[:, m]
                else:
                    _, (d2,) = _nearest(*pts.T[:, None], centers[None])
                    with np.errstate(divide="ignore"):
                        score = np.where(d2 > 0, -np.log(u[:, m]) / d2, np.inf)
                i = int(np.argmin(score))
                if score[i] < best_score[m]:
                    best_score[m], best_xy[m] = score[i], pts[i]
        keep = np.isfinite(best_score)
        yield pd.DataFrame(
            {"m": np.arange(len(runs))[keep], "score": best_score[keep], "x": best_xy[keep, 0], "y": best_xy[keep, 1]}
        )

    return propose


def _lloyd_pass(groups: dict[int, tuple[list[int], np.ndarray]], with_sse: bool):
    """Task code of one assignment pass: per run and cluster, sums and counts.

    ``groups`` maps k to (run numbers, centers of shape (runs, k, 2)).
    """

    def accumulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {k: np.zeros((len(ms), k, 4)) for k, (ms, _) in groups.items()}
        for batch in batches:
            if batch.empty:
                continue
            pts, _ = _frame(batch)
            for k, (ms, centers) in groups.items():
                size = len(ms) * k
                a = acc[k].reshape(size, 4)
                for at in range(0, len(pts), ROWS_AT_ONCE):
                    x, y = (np.broadcast_to(v, (len(ms), len(v))) for v in pts[at : at + ROWS_AT_ONCE].T)
                    labels, nearest = _nearest(x, y, centers)
                    flat = (np.arange(len(ms))[:, None] * k + labels).ravel()
                    a[:, 0] += np.bincount(flat, weights=x.ravel(), minlength=size)
                    a[:, 1] += np.bincount(flat, weights=y.ravel(), minlength=size)
                    a[:, 2] += np.bincount(flat, minlength=size)
                    if with_sse:
                        a[:, 3] += np.bincount(flat, weights=nearest.ravel(), minlength=size)
        rows = []
        for k, (ms, _) in groups.items():
            a = acc[k]
            for r, m in enumerate(ms):
                for c in range(k):
                    rows.append((m, c, a[r, c, 0], a[r, c, 1], a[r, c, 2], a[r, c, 3]))
        yield pd.DataFrame(rows, columns=["m", "c", "sx", "sy", "n", "sse"])

    return accumulate


def _points(points: DataFrame, x: str, y: str, key: str) -> DataFrame:
    return points.select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"), F.xxhash64(key).alias("_id")
    )


def fit_kmeans(
    points: DataFrame,
    ks: Sequence[int],
    x: str = "PC1",
    y: str = "PC2",
    key: str = "CustomerID",
    restarts: int = DEFAULT_RESTARTS,
    seed: int = DEFAULT_SEED,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> dict[int, KMeansFit]:
    """Best-of-``restarts`` k-means for every k in ``ks``, all runs together.

    ``points`` should be persisted or checkpointed: it is read once per pass.
    ``tol`` is relative to the mean per-axis variance of the points; a run stops
    when the squared movement of its centers falls to it, or at ``max_iter``.
    The best run of each k then goes on until no point changes its cluster.
    """
    pts = _points(points, x, y, key)
    stats = pts.agg(F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy")).first()
    n = int(stats["n"])
    ks = sorted(set(int(k) for k in ks))
    if any(k < 1 or k > n for k in ks):
        raise ValueError(f"k must lie between 1 and the number of points ({n})")
    scale = float(((stats["vx"] or 0.0) + (stats["vy"] or 0.0)) / 2.0)
    runs = [(k, r) for k in ks for r in range(restarts)]

    # k-means++ seeding, one pass per center index.
    chosen = [np.zeros((0, 2)) for _ in runs]
    for round_ in range(max(ks)):
        active = [m for m, (k, _) in enumerate(runs) if k > round_]
        sub_runs = [runs[m] for m in active]
        salts = np.array([_salt(seed, k, r, round_) for k, r in sub_runs], dtype=np.uint64)
        fn = _seed_round(sub_runs, [chosen[m] for m in active], salts)
        proposals = pts.mapInPandas(fn, "m long, score double, x double, y double")
        got = proposals.groupBy("m").agg(F.min_by(F.struct("x", "y"), "score").alias("p")).collect()
        picked = {int(r["m"]): (r["p"]["x"], r["p"]["y"]) for r in got}
        for local, m in enumerate(active):
            point = picked.get(local)
            if point is None:
                # Every remaining point coincides with a chosen center.
                point = chosen[m][-1]
            chosen[m] = np.vstack([chosen[m], np.asarray(point, dtype=np.float64)])

    centers = {m: chosen[m] for m in range(len(runs))}
    iterations = {m: 0 for m in range(len(runs))}
    _move(pts, runs, centers, iterations, max_iter, tol * scale)

    final = _sums(pts, runs, centers, list(range(len(runs))), with_sse=True)
    winners: dict[int, int] = {}
    for m, (k, _) in enumerate(runs):
        # A run that lost a cluster on its way only wins if all did.
        rank = (int((final[m][:, 2] == 0).sum()), float(final[m][:, 3].sum()))
        if k not in winners or rank < (int((final[winners[k]][:, 2] == 0).sum()), float(final[winners[k]][:, 3].sum())):
            winners[k] = m
    # The best runs go on until no point changes its cluster.
    kept = {m: centers[m] for m in winners.values()}
    _move(pts, runs, kept, iterations, max_iter, UNMOVED * scale)
    final = _sums(pts, runs, kept, sorted(kept), with_sse=True)
    best: dict[int, KMeansFit] = {}
    for k, m in winners.items():
        order = np.lexsort((kept[m][:, 1], kept[m][:, 0]))
        best[k] = KMeansFit(k, kept[m][order], float(final[m][:, 3].sum()), runs[m][1], iterations[m])
    return best


def _move(pts: DataFrame, runs, centers: dict[int, np.ndarray], iterations: dict[int, int], max_iter: int, least: float) -> None:
    """Lloyd iterations of the runs in ``centers``, each until its centers move by ``least`` (squared) or less."""
    active = {m for m in centers if iterations[m] < max_iter}
    while active:
        sums = _sums(pts, runs, centers, sorted(active), with_sse=False)
        for m in sorted(active):
            new, s = centers[m].copy(), sums[m]
            filled = s[:, 2] > 0
            new[filled] = s[filled, :2] / s[filled, 2:3]
            shift = float(((new - centers[m]) ** 2).sum())
            centers[m] = new
            iterations[m] += 1
            if shift <= least or iterations[m] == max_iter:
                active.discard(m)


def _sums(pts: DataFrame, runs, centers, members: list[int], with_sse: bool) -> dict[int, np.ndarray]:
    groups: dict[int, tuple[list[int], np.ndarray]] = {}
    for m in members:
        k = runs[m][0]
        groups.setdefault(k, ([], []))
        groups[k][0].append(m)
        groups[k][1].append(centers[m])
    packed = {k: (ms, np.stack(cs)) for k, (ms, cs) in groups.items()}
    partial = pts.mapInPandas(_lloyd_pass(packed, with_sse), "m long, c long, sx double, sy double, n double, sse double")
    partial = partial.groupBy("m", "c").agg(
        F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("n").alias("n"), F.sum("sse").alias("sse")
    )
    out = {m: np.zeros((runs[m][0], 4)) for m in members}
    for r in partial.collect():
        out[int(r["m"])][int(r["c"])] += (r["sx"], r["sy"], r["n"], r["sse"])
    return out


def nearest_center(centers: np.ndarray | Sequence[Sequence[float]], x: str = "PC1", y: str = "PC2") -> Column:
    """Index of the nearest center, ties to the lowest index, as a column."""
    cs = np.asarray(centers, dtype=np.float64)
    best, best_d = F.lit(0).cast("long"), None
    for c, (cx, cy) in enumerate(cs):
        d = (F.col(x) - F.lit(float(cx))) ** 2 + (F.col(y) - F.lit(float(cy))) ** 2
        if best_d is None:
            best_d = d
            continue
        best = F.when(d < best_d, F.lit(c).cast("long")).otherwise(best)
        best_d = F.least(best_d, d)
    return best
