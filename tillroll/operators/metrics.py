"""Cluster-quality scores of labelled 2-D points.

Inertia, Calinski-Harabasz and Davies-Bouldin need only per-cluster statistics
and one more pass with the k cluster means broadcast (k is small and fixed by
the caller). The silhouette needs the summed distance from every point to every
cluster. Compared pair by pair, that is quadratic work, so the plane is quartered into
squares again and again where many points lie. The points of a square and those around it are
compared pair by pair: tiles of bounded size are packed into one row each, one task takes a tile
of points to score, and the tiles around it pass by one after the other. From further away, the
distance is so smooth that a square's points can stand on a few fixed nodes, with weights
that leave the sums of their distances unchanged to about nine digits; the further away, the larger
these squares. Only their weights reach the driver, one set for some thousand points. No point is
compared with more than a fixed number of others, so the work grows with the number of points.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import with_global_rank
from tillroll.functions.storage import reliable_checkpoint

# Points per silhouette tile, and how many of them are compared with another tile at a time,
# which bounds the memory of a task.
TILE_SIZE = 8192
ROWS_AT_ONCE = 256

# A square is quartered if more points than this lie in and around it.
FEW_POINTS = 20000
# Squares of this level are not quartered: points in them are the same but for rounding.
DEEPEST = 40
# Nodes a side of a square: Chebyshev points between -1 and 1.
SIDE = 12
NODES = np.cos((np.arange(SIDE) + 0.5) * np.pi / SIDE)

# Fewest points the sampled silhouette scores (all of them below this).
SAMPLE_POINTS = 20000


def cluster_means(points: DataFrame, label: str, x: str = "PC1", y: str = "PC2") -> DataFrame:
    return points.groupBy(F.col(label).alias("_c")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my")
    )


def _with_means(points: DataFrame, label: str, x: str, y: str) -> DataFrame:
    # The means table has one row per cluster: its size is bounded by k.
    means = cluster_means(points, label, x, y)
    return points.join(F.broadcast(means), points[label] == means["_c"])


def inertia(points: DataFrame, label: str = "Cluster", x: str = "PC1", y: str = "PC2") -> float:
    """Sum of squared distances of points to the mean of their cluster."""
    joined = _with_means(points, label, x, y)
    d2 = (F.col(x) - F.col("_mx")) ** 2 + (F.col(y) - F.col("_my")) ** 2
    return float(joined.agg(F.sum(d2)).first()[0] or 0.0)


def calinski_harabasz(points: DataFrame, label: str = "Cluster", x: str = "PC1", y: str = "PC2") -> float:
    """(B / (k - 1)) / (W / (n - k)); 1 when W is 0."""
    means = cluster_means(points, label, x, y).collect()
    n = sum(r["_n"] for r in means)
    k = len(means)
    if k < 2 or n <= k:
        raise ValueError("the Calinski-Harabasz score needs 2 <= k <= n - 1")
    gx = sum(r["_n"] * r["_mx"] for r in means) / n
    gy = sum(r["_n"] * r["_my"] for r in means) / n
    between = sum(r["_n"] * ((r["_mx"] - gx) ** 2 + (r["_my"] - gy) ** 2) for r in means)
    within = inertia(points, label, x, y)
    if within == 0:
        return 1.0
    return float(between * (n - k) / (within * (k - 1)))


def davies_bouldin(points: DataFrame, label: str = "Cluster", x: str = "PC1", y: str = "PC2") -> float:
    """Mean over clusters of the worst (s_i + s_j) / |c_i - c_j|."""
    joined = _with_means(points, label, x, y)
    dist = F.sqrt((F.col(x) - F.col("_mx")) ** 2 + (F.col(y) - F.col("_my")) ** 2)
    rows = joined.groupBy("_c", "_mx", "_my").agg(F.avg(dist).alias("_s")).collect()
    k = len(rows)
    if k < 2:
        raise ValueError("the Davies-Bouldin index needs at least two clusters")
    c = np.array([[r["_mx"], r["_my"]] for r in rows])
    s = np.array([r["_s"] for r in rows])
    worst = []
    for i in range(k):
        ratios = []
        for j in range(k):
            if i == j:
                continue
            gap = float(np.sqrt(((c[i] - c[j]) ** 2).sum()))
            ratios.append(0.0 if gap == 0 else (s[i] + s[j]) / gap)
        worst.append(max(ratios))
    return float(np.mean(worst))


def centroid_scores(points: DataFrame, labels: Sequence[str], x: str = "PC1", y: str = "PC2") -> dict[str, dict]:
    """Inertia, Calinski-Harabasz and Davies-Bouldin of several labellings at once.

    Two aggregations over the points serve every labelling: per (labelling,
    cluster) sizes and means, then, with those means broadcast (their number is
    the total of the k values), squared and plain distances to the own mean.
    """
    spark = points.sparkSession
    pairs = F.array(*[F.struct(F.lit(name).alias("_l"), F.col(name).cast("long").alias("_c")) for name in labels])
    long = points.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"), F.inline(pairs))
    means = long.groupBy("_l", "_c").agg(F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"))
    mean_rows = means.collect()
    table = spark.createDataFrame(mean_rows, means.schema)
    d2 = (F.col("_x") - F.col("_mx")) ** 2 + (F.col("_y") - F.col("_my")) ** 2
    spread = {
        (r["_l"], r["_c"]): (r["w"], r["s"])
        for r in long.join(F.broadcast(table), ["_l", "_c"])
        .groupBy("_l", "_c").agg(F.sum(d2).alias("w"), F.avg(F.sqrt(d2)).alias("s")).collect()
    }
    out: dict[str, dict] = {}
    for name in labels:
        rows = sorted((r for r in mean_rows if r["_l"] == name), key=lambda r: r["_c"])
        n = sum(r["_n"] for r in rows)
        k = len(rows)
        within = float(sum(spread[(name, r["_c"])][0] for r in rows))
        scores = {"inertia": within, "calinski_harabasz": None, "davies_bouldin": None}
        if 2 <= k < n:
            gx = sum(r["_n"] * r["_mx"] for r in rows) / n
            gy = sum(r["_n"] * r["_my"] for r in rows) / n
            between = sum(r["_n"] * ((r["_mx"] - gx) ** 2 + (r["_my"] - gy) ** 2) for r in rows)
            scores["calinski_harabasz"] = 1.0 if within == 0 else float(between * (n - k) / (within * (k - 1)))
            c = np.array([[r["_mx"], r["_my"]] for r in rows])
            s_ = np.array([spread[(name, r["_c"])][1] for r in rows])
            worst = []
            for i in range(k):
                ratios = []
                for j in range(k):
                    if i != j:
                        gap = float(np.sqrt(((c[i] - c[j]) ** 2).sum()))
                        ratios.append(0.0 if gap == 0 else (s_[i] + s_[j]) / gap)
                worst.append(max(ratios))
            scores["davies_bouldin"] = float(np.mean(worst))
        out[name] = scores
    return out


def _basis(v: np.ndarray) -> np.ndarray:
    """How much each place between -1 and 1 counts at each node of a side."""
    order = np.arange(SIDE)
    at_nodes = np.cos(order[:, None] * np.arccos(NODES)) * np.where(order, 2, 1)[:, None] / SIDE
    return np.cos(np.arccos(np.clip(v, -1, 1))[:, None] * order) @ at_nodes


# The same for the nodes of each quarter of a square at the nodes of the whole.
_HALVES = [_basis((NODES + side) / 2) for side in (-1, 1)]
QUARTERS = {(a, u): np.kron(_HALVES[a], _HALVES[u]) for a in (0, 1) for u in (0, 1)}

# Level, across and up: a level has 2^level squares a side.
Square = tuple[int, int, int]
# For each square its different labels and, for each of them, what stands on the nodes.
Weights = dict[Square, tuple[np.ndarray, np.ndarray]]


def _parent(square: Square) -> Square:
    return square[0] - 1, square[1] // 2, square[2] // 2


def _around(squares: Iterable[Square]) -> set[Square]:
    """These squares and those that touch them."""
    return {(level, across + a, up + u) for level, across, up in squares for a in (-1, 0, 1) for u in (-1, 0, 1)}


def _square_of(level: int) -> list[Column]:
    """Across and up of a point's square."""
    return [F.least(F.floor(F.col(c) * float(1 << level)), F.lit((1 << level) - 1)).alias(name) for c, name in (("x", "across"), ("y", "up"))]


@dataclass(frozen=True)
class Squares:
    """``sizes`` of all squares in use, those that are ``scored`` as a whole, and those that are ``divided`` further."""

    sizes: dict[Square, int]
    scored: set[Square]
    divided: set[Square]


def divide(places: DataFrame, few: int) -> Squares:
    """Quarters the unit square until at most ``few`` places lie in and around each scored square."""
    spark = places.sparkSession
    sizes = {(0, 0, 0): places.count()}
    crowded = {s for s, n in sizes.items() if n > few}
    scored, divided = set(sizes) - crowded, set()
    for level in range(1, DEEPEST + 1):
        if not crowded:
            break
        parents = _around(crowded) & sizes.keys()
        divided |= parents
        chosen = spark.createDataFrame([s[1:] for s in parents], "a long, u long")
        across, up = _square_of(level)
        counted = places.select(across, up).groupBy("across", "up").count()
        inside = (F.floor(F.col("across") / 2) == F.col("a")) & (F.floor(F.col("up") / 2) == F.col("u"))
        below = {(level, r["across"], r["up"]): r["count"] for r in counted.join(F.broadcast(chosen), inside, "left_semi").collect()}
        sizes |= below
        quarters = {s for s in below if _parent(s) in crowded}
        crowded = {s for s in quarters if level < DEEPEST and sum(below.get(o, 0) for o in _around([s])) > few}
        scored |= quarters - crowded
    return Squares(sizes, scored, divided)


def _numbers(rows: pa.StructArray, *names: str) -> np.ndarray:
    return np.stack([rows.field(name).to_numpy(zero_copy_only=False) for name in names], axis=1)


def _node_weights(tiles: DataFrame, squares: Squares) -> Weights:
    """What stands on the nodes of each square, for each combination of labels in it."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for level, across, up, rows in zip(*(batch.column(c) for c in ("level", "across", "up", "rows")), strict=True):
                square, points = (level.as_py(), across.as_py(), up.as_py()), rows.values
                codes, own = np.unique(points.field("code").to_numpy(), return_inverse=True)
                weights = np.zeros((len(codes), SIDE * SIDE))
                place, n = _numbers(points, "x", "y"), points.field("n").to_numpy()
                for at in range(0, len(points), ROWS_AT_ONCE):
                    some = slice(at, at + ROWS_AT_ONCE)
                    weights += (np.eye(len(codes))[own[some]] * n[some, None]).T @ _shares(place[some], square)
                columns = [pa.array([v] * len(codes), pa.int64()) for v in square]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(codes), pa.array(list(weights))], ["level", "across", "up", "code", "weights"])

    summed: dict[Square, dict[int, np.ndarray]] = {}

    def add(square: Square, code: int, weights: np.ndarray) -> None:
        own = summed.setdefault(square, {})
        own[code] = own.get(code, 0) + weights

    schema = "level long, across long, up long, code long, weights array<double>"
    for r in tiles.select("level", "across", "up", "rows").mapInArrow(weigh, schema).toLocalIterator():
        add((r["level"], r["across"], r["up"]), r["code"], np.array(r["weights"]))
    # A divided square's weights follow from those of its quarters.
    for square in sorted(squares.sizes.keys() - {(0, 0, 0)}, reverse=True):
        if square[0] > 2 and _parent(square) in squares.divided:
            for code, weights in summed[square].items():
                add(_parent(square), code, weights @ QUARTERS[square[1] % 2, square[2] % 2])
    return {square: (np.array([*own]), np.stack([*own.values()])) for square, own in summed.items()}


def _shares(place: np.ndarray, square: Square) -> np.ndarray:
    """How much each point of a square counts at each of its nodes."""
    level, *corner = square
    one, other = (_basis(2 * (v * (1 << level) - at) - 1) for v, at in zip(place.T, corner, strict=True))
    return (one[:, :, None] * other[:, None, :]).reshape(len(place), SIDE * SIDE)


def _node_distances(across: int, up: int) -> np.ndarray:
    """Between the nodes of two squares of width 1 that are so many squares apart."""
    x, y = (v.ravel() / 2 for v in np.meshgrid(NODES, NODES, indexing="ij"))
    return np.hypot(x[:, None] - x - across, y[:, None] - y - up)


@dataclass(frozen=True)
class Labellings:
    """Several labellings whose labels are packed into one ``code``; ``sizes`` holds those of all their clusters."""

    ks: tuple[int, ...]
    sizes: np.ndarray

    def slots(self, codes: np.ndarray) -> np.ndarray:
        """For each labelling the place of a code's cluster among all clusters."""
        return np.stack(np.unravel_index(codes, self.ks), axis=1) + np.cumsum([0, *self.ks[:-1]])

    def members(self, codes: np.ndarray) -> np.ndarray:
        """One row for each code, with a one for each of its clusters."""
        chosen = np.zeros((len(codes), sum(self.ks)))
        np.put_along_axis(chosen, self.slots(codes), 1.0, axis=1)
        return chosen

    def silhouettes(self, codes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Of points in each labelling, from their summed distances to all clusters."""
        found = np.zeros((len(codes), len(self.ks)))
        with np.errstate(divide="ignore", invalid="ignore"):
            for i, (own, start) in enumerate(zip(self.slots(codes).T, np.cumsum([0, *self.ks[:-1]]), strict=True)):
                clusters = slice(start, start + self.ks[i])
                others = np.where((np.arange(clusters.start, clusters.stop) == own[:, None]) | (self.sizes[clusters] == 0), np.inf, sums[:, clusters] / self.sizes[clusters])
                b = others.min(axis=1)
                b[np.isinf(b)] = np.nan  # there is no other cluster
                a = sums[np.arange(len(own)), own] / (self.sizes[own] - 1)
                most = np.fmax(a, b)
                found[:, i] = np.where((self.sizes[own] > 1) & (most > 0), (b - a) / most, 0.0)
        return found


def _far_sums(labellings: Labellings, weights: Weights):
    """Summed distances from the nodes of a square to the points beyond those around it, for each cluster."""
    distances = cache(_node_distances)

    @lru_cache(maxsize=256)
    def at_nodes(square: Square) -> np.ndarray:
        level, across, up = square
        if level < 2:
            return np.zeros((SIDE * SIDE, sum(labellings.ks)))
        above = _parent(square)
        sums = QUARTERS[across % 2, up % 2] @ at_nodes(above)
        for a in range(2 * above[1] - 2, 2 * above[1] + 4):
            for u in range(2 * above[2] - 2, 2 * above[2] + 4):
                if max(abs(a - across), abs(u - up)) > 1 and (level, a, u) in weights:
                    codes, standing = weights[level, a, u]
                    sums += distances(a - across, u - up) @ standing.T @ labellings.members(codes) / (1 << level)
        return sums

    return at_nodes


def _scored(labellings: Labellings, weights: Weights):
    """Task code: the summed silhouettes of the points asked for, in every labelling."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_nodes = _far_sums(labellings, weights)
        total = np.zeros(len(labellings.ks))
        codes, asked, q, sums = np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 2)), np.zeros((0, sum(labellings.ks)))
        for batch in batches:
            for level, across, up, own, others in zip(*(batch.column(c) for c in ("level", "across", "up", "scored", "others")), strict=True):
                if own.values is not None:
                    total += asked @ labellings.silhouettes(codes, sums)
                    scored = own.values.filter(pc.greater(own.values.field("asked"), 0))
                    codes, asked, q = scored.field("code").to_numpy(), scored.field("asked").to_numpy(), _numbers(scored, "x", "y")
                    square = level.as_py(), across.as_py(), up.as_py()
                    far = at_nodes(square)
                    sums = np.zeros((len(q), far.shape[1]))
                    for at in range(0, len(q) if square[0] > 1 else 0, ROWS_AT_ONCE):
                        sums[at : at + ROWS_AT_ONCE] = _shares(q[at : at + ROWS_AT_ONCE], square) @ far
                    continue
                r = _numbers(others.values, "x", "y")
                found, place = np.unique(others.values.field("code").to_numpy(), return_inverse=True)
                member, clusters = np.eye(len(found))[place] * others.values.field("n").to_numpy()[:, None], labellings.members(found)
                for at in range(0, len(q), ROWS_AT_ONCE):
                    some = q[at : at + ROWS_AT_ONCE]
                    apart = np.sqrt((some[:, :1] - r[:, 0]) ** 2 + (some[:, 1:] - r[:, 1]) ** 2)
                    sums[at : at + ROWS_AT_ONCE] += apart @ member @ clusters
        total += asked @ labellings.silhouettes(codes, sums)
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in total], [f"s{i}" for i in range(len(total))])

    return run


def silhouettes(
    points: DataFrame,
    labels: Sequence[str],
    ks: Sequence[int],
    x: str = "PC1",
    y: str = "PC2",
    key: str = "CustomerID",
    queries: DataFrame | None = None,
    tile_size: int = TILE_SIZE,
    few: int = FEW_POINTS,
) -> list[float]:
    """Mean silhouette of each labelling (plain Euclidean distance).

    ``labels`` are integer columns with values 0..k-1 for the matching ``ks``.
    With ``queries`` (a subset of the points' keys), only those points are
    scored, each against all points. A point is compared one by one with at most about ``few`` others.
    """
    if math.prod(ks) >= 1 << 63:  # too many for one code
        half = len(ks) // 2
        return [v for part in (slice(half), slice(half, None)) for v in silhouettes(points, labels[part], ks[part], x, y, key, queries, tile_size, few)]
    n, *ends = points.agg(F.count(F.lit(1)), *[f(F.col(c).cast("double")) for c in (x, y) for f in (F.min, F.max)]).first()
    if n == 0:
        return [float("nan")] * len(ks)
    # Silhouettes don't depend on the scale: all points are moved into the unit square.
    extent = max(ends[1] - ends[0], ends[3] - ends[2]) or 1.0
    code = F.lit(0).cast("long")
    for name, k in zip(labels, ks, strict=True):
        code = code * k + F.col(name).cast("long")
    place = [((F.col(c).cast("double") - low) / extent).alias(name) for c, low, name in ((x, ends[0], "x"), (y, ends[2], "y"))]
    placed = points.select(*place, code.alias("code"), F.lit(1).alias("n"), F.lit(int(queries is None)).alias("asked"))
    if queries is not None:
        chosen = queries.select(F.col(key).cast("string").alias("_pid"))
        asked = points.withColumn("_pid", F.col(key).cast("string")).join(chosen, "_pid", "left_semi")
        placed = placed.union(asked.select(*place, code, F.lit(0), F.lit(1)))
    places = reliable_checkpoint(placed.groupBy("x", "y", "code").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked")))

    sizes, count = np.zeros(sum(ks)), 0
    labellings = Labellings(tuple(ks), sizes)
    for r in places.groupBy("code").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked")).toLocalIterator():
        sizes[labellings.slots(np.array([r["code"]]))[0]] += r["n"]
        count += r["asked"]

    squares = divide(places, few)
    near, ends_here = _around(squares.scored) & squares.sizes.keys(), squares.sizes.keys() - squares.divided
    used = [(*s, s in squares.scored, s in near, s in ends_here, -(-squares.sizes[s] // tile_size)) for s in near | ends_here]
    square = ["level", "across", "up"]
    roles = points.sparkSession.createDataFrame(used, "level long, across long, up long, own boolean, near boolean, last boolean, tiles long")
    levels = F.array(*[F.struct(F.lit(level).cast("long").alias("level"), *_square_of(level)) for level in sorted({s[0] for s in used})])
    tile = F.pmod(F.xxhash64("x", "y", "code"), F.col("tiles")).alias("tile")
    dealt = places.select("*", F.inline(levels)).join(F.broadcast(roles), square)
    tiles = reliable_checkpoint(dealt.groupBy(*square, "own", "near", "last", tile).agg(F.collect_list(F.struct("x", "y", "code", "n", "asked")).alias("rows")))
    weights = _node_weights(tiles.where(F.col("last") & (F.col("level") > 1)), squares) if len(squares.sizes) > 1 else {}

    own, others = tiles.where("own"), tiles.where("near")
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(u).alias("u")) for a in (-1, 0, 1) for u in (-1, 0, 1)])
    around = others.select(*square, F.col("rows").alias("others"), F.inline(steps)).select("level", (F.col("across") + F.col("a")).alias("across"), (F.col("up") + F.col("u")).alias("up"), "others")
    key_ = [*square, "tile"]
    nothing = F.lit(None).cast(tiles.schema["rows"].dataType)
    passing = own.select(*key_).join(around, square).select(*key_, nothing.alias("scored"), "others")
    together = own.select(*key_, F.col("rows").alias("scored"), nothing.alias("others")).union(passing)
    # Little data and much work: more tasks than its size would call for.
    tasks = min(own.count(), 8 * points.sparkSession.sparkContext.defaultParallelism)
    dealt = together.repartition(max(1, tasks), *key_).sortWithinPartitions(*key_, F.col("scored").isNull())
    sums = dealt.drop("tile").mapInArrow(_scored(labellings, weights), ", ".join(f"s{i} double" for i in range(len(ks))))
    row = sums.agg(*[F.sum(c) for c in sums.columns]).first()
    return [float(v) / count if count else float("nan") for v in row]


def silhouette(points: DataFrame, label: str = "Cluster", k: int | None = None, **kw) -> float:
    """Exact mean silhouette of one labelling."""
    if k is None:
        k = int(points.agg(F.max(label)).first()[0]) + 1
    return silhouettes(points, [label], [k], **kw)[0]


def sampled_silhouette(
    points: DataFrame, label: str = "Cluster", k: int | None = None, sample: int = SAMPLE_POINTS,
    key: str = "CustomerID", **kw
) -> tuple[int, float]:
    """Silhouette estimated from ``sample`` points scored against all points.

    The scored points are those with the smallest hash of their key, so the
    choice does not depend on coordinates or labels; with no more than
    ``sample`` points all are scored and the result is exact.
    """
    if k is None:
        k = int(points.agg(F.max(label)).first()[0]) + 1
    n = points.count()
    m = min(n, sample)
    ranked = with_global_rank(
        points.select(key, F.xxhash64(key, F.lit("sample")).alias("_h")), [F.col("_h"), F.col(key)], "_r"
    )
    chosen = ranked.where(F.col("_r") <= m).select(key)
    return m, silhouettes(points, [label], [k], key=key, queries=chosen, **kw)[0]
