"""Dense groups of two-dimensional points, and the outliers that belong to none.

A point is ``core`` if at least a hundredth of all points (and at least five) are near it. Core points that
are near each other form a group, directly or through others; further points near a core point are its
``border``.

Most points are judged by counts: each square as wide as what counts as near is divided into 900 small spots,
and the spots that are wholly or partly near another one tell the fewest and the most points that can be near it.
Only squares that can hold core points are counted so, at most 900 of them however many points there are.

The other points, close to the edge of a group, are compared one by one. They are dealt into squares, so that
only a square and those around it are compared. Full squares are split into blocks. One task holds a block, and
the blocks around it pass by. This part grows faster than the number of points, but starts from a small share of them.

Groups are linked by small cells and not by points: all core points of a cell, or of two that touch, are near each
other. There are few such cells, however many points there are: at most 100 core points can lie so far apart that none
shares a neighbour, every other core point is within twice the distance of one of them, and that area
has less than 200 cells. So the links of cells fit on the driver, and the groups of cells can be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint

NEAR = 0.3
SHARE = 100
FEWEST = 5
# Small squares a side of one that is as wide as what is near.
SPOTS = 30
BLOCK = 4096
ROWS_AT_ONCE = 256

POINT = "CustomerID string, PC1 double, PC2 double"
_COLUMNS = ["CustomerID", "PC1", "PC2", "Cell"]


def _cell() -> Column:
    """Cells are a third as wide as what is near; the two numbers of a cell share one long."""
    across, up = (F.floor(F.col(c) * 3 / NEAR) for c in ("PC1", "PC2"))
    return (across * F.lit(1 << 31) + up).alias("Cell")


def _blocks(points: DataFrame) -> DataFrame:
    """One row for each block of a square, with its points."""
    placed = points.select("CustomerID", "PC1", "PC2", _cell(), *[F.floor(F.col(c) / NEAR).alias(s) for c, s in (("PC1", "across"), ("PC2", "up"))])
    sizes = placed.groupBy("across", "up").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("CustomerID"), F.col("blocks")).alias("block")
    return placed.join(sizes, ["across", "up"]).groupBy("across", "up", block).agg(F.collect_list(F.struct(*_COLUMNS)).alias("points"))


Task = Callable[[pa.StructArray, Iterator[pa.StructArray]], pa.RecordBatch]


def _compared(own: DataFrame, others: DataFrame, task: Task, schema: str) -> DataFrame:
    """Calls ``task`` with each block of ``own`` and, one after the other, the blocks of ``others`` around it."""
    blocks = reliable_checkpoint(_blocks(own))
    nothing = F.lit(None).cast(blocks.schema["points"].dataType)
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(u).alias("u")) for a in (-1, 0, 1) for u in (-1, 0, 1)])
    around = _blocks(others).select("across", "up", F.col("points").alias("others"), F.inline(steps))
    around = around.select((F.col("across") + F.col("a")).alias("across"), (F.col("up") + F.col("u")).alias("up"), "others")
    passing = blocks.select("across", "up", "block").join(around, ["across", "up"])
    key = ["across", "up", "block"]
    together = blocks.select(*key, F.col("points").alias("own"), nothing.alias("others")).union(passing.select(*key, nothing.alias("own"), "others"))
    dealt = together.repartition(*key).sortWithinPartitions(*key, F.col("own").isNull())

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            names = zip(*(batch.column(c).to_pylist() for c in key), strict=True)
            yield from zip(names, batch.column("own"), batch.column("others"), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in groupby(rows(batches), key=lambda row: row[0]):
            yield task(next(block)[1].values, (row[2].values for row in block))

    return dealt.mapInArrow(run, schema)


def _distances(own: pa.StructArray, other: pa.StructArray) -> Iterator[tuple[slice, np.ndarray]]:
    """Distances of some rows of ``own`` at a time to all of ``other``."""
    (x, y), (u, v) = ([points.field(c).to_numpy() for c in ("PC1", "PC2")] for points in (own, other))
    for at in range(0, len(x), ROWS_AT_ONCE):
        some = slice(at, at + ROWS_AT_ONCE)
        yield some, np.hypot(x[some, None] - u, y[some, None] - v)


def _count_near(own: pa.StructArray, others: Iterator[pa.StructArray]) -> pa.RecordBatch:
    found = np.zeros(len(own), np.int64)
    for other in others:
        for some, distance in _distances(own, other):
            found[some] += (distance <= NEAR).sum(axis=1)
    return pa.RecordBatch.from_arrays([*(own.field(c) for c in _COLUMNS), pa.array(found)], [*_COLUMNS, "Near"])


def _linked_cells(own: pa.StructArray, others: Iterator[pa.StructArray]) -> pa.RecordBatch:
    cells, place = np.unique(own.field("Cell").to_numpy(), return_inverse=True)
    links = set()
    for other in others:
        other_cells, other_place = np.unique(other.field("Cell").to_numpy(), return_inverse=True)
        member = np.eye(len(other_cells), dtype=np.float32)[other_place]
        for some, distance in _distances(own, other):
            touched = (distance <= NEAR).astype(np.float32) @ member
            row, column = np.nonzero(touched)
            links.update(zip(cells[place[some][row]].tolist(), other_cells[column].tolist(), strict=True))
    return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["A", "B"])


def _nearest_cell(own: pa.StructArray, others: Iterator[pa.StructArray]) -> pa.RecordBatch:
    best, cell = np.full(len(own), np.inf), np.zeros(len(own), np.int64)
    for other in others:
        cells = other.field("Cell").to_numpy()
        for some, distance in _distances(own, other):
            at = distance.argmin(axis=1)
            closest = distance[np.arange(len(at)), at]
            cell[some] = np.where(closest < best[some], cells[at], cell[some])
            best[some] = np.minimum(closest, best[some])
    points = [own.field(c) for c in _COLUMNS[:3]]
    return pa.RecordBatch.from_arrays([*points, pa.array(cell, mask=best > NEAR)], _COLUMNS)


def _groups(links: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """(cell, group) of linked cells, with groups numbered from 0."""
    above: dict[int, int] = {}

    def top(cell: int) -> int:
        above.setdefault(cell, cell)
        while above[cell] != cell:
            above[cell] = above[above[cell]]
            cell = above[cell]
        return cell

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    numbers = {cell: i for i, cell in enumerate(sorted(c for c in above if above[c] == c))}
    return [(cell, numbers[top(cell)]) for cell in above]


def _spot() -> list[Column]:
    return [F.floor(F.col(c) * SPOTS / NEAR).alias(s) for c, s in (("PC1", "I"), ("PC2", "J"))]


def _reach(near: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Which spots count for one at the corner of three by three squares, as a spectrum."""
    steps = np.minimum(np.arange(3 * SPOTS), 3 * SPOTS - np.arange(3 * SPOTS))
    apart = near(steps)
    return np.fft.rfft2((np.hypot(apart[:, None], apart) <= SPOTS) & (np.maximum(steps[:, None], steps) <= SPOTS))


def _counts_near(spots: pd.DataFrame) -> pd.DataFrame:
    """For each spot of the squares around: how many points are surely near all of it (``least``), and may be near some of it (``most``)."""
    surely, maybe = _reach(lambda steps: steps + 1), _reach(lambda steps: np.maximum(steps - 1, 0))
    squares: dict[tuple[int, int], np.ndarray] = {}
    for square, own in spots.groupby([spots["I"] // SPOTS, spots["J"] // SPOTS]):
        squares[square] = np.zeros((SPOTS, SPOTS))
        np.add.at(squares[square], (own["I"] % SPOTS, own["J"] % SPOTS), own["n"])
    nothing, middle = np.zeros((SPOTS, SPOTS)), slice(SPOTS, 2 * SPOTS)
    found = []
    for a, u in sorted({(a + i, u + j) for a, u in squares for i in (-1, 0, 1) for j in (-1, 0, 1)}):
        window = np.fft.rfft2(np.block([[squares.get((a + i, u + j), nothing) for j in (-1, 0, 1)] for i in (-1, 0, 1)]))
        least, most = (np.rint(np.fft.irfft2(window * reach, s=(3 * SPOTS,) * 2))[middle, middle] for reach in (surely, maybe))
        i, j = np.nonzero(most)
        found.append(pd.DataFrame({"I": i + a * SPOTS, "J": j + u * SPOTS, "least": least[i, j], "most": most[i, j]}))
    return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("I", "J", "least", "most")})


def _crowded_spots(points: DataFrame, least: int) -> pd.DataFrame:
    """How many points lie in each spot of the squares that can hold core points, and of those around them."""
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(u).alias("u")) for a in (-1, 0, 1) for u in (-1, 0, 1)])
    spots = points.groupBy(*_spot()).agg(F.count(F.lit(1)).alias("n")).withColumns({"across": F.floor(F.col("I") / SPOTS), "up": F.floor(F.col("J") / SPOTS)})

    def around(squares: DataFrame) -> DataFrame:
        return squares.select("n", "across", "up", F.inline(steps)).groupBy((F.col("across") + F.col("a")).alias("across"), (F.col("up") + F.col("u")).alias("up")).agg(F.sum("n").alias("n"))

    # Nine squares with a hundredth of all points: there are at most 900 such places.
    crowded = around(spots.groupBy("across", "up").agg(F.sum("n").alias("n"))).where(F.col("n") >= least)
    return spots.join(F.broadcast(around(crowded)), ["across", "up"], "left_semi").select("I", "J", "n").toPandas()


def _far_links(core: DataFrame, cells: list[int]) -> list[tuple[int, int]]:
    """Links of core cells. Cells that touch are always linked; points are compared only where groups of such cells come close."""
    places = {cell: ((cell + (1 << 30)) >> 31, (cell + (1 << 30)) % (1 << 31) - (1 << 30)) for cell in cells}
    at = {place: cell for cell, place in places.items()}
    links = [(cell, at[a + i, u + j]) for cell, (a, u) in places.items() for i in (-1, 0, 1) for j in (-1, 0, 1) if (a + i, u + j) in at]
    group = dict(_groups(links))
    steps = range(-4, 5)
    open_cells = {cell for cell, (a, u) in places.items() if any(group[at.get((a + i, u + j), cell)] != group[cell] for i in steps for j in steps)}
    if open_cells:
        some = core.where(F.col("Cell").isin(*open_cells))
        links += [tuple(r) for r in _compared(some, some, _linked_cells, "A long, B long").distinct().collect()]
    return links


def density_segments(points: DataFrame) -> DataFrame:
    """CustomerID, PC1, PC2, ``Role`` (core, border or outlier) and ``DensityGroup``, null for outliers."""
    spark = points.sparkSession
    least = max(FEWEST, -(-points.count() // SHARE))
    placed = points.select("CustomerID", "PC1", "PC2", _cell(), *_spot())

    judged = _counts_near(_crowded_spots(points, least))
    judged = judged[judged["most"] >= least]
    verdicts = spark.createDataFrame(list(zip(judged["I"].tolist(), judged["J"].tolist(), (judged["least"] >= least).tolist())), "I long, J long, Sure boolean")
    marked = reliable_checkpoint(placed.join(F.broadcast(verdicts), ["I", "J"], "left").select(*_COLUMNS, "Sure"))
    counted = reliable_checkpoint(_compared(marked.where(~F.col("Sure")), points, _count_near, f"{POINT}, Cell long, Near long"))
    core = marked.where("Sure").select(*_COLUMNS).union(counted.where(F.col("Near") >= least).select(*_COLUMNS))
    other = marked.where(F.col("Sure").isNull()).select(*_COLUMNS).union(counted.where(F.col("Near") < least).select(*_COLUMNS))

    spots = core.groupBy("Cell", *_spot()).agg(F.count(F.lit(1)).alias("n")).toPandas()
    group_of = dict(_groups(_far_links(core, spots["Cell"].unique().tolist())))
    groups = spark.createDataFrame(list(group_of.items()), "Cell long, DensityGroup long")

    # Where just one group is in reach, spots tell most border customers and outliers apart.
    near = pd.concat([_counts_near(own).assign(Group=group) for group, own in spots.groupby(spots["Cell"].map(group_of))] or [_counts_near(spots).assign(Group=[])])
    near = near.groupby(["I", "J"]).agg(least=("least", "min"), groups=("Group", "size"), Group=("Group", "min")).reset_index()
    near["Sure"] = (near["groups"] == 1) & (near["least"] > 0)
    reach = spark.createDataFrame([tuple(r) for r in near[["I", "J", "Sure", "Group"]].astype(object).values.tolist()], "I long, J long, Sure boolean, DensityGroup long")
    reached = reliable_checkpoint(other.select(*_COLUMNS, *_spot()).join(F.broadcast(reach), ["I", "J"], "left"))
    border = _compared(reached.where(~F.col("Sure")), core, _nearest_cell, f"{POINT}, Cell long").join(F.broadcast(groups), "Cell", "left")

    result = ["CustomerID", "PC1", "PC2"]
    role = F.when(F.col("DensityGroup").isNull(), "outlier").otherwise("border").alias("Role")
    return (
        core.join(F.broadcast(groups), "Cell").select(*result, F.lit("core").alias("Role"), "DensityGroup")
        .union(reached.where(F.col("Sure").isNull() | F.col("Sure")).select(*result, role, "DensityGroup"))
        .union(border.select(*result, role, "DensityGroup"))
    )
