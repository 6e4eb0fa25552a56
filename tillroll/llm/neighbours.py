"""Approximate nearest neighbours: for each query vector those with the largest inner product.

All vectors are dealt into posting lists of about equal length. One that lies near a border is put
into several lists. A query searches the lists whose centroids are nearly as near as its nearest
one (see ``posting_lists``). Vectors of any norm are searched in this way: one more coordinate
puts them all on a sphere, on which the largest inner product is the smallest distance. If few vectors
are far longer than all others, these lie close together there, and more lists are searched.

The centroids are fitted on a bounded sample: at most ``SAMPLE`` numbers, and at most ``MOST_LISTS``
lists. Every vector is indexed. Lists are held in shelves of bounded size. Neighbouring lists share
a shelf, so a query meets them at once; a list too long for a shelf is dealt over several.

Equal vectors are one row of the index, with the few smallest of their ids that a result can need,
and equal queries are searched once, so that repeated vectors add no work.

Scores are inner products of the original vectors in double precision. Vectors that are null, empty or
zero, or that hold a null or a number that is not finite, take no part, nor do rows without an id.
Vectors shorter than others count as filled up with zeros. Ids are taken as unique: of a repeated id
each row is a candidate, but not for queries with that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tillroll.functions.ranking import default_partitions
from tillroll.functions.storage import reliable_checkpoint
from tillroll.llm.posting_lists import Graph, centroids

LIST = 1024  # vectors of a list, about
MOST_LISTS = 4096
SAMPLE = 1 << 22  # numbers: 65,536 vectors of 64
SHELF = 1 << 20  # numbers of the vectors that are searched at once
COPIES = 3  # lists that hold one vector, at most
BORDER = 1.1  # of the distance to the nearest centroid: nearer lists hold the vector too
REACH = 1.2  # the same for the lists that a query searches

_MEMBER = "shelf int, asked long, lists array<int>, ids array<long>, vector binary"
_NEAR = "asked long, id long, score double"


def _read(vector: Column, number: str) -> Column:
    """A usable vector as bytes, with its norm; null for others."""

    @F.arrow_udf("struct<vector:binary,norm:double>")
    def read(lists: pa.Array) -> pa.Array:
        found = []
        for item in lists:
            x = None if item.values is None or item.values.null_count else item.values.to_numpy(zero_copy_only=False)
            peak = float(np.abs(x).max(initial=0)) if x is not None else 0.0
            usable = 0 < peak < np.inf
            found.append({"vector": x.astype(number).tobytes(), "norm": peak * float(np.linalg.norm(x / peak))} if usable else None)
        return pa.array(found, pa.struct([("vector", pa.binary()), ("norm", pa.float64())]))

    return read(vector)


class Space:
    """Reads stored vectors, and puts them on the sphere on which lists are chosen."""

    def __init__(self, number: str, width: int, norm: float):
        self.number, self.width, self.norm = number, width, norm

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        rows = [v.as_buffer() for v in vectors]
        if all(len(r) == self.width * int(self.number[1]) for r in rows):
            return np.frombuffer(b"".join(rows), self.number).reshape(len(rows), self.width).astype(np.float64)
        x = np.zeros((len(rows), self.width))
        for own, row in zip(x, rows, strict=True):
            own[: len(row) // int(self.number[1])] = np.frombuffer(row, self.number)
        return x

    def members(self, x: np.ndarray) -> np.ndarray:
        x = x / self.norm
        return np.c_[x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))]

    def queries(self, x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return np.c_[x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))]


def _held_by(space: Space, graph: Graph) -> Column:
    """The lists that hold a vector, the nearest first."""

    @F.arrow_udf("array<int>")
    def lists(vectors: pa.Array) -> pa.Array:
        rows, near = graph.within(space.members(space.matrix(vectors)), BORDER)
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < COPIES
        return _by_row(rows[kept], near[kept], len(vectors))

    return lists("vector")


def _searched_by(space: Space, graph: Graph, holds: np.ndarray, least: int) -> Column:
    """The lists that a query searches; together they hold ``least`` vectors, if there are so many."""

    @F.arrow_udf("array<int>")
    def lists(vectors: pa.Array) -> pa.Array:
        return _by_row(*graph.within(space.queries(space.matrix(vectors)), REACH, holds, least), len(vectors))

    return lists("vector")


def _by_row(rows: np.ndarray, values: np.ndarray, count: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), pa.array(values, pa.int32()))


def _shelves(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shelf of each list, and on how many it lies."""
    first, count, shelf, held = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // room)), 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > room:
            shelf, held = shelf + 1, 0
        first[i] = shelf
        shelf, held = (shelf + int(count[i]), 0) if count[i] > 1 else (shelf, held + size)
    return first, count


def _on_shelves(rows: DataFrame, first: np.ndarray, count: np.ndarray) -> DataFrame:
    """One row for each row and shelf, with those of its lists that lie there. A member lies on one
    shelf of a list; a query searches all."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lists")
            row, own = lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
            asks = batch.column("asked").is_valid().to_numpy(zero_copy_only=False)[row]
            times = np.where(asks, count[own], 1)
            turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, own, asks = (np.repeat(c, times) for c in (row, own, asks))
            key = batch.column("ids").flatten().to_numpy()[batch.column("ids").offsets.to_numpy()[row] - batch.column("ids").offsets[0].as_py()] if len(row) and not asks.all() else row
            shelf = first[own] + np.where(asks, turn, key % count[own])
            order = np.lexsort((own, shelf, row))
            row, own, shelf = row[order], own[order], shelf[order]
            new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (shelf[1:] != shelf[:-1])]) if len(row) else np.array([], int)
            dealt = batch.select(["asked", "ids", "vector"]).take(pa.array(row[new]))
            grouped = pa.ListArray.from_arrays(pa.array(np.r_[new, len(row)], pa.int32()), pa.array(own, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(shelf[new], pa.int32()), dealt.column("asked"), grouped, dealt.column("ids"), dealt.column("vector")],
                ["shelf", "asked", "lists", "ids", "vector"],
            )

    return rows.select("asked", "lists", "ids", "vector").mapInArrow(deal, _MEMBER)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """(shelf, whether they are queries, rows) of stretches of sorted rows."""
    for batch in batches:
        shelf, asks = batch.column("shelf").to_numpy(), batch.column("asked").is_valid().to_numpy(zero_copy_only=False)
        borders = np.flatnonzero(np.r_[True, (shelf[1:] != shelf[:-1]) | (asks[1:] != asks[:-1]), True])
        for a, b in zip(borders, borders[1:], strict=False):
            yield int(shelf[a]), bool(asks[a]), batch.slice(a, b - a)


def _search(space: Space, most: int):
    """The ``most`` nearest ids on each shelf for each query there."""

    def best(score: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of the largest scores of each row, the first of those equal but for an error."""
        if score.shape[1] <= most:
            return tuple(i.ravel() for i in np.indices(score.shape))
        score = score - np.partition(score, -most, axis=1)[:, -most, None]
        above, equal = score > error, np.abs(score) <= error
        return np.nonzero(above | equal & (equal.cumsum(axis=1) <= most - above.sum(axis=1, keepdims=True)))

    def near(members: pa.Table, x: np.ndarray, queries: pa.RecordBatch) -> pa.RecordBatch:
        q = space.matrix(queries.column("vector"))
        unit = space.queries(q)[:, :-1]
        own, asked = members.column("lists").combine_chunks(), queries.column("lists")
        of, lists = own.value_parent_indices().to_numpy(), own.flatten().to_numpy()
        by, wanted = asked.value_parent_indices().to_numpy(), asked.flatten().to_numpy()
        found = []
        for each in np.unique(wanted):
            rows, held = by[wanted == each], of[lists == each]
            r, c = best(unit[rows] @ x[held].T, 1e-13 * np.abs(x[held]).max(axis=1))
            found.append(np.stack([rows[r], held[c]]))
        row, at = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), int)
        score = np.concatenate([(q[row[i : i + 8192]] * x[at[i : i + 8192]]).sum(axis=1) for i in range(0, len(row), 8192)] or [np.zeros(0)])
        ids = members.column("ids").combine_chunks()
        start, many = ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py(), ids.value_lengths().to_numpy()
        times = many[at]
        turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, score, id = np.repeat(row, times), np.repeat(score, times), ids.flatten().to_numpy()[np.repeat(start[at], times) + turn]
        order = np.lexsort((id, -score, row))
        row, score, id = row[order], score[order], id[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < most
        return pa.RecordBatch.from_arrays(
            [queries.column("asked").take(pa.array(row[kept])), pa.array(id[kept]), pa.array(score[kept])], ["asked", "id", "score"]
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, members, x, at = [], None, None, None
        for shelf, asks, rows in _pieces(batches):
            if shelf != at:
                held, members, at = [], None, shelf
            if not asks:
                held.append(rows)
            elif held:
                if members is None:
                    members = pa.Table.from_batches(held)
                    x = space.matrix(members.column("vector").combine_chunks())
                for i in range(0, len(rows), 512):
                    yield near(members, x, rows.slice(i, 512))

    return search


def nearest(vectors: DataFrame, id_col: str, vector_col: str, queries: Column, most: int = 20) -> DataFrame:
    """For each row that ``queries`` holds for, the ``most`` other rows with the largest inner product.

    Columns: ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``; of equal scores the smaller id
    comes first. If there are fewer other rows near enough to be found, there are fewer results."""
    element = vectors.schema[vector_col].dataType
    number = "f4" if isinstance(element, ArrayType) and isinstance(element.elementType, FloatType) else "f8"
    read = vectors.select(F.col(id_col).cast("long").alias("id"), _read(F.col(vector_col), number).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    usable = read.where("id is not null and v is not null").select("id", "asks", "v.*")

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = usable.select("id", "vector", "norm").withColumn("place", first).where(F.col("place") <= most + 1)
    distinct = reliable_checkpoint(few.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"), F.max("norm").alias("norm")))
    rows, width, norm = distinct.agg(F.count("*"), F.max(F.length("vector")), F.max("norm")).first()
    width = (width or 0) // int(number[1])
    space = Space(number, width, norm or 1.0)
    wanted = min(rows, max(1, SAMPLE // max(1, width)))
    sample = distinct.orderBy(F.xxhash64("vector"), "vector").limit(wanted).select("vector").toArrow().column("vector").combine_chunks()
    fitted = centroids(space.members(space.matrix(sample)), min(MOST_LISTS, -(-rows // LIST), max(1, wanted // 16)))

    held_by = _held_by(space, Graph(fitted)).alias("lists")
    members = reliable_checkpoint(distinct.select(F.lit(None).cast("long").alias("asked"), held_by, "ids", "vector"))
    sizes, nearest_to = np.zeros((2, len(fitted)), np.int64)
    for each, size, own in members.select(F.posexplode("lists").alias("at", "list")).groupBy("list").agg(F.count("*"), F.count_if(F.col("at") == 0)).collect():
        sizes[each], nearest_to[each] = size, own
    room = min(max(1, SHELF // max(1, width)), max(LIST, int(sizes.sum()) // default_partitions(vectors)))
    shelves = _shelves(sizes, room)

    # Equal queries are searched as one, which has the smallest of their ids.
    asking = usable.where("asks").select("id", "vector")
    searches = reliable_checkpoint(asking.groupBy("vector").agg(F.min("id").alias("asked")))
    filled = Graph(fitted, np.flatnonzero(nearest_to)) if rows else Graph(fitted)
    asked = searches.select("asked", _searched_by(space, filled, nearest_to, most + 1).alias("lists"), F.lit(None).cast("array<long>").alias("ids"), "vector")
    together = _on_shelves(members, *shelves).union(_on_shelves(asked, *shelves))
    together = together.repartition("shelf").sortWithinPartitions("shelf", F.col("asked").asc_nulls_first(), F.get("ids", F.lit(0)))
    found = together.mapInArrow(_search(space, most + 1), _NEAR).distinct()
    place = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "id"))
    found = found.withColumn("place", place).where(F.col("place") <= most + 1)
    ordered = F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("near")
    found = reliable_checkpoint(found.groupBy("asked").agg(ordered))

    answered = asking.join(searches, "vector").select("id", "asked").join(found, "asked")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, most)
    return answered.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "n")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias(id_col), F.col("n.score").alias("score")
    )
