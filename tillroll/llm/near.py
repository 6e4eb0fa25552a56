"""Links within groups of candidates, without a row for each pair.

Candidate pairs share a key. Rows come sorted by key, group after group. In a group only a
spanning set of links is kept: a search goes from row to row and compares each with the rows
that it has not reached yet. In a group of many near copies these soon run out, so its work
grows far slower than its number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def spanning(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links (row, smallest row of its search) that join what ``near`` links.

    ``near(i, rest)`` says which of the rows ``rest`` link with row ``i``."""
    left, right = [], []
    rest = np.arange(size)
    while rest.size > 1:
        root, rest = int(rest[0]), rest[1:]
        queue = [root]
        while queue and rest.size:
            linked = near(queue.pop(), rest)
            if linked.any():
                found = rest[linked].tolist()
                rest = rest[~linked]
                queue += found
                left += found
                right += [root] * len(found)
    return left, right


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups: rows of one key are never split over two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = keys[-1]
        if held and held[-1].column(key)[-1] == keys[0] == last:
            held.append(batch)
            continue
        found = keys.to_numpy(zero_copy_only=False)
        start = int(np.flatnonzero(found != found[-1])[-1]) + 1 if (found != found[-1]).any() else 0
        if start or held:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)


def in_groups(candidates: DataFrame, key: str, search: Callable[[pa.Table], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Apply ``search`` to the rows of each key that more than one row has.

    A key's rows are held together in memory, so they have to be slim."""
    names = [part.split()[0] for part in schema.split(", ")]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups(batches, key):
            keys = rows.column(key).to_numpy()
            borders = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            found = [search(rows.slice(borders[g], borders[g + 1] - borders[g])) for g in np.flatnonzero(np.diff(borders) > 1)]
            found = [f for f in found if len(f[names[0]])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[n] for f in found])) for n in names], names)

    return candidates.repartition(key).sortWithinPartitions(key).mapInArrow(searched, schema)
