"""Dividing the rows that one task would have to hold.

A columnar file packs tens of millions of similar rows into a block that only one
task can read. An aggregation or a shuffle right behind the scan then holds them all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task reads and passes on; as invoice lines they take about 1 GB in a hash table.
ROWS_A_TASK = 4_000_000


def in_slices(scan: DataFrame, columns: Sequence[str], most_rows: int | None = None) -> DataFrame:
    """All rows of ``scan``, dealt over more tasks if one would pass on more than ``most_rows``.

    Such a table is read once for each slice, which holds the rows with certain hashes of
    ``columns``. Rows that are equal in them stay together, so that copies still collapse
    before a shuffle. ``scan`` should be cheap to repeat: a stored table and what is derived row by row.
    """
    longest = scan.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0] or 0
    slices = -(-longest // (most_rows or ROWS_A_TASK))
    if slices < 2:
        return scan
    own = F.pmod(F.xxhash64(*columns), F.lit(slices))
    return reduce(DataFrame.union, [scan.where(own == i) for i in range(slices)])
