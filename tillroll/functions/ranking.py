"""Consecutive global ranks without funnelling every row through one task.

A window ``row_number()`` with no partitioning moves all rows into a single
partition. Here the rows are range-partitioned on the sort key instead, sorted
inside each partition, numbered there, and shifted by the sizes of the
partitions before them. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint

# monotonically_increasing_id() keeps the partition index above this bit and the
# position inside the partition below it.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_numbered(
    df: DataFrame, order: Sequence[Column], num_partitions: int | None = None
) -> tuple[DataFrame, list[int]]:
    """Range-partition and sort ``df`` by ``order``, numbering rows per partition.

    Returns the checkpointed frame with columns ``_part`` and ``_pos`` (0-based
    position inside the partition) and the list of partition sizes.
    The checkpoint pins the range boundaries, so the sizes and the numbered rows
    come from the same partitioning even if a task is retried.
    """
    parts = num_partitions or default_partitions(df)
    mid = F.monotonically_increasing_id()
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", mid)
        .withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_SHIFT).cast("int"))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK)))
        .drop("_mid")
    )
    numbered = reliable_checkpoint(numbered)
    counts = {r["_part"]: r["n"] for r in numbered.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    sizes = [counts.get(i, 0) for i in range(max(counts) + 1)] if counts else []
    return numbered, sizes


def partition_offsets(sizes: Sequence[int]) -> Column:
    """Number of rows in the partitions before ``_part``, as a column."""
    offsets, total = [], 0
    for n in sizes:
        offsets.append(total)
        total += n
    if not offsets:
        return F.lit(0).cast("long")
    table = F.array(*[F.lit(o).cast("long") for o in offsets])
    return F.element_at(table, F.col("_part") + 1)


def with_global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "Rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1..n in ``order``, distinct even for ties.

    Put a unique column last in ``order`` to make the ranking deterministic.
    """
    numbered, sizes = range_numbered(df, order, num_partitions)
    ranked = numbered.withColumn(rank_col, partition_offsets(sizes) + F.col("_pos") + 1)
    return ranked.drop("_part", "_pos")
