"""Exact, linearly interpolated percentiles computed across the cluster.

Spark's ``percentile`` aggregate is exact but merges every distinct value of a
group into one buffer in one task. This version first collapses equal values
into (value, count) pairs with a partial aggregation, range-partitions the
pairs, accumulates counts inside each partition, and reads only the handful of
values that sit at the wanted positions. The driver receives one total per
partition and group and at most two values per requested percentile.

Percentile p of n sorted values is the value at 0-based position p(n - 1),
interpolated between its neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.ranking import default_partitions
from tillroll.functions.storage import reliable_checkpoint


def _local_cumulative(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running count per group inside one sorted partition."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    carry: dict = {}
    for pdf in batches:
        if pdf.empty:
            continue
        running = pdf.groupby("_g", sort=False)["_c"].cumsum()
        before = pdf["_g"].map(lambda g: carry.get(g, 0)).astype("int64")
        pdf = pdf.assign(_end=(running + before).astype("int64"), _part=part)
        for g, end in pdf.groupby("_g", sort=False)["_end"].last().items():
            carry[g] = int(end)
        yield pdf


def _positions(n: int, p: float) -> tuple[float, int, int]:
    pos = p * (n - 1)
    return pos, int(math.floor(pos)), int(math.ceil(pos))


def exact_percentiles(
    df: DataFrame,
    value: Column | str,
    probs: Sequence[float],
    by: Column | str | None = None,
    num_partitions: int | None = None,
) -> dict[tuple[object, float], float | None]:
    """Exact percentiles of ``value`` (nulls and NaN skipped), per ``by`` group.

    Returns ``{(group, p): value}``; the group is ``None`` without ``by``.
    A group with no values gets no entries; ``probs`` are fractions in [0, 1].
    """
    v = F.col(value) if isinstance(value, str) else value
    g = F.lit(0) if by is None else (F.col(by) if isinstance(by, str) else by)
    base = df.select(g.alias("_g"), v.cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v") & F.col("_g").isNotNull()
    )
    pairs = base.groupBy("_g", "_v").agg(F.count("*").alias("_c"))
    parts = num_partitions or default_partitions(df)
    schema = T.StructType(
        pairs.schema.fields
        + [T.StructField("_end", T.LongType()), T.StructField("_part", T.IntegerType())]
    )
    ranked = reliable_checkpoint(
        pairs.repartitionByRange(parts, "_g", "_v")
        .sortWithinPartitions("_g", "_v")
        .mapInPandas(_local_cumulative, schema)
    )
    totals = ranked.groupBy("_part", "_g").agg(F.max("_end").alias("n")).collect()
    sizes: dict = {}
    offsets: list[tuple[int, object, int]] = []
    for row in sorted(totals, key=lambda r: r["_part"]):
        offsets.append((row["_part"], row["_g"], sizes.get(row["_g"], 0)))
        sizes[row["_g"]] = sizes.get(row["_g"], 0) + row["n"]
    if not sizes:
        return {}

    offset_rows = [(p, grp, off) for p, grp, off in offsets]
    offset_df = df.sparkSession.createDataFrame(
        offset_rows,
        T.StructType(
            [
                T.StructField("_part", T.IntegerType()),
                T.StructField("_g", pairs.schema["_g"].dataType),
                T.StructField("_off", T.LongType()),
            ]
        ),
    )
    wanted: dict = {}
    for grp, n in sizes.items():
        for p in probs:
            _, lo, hi = _positions(n, p)
            wanted.setdefault(grp, set()).update({lo, hi})
    located = ranked.join(F.broadcast(offset_df), ["_part", "_g"]).select(
        "_g",
        "_v",
        (F.col("_off") + F.col("_end") - F.col("_c")).alias("_start"),
        (F.col("_off") + F.col("_end")).alias("_stop"),
    )
    cond = None
    for grp, idxs in wanted.items():
        for i in idxs:
            term = (F.col("_g") == F.lit(grp)) & (F.col("_start") <= i) & (F.col("_stop") > i)
            cond = term if cond is None else cond | term
    hits = located.where(cond).collect()

    def value_at(grp: object, i: int) -> float:
        for r in hits:
            if r["_g"] == grp and r["_start"] <= i < r["_stop"]:
                return float(r["_v"])
        raise RuntimeError("percentile position not found")

    out: dict[tuple[object, float], float | None] = {}
    for grp, n in sizes.items():
        key = None if by is None else grp
        for p in probs:
            pos, lo, hi = _positions(n, p)
            a, b = value_at(grp, lo), value_at(grp, hi)
            out[(key, p)] = a if lo == hi else a + (b - a) * (pos - lo)
    return out
