"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0 to n - 1 in the order of a unique key. A Feistel network permutes the
numbers: each round adds a keyed hash of one half of a number to the other half. The halves
count to a and b with a * b just over n; the few numbers that land beyond n walk on along their
cycle until they are back below it. Position p of the shuffle is slot p // shards of shard
p % shards. So shards differ by one row at most, slots have no gaps, and where a row goes
follows from its number, the number of rows, the seed and the number of shards alone.

An empty table gives an empty result. Rows with equal or null keys are all kept; only their
order among each other is then not defined.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import with_global_rank

ROUNDS = 6
# Beyond 4096 rows fewer than one number in 64 needs another step, so that more than 64 steps do
# not occur; of fewer rows fewer than 64 numbers lie beyond n, and no cycle has more in a row.
_MOST_STEPS = 64


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place, 0 to rows - 1, of a row number in the shuffle of ``rows`` rows."""
    a = max(1, math.isqrt(max(0, rows - 1)) + 1)
    b = max(1, -(-rows // a))

    def once(x: Column) -> Column:
        state = F.struct((x / F.lit(b)).cast("long").alias("l"), (x % b).alias("r"))

        def turn(s: Column, k: Column) -> Column:
            odd = k % 2 == 1
            other = F.when(odd, s["l"]).otherwise(s["r"])
            moved = F.xxhash64(F.lit(seed), k, other)
            return F.struct(
                F.when(odd, s["l"]).otherwise(F.pmod(s["l"] + F.pmod(moved, F.lit(a)), F.lit(a))).cast("long").alias("l"),
                F.when(odd, F.pmod(s["r"] + F.pmod(moved, F.lit(b)), F.lit(b))).otherwise(s["r"]).cast("long").alias("r"),
            )

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, turn, lambda s: s["l"] * b + s["r"])

    first = once(number.cast("long"))
    steps = F.sequence(F.lit(1), F.lit(_MOST_STEPS))
    walked = F.aggregate(steps, first, lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("no place found for a row number")).cast("long"))


def shard_rows(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with the columns ``shard`` (int) and ``slot`` (long, from 0 in each shard), which take
    the place of columns of these names.

    Only the columns of ``df`` pass through the shuffle that numbers the rows: select what is
    needed, and join texts by the key afterwards."""
    if shards < 1:
        raise ValueError("shards must be positive")
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    # In a struct, no column of the table can clash with a helper column.
    numbered = with_global_rank(df.select(F.struct(*kept).alias("row")), [F.col("row")[key]], "number")
    rows = numbered.count()
    placed = numbered.withColumn("place", permuted(F.col("number") - 1, rows, seed))
    return placed.select(
        *[F.col("row")[c].alias(c) for c in kept],
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot"),
    )
