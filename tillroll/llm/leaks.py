"""Benchmark decontamination: passages of documents that are near copies of benchmark items.

Texts are read as lower-case words of letters and digits. A document's windows have the size of
the item that they may copy. A window can slide right to its first shingle (run of five words) that
an item has too, or to the document's end, without losing similarity, so only windows that start
there are looked at, and of these only such with enough shared shingles to be similar. The order of
the parts of a copy doesn't matter. Each window gets a SimHash fingerprint, and so does each item. Fingerprints are cut into one block more than the bits that
may differ: any two within that radius then agree in a block, through which they find each other.
Pairs within the radius are verified: the similarity is that of their five-word shingles,
weighted by how often each occurs (common weight by total weight).

All of it runs as SQL functions. Only the items' single shingles and their fingerprints are broadcast,
for as many items at once as keep within a fixed number of rows, however long the items are; documents
are read once for each such part. An item's text is looked up only for pairs within the radius.

Documents and items that are null or have fewer than five words match nothing. Of items with
the same id and length, the one that a document copies best is reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint

SHINGLE = 5  # words
# Texts of a similarity of 0.8 differ in 10 of 64 bits on average, and in over 23 once in 100,000 cases.
RADIUS = 23
BROADCAST_ROWS = 2_000_000  # about 100 MB


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(text: Column) -> Column:
    """Hashes of all word shingles of a text, in order; empty for texts of fewer words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
        shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(SHINGLE)]))
        return F.when(F.size(words) >= SHINGLE, shingles).otherwise(F.array().cast("array<bigint>"))

    return _once(words, hashed)


def _fingerprint(shingles: Column) -> Column:
    """The majority of each bit over the shingles' hashes."""
    def majority(own: Column) -> Column:
        def with_bit(found: Column, k: Column) -> Column:
            often = F.size(F.filter(own, lambda x: F.getbit(x, k) == 1)) * 2 > F.size(own)
            return found.bitwiseOR(F.when(often, F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(0))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)

    return _once(shingles, majority)


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks, each with its number."""
    borders = [64 * n // (RADIUS + 1) for n in range(RADIUS + 2)]
    return F.array(*[
        F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << b - a) - 1) * 64 + n
        for n, (a, b) in enumerate(zip(borders, borders[1:], strict=False))
    ])


def _similarity(a: str, b: str) -> Column:
    """Common weight of two lists of shingles by their total weight."""
    def times(shingles: str, x: Column) -> Column:
        return F.size(F.filter(shingles, lambda y: y == x))

    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda sum, x: sum + F.least(times(a, x), times(b, x)))
    return _once(common, lambda c: c / (F.size(a) + F.size(b) - c))


def find(
    documents: DataFrame, id_col: str, text_col: str, items: DataFrame, item_id_col: str, item_text_col: str, least: float = 0.8
) -> DataFrame:
    """One row for each document and item that it holds a near copy of.

    Columns: ``id_col``, ``item_id_col``, ``start`` (first word of the most similar window, from 0),
    ``length`` (words) and ``similarity`` (``least`` or more)."""
    if least < 0.8:
        raise ValueError("the radius is set for similarities of 0.8 and more")
    known = items.select(F.col(item_id_col).alias("item"), _shingles(F.col(item_text_col)).alias("shingles"))
    known = known.where(F.size("shingles") > 0).distinct()
    known = reliable_checkpoint(known.withColumn("item_print", _fingerprint(F.col("shingles"))))
    rows = known.agg(F.sum(F.size("shingles") + RADIUS + 1)).first()[0] or 0
    blocks = max(1, -(-rows // BROADCAST_ROWS))
    own = F.pmod(F.xxhash64("item", F.size("shingles")), F.lit(blocks))
    found = [_find(documents, id_col, text_col, known.where(own == n), least) for n in range(blocks)]
    return reduce(DataFrame.union, found).select(
        F.col("id").alias(id_col), F.col("item").alias(item_id_col), "start", "length", "similarity"
    )


def _find(documents: DataFrame, id_col: str, text_col: str, items: DataFrame, least: float) -> DataFrame:
    index = items.select(F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")).distinct()
    read = documents.select(F.col(id_col).alias("id"), _shingles(F.col(text_col)).alias("shingles"))
    shared = (
        read.select("id", F.size("shingles").alias("all"), F.posexplode_outer("shingles").alias("at", "shingle"))
        .join(F.broadcast(index), "shingle")
        .groupBy("id", "all", "size").agg(F.array_sort(F.collect_set("at")).alias("places"))
    )
    # The common weight that the similarity takes; a window has at least as many places of shared shingles.
    needed = F.ceil((F.col("size") + F.least("size", "all")) * (least / (1 + least)) - 1e-6).cast("int")
    starts = F.filter("places", lambda at, n: F.get("places", n + F.col("needed") - 1) < at + F.col("size"))
    starts = F.transform(starts, lambda at: F.greatest(F.lit(0), F.least(at, F.col("all") - F.col("size"))))
    windows = shared.withColumn("needed", needed).select("id", "size", F.explode(starts).alias("start"))
    windows = reliable_checkpoint(windows.groupBy("id").agg(F.collect_set(F.struct("start", "size")).alias("windows")))

    texts = documents.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    texts = texts.join(windows, F.col("own_id").eqNullSafe(F.col("id")))
    # In a select of its own, or the whole text would be read again for each window.
    texts = texts.select("id", "windows", _shingles(F.col("text")).alias("shingles"))
    cut = texts.select("id", "shingles", F.explode("windows").alias("w"))
    cut = cut.select("id", "w.start", "w.size", F.slice("shingles", F.col("w.start") + 1, F.col("w.size")).alias("window"))
    cut = cut.withColumn("print", _fingerprint(F.col("window")))

    near = (
        cut.withColumn("block", F.explode(_blocks("print")))
        .join(
            F.broadcast(items.select("item", "item_print", F.size("shingles").alias("size"), F.explode(_blocks("item_print")).alias("block"))),
            ["size", "block"],
        )
        # Pairs that agree in several blocks are taken in the first of them only.
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .where(F.col("block") % 64 == F.array_position(F.zip_with(_blocks("print"), _blocks("item_print"), lambda a, b: a == b), True) - 1)
    )
    texts = items.select(F.col("item").alias("own_item"), F.col("item_print").alias("own_print"), F.col("shingles").alias("copied"))
    same = F.col("item").eqNullSafe(F.col("own_item")) & (F.col("item_print") == F.col("own_print")) & (F.size("copied") == F.col("size"))
    near = near.select("id", "item", "size", "start", "window", "item_print").join(texts, same)
    verified = near.withColumn("similarity", _similarity("copied", "window")).where(F.col("similarity") >= least)
    best = F.max_by(F.struct("start", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return verified.groupBy("id", "item", "size").agg(best).select(
        "id", "item", F.col("best.start").alias("start"), (F.col("size") + SHINGLE - 1).alias("length"), F.col("best.similarity").alias("similarity")
    )
