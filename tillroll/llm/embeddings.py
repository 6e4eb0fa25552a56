"""Near-duplicate vectors: all pairs with a cosine of at least a threshold.

Cross-polytope hashing finds the candidates. Random signs and fast Hadamard transforms, three of
each, rotate a vector; the coordinate that is then largest, with its sign, is its hash. Up to three
such hashes make a bucket: more of them for more rows, so that the buckets stay small. Every vector
also probes the buckets that it missed most narrowly, and several tables are searched. Their
number grows with the hashes, so that at a cosine of 0.9 more than 99 of 100 pairs meet in a
bucket, however many rows there are.

Buckets hold vectors with 8 bits a number and the size of their rounding error, which decides
nearly all pairs. Vectors with a pair that it leaves open are compared again in double precision.
This gives a spanning set of links, and with it the components. A large bucket is first searched
in blocks. Vectors that these links already join need no further comparison; the others are
compared with the rest of their bucket, again block by block.
All links lie within components, so they are then counted there, block by block, each once.

Equal vectors are one row throughout. Vectors that are null, empty, zero, or hold a component
that is null or not finite link with nothing. Vectors of different lengths don't link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint
from tillroll.llm.components import components
from tillroll.llm.near import in_groups, spanning

# Tables, and buckets that a vector probes in each, for a number of hashes.
SEARCHED = {1: (3, 4), 2: (4, 8), 3: (10, 8)}
_BLOCK = 2048  # vectors of a bucket that are compared with each other at once
_COUNTED = 1 << 20  # numbers of a component's vectors that are compared with as many others at once


def _packed(vector: Column) -> Column:
    """A usable vector as its 64-bit floats; null for others."""

    @F.arrow_udf("binary")
    def pack(lists: pa.Array) -> pa.Array:
        found = []
        for item in lists:
            values = item.values
            usable = values is not None and len(values) and not values.null_count
            x = values.to_numpy(zero_copy_only=False).astype(np.float64) if usable else None
            found.append(x.tobytes() if usable and np.isfinite(x).all() and x.any() else None)
        return pa.array(found, pa.binary())

    return pack(vector)


def _units(packed: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length one."""
    x = np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(len(packed), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # else squares could overflow
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def rotated(x: np.ndarray, seed: int) -> np.ndarray:
    """A random rotation of rows whose length is a power of two, up to a common factor."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, x.shape[1]))
    for sign in signs:
        x, half = x * sign, 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            a, b = pairs[:, :, 0], pairs[:, :, 1]
            x, half = np.stack([a + b, a - b], axis=2).reshape(len(x), -1), 2 * half
    return x / math.sqrt(x.shape[1]) ** 3


def buckets(x: np.ndarray, hashes: int, table: int) -> np.ndarray:
    """The most likely buckets of each unit vector in a table, the nearest first."""
    x = np.pad(x, ((0, 0), (0, (1 << (x.shape[1] - 1).bit_length()) - x.shape[1])))
    near = min(6, 2 * x.shape[1])
    keys, lost = np.full((len(x), 1), table, np.int64), np.zeros((len(x), 1))
    for h in range(hashes):
        turned = rotated(x, 1000 * table + h)
        corners = np.concatenate([turned, -turned], axis=1)
        best = np.argpartition(-corners, near - 1, axis=1)[:, :near]
        value = np.take_along_axis(corners, best, axis=1)
        gap = (value.max(axis=1, keepdims=True) - value) ** 2
        keys = (keys[:, :, None] * corners.shape[1] + best[:, None, :]).reshape(len(x), -1)
        lost = (lost[:, :, None] + gap[:, None, :]).reshape(len(x), -1)
        kept = np.argsort(lost, axis=1, kind="stable")[:, : SEARCHED[hashes][1]]
        keys, lost = np.take_along_axis(keys, kept, axis=1), np.take_along_axis(lost, kept, axis=1)
    return keys


def hashes_for(rows: int, length: int) -> int:
    """So many hashes that a bucket of unlike vectors stays below a block."""
    hashes = 1
    while hashes < max(SEARCHED) and rows * SEARCHED[hashes][1] > _BLOCK * (2 * length) ** hashes:
        hashes += 1
    return hashes


def _buckets(packed: Column, rows: int) -> Column:
    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        found = [None] * len(vectors)
        lengths = np.array([len(v.as_buffer()) // 8 for v in vectors])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            hashes = hashes_for(rows, int(length))
            x = _units(vectors.take(pa.array(at)))
            tables = np.concatenate([buckets(x, hashes, t) for t in range(SEARCHED[hashes][0])], axis=1)
            for i, own in zip(at, tables, strict=True):
                found[i] = own * 65536 + length % 65536
        return pa.array(found, pa.list_(pa.int64()))

    return keys(packed)


def rounded(x: np.ndarray) -> list[bytes]:
    """Unit vectors with 8 bits a number: scale and length of the rounding error, then the numbers."""
    scale = (np.abs(x).max(axis=1, keepdims=True) / 127).astype(np.float32)
    codes = np.round(x / scale).clip(-127, 127).astype(np.int8)
    error = np.linalg.norm(x - codes * scale.astype(np.float64), axis=1, keepdims=True) * 1.000001
    return [head.tobytes() + code.tobytes() for head, code in zip(np.c_[scale, error].astype(np.float32), codes, strict=True)]


def read_rounded(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rounded vectors, and by how much a product with a unit vector may be wrong through each."""
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1)
    head = np.ascontiguousarray(rows[:, :8]).view(np.float32).astype(np.float64)
    # The other vector is rounded too, so its length is up to one error more than one.
    return rows[:, 8:] * head[:, :1], head[:, 1] * (1 + head[:, 1].max()) + 1e-7


def _rounded(packed: Column) -> Column:
    @F.arrow_udf("binary")
    def codes(vectors: pa.Array) -> pa.Array:
        found = [None] * len(vectors)
        lengths = np.array([len(v.as_buffer()) for v in vectors])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for i, code in zip(at, rounded(_units(vectors.take(pa.array(at)))), strict=True):
                found[i] = code
        return pa.array(found, pa.binary())

    return codes(packed)


def link(vectors: DataFrame, id_col: str, vector_col: str, least: float = 0.9) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links`` (others within the threshold), ``component_id``
    (smallest id reachable over links) and ``kept`` (whether that is its own)."""
    packed = reliable_checkpoint(vectors.select(F.col(id_col).alias("id"), _packed(F.col(vector_col)).alias("vector")))
    usable = packed.where("vector is not null")
    distinct = reliable_checkpoint(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    rows = distinct.count()
    coded = distinct.select("first", _rounded(F.col("vector")).alias("code"), _buckets(F.col("vector"), rows).alias("keys"))
    keyed = reliable_checkpoint(coded).select("first", "code", F.explode("keys").alias("key"))

    found = components(_spanning_links(distinct, keyed, least), "a", "b")
    members = found.union(found.select("component", "component").distinct())
    members = reliable_checkpoint(members.join(distinct, F.col("node") == F.col("first")).select("component", "first", "copies", "vector"))
    counted = _count_links(members, least)
    same = F.sha2("vector", 256).alias("same")  # far shorter than the vector
    merged = (
        distinct.join(counted, "first", "left")
        .select(same, F.coalesce("component", "first").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    placed = packed.select("id", same).join(reliable_checkpoint(merged), "same", "left")
    component = F.coalesce("component_id", "id")
    return placed.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )


def _compared(dealt: DataFrame, distinct: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) that join all vectors that links within the groups of ``dealt`` join."""

    def roughly(group: pa.Table) -> dict[str, np.ndarray]:
        (x, error), first = read_rounded(group.column("code").combine_chunks()), group.column("first").to_numpy()
        sure, possible = np.zeros((2, len(x), len(x)), bool)
        for i in range(0, len(x), 512):
            product, wrong = x[i : i + 512] @ x.T, error[i : i + 512, None] + error
            sure[i : i + 512], possible[i : i + 512] = product - wrong >= least, product + wrong >= least
        a, b = spanning(len(x), lambda i, rest: sure[i, rest]) if sure.sum() > len(x) else ([], [])
        part = np.arange(len(x))
        part[a] = b
        # A vector that is only possibly near another part is told by a link to itself.
        left = np.flatnonzero([(part[own] != part[i]).any() for i, own in enumerate(possible)])
        a, b = (np.r_[ends, left].astype(int) for ends in (a, b))
        return {"a": first[a], "b": first[b], "group": np.full(len(a), group.column("group")[0].as_py())}

    def exactly(group: pa.Table) -> dict[str, np.ndarray]:
        x, first = _units(group.column("vector").combine_chunks()), group.column("first").to_numpy()
        close = np.concatenate([x[i : i + 512] @ x.T >= least for i in range(0, len(x), 512)])
        a, b = spanning(len(x), lambda i, rest: close[i, rest]) if close.sum() > len(x) else ([], [])
        return {"a": first[a], "b": first[b]}

    found = reliable_checkpoint(in_groups(dealt, "group", roughly, "a long, b long, group long"))
    left = found.where("a = b").select(F.col("a").alias("first"), "group").join(distinct.select("first", "vector"), "first")
    return found.where("a != b").select("a", "b").union(in_groups(left, "group", exactly, "a long, b long"))


def _spanning_links(distinct: DataFrame, keyed: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) that join all vectors that links within the buckets join.

    No group holds much more than two blocks of vectors, however large its bucket is."""

    def block(size: Column) -> Column:
        return F.pmod(F.xxhash64("first", "key"), F.ceil(size / _BLOCK)).cast("int")

    large = reliable_checkpoint(keyed.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > _BLOCK))
    dealt = keyed.join(F.broadcast(large), "key", "left")
    dealt = dealt.select(F.when(F.col("size").isNull(), F.col("key")).otherwise(F.xxhash64("key", block(F.col("size")))).alias("group"), "first", "code")
    links = reliable_checkpoint(_compared(dealt, distinct, least))
    if large.isEmpty():
        return links

    # What the blocks have joined: in each large bucket the largest part (main) and the others.
    joined = components(links, "a", "b").withColumnRenamed("node", "first")
    rows = keyed.join(F.broadcast(large.select("key")), "key").join(joined, "first", "left")
    rows = reliable_checkpoint(rows.select("key", "first", "code", F.coalesce("component", "first").alias("part")))
    parts = rows.groupBy("key", "part").agg(F.count("*").alias("n"))
    parts = parts.groupBy("key").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("size"))
    parts = parts.where(F.col("main.n") < F.col("size")).select("key", F.col("main.part").alias("main"), "main.n", (F.col("size") - F.col("main.n")).alias("others"))
    rows = rows.join(F.broadcast(reliable_checkpoint(parts)), "key")
    # Others have the blocks from 0 on, main those from -1 down. Pairs of two main blocks are left out.
    is_main = F.col("part") == F.col("main")
    rows = rows.withColumn("own", F.when(is_main, -1 - block(F.col("n"))).otherwise(block(F.col("others"))))
    first_block = F.when(is_main, F.lit(0)).otherwise(-F.ceil(F.col("n") / _BLOCK).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(first_block, F.ceil(F.col("others") / _BLOCK).cast("int") - 1)))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    return links.union(_compared(rows.select(pair, "first", "code"), distinct, least))


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``first``, ``component`` and ``links``: the copies of other vectors within the threshold.

    A component of more than a block is cut into blocks, and each pair of blocks is one group."""
    numbers = F.sum(F.length("vector") / 8)
    blocks = members.groupBy("component").agg(F.ceil(numbers / _COUNTED).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    dealt = members.join(reliable_checkpoint(blocks), "component").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select(pair.alias("pair"), "component", "own", "other", "first", "copies", "vector")

    def count(group: pa.Table) -> dict[str, np.ndarray]:
        x, copies = _units(group.column("vector").combine_chunks()), group.column("copies").to_numpy()
        own, other = group.column("own").to_numpy(), group.column("other").to_numpy()
        links = np.zeros(len(x), np.int64)
        for block in np.unique(own):
            mine = np.flatnonzero(own == block)
            theirs = np.flatnonzero(own == other[mine[0]])
            for i in range(0, len(mine), 512):
                links[mine[i : i + 512]] = (x[mine[i : i + 512]] @ x[theirs].T >= least) @ copies[theirs]
        links -= np.where(own == other, copies, 0)
        return {"first": group.column("first").to_numpy(), "component": group.column("component").to_numpy(), "links": links}

    parts = in_groups(dealt, "pair", count, "first long, component long, links long")
    return parts.groupBy("first", "component").agg(F.sum("links").alias("links"))
