"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into segments in a ring. If two differ in at most r bits, then from some
segment on every chain of the next 1, 2, ... segments has no more than its proportional share
of the r differences. While that share is below one, the segments are equal; while it is below
two, one bit at most differs. So candidates share a start, the bits of its equal segments, and
one half of the segments after them. These keys of about 28 bits keep groups small. Candidates
that break the budget of any chain are pruned before the full distance is looked at.

Equal fingerprints are one row throughout, and near ones are joined by a spanning set of links.

Null, empty and blank texts have fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint
from tillroll.llm.components import components
from tillroll.llm.near import in_groups, spanning

SEGMENTS, WIDTH = 8, 8  # bits


def text_fingerprint(text: str | None, words: int) -> int:
    """The majority of each bit over the XXH64 hashes of the text's shingles, repeats included."""
    import xxhash

    parts = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not parts:
        return 0
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    last = ends[min(words, len(parts)) - 1 :] - 1
    first = np.append(0, ends[: len(last) - 1])
    hashes = [digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    # Counted through one byte sum per 255 rows, which is far faster than a sum of wide integers.
    full = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(full * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = 3) -> Column:
    """64-bit fingerprint of a text column's word shingles, as a signed long, never null."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([text_fingerprint(t.as_py(), words) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return prints(text)


def _candidate_keys(bits: int) -> list[Column]:
    """For each start in the ring: its equal segments with either half of those that may differ in one bit."""
    equal = max(n for n in range(SEGMENTS + 1) if n * bits < SEGMENTS)
    close = max(n for n in range(SEGMENTS + 1) if n * bits < 2 * SEGMENTS) - equal
    half = close * WIDTH // 2
    keys = []
    for start in range(SEGMENTS):
        turned = F.col("print")
        if start:
            turned = F.shiftleft(turned, start * WIDTH).bitwiseOR(F.shiftrightunsigned(turned, 64 - start * WIDTH))
        head = F.shiftrightunsigned(turned, 64 - equal * WIDTH) if equal else F.lit(0)
        tail = F.shiftrightunsigned(turned, 64 - (equal + close) * WIDTH)
        for side in (0, 1):
            part = F.shiftrightunsigned(tail, half * side).bitwiseAND((1 << half) - 1)
            keys.append(F.xxhash64(head, part, F.lit(2 * start + side)))
    return keys


def _chained(apart: np.ndarray, bits: int) -> np.ndarray:
    """Whether some start has all its chains of segments within their share of the differing bits.

    The last chain is the whole ring, so that what is left differs in at most ``bits`` bits."""
    parts = np.bitwise_count(apart.view(np.uint8).reshape(-1, SEGMENTS)).astype(np.int16)
    ring = np.zeros((len(apart), 2 * SEGMENTS + 1), np.int16)
    np.cumsum(np.concatenate([parts, parts], axis=1), axis=1, out=ring[:, 1:])
    share = np.arange(1, SEGMENTS + 1) * bits
    linked = np.zeros(len(apart), bool)
    for start in range(SEGMENTS):
        chain = ring[:, start + 1 : start + 1 + SEGMENTS] - ring[:, start : start + 1]
        linked |= (chain * SEGMENTS <= share).all(axis=1)
    return linked


def link(documents: DataFrame, id_col: str, text_col: str, words: int = 3, bits: int = 3) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest id
    that is reachable over fingerprints at most ``bits`` apart (0 to 7)."""
    if not 0 <= bits < SEGMENTS:
        raise ValueError(f"bits must be 0 to {SEGMENTS - 1}")
    prints = documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("print"))
    prints = reliable_checkpoint(prints)
    distinct = reliable_checkpoint(prints.groupBy("print").agg(F.min("id").alias("first")))
    keyed = distinct.select("first", "print", F.explode(F.array(*_candidate_keys(bits))).alias("key"))

    def search(group: pa.Table) -> dict[str, np.ndarray]:
        values, first = group.column("print").to_numpy(), group.column("first").to_numpy()
        a, b = spanning(len(values), lambda i, rest: _chained(values[rest] ^ values[i], bits))
        return {"a": first[a], "b": first[b]}

    links = in_groups(keyed, "key", search, "a long, b long")
    found = components(links, "a", "b")
    merged = reliable_checkpoint(
        distinct.join(found, F.col("first") == F.col("node"), "left")
        .select("print", F.coalesce("component", "first").alias("component_id"))
    )
    return prints.join(merged, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")
