"""URL filters: rules that allow or block hosts and paths, joined to URLs by a sorted sweep.

A rule holds for its host and all subdomains, for paths that start with the rule's. A canonical
key puts the host's labels in reverse, then the path: ``com.example?/en/``. With one key for each
parent domain of a URL, a rule holds exactly for the keys that start with its own: an interval
in their order. Rules and keys are sorted together, over all partitions, and one sweep keeps a
stack of the nested rules whose intervals are open. The top of it is the longest that holds.

An interval may run over the border of partitions, so each begins with the rules that its first
key lies in: no more than that key has beginnings.

Each different host and path is judged once, so a page that is listed very often adds no work.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty for null or no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty for null or no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    """``labels`` from the last to the first. No host or path holds a question mark."""
    return F.concat(F.array_join(labels, "."), F.lit("?"), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge(urls: DataFrame, id_col: str, url_col: str, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """One row per row of ``urls``: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns host, path and verdict. The longest rule that holds gives the
    verdict; of equally long ones that of the longest host, of equal ones one that blocks. Where
    none holds, ``rule`` is null and the verdict ``otherwise``. Rules with a null are left out."""
    parts = urls.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    own = rules.select(
        F.lower("host").alias("host"), F.col("path"), _key(_labels(F.lower("host")), F.col("path")).alias("key"), F.col("verdict")
    ).dropna()
    own = reliable_checkpoint(own.groupBy("key", "host", "path").agg(F.max("verdict").alias("verdict")))  # block is behind allow
    deepest = own.agg(F.max(F.size(_labels(F.col("host"))))).first()[0] or 0

    labels = _labels(F.col("host"))
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))) if deepest else F.array().cast("array<int>")
    keys = parts.select("host", "path").distinct().select(
        F.explode(F.transform(depths, lambda n: _key(F.slice(labels, 1, n), F.col("path")))).alias("key"),
        F.lit(1).alias("is_url"), "host", "path", F.lit(None).cast("string").alias("verdict"),
    )
    together = own.select("key", F.lit(0).alias("is_url"), "host", "path", "verdict").union(keys)
    order = ("key", "is_url", "host")
    dealt = together.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = reliable_checkpoint(dealt.withColumn("part", F.spark_partition_id()))
    found = dealt.mapInArrow(_sweep(_open_rules(dealt, own)), "host string, path string, rule_host string, rule_path string, verdict string")
    length = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = found.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), length).alias("best")
    )
    judged = parts.join(best, ["host", "path"], "left")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def _open_rules(dealt: DataFrame, rules: DataFrame) -> dict[int, list[tuple[str, str, str, str]]]:
    """For each partition the rules whose intervals hold its first key, the shortest first."""
    longest = rules.agg(F.max(F.length("key"))).first()[0] or 0
    first = dealt.groupBy("part").agg(F.substring(F.min("key"), 1, longest).alias("first")).where("first != ''")
    beginnings = first.select(
        "part", F.explode(F.transform(F.sequence(F.lit(1), F.length("first")), lambda n: F.substring("first", F.lit(1), n))).alias("key")
    )
    found = defaultdict(list)
    for r in beginnings.join(rules, "key").orderBy("part", F.length("key")).collect():
        found[r["part"]].append((r["key"], r["host"], r["path"], r["verdict"]))
    return dict(found)


def _sweep(open_rules: dict[int, list[tuple[str, str, str, str]]]):
    """The longest rule for each key in sorted order; keys without one are left out."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []
        for batch in batches:
            found = []
            columns = (batch.column(c).to_pylist() for c in ("part", "key", "is_url", "host", "path", "verdict"))
            for at, key, is_url, host, path, verdict in zip(*columns, strict=True):
                if at != part:
                    part, stack = at, list(open_rules.get(at, ()))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    stack.append((key, host, path, verdict))
                elif stack:
                    found.append((host, path, *stack[-1][1:]))
            columns = zip(*found, strict=True) if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string()) for c in columns], ["host", "path", "rule_host", "rule_path", "verdict"]
            )

    return sweep
