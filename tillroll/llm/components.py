"""Connected components of a graph that no single machine has to hold.

Large-star and small-star steps in turn tie every node to the smallest node it knows, until
each component is one star around its smallest node. The smallest neighbour of a node is an
aggregation that Spark starts before the shuffle, so a node with very many links is no
bottleneck there; it is written before it is joined to the links, so that adaptive execution
can split such a node's links over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint


def _tie(links: DataFrame) -> DataFrame:
    """Each node's neighbours (u, v), tied to the smallest of them and itself (a, b with a > b)."""
    smallest = reliable_checkpoint(links.groupBy("u").agg(F.min("v").alias("m")))
    return links.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node of each linked node's component: columns ``node`` and ``component``.

    ``a`` and ``b`` name columns of long ids. Nulls, loops and repeated links do no harm; nodes
    without a link to another node are not returned."""
    first, second = F.col(a).cast("long"), F.col(b).cast("long")
    edges = links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    edges = reliable_checkpoint(edges.where("u > v").distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u")))
        large = _tie(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = reliable_checkpoint(large.where("u > v").distinct())
        tied = _tie(large)
        small = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).union(tied.select("u", F.col("m").alias("v")))
        edges = reliable_checkpoint(small.where("u > v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
