"""Control groups for marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import with_global_rank

BLOCK = 10


def campaign_groups(customers: DataFrame, campaign: str = "") -> DataFrame:
    """Adds ``CampaignGroup``: ``control`` for a tenth of each segment, ``campaign`` for the rest.

    The customers of a segment are ranked by revenue and cut into blocks of ten. One of each full block
    is held back, so both groups spend alike. Which one is drawn from a hash of the segment, the block and
    the name of the campaign: a rerun draws the same customers, another campaign draws anew. Revenue is
    rounded to a millionth, so that the order in which it was added up can't change the ranking.
    """
    rounded = customers.withColumn("MonetaryRevenue", F.round("MonetaryRevenue", 6))
    # One ranking over all segments, since a single one may hold most customers.
    ranked = with_global_rank(rounded, [F.col("SegmentName"), F.col("MonetaryRevenue").desc(), F.col("CustomerID")], "_place")
    sizes = ranked.groupBy("SegmentName").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    place = F.col("_place") - F.col("_first")
    block = F.floor(place / BLOCK)
    drawn = F.pmod(F.xxhash64("SegmentName", block, F.lit(campaign)), F.lit(BLOCK))
    held_back = (place % BLOCK == drawn) & ((block + 1) * BLOCK <= F.col("_size"))
    grouped = ranked.join(F.broadcast(sizes), "SegmentName")  # four segments
    return grouped.withColumn("CampaignGroup", F.when(held_back, "control").otherwise("campaign")).drop("_place", "_first", "_size")


def group_balance(grouped: DataFrame) -> DataFrame:
    """Customers, mean revenue and mean orders of both groups in each segment."""
    return grouped.groupBy("SegmentName", "CampaignGroup").agg(
        F.count(F.lit(1)).alias("Customers"), F.avg("MonetaryRevenue").alias("MeanRevenue"), F.avg("FrequencyOrders").alias("MeanOrders")
    )
