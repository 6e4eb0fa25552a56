"""Products that are bought together, and what to offer to whom.

A basket is an order with each of its products once. Products that are in too few baskets to be part
of a frequent pair are dropped before pairs are formed. What is left is a bounded list, however many
orders there are: with m products in an average basket, at most 100 m of them reach one percent. So
even a basket of the whole catalogue gives no more pairs than that list has.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.storage import reliable_checkpoint
from tillroll.functions.text import MISSING_ID

OFFERS = 5


def baskets(sales: DataFrame) -> DataFrame:
    """(InvoiceNo, StockCode) of sale lines, each pair once; lines without one of them are left out."""
    named = [F.col(c).isNotNull() & ~F.col(c).isin("", MISSING_ID) for c in ("InvoiceNo", "StockCode")]
    return sales.where(named[0] & named[1]).select("InvoiceNo", "StockCode").distinct()


def frequent_pairs(sales: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of different products that share at least ``percent`` percent of all baskets, in both directions.

    ``Orders``: baskets with both; ``Baskets``: all; ``Own`` and ``Other``: those with either product."""
    items = reliable_checkpoint(baskets(sales))
    total = items.agg(F.count_distinct("InvoiceNo")).first()[0]
    products = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("Own")).where(F.col("Own") * 100 >= percent * total)
    frequent = items.join(products, "StockCode")
    listed = frequent.groupBy("InvoiceNo").agg(F.array_sort(F.collect_list(F.struct("StockCode", "Own"))).alias("items"))
    pairs = (
        listed.select("items", F.posexplode("items").alias("at", "a"))
        .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("Orders"))
        .where(F.col("Orders") * 100 >= percent * total)
    )
    both = pairs.select("Orders", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    return both.select(
        F.col("p.a.StockCode").alias("StockCode"), F.col("p.b.StockCode").alias("OtherStockCode"), "Orders",
        F.lit(total).cast("bigint").alias("Baskets"), F.col("p.a.Own").alias("Own"), F.col("p.b.Own").alias("Other"),
    )


def lift() -> F.Column:
    """How much more often two products are bought together than by chance."""
    return F.col("Orders") * F.col("Baskets") / (F.col("Own") * F.col("Other"))


def product_affinity(pairs: DataFrame) -> DataFrame:
    """Support, confidence and lift of frequent pairs."""
    return pairs.select(
        "StockCode", "OtherStockCode", "Orders", (F.col("Orders") / F.col("Baskets")).alias("Support"),
        (F.col("Orders") / F.col("Own")).alias("Confidence"), lift().alias("Lift"),
    )


def _in_order(pairs: DataFrame) -> DataFrame:
    """Adds ``Place``: pairs numbered from 1 by falling lift, then by the other product and by the product.

    Lifts are compared as fractions. All frequent pairs fit one task; see above."""

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches)
        # The number of baskets is the same for all pairs and left out.
        lifts = [Fraction(orders, own * other) for orders, own, other in zip(*(rows[c].tolist() for c in ("Orders", "Own", "Other")))]
        ranks = {value: rank for rank, value in enumerate(sorted(set(lifts), reverse=True))}
        rows = rows.assign(rank=[ranks[value] for value in lifts]).sort_values(["rank", "OtherStockCode", "StockCode"])
        yield rows.drop(columns="rank").assign(Place=range(1, len(rows) + 1))

    schema = "StockCode string, OtherStockCode string, Orders bigint, Baskets bigint, Own bigint, Other bigint, Place bigint"
    return pairs.coalesce(1).mapInPandas(placed, schema)


def cross_sell_offers(customer_lines: DataFrame, pairs: DataFrame, most: int = OFFERS) -> DataFrame:
    """Up to ``most`` products for each customer that it never bought, by their lift with what it bought.

    Only what customers bought is shuffled. The list of pairs goes to every task, which finds the offers of its customers."""
    ordered = reliable_checkpoint(_in_order(pairs).withColumn("Lift", lift()))
    # A bought product leads to itself before any pair does, which tells it from an offer.
    itself = ordered.select("StockCode", F.col("StockCode").alias("OtherStockCode"), F.lit(0).cast("bigint").alias("Place")).distinct()
    leads = ordered.select("StockCode", "OtherStockCode", "Place").union(itself)
    bought = customer_lines.select("CustomerID", "StockCode").join(F.broadcast(itself), "StockCode", "left_semi").distinct()
    candidates = bought.repartition("CustomerID").join(F.broadcast(leads), "StockCode").groupBy("CustomerID", "OtherStockCode").agg(F.min("Place").alias("Place"))
    place = F.row_number().over(Window.partitionBy("CustomerID").orderBy("Place"))
    offers = candidates.where(F.col("Place") > 0).select("CustomerID", "Place", place.cast("bigint").alias("OfferRank")).where(F.col("OfferRank") <= most)
    return offers.join(F.broadcast(ordered), "Place").select(
        "CustomerID", "OfferRank", F.col("OtherStockCode").alias("OfferStockCode"), F.col("StockCode").alias("BoughtStockCode"), "Lift"
    )
