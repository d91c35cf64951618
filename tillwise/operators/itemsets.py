"""Frequent itemsets of any size, level by level (Apriori) with DataFrame joins.

Level 1 counts baskets per item.  Level k extends every occurrence of a
frequent (k-1)-itemset in a basket by each frequent item of the same basket
that sorts after the set's last item, and counts baskets per candidate set.
Only occurrences of frequent sets are carried to the next level, which is
exact: every subset of a frequent set is frequent, so each frequent set is
reached through its frequent prefix.

Counting is a grouped count with map-side partial aggregation, so an item in
a large share of all baskets adds one row per task, not one group in one task.
Each level is checkpointed to the shared folder to cut the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.baskets import baskets
from tillwise.session import cut_lineage


def support_threshold(n_baskets: int, min_share: float, min_count: int = 2) -> int:
    """Baskets a set must appear in: ``max(min_count, ceil(min_share * n_baskets))``."""
    return max(min_count, math.ceil(min_share * n_baskets - 1e-12))


def frequent_itemsets_of(basket_items: DataFrame, threshold: int, max_size: int | None = None) -> DataFrame:
    """All item sets contained in at least ``threshold`` baskets.

    ``basket_items`` holds distinct (basket, item) rows.  Returns ``items``
    (ascending array), ``size`` and ``orders`` (baskets containing the set).
    """
    counts = basket_items.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))
    frequent_items = cut_lineage(counts.where(F.col("orders") >= threshold).select("item", "orders"))
    found = [frequent_items.select(F.array("item").alias("items"), F.lit(1).alias("size"), "orders")]
    # Basket rows of frequent items only; the rest can never be part of a frequent set.
    items = cut_lineage(basket_items.join(frequent_items.select("item"), "item", "left_semi"))
    occurrences = items.select("basket", F.array("item").alias("items"), F.col("item").alias("last"))
    size = 1
    while max_size is None or size < max_size:
        size += 1
        extended = (occurrences.join(items.withColumnRenamed("item", "next"), "basket")
                    .where(F.col("next") > F.col("last"))
                    .select("basket", F.concat("items", F.array("next")).alias("items"),
                            F.col("next").alias("last")))
        level = cut_lineage(extended.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
                            .where(F.col("orders") >= threshold))
        if level.isEmpty():
            break
        found.append(level.select("items", F.lit(size).alias("size"), "orders"))
        occurrences = cut_lineage(extended.join(level.select("items"), "items", "left_semi"))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def frequent_itemsets(fact: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Product sets bought together in at least ``max(2, ceil(min_share * N))`` of the N orders."""
    bi = cut_lineage(baskets(fact))   # counted, then mined
    n = bi.select("basket").distinct().count()
    return frequent_itemsets_of(bi, support_threshold(n, min_share))
