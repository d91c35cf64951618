"""Ranking: top-k with ties, and a distributed "how many rows sort strictly before".

``top_k_with_ties`` filters ``rank() <= k``.  With a literal k Spark inserts a
partial ``WindowGroupLimit`` before the exchange, so every partition keeps only
its own top k (plus ties) and the final ranking sees a small input.

``count_strictly_before`` answers "how many rows sort strictly before this one"
for every row without sorting all rows in one task: it builds a histogram
(one row per distinct value; a value shared by a third of all rows is still one
row), range-partitions the histogram, sums each partition, and adds the totals
of the earlier partitions.  The partition totals are one row per partition, a
size bounded by the partition count, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import cut_lineage


def top_k_with_ties(df: DataFrame, order: list[Column], k: int, rank_col: str = "Rank",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Rows whose ``rank()`` under ``order`` is at most ``k``; ties share a rank and leave gaps."""
    w = Window.partitionBy(*(partition_by or [])).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= F.lit(k))


def count_strictly_before(df: DataFrame, value_col: str, descending: bool = False,
                          measure: Column | None = None) -> DataFrame:
    """Histogram of ``value_col`` in the given sort order.

    One row per distinct non-NULL value with ``before`` (rows whose value sorts
    strictly before it), ``total`` (all rows with a non-NULL value) and
    ``max_value`` (the largest value overall).  Join it back on ``value_col``
    to give every row its count.  With ``measure``, an additive aggregate such as
    a sum, ``before`` and ``total`` add that up instead of counting rows.
    """
    measure = F.count(F.lit(1)) if measure is None else measure
    hist = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(measure.alias("cnt"))
    key = F.col(value_col).desc() if descending else F.col(value_col).asc()
    ranged = hist.repartitionByRange(key).withColumn("part", F.spark_partition_id())
    # Fix the partition assignment so both uses below see the same partitions.
    ranged = cut_lineage(ranged)
    part_totals = ranged.groupBy("part").agg(F.sum("cnt").alias("part_cnt"), F.max(value_col).alias("part_max"))
    by_part = Window.orderBy("part")
    all_parts = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = part_totals.select(
        "part",
        F.coalesce(F.sum("part_cnt").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("part_offset"),
        F.sum("part_cnt").over(all_parts).alias("total"),
        F.max("part_max").over(all_parts).alias("max_value"))
    within = Window.partitionBy("part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("local_before", F.coalesce(F.sum("cnt").over(within), F.lit(0)))
    return (local.join(F.broadcast(offsets), "part")
            .select(value_col, (F.col("part_offset") + F.col("local_before")).alias("before"),
                    "total", "max_value"))
