"""The shop's stored tables and the rule that repeated deliveries count once.

The warehouse keeps one Parquet table per entity under a base folder
(``<base>/<name>.parquet``).  Sources are not validated: an order header or an
order line can be delivered twice.  Rows that share the table's key are exact
copies, so de-duplicating on the key alone is exact and lets Spark prune every
column a job does not read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHOP_TABLES = (
    "departments", "categories", "products", "customers",
    "order_headers", "order_items", "order_status_log", "landed_lines",
)
# Further tables, which the quality reports don't cover.
LOOKUP_TABLES = ("state_regions", "product_costs", "order_checkouts")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def first_of_copies(rows: DataFrame, partitions: int | None, *key: str) -> DataFrame:
    """One row for each ``key``.  ``rows`` meet by the first part of it, which a join on that part then uses too.

    Copies are found next to each other in the order that such a join needs.  A task so holds its rows in one
    sort, which can spill, and not in hash tables besides.
    """
    copies = Window.partitionBy(*key).orderBy(key[-1])
    met = rows.repartition(partitions, key[0]) if partitions else rows.repartition(key[0])
    return (met.withColumn("_copy", F.row_number().over(copies))
            .where(F.col("_copy") == 1).drop("_copy"))


def orders_once(order_headers: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ``order_id``; repeated deliveries of a header are copies.

    ``partitions`` sets how many tasks share the rows; by default, adaptive execution decides.
    """
    return first_of_copies(order_headers, partitions, "order_id")


def order_items_once(order_items: DataFrame, by_order: bool = True, partitions: int | None = None) -> DataFrame:
    """One row per ``order_item_id``; repeated lines are copies.

    With ``by_order`` the lines are hash-partitioned on ``order_id`` before the
    de-duplication.  Copies share their order, so the result is the same, and
    the single shuffle, into ``partitions`` if set, then also serves the join to
    the order headers.
    """
    if by_order:
        return first_of_copies(order_items, partitions, "order_id", "order_item_id")
    return order_items.dropDuplicates(["order_item_id"])


def status_log_once(order_status_log: DataFrame) -> DataFrame:
    """One row per ``change_id``; repeated status events are copies."""
    return order_status_log.dropDuplicates(["change_id"])


@dataclass
class ShopTables:
    """Lazy handles on the stored tables under one base folder."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHOP_TABLES + LOOKUP_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
