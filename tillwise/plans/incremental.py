"""Keeping the customer summary current drop by drop, without recomputing all
history.

The stored state holds additive measures per customer: line count, the exact
(decimal) revenue and unit-price sums with their counts of non-NULL values,
and the last order date.  A drop touches a set of orders: those landed, and
those whose lines landed.  Their rows are taken from the order tables once,
before the drop is merged; with the landed records they also give the rows
after it.  The state of the affected customers becomes

    state + (rows after) - (rows before)

Sums and counts are exact decimals and integers, so the subtraction is exact.
The last order date is the larger of the stored date and the dates added.
Only when a replaced row carried a customer's latest date, and nothing added
reaches it, is that customer's date looked up again in their own history.

The result equals the summary computed from scratch on the merged tables, and
re-running a drop changes nothing, because its rows are then both "before" and
"after".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import as_money
from tillwise.operators.joins import sales_fact
from tillwise.operators.keys import rows_with_keys
from tillwise.session import cut_lineage

STATE_COLUMNS = ("CustomerID", "TotalOrders", "revenue", "revenue_n", "price_sum", "price_n", "LastOrderDate")
_MEASURES = ("TotalOrders", "revenue", "revenue_n", "price_sum", "price_n")


def _contributions(fact: DataFrame, sign: int) -> DataFrame:
    """Per customer: signed line count, exact sums and their non-NULL counts, and latest date."""
    s = F.lit(sign)
    return (fact.groupBy("CustomerID")
            .agg((F.count(F.lit(1)) * s).alias("TotalOrders"),
                 (F.coalesce(F.sum(as_money("Subtotal")), F.lit(0).cast("decimal(28,2)")) * s)
                 .cast("decimal(38,2)").alias("revenue"),
                 (F.count("Subtotal") * s).alias("revenue_n"),
                 (F.coalesce(F.sum(as_money("ProductPrice")), F.lit(0).cast("decimal(28,2)")) * s)
                 .cast("decimal(38,2)").alias("price_sum"),
                 (F.count("ProductPrice") * s).alias("price_n"),
                 F.max("OrderDate").alias("LastOrderDate")))


def summary_state(fact: DataFrame) -> DataFrame:
    """Additive per-customer state of the customer summary."""
    return _contributions(fact, 1).select(*STATE_COLUMNS)


def present_summary(state: DataFrame) -> DataFrame:
    """The customer summary columns from the stored state (customers left with no lines are dropped)."""
    return state.where(F.col("TotalOrders") > 0).select(
        "CustomerID", "TotalOrders",
        F.when(F.col("revenue_n") > 0, F.col("revenue").cast("double")).alias("TotalRevenue"),
        F.when(F.col("price_n") > 0, F.col("price_sum").cast("double") / F.col("price_n").cast("double"))
        .alias("AvgOrderValue"),
        "LastOrderDate")


def _touched_fact(orders: DataFrame, items: DataFrame, touched: DataFrame, products: DataFrame,
                  categories: DataFrame) -> DataFrame:
    return sales_fact(rows_with_keys(orders, touched, "order_id"), rows_with_keys(items, touched, "order_id"),
                      products, categories)


def _of_customers(df: DataFrame, customers: DataFrame, col: str = "CustomerID") -> DataFrame:
    """Rows of ``df`` whose ``col`` is listed in ``customers.CustomerID`` (a listed NULL matches NULL)."""
    ids = customers.select(F.col("CustomerID").alias("listed_customer"))
    return df.join(ids, df[col].eqNullSafe(ids["listed_customer"]), "left_semi")


def _not_of_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    ids = customers.select(F.col("CustomerID").alias("listed_customer"))
    return df.join(ids, df["CustomerID"].eqNullSafe(ids["listed_customer"]), "left_anti")


def removed_rows(old_orders: DataFrame, old_items: DataFrame, touched_orders: DataFrame, products: DataFrame,
                 categories: DataFrame) -> DataFrame:
    """Negative contributions of the touched orders' fact rows before the drop is merged.

    Save them before the order tables change, so a stopped fold can be resumed.
    """
    touched = touched_orders.select("order_id").distinct()
    return _contributions(_touched_fact(old_orders, old_items, touched, products, categories), -1)


def fold_affected(state: DataFrame, before: DataFrame, new_orders: DataFrame, new_items: DataFrame,
                  touched_orders: DataFrame, products: DataFrame, categories: DataFrame,
                  history: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """New state rows of the customers a drop affects.

    ``touched_orders`` lists the changed orders (``order_id``) and ``before``
    holds :func:`removed_rows` taken before the drop was merged.  ``history`` has all
    orders and lines, if ``new_orders`` and ``new_items`` only have the changed ones.  A customer
    left with no lines keeps a row with zero counts, so that replacing the
    stored rows of their range also removes their old values.
    """
    touched = touched_orders.select("order_id").distinct()
    # Stored, since both the list of customers and their sums need it.
    after = cut_lineage(_contributions(_touched_fact(new_orders, new_items, touched, products, categories), 1))
    affected = before.select("CustomerID").unionByName(after.select("CustomerID")).distinct()
    stored = _of_customers(state, affected).select(*STATE_COLUMNS)
    tagged = (stored.withColumn("kind", F.lit("stored"))
              .unionByName(after.withColumn("kind", F.lit("after")))
              .unionByName(before.withColumn("kind", F.lit("before"))))
    folded = (tagged.groupBy("CustomerID")
              .agg(*[F.sum(m).alias(m) for m in _MEASURES],
                   F.max(F.when(F.col("kind") == "stored", F.col("LastOrderDate"))).alias("stored_last"),
                   F.max(F.when(F.col("kind") == "after", F.col("LastOrderDate"))).alias("added_last"),
                   F.max(F.when(F.col("kind") == "before", F.col("LastOrderDate"))).alias("removed_last")))
    # A removed row may have carried the latest date; then look the date up again.
    lost_latest = (F.col("removed_last").isNotNull() & (F.col("removed_last") == F.col("stored_last"))
                   & (F.col("added_last").isNull() | (F.col("added_last") < F.col("stored_last"))))
    folded = cut_lineage(folded.withColumn("recheck", lost_latest & (F.col("TotalOrders") > 0))
                         .withColumn("LastOrderDate", F.when(F.col("TotalOrders") > 0, F.greatest("stored_last", "added_last"))))
    recheck = folded.where("recheck").select("CustomerID")
    if recheck.isEmpty():   # no need to read all orders and lines
        return folded.select(*STATE_COLUMNS)
    all_orders, all_items = history or (new_orders, new_items)
    fresh = (sales_fact(_of_customers(all_orders, recheck, "customer_id"), all_items, products, categories)
             .groupBy("CustomerID").agg(F.max("OrderDate").alias("rechecked_last")))
    fixed = (_of_customers(folded, recheck).join(
        fresh.withColumnRenamed("CustomerID", "rechecked_customer"),
        F.col("CustomerID").eqNullSafe(F.col("rechecked_customer")), "left")
        .withColumn("LastOrderDate", F.col("rechecked_last")))
    return _not_of_customers(folded, recheck).select(*STATE_COLUMNS).unionByName(fixed.select(*STATE_COLUMNS))


def state_ranges_after(state_in_ranges: DataFrame, updated: DataFrame) -> DataFrame:
    """The full new content of the state ranges that hold updated customers."""
    return _not_of_customers(state_in_ranges.select(*STATE_COLUMNS), updated.select("CustomerID")) \
        .unionByName(updated.select(*STATE_COLUMNS))
