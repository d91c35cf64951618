"""Order-level reports: timing, baskets, order values, status mix, lost sales,
late loads, empty orders and the current status of every order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import hours_between, iso_weekday
from tillwise.functions.money import money_sum_exact, ratio
from tillwise.functions.normalize import LOST_SALE_STATUSES, reason_text, status_code
from tillwise.operators.joins import SALES_FACT_CTE
from tillwise.sources.stored import orders_once, status_log_once
from tillwise.plans.sqlparts import LOST_SALE_SQL, money_sum_sql


def peak_hours(fact: DataFrame, time_col: str = "OrderTs", lines: Column | None = None) -> DataFrame:
    """Order lines per hour of day, busiest first.  ``time_col`` must carry the
    time of day: a date-only column puts every line at hour 0.  ``lines`` adds up
    the lines; by default each row is one."""
    lines = F.count(F.lit(1)) if lines is None else lines
    return (fact.groupBy(F.hour(time_col).alias("hour")).agg(lines.alias("TotalOrders"))
            .orderBy(F.col("TotalOrders").desc(), F.col("hour").asc_nulls_last()))


PEAK_HOURS_SQL = SALES_FACT_CTE + """
SELECT CAST(hour(OrderTs) AS INTEGER) AS hour, COUNT(*) AS TotalOrders FROM fact GROUP BY 1 ORDER BY TotalOrders DESC
"""


def canceled_or_returned(fact: DataFrame, statuses=LOST_SALE_STATUSES) -> DataFrame:
    """Every order line of cancelled or returned orders with description, list price and status."""
    code = status_code("OrderStatus")
    return (fact.where(code.isin(*statuses))
            .select("OrderID", "Descriptione", "Price", code.alias("OrderStatus")))


CANCELED_OR_RETURNED_SQL = SALES_FACT_CTE + f"""
SELECT OrderID, Descriptione, Price, upper(trim(OrderStatus)) AS OrderStatus FROM fact WHERE {LOST_SALE_SQL}
"""


def _per_order(fact: DataFrame) -> DataFrame:
    """One row per order: lines, distinct products, exact value and timing."""
    per_product = (fact.groupBy("OrderID", "ProductID")
                   .agg(F.count(F.lit(1)).alias("n"), money_sum_exact("Subtotal").alias("rev"),
                        F.min("OrderDate").alias("OrderDate"), F.min("OrderTs").alias("OrderTs")))
    return (per_product.groupBy("OrderID")
            .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("products"), F.sum("rev").alias("value"),
                 F.min("OrderDate").alias("OrderDate"), F.min("OrderTs").alias("OrderTs")))


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders per (number of lines, number of distinct products)."""
    return _per_order(fact).groupBy("lines", "products").agg(F.count(F.lit(1)).alias("orders"))


BASKET_SIZE_DISTRIBUTION_SQL = SALES_FACT_CTE + """
SELECT lines, products, COUNT(*) AS orders FROM (
  SELECT OrderID, COUNT(*) AS lines, COUNT(DISTINCT ProductID) AS products FROM fact GROUP BY OrderID)
GROUP BY lines, products
"""

# Lower bounds of the order-value bands; a value below the first bound has no band_low.
ORDER_VALUE_BANDS = (0.0, 25.0, 50.0, 100.0, 200.0, 500.0, 1000.0)


def order_value_distribution(fact: DataFrame, bands=ORDER_VALUE_BANDS) -> DataFrame:
    """Histogram of order values in fixed money bands: orders and revenue per band."""
    orders = _per_order(fact).where(F.col("value").isNotNull())
    v = F.col("value")
    low = F.lit(None).cast("double")
    high = F.lit(bands[0])
    for i, b in enumerate(bands):
        nxt = F.lit(bands[i + 1]) if i + 1 < len(bands) else F.lit(None).cast("double")
        low = F.when(v >= F.lit(b), F.lit(b)).otherwise(low)
        high = F.when(v >= F.lit(b), nxt).otherwise(high)
    return (orders.groupBy(low.alias("band_low"), high.alias("band_high"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").cast("double").alias("revenue")))


ORDER_VALUE_DISTRIBUTION_SQL = SALES_FACT_CTE + """
, o AS (SELECT OrderID, SUM(CAST(Subtotal AS DECIMAL(18,2))) AS value FROM fact GROUP BY OrderID),
b AS (SELECT value,
             CASE WHEN value >= 1000 THEN 1000.0 WHEN value >= 500 THEN 500.0 WHEN value >= 200 THEN 200.0
                  WHEN value >= 100 THEN 100.0 WHEN value >= 50 THEN 50.0 WHEN value >= 25 THEN 25.0
                  WHEN value >= 0 THEN 0.0 END AS band_low,
             CASE WHEN value >= 1000 THEN NULL WHEN value >= 500 THEN 1000.0 WHEN value >= 200 THEN 500.0
                  WHEN value >= 100 THEN 200.0 WHEN value >= 50 THEN 100.0 WHEN value >= 25 THEN 50.0
                  WHEN value >= 0 THEN 25.0 ELSE 0.0 END AS band_high
      FROM o WHERE value IS NOT NULL)
SELECT CAST(band_low AS DOUBLE) AS band_low, CAST(band_high AS DOUBLE) AS band_high, COUNT(*) AS orders,
       CAST(SUM(value) AS DOUBLE) AS revenue
FROM b GROUP BY 1, 2
"""


def hourly_weekday_heatmap(fact: DataFrame) -> DataFrame:
    """Lines, orders and revenue per (ISO weekday, hour) of the order time."""
    per_order = (fact.where(F.col("OrderTs").isNotNull())
                 .groupBy(iso_weekday("OrderTs").alias("weekday"), F.hour("OrderTs").alias("hour"), "OrderID")
                 .agg(F.count(F.lit(1)).alias("lines"), money_sum_exact("Subtotal").alias("rev")))
    return (per_order.groupBy("weekday", "hour")
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
                 F.sum("rev").cast("double").alias("revenue")))


HOURLY_WEEKDAY_HEATMAP_SQL = SALES_FACT_CTE + f"""
SELECT CAST(isodow(OrderTs) AS INTEGER) AS weekday, CAST(hour(OrderTs) AS INTEGER) AS hour,
       COUNT(*) AS lines, COUNT(DISTINCT OrderID) AS orders, {money_sum_sql('Subtotal')} AS revenue
FROM fact WHERE OrderTs IS NOT NULL GROUP BY 1, 2
"""


def status_mix_by_month(order_headers: DataFrame) -> DataFrame:
    """Orders and share of the month's orders per normalised status."""
    orders = orders_once(order_headers)
    counts = (orders.groupBy(F.year("order_ts").alias("Year"), F.month("order_ts").alias("Month"),
                             status_code("order_status").alias("status"))
              .agg(F.count(F.lit(1)).alias("orders")))
    month = Window.partitionBy("Year", "Month")
    return counts.withColumn("share", ratio(F.col("orders"), F.sum("orders").over(month)))


STATUS_MIX_BY_MONTH_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers),
c AS (SELECT CAST(year(order_ts) AS INTEGER) AS Year, CAST(month(order_ts) AS INTEGER) AS Month,
             upper(trim(order_status)) AS status, COUNT(DISTINCT order_id) AS orders FROM o GROUP BY 1, 2, 3)
SELECT Year, Month, status, orders,
       CAST(orders AS DOUBLE) / CAST(SUM(orders) OVER (PARTITION BY Year, Month) AS DOUBLE) AS share
FROM c
"""


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative error ``rsd``)."""
    return (fact.groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"))
            .agg(F.approx_count_distinct("CustomerID", rsd).alias("customers")))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    ``percentile_approx`` keeps a mergeable quantile sketch per month, so the
    months are aggregated map-side; its rank error is at most 1/accuracy.
    """
    orders = _per_order(fact).where(F.col("value").isNotNull() & F.col("OrderDate").isNotNull())
    value = F.col("value").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    agg = (orders.groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"))
           .agg(F.count(F.lit(1)).alias("orders"), q.alias("q")))
    return agg.select("Year", "Month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def late_loaded_orders(order_headers: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Orders loaded more than ``max_delay_hours`` after they were placed."""
    orders = orders_once(order_headers).where(F.col("order_ts").isNotNull())
    delay = hours_between(F.col("loaded_at"), F.col("order_ts"))
    return (orders.select("order_id", "order_ts", "loaded_at", delay.alias("delay_hours"),
                          F.to_date("loaded_at").alias("load_date"))
            .where(F.col("delay_hours") > F.lit(max_delay_hours)))


LATE_LOADED_ORDERS_SQL = """
SELECT DISTINCT order_id, order_ts, loaded_at,
       CAST(epoch_us(loaded_at) - epoch_us(order_ts) AS DOUBLE) / 3600000000.0 AS delay_hours,
       CAST(loaded_at AS DATE) AS load_date
FROM order_headers WHERE order_ts IS NOT NULL AND epoch_us(loaded_at) - epoch_us(order_ts) > 86400000000
"""


def empty_orders(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders that no order line references."""
    return (orders_once(order_headers)
            .join(order_items.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_ts", "customer_id", "order_status"))


EMPTY_ORDERS_SQL = """
SELECT DISTINCT order_id, order_ts, customer_id, order_status FROM order_headers oh
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.order_id = oh.order_id)
"""


def latest_status_changes(order_status_log: DataFrame) -> DataFrame:
    """Per order: its latest change (largest changed_at, then change_id) and its change count."""
    log = status_log_once(order_status_log)
    latest = F.max(F.struct("changed_at", "change_id", "status", "reason"))
    return (log.groupBy("order_id")
            .agg(latest.alias("last"), F.count(F.lit(1)).alias("changes"))
            .select("order_id", status_code("last.status").alias("status"), F.col("last.reason").alias("reason"),
                    F.col("last.changed_at").alias("status_at"), "changes"))


def current_order_status(order_headers: DataFrame, order_status_log: DataFrame) -> DataFrame:
    """Every order with its latest status, reason and change time (its own status if never changed)."""
    orders = orders_once(order_headers).select("order_id", "order_status")
    changes = latest_status_changes(order_status_log)
    return (orders.join(changes, "order_id", "left")
            .select("order_id", F.coalesce("status", status_code("order_status")).alias("status"),
                    "reason", "status_at", F.coalesce("changes", F.lit(0).cast("bigint")).alias("changes")))


CURRENT_ORDER_STATUS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status FROM order_headers),
l AS (SELECT DISTINCT * FROM order_status_log),
r AS (SELECT order_id, status, reason, changed_at,
             ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY order_id) AS changes FROM l)
SELECT o.order_id, COALESCE(upper(trim(r.status)), upper(trim(o.order_status))) AS status, r.reason,
       r.changed_at AS status_at, COALESCE(r.changes, 0) AS changes
FROM o LEFT JOIN r ON o.order_id = r.order_id AND r.rn = 1
"""


def cancel_return_reasons(order_status_log: DataFrame) -> DataFrame:
    """Changes and distinct orders per final lost-sale status and normalised reason."""
    log = status_log_once(order_status_log)
    code = status_code("status")
    return (log.where(code.isin(*LOST_SALE_STATUSES))
            .groupBy(code.alias("status"), reason_text("reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("order_id").alias("orders")))


CANCEL_RETURN_REASONS_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM order_status_log),
k AS (SELECT upper(trim(status)) AS status,
             NULLIF(lower(trim(regexp_replace(reason, '\s+', ' ', 'g'))), '') AS reason, order_id FROM l
      WHERE upper(trim(status)) IN ('CANCELED', 'RETURNED'))
SELECT status, reason, COUNT(*) AS changes, COUNT(DISTINCT order_id) AS orders FROM k GROUP BY status, reason
"""


def price_deviation_lines(fact: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines sold at a unit price differing from the list price, with the relative deviation."""
    kept = fact.where(F.col("ProductPrice").isNotNull() & F.col("Price").isNotNull()
                      & (F.abs(F.col("ProductPrice") - F.col("Price")) > F.lit(tolerance)))
    deviation = F.try_divide(F.col("ProductPrice") - F.col("Price"), F.col("Price"))
    return kept.select("OrderItemID", "ProductID", "Price", "ProductPrice", deviation.alias("deviation"))


PRICE_DEVIATION_LINES_SQL = SALES_FACT_CTE + """
SELECT OrderItemID, ProductID, Price, ProductPrice,
       CASE WHEN Price = 0 THEN NULL ELSE (ProductPrice - Price) / Price END AS deviation
FROM fact WHERE ProductPrice IS NOT NULL AND Price IS NOT NULL AND abs(ProductPrice - Price) > 0.005
"""


def subtotal_mismatch_lines(fact: DataFrame, tolerance_cents: int = 1) -> DataFrame:
    """Lines whose subtotal differs from quantity x unit price by more than a cent.

    The comparison is made on exact decimals, so a difference of exactly one
    cent is never flagged because of binary rounding.
    """
    q, p, s = (F.col(c).cast("decimal(18,6)") for c in ("Quantity", "ProductPrice", "Subtotal"))
    exact_diff = s - q * p
    kept = fact.where(F.col("Quantity").isNotNull() & F.col("ProductPrice").isNotNull()
                      & F.col("Subtotal").isNotNull()
                      & (F.abs(exact_diff) > F.lit(tolerance_cents).cast("decimal(18,2)") / 100))
    expected = F.col("Quantity") * F.col("ProductPrice")
    return kept.select("OrderItemID", "Quantity", "ProductPrice", "Subtotal", expected.alias("expected"),
                       (F.col("Subtotal") - expected).alias("difference"))


SUBTOTAL_MISMATCH_LINES_SQL = SALES_FACT_CTE + """
SELECT OrderItemID, Quantity, ProductPrice, Subtotal, Quantity * ProductPrice AS expected,
       Subtotal - Quantity * ProductPrice AS difference
FROM fact WHERE Quantity IS NOT NULL AND ProductPrice IS NOT NULL AND Subtotal IS NOT NULL
  AND abs(CAST(Subtotal AS DECIMAL(18,2)) - CAST(Quantity AS DECIMAL(18,2)) * CAST(ProductPrice AS DECIMAL(18,2)))
      > 0.01
"""


# The status log on its own, as the streaming job maintains it (orders never seen in the log are absent).
STREAMED_CURRENT_STATUS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_status_log),
r AS (SELECT order_id, status, reason, changed_at,
             ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY order_id) AS changes FROM l)
SELECT order_id, upper(trim(status)) AS status, reason, changed_at AS status_at, changes FROM r WHERE rn = 1
"""

STATUS_CHANGES_PER_HOUR_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_status_log)
SELECT date_trunc('hour', changed_at) AS window_start, upper(trim(status)) AS status,
       COUNT(*) AS changes, COUNT(DISTINCT order_id) AS orders
FROM l GROUP BY 1, 2
"""


def lost_order_rate_by_checkout(order_headers: DataFrame, order_status_log: DataFrame,
                                order_checkouts: DataFrame) -> DataFrame:
    """Share of orders cancelled or returned by their latest status, per payment method and promised delivery days.

    Orders without a checkout record are left out.  Case and padding of the method don't matter; an
    empty one counts as missing.
    """
    method = F.lower(F.trim("payment_method"))
    checkouts = order_checkouts.dropDuplicates(["order_id"]).select(
        "order_id", F.when(method != "", method).alias("payment_method"), "promised_days")
    lost = F.count(F.when(F.col("status").isin(*LOST_SALE_STATUSES), 1))
    return (current_order_status(order_headers, order_status_log).select("order_id", "status")
            .join(checkouts, "order_id").groupBy("payment_method", "promised_days")
            .agg(F.count(F.lit(1)).alias("orders"), lost.alias("lost_orders"))
            .withColumn("lost_rate", ratio(F.col("lost_orders"), F.col("orders"))))


LOST_ORDER_RATE_BY_CHECKOUT_SQL = f"""
WITH s AS ({CURRENT_ORDER_STATUS_SQL}),
c AS (SELECT DISTINCT order_id, NULLIF(lower(trim(payment_method)), '') AS payment_method, promised_days
      FROM order_checkouts)
SELECT payment_method, promised_days, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE status IN ('CANCELED', 'RETURNED')) AS lost_orders,
       CAST(COUNT(*) FILTER (WHERE status IN ('CANCELED', 'RETURNED')) AS DOUBLE) / COUNT(*) AS lost_rate
FROM s JOIN c USING (order_id) GROUP BY 1, 2
"""
