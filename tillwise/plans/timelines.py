"""How orders move through their statuses over time: the backlog of open orders at
the end of each day, and how long orders take to reach their final status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import MICROS_PER_HOUR, micros_between
from tillwise.functions.normalize import status_code
from tillwise.sources.stored import orders_once, status_log_once
from tillwise.session import cut_lineage

# Statuses of orders that still need work or payment.
OPEN_STATUSES = ("PENDING", "PENDING_PAYMENT", "PROCESSING", "PAYMENT_REVIEW")

# Statuses that end an order's way through the shop.
FINAL_STATUSES = ("COMPLETE", "CLOSED", "CANCELED", "RETURNED", "ON_HOLD", "SUSPECTED_FRAUD")


def order_backlog_by_day(order_headers: DataFrame, order_status_log: DataFrame) -> DataFrame:
    """``day, status, orders``: the open orders at the end of each calendar day, by status.

    An order enters a status on one day and leaves it on another, which gives a +1
    and a -1.  Their daily sums, added up over the calendar, are the backlog, so no
    order is repeated for the days that it stays open.  Of several changes on a day
    the last one counts.  Orders without a time are left out.
    """
    placed = orders_once(order_headers).where("order_ts is not null").select(
        "order_id", F.to_date("order_ts").alias("placed"), F.col("order_status").alias("status"))
    changes = status_log_once(order_status_log).select("order_id", "changed_at", "change_id", F.col("status").alias("new"))
    first = placed.select("order_id", F.col("placed").alias("day"), F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                          F.lit(None).cast("bigint").alias("change_id"), "status")
    # A change from before the order's day is in force on that day.
    later = changes.join(placed.select("order_id", "placed"), "order_id").select(
        "order_id", F.greatest(F.to_date("changed_at"), F.col("placed")).alias("day"), "changed_at", "change_id",
        F.col("new").alias("status"))
    # NULL times sort first, so the status at the start yields to any change of that day.
    ends = first.unionByName(later).groupBy("order_id", "day").agg(
        F.max(F.struct("changed_at", "change_id", "status"))["status"].alias("status"))
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    steps = F.array(F.struct("day", F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")))
    daily = cut_lineage(ends.select("day", until.alias("until"), status_code("status").alias("status"))
                        .select("status", F.inline(steps)).where("day is not null")
                        .groupBy("day", "status").agg(F.sum("step").alias("step")))
    days = daily.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null").select(
        F.explode(F.sequence("low", "high")).alias("day"))
    calendar = days.select("day", F.explode(F.array(*map(F.lit, OPEN_STATUSES))).alias("status"))
    so_far = Window.partitionBy("status").orderBy("day")
    return (calendar.join(daily, ["day", "status"], "left")
            .select("day", "status", F.sum(F.coalesce("step", F.lit(0))).over(so_far).alias("orders")).where("orders > 0"))


ORDER_BACKLOG_BY_DAY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_ts, upper(trim(order_status)) AS own FROM order_headers WHERE order_ts IS NOT NULL),
l AS (SELECT DISTINCT change_id, order_id, changed_at, upper(trim(status)) AS status FROM order_status_log
      WHERE order_id IN (SELECT order_id FROM o)),
d AS (SELECT CAST(unnest(generate_series(
        (SELECT CAST(MIN(order_ts) AS DATE) FROM o)::TIMESTAMP,
        (SELECT CAST(greatest(MAX(order_ts), (SELECT MAX(changed_at) FROM l)) AS DATE) FROM o)::TIMESTAMP,
        INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT d.day, o.order_id, COALESCE(arg_max(l.status, (l.changed_at, l.change_id)), any_value(o.own)) AS status
      FROM d JOIN o ON CAST(o.order_ts AS DATE) <= d.day
      LEFT JOIN l ON l.order_id = o.order_id AND CAST(l.changed_at AS DATE) <= d.day
      GROUP BY 1, 2)
SELECT day, status, COUNT(*) AS orders FROM s
WHERE status IN ('PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'PAYMENT_REVIEW') GROUP BY 1, 2
"""


def order_resolution_time(order_headers: DataFrame, order_status_log: DataFrame) -> DataFrame:
    """Per month and final status: orders, and the mean, median and 90th percentile of the hours they took.

    A percentile is the shortest duration that at least that share of the orders
    doesn't exceed.  It is exact: a histogram by whole hours shows in which hour it
    lies, and only the durations within that hour are then ranked.
    """
    group = ["Year", "Month", "status"]
    last = status_log_once(order_status_log).groupBy("order_id").agg(
        F.max(F.struct("changed_at", "change_id", "status")).alias("last"))
    orders = orders_once(order_headers).where("order_ts is not null").select("order_id", "order_ts")
    took = micros_between("last.changed_at", "order_ts")
    counts = cut_lineage(
        orders.join(last, "order_id").where(status_code("last.status").isin(*FINAL_STATUSES))
        .groupBy(F.year("order_ts").alias("Year"), F.month("order_ts").alias("Month"), status_code("last.status").alias("status"),
                 took.alias("took")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("hour", F.floor(F.col("took") / MICROS_PER_HOUR)))
    in_order, all_rows = Window.partitionBy(*group).orderBy("hour"), Window.partitionBy(*group)
    hours = counts.groupBy(*group, "hour").agg(F.sum("n").alias("n")).select(
        *group, "hour", "n", F.sum("n").over(in_order).alias("upto"), F.sum("n").over(all_rows).alias("all"))
    places = F.array(*(F.struct(F.lit(tenths).alias("tenths"), F.ceil(F.col("all") * tenths / 10).alias("place"))
                       for tenths in (5, 9)))
    wanted = (hours.select(*group, "hour", (F.col("upto") - F.col("n")).alias("before"), "upto", F.inline(places))
              .where("place > before and place <= upto"))
    within = Window.partitionBy(*group, "tenths").orderBy("took")
    found = (counts.join(wanted, [*group, "hour"]).withColumn("rank", F.col("before") + F.sum("n").over(within))
             .where("rank >= place").groupBy(*group)
             .agg(*(F.min(F.when(F.col("tenths") == tenths, F.col("took"))).alias(f"p{tenths}") for tenths in (5, 9))))
    means = counts.groupBy(*group).agg(F.sum("n").alias("orders"),
                                       F.sum(F.col("took").cast("decimal(38,0)") * F.col("n")).alias("total"))
    hours_of = lambda micros: F.col(micros).cast("double") / float(MICROS_PER_HOUR)
    return means.join(found, group).select(
        *group, "orders", (hours_of("total") / F.col("orders")).alias("mean_hours"), hours_of("p5").alias("median_hours"),
        hours_of("p9").alias("p90_hours"))


ORDER_RESOLUTION_TIME_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_ts FROM order_headers WHERE order_ts IS NOT NULL),
l AS (SELECT order_id, MAX(changed_at) AS ended, arg_max(upper(trim(status)), (changed_at, change_id)) AS status
      FROM order_status_log GROUP BY order_id),
t AS (SELECT CAST(year(order_ts) AS INTEGER) AS Year, CAST(month(order_ts) AS INTEGER) AS Month, status,
             date_diff('microsecond', order_ts, ended) / 3600000000.0 AS h
      FROM o JOIN l USING (order_id)
      WHERE status IN ('COMPLETE', 'CLOSED', 'CANCELED', 'RETURNED', 'ON_HOLD', 'SUSPECTED_FRAUD'))
SELECT Year, Month, status, COUNT(*) AS orders, AVG(h) AS mean_hours, quantile_disc(h, 0.5) AS median_hours,
       quantile_disc(h, 0.9) AS p90_hours
FROM t GROUP BY 1, 2, 3
"""
