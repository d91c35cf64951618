"""Revenue reports over the sales fact: by calendar period, category, department
and region, with growth, running totals, smoothing, a trend line and a
seasonal forecast.

All money totals are exact decimal sums (see :mod:`tillwise.functions.money`).
Every report first aggregates the fact to at most one row per day, month or
group; the windows that follow (running totals, lags, moving averages) then
run over that small calendar table, whose size is bounded by the date span and
not by the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import money_sum, money_sum_exact, ratio
from tillwise.operators.joins import SALES_FACT_CTE
from tillwise.operators.keys import left_join_nullable
from tillwise.plans.sqlparts import money_sum_sql
from tillwise.session import cut_lineage


def sales_by_hour(fact: DataFrame) -> DataFrame:
    """Lines and exact revenue per order date and hour, for several reports by time from one pass over the fact.

    ``OrderTs`` is the first order time of the hour.  Add up ``lines``, and ``revenue`` with :func:`hourly_revenue`.
    """
    return (fact.groupBy("OrderDate", "Year", "Month", F.hour("OrderTs").alias("hour"))
            .agg(F.min("OrderTs").alias("OrderTs"), F.count(F.lit(1)).alias("lines"),
                 money_sum_exact("Subtotal").alias("revenue")))


def hourly_revenue() -> Column:
    """Revenue of rows of :func:`sales_by_hour`, rounded once as :func:`money_sum` does."""
    return F.sum("revenue").cast("double")


def revenue_by_month(fact: DataFrame, revenue: Column | None = None) -> DataFrame:
    """Revenue per text year and month ('2024', '07'); undated lines form one NULL group.

    ``revenue`` adds up the rows' revenue, by default their ``Subtotal``.
    """
    revenue = money_sum("Subtotal") if revenue is None else revenue
    return (fact.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month"))
            .agg(revenue.alias("TotalRevenue")))


REVENUE_BY_MONTH_SQL = SALES_FACT_CTE + f"""
SELECT Year AS year, Month AS month, {money_sum_sql('Subtotal')} AS TotalRevenue
FROM fact GROUP BY Year, Month
"""


def daily_revenue(fact: DataFrame, revenue: Column | None = None) -> DataFrame:
    """Revenue per order date that has sales (no gap filling); ``revenue`` as in :func:`revenue_by_month`."""
    revenue = money_sum("Subtotal") if revenue is None else revenue
    return fact.groupBy("OrderDate").agg(revenue.alias("Revenue"))


DAILY_REVENUE_SQL = SALES_FACT_CTE + f"""
SELECT OrderDate, {money_sum_sql('Subtotal')} AS Revenue FROM fact GROUP BY OrderDate
"""


def monthly_revenue_trend(fact: DataFrame, revenue: Column | None = None) -> DataFrame:
    """Revenue per integer year and month, listed month first, then year; ``revenue`` as in :func:`revenue_by_month`."""
    revenue = money_sum("Subtotal") if revenue is None else revenue
    return (fact.groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"))
            .agg(revenue.alias("Revenue"))
            .orderBy(F.col("Month").asc_nulls_first(), F.col("Year").asc_nulls_first()))


MONTHLY_REVENUE_TREND_SQL = SALES_FACT_CTE + f"""
SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
       {money_sum_sql('Subtotal')} AS Revenue
FROM fact GROUP BY 1, 2 ORDER BY Month NULLS FIRST, Year NULLS FIRST
"""


def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Revenue, units, lines and distinct orders per category.

    Lines are first reduced per (category, order), so the distinct order count
    becomes a plain count in the second aggregate.
    """
    per_order = (fact.groupBy("CategoryID", "Name", "OrderID")
                 .agg(money_sum_exact("Subtotal").alias("rev"),
                      F.sum("Quantity").alias("qty"),
                      F.count(F.lit(1)).alias("lines")))
    return (per_order.groupBy("CategoryID", "Name")
            .agg(F.sum("rev").cast("double").alias("TotalRevenue"),
                 F.sum("qty").alias("TotalQuantity"),
                 F.sum("lines").alias("Lines"),
                 F.count(F.lit(1)).alias("Orders")))


REVENUE_BY_CATEGORY_SQL = SALES_FACT_CTE + f"""
SELECT CategoryID, Name, {money_sum_sql('Subtotal')} AS TotalRevenue,
       SUM(Quantity) AS TotalQuantity, COUNT(*) AS Lines, COUNT(DISTINCT OrderID) AS Orders
FROM fact GROUP BY CategoryID, Name
"""


def revenue_by_department(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct categories per department."""
    agg = (fact.groupBy("DepartmentID")
           .agg(money_sum("Subtotal").alias("TotalRevenue"),
                F.count_distinct("OrderID").alias("Orders"),
                F.count_distinct("CategoryID").alias("Categories")))
    names = departments.select(F.col("department_id").alias("DepartmentID"), "department_name")
    return (left_join_nullable(agg, names, "DepartmentID")
            .select("DepartmentID", "department_name", "TotalRevenue", "Orders", "Categories"))


REVENUE_BY_DEPARTMENT_SQL = SALES_FACT_CTE + f"""
SELECT f.DepartmentID, d.department_name, f.TotalRevenue, f.Orders, f.Categories
FROM (SELECT DepartmentID, {money_sum_sql('Subtotal')} AS TotalRevenue,
             COUNT(DISTINCT OrderID) AS Orders, COUNT(DISTINCT CategoryID) AS Categories
      FROM fact GROUP BY DepartmentID) f
LEFT JOIN departments d ON f.DepartmentID = d.department_id
"""


def revenue_rollup_month_category(fact: DataFrame) -> DataFrame:
    """Revenue per (year, month, category) with month, year and grand subtotals.

    One ROLLUP pass; ``grouping_id`` tells a subtotal apart from a genuine NULL
    year or month of undated lines.
    """
    base = fact.select(F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"),
                       F.col("CategoryID").alias("category_id"), "Subtotal")
    rolled = (base.rollup("year", "month", "category_id")
              .agg(money_sum("Subtotal").alias("Revenue"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "category").when(F.col("gid") == 1, "month")
             .when(F.col("gid") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "year", "month", "category_id", "Revenue")


REVENUE_ROLLUP_MONTH_CATEGORY_SQL = SALES_FACT_CTE + f"""
, base AS (SELECT CAST(year(OrderDate) AS INTEGER) AS y, CAST(month(OrderDate) AS INTEGER) AS m,
                  CategoryID AS c, Subtotal FROM fact)
SELECT 'category' AS level, y AS year, m AS month, c AS category_id, {money_sum_sql('Subtotal')} AS Revenue
FROM base GROUP BY y, m, c
UNION ALL
SELECT 'month', y, m, NULL, {money_sum_sql('Subtotal')} FROM base GROUP BY y, m
UNION ALL
SELECT 'year', y, NULL, NULL, {money_sum_sql('Subtotal')} FROM base GROUP BY y
UNION ALL
SELECT 'total', NULL, NULL, NULL, {money_sum_sql('Subtotal')} FROM base
"""


def _monthly(fact: DataFrame) -> DataFrame:
    """Revenue per dated calendar month with its month index.

    Materialised once: the reports below read this small table several times
    (self-joins, windows), and each read would otherwise recompute the fact.
    """
    return cut_lineage(fact.where(F.col("OrderDate").isNotNull())
                       .groupBy(F.year("OrderDate").alias("Year"), F.month("OrderDate").alias("Month"))
                       .agg(money_sum_exact("Subtotal").alias("rev_exact"))
                       .withColumn("Revenue", F.col("rev_exact").cast("double"))
                       .withColumn("idx", F.col("Year") * 12 + F.col("Month") - 1))


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month change against the calendar month just before."""
    m = _monthly(fact).select("Year", "Month", "Revenue", "idx")
    prev = m.select((F.col("idx") + 1).alias("idx"), F.col("Revenue").alias("prev_revenue"))
    out = m.join(prev, "idx", "left")
    growth = ratio(F.col("Revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    return out.select("Year", "Month", "Revenue", "prev_revenue", growth.alias("growth"))


MONTHLY_REVENUE_GROWTH_SQL = SALES_FACT_CTE + f"""
, m AS (SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
               {money_sum_sql('Subtotal')} AS Revenue
        FROM fact WHERE OrderDate IS NOT NULL GROUP BY 1, 2)
SELECT a.Year, a.Month, a.Revenue, b.Revenue AS prev_revenue,
       CASE WHEN b.Revenue IS NULL OR b.Revenue = 0 THEN NULL
            ELSE (a.Revenue - b.Revenue) / b.Revenue END AS growth
FROM m a LEFT JOIN m b ON a.Year * 12 + a.Month - 1 = b.Year * 12 + b.Month
"""


def revenue_year_over_year(fact: DataFrame) -> DataFrame:
    """Each month's revenue against the same month one year earlier."""
    m = _monthly(fact).select("Year", "Month", "Revenue")
    last = m.select((F.col("Year") + 1).alias("Year"), "Month", F.col("Revenue").alias("last_year_revenue"))
    out = m.join(last, ["Year", "Month"], "left")
    change = ratio(F.col("Revenue"), F.col("last_year_revenue")) - 1
    return out.select("Year", "Month", "Revenue", "last_year_revenue", change.alias("yoy_change"))


REVENUE_YEAR_OVER_YEAR_SQL = SALES_FACT_CTE + f"""
, m AS (SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
               {money_sum_sql('Subtotal')} AS Revenue
        FROM fact WHERE OrderDate IS NOT NULL GROUP BY 1, 2)
SELECT a.Year, a.Month, a.Revenue, b.Revenue AS last_year_revenue,
       CASE WHEN b.Revenue IS NULL OR b.Revenue = 0 THEN NULL ELSE a.Revenue / b.Revenue - 1 END AS yoy_change
FROM m a LEFT JOIN m b ON a.Year = b.Year + 1 AND a.Month = b.Month
"""


def _daily_exact(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("OrderDate").isNotNull())
            .groupBy("OrderDate")
            .agg(F.coalesce(money_sum_exact("Subtotal"), F.lit(0).cast("decimal(28,2)")).alias("rev_exact"),
                 F.count(F.lit(1)).alias("Lines")))


def cumulative_daily_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue with the running total since the first sale (exact decimal running sum)."""
    daily = _daily_exact(fact)
    running = Window.orderBy("OrderDate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("OrderDate", F.col("rev_exact").cast("double").alias("Revenue"),
                        F.sum("rev_exact").over(running).cast("double").alias("cumulative_revenue"))


CUMULATIVE_DAILY_REVENUE_SQL = SALES_FACT_CTE + """
, d AS (SELECT OrderDate, COALESCE(SUM(CAST(Subtotal AS DECIMAL(18,2))), 0) AS rev
        FROM fact WHERE OrderDate IS NOT NULL GROUP BY OrderDate)
SELECT OrderDate, CAST(rev AS DOUBLE) AS Revenue,
       CAST(SUM(rev) OVER (ORDER BY OrderDate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS cumulative_revenue
FROM d
"""


def _gap_filled_exact(fact: DataFrame) -> DataFrame:
    daily = cut_lineage(_daily_exact(fact))   # read twice below: for the date range and the join
    bounds = daily.agg(F.min("OrderDate").alias("lo"), F.max("OrderDate").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("OrderDate"))
    return (calendar.join(daily, "OrderDate", "left")
            .select("OrderDate",
                    F.coalesce("rev_exact", F.lit(0).cast("decimal(28,2)")).alias("rev_exact"),
                    F.coalesce("Lines", F.lit(0).cast("bigint")).alias("Lines")))


def daily_revenue_gap_filled(fact: DataFrame) -> DataFrame:
    """Revenue and line count for every calendar day from the first to the last sale."""
    return _gap_filled_exact(fact).select(
        "OrderDate", F.col("rev_exact").cast("double").alias("Revenue"), "Lines")


DAILY_REVENUE_GAP_FILLED_SQL = SALES_FACT_CTE + """
, d AS (SELECT OrderDate, SUM(CAST(Subtotal AS DECIMAL(18,2))) AS rev, COUNT(*) AS n
        FROM fact WHERE OrderDate IS NOT NULL GROUP BY OrderDate),
cal AS (SELECT CAST(unnest(generate_series(MIN(OrderDate), MAX(OrderDate), INTERVAL 1 DAY)) AS DATE) AS OrderDate
        FROM d)
SELECT cal.OrderDate, CAST(COALESCE(d.rev, 0) AS DOUBLE) AS Revenue, COALESCE(d.n, 0) AS Lines
FROM cal LEFT JOIN d ON cal.OrderDate = d.OrderDate
"""


def revenue_moving_average_7d(fact: DataFrame) -> DataFrame:
    """Seven-day moving average of gap-filled daily revenue."""
    filled = _gap_filled_exact(fact)
    last7 = Window.orderBy("OrderDate").rowsBetween(-6, Window.currentRow)
    avg = F.sum("rev_exact").over(last7).cast("double") / F.count(F.lit(1)).over(last7).cast("double")
    return filled.select("OrderDate", F.col("rev_exact").cast("double").alias("Revenue"), avg.alias("avg_7d"))


REVENUE_MOVING_AVERAGE_7D_SQL = SALES_FACT_CTE + """
, d AS (SELECT OrderDate, SUM(CAST(Subtotal AS DECIMAL(18,2))) AS rev
        FROM fact WHERE OrderDate IS NOT NULL GROUP BY OrderDate),
cal AS (SELECT CAST(unnest(generate_series(MIN(OrderDate), MAX(OrderDate), INTERVAL 1 DAY)) AS DATE) AS OrderDate
        FROM d),
g AS (SELECT cal.OrderDate, COALESCE(d.rev, 0) AS rev FROM cal LEFT JOIN d ON cal.OrderDate = d.OrderDate)
SELECT OrderDate, CAST(rev AS DOUBLE) AS Revenue,
       CAST(SUM(rev) OVER w AS DOUBLE) / CAST(COUNT(*) OVER w AS DOUBLE) AS avg_7d
FROM g WINDOW w AS (ORDER BY OrderDate ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def _ols_terms(n, sx, sxx, sy, sxy, syy):
    """Slope, intercept and r2 of a least-squares line from its running sums."""
    dn = n.cast("double")
    sx, sxx = sx.cast("double"), sxx.cast("double")
    sy, sxy, syy = sy.cast("double"), sxy.cast("double"), syy.cast("double")
    cov = dn * sxy - sx * sy
    varx = dn * sxx - sx * sx
    vary = dn * syy - sy * sy
    slope = F.when(n >= 2, F.try_divide(cov, varx))
    intercept = F.when(n >= 2, (sy - slope * sx) / dn).otherwise(sy / dn)
    r2 = F.when((n >= 2) & (varx > 0) & (vary > 0), (cov * cov) / (varx * vary))
    return slope, intercept, r2


def _with_x(monthly: DataFrame) -> DataFrame:
    """Adds x = whole months since the first month of the (small) monthly table."""
    return monthly.withColumn("x", (F.col("idx") - F.min("idx").over(Window.partitionBy())).cast("bigint"))


def revenue_trend_line(fact: DataFrame) -> DataFrame:
    """Least-squares line through monthly revenue: slope per month, intercept and r2."""
    pts = _with_x(_monthly(fact)).select("x", F.col("rev_exact").alias("y"))
    s = pts.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
                F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("x")).alias("sxy"),
                F.sum(F.col("y") * F.col("y")).alias("syy"))
    slope, intercept, r2 = _ols_terms(F.col("n"), F.col("sx"), F.col("sxx"), F.col("sy"), F.col("sxy"),
                                      F.col("syy"))
    return s.select(F.col("n").alias("months"), slope.alias("slope"), intercept.alias("intercept"),
                    r2.alias("r2"))


REVENUE_TREND_LINE_SQL = SALES_FACT_CTE + """
, m AS (SELECT year(OrderDate) * 12 + month(OrderDate) - 1 AS idx, SUM(CAST(Subtotal AS DECIMAL(18,2))) AS y
        FROM fact WHERE OrderDate IS NOT NULL GROUP BY 1),
p AS (SELECT idx - MIN(idx) OVER () AS x, y FROM m),
s AS (SELECT COUNT(*) AS n, SUM(x) AS sx, SUM(x * x) AS sxx, CAST(SUM(y) AS DOUBLE) AS sy,
             CAST(SUM(y * x) AS DOUBLE) AS sxy, CAST(SUM(y * y) AS DOUBLE) AS syy FROM p),
t AS (SELECT n, CAST(n AS DOUBLE) AS dn, CAST(sx AS DOUBLE) AS dsx, CAST(sxx AS DOUBLE) AS dsxx, sy, sxy, syy FROM s),
u AS (SELECT *, dn * sxy - dsx * sy AS cov, dn * dsxx - dsx * dsx AS varx, dn * syy - sy * sy AS vary FROM t)
SELECT n AS months,
       CASE WHEN n >= 2 AND varx <> 0 THEN cov / varx END AS slope,
       CASE WHEN n >= 2 THEN (sy - (CASE WHEN varx <> 0 THEN cov / varx END) * dsx) / dn ELSE sy / dn END AS intercept,
       CASE WHEN n >= 2 AND varx > 0 AND vary > 0 THEN (cov * cov) / (varx * vary) END AS r2
FROM u
"""


def monthly_revenue_forecast(fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the next ``horizon`` months by classical seasonal decomposition.

    1. The trend-cycle is the centred 2x12 moving average of monthly revenue
       (defined where the six months on each side exist).
    2. A calendar month's seasonal index is the mean ratio of revenue to that
       average, scaled so the twelve indices average 1 (1.0 when unknown).
    3. A least-squares line is fitted to the seasonally adjusted revenue.
    4. The forecast is the line extended, times the month's index.

    History rows are returned too (``kind = 'history'``) with their fitted
    values.  Every window runs over the monthly table, one row per month.
    """
    every = Window.partitionBy()
    by_month = Window.orderBy("idx")
    hist = _with_x(_monthly(fact).select("Year", "Month", "idx", "Revenue"))
    around = by_month.rangeBetween(-6, 6)
    at = {k: by_month.rangeBetween(k, k) for k in (-6, 6)}
    hist = (hist.withColumn("n13", F.count(F.lit(1)).over(around))
            .withColumn("cma", F.when(F.col("n13") == 13,
                                      (F.sum("Revenue").over(around) - 0.5 * F.first("Revenue").over(at[-6])
                                       - 0.5 * F.first("Revenue").over(at[6])) / 12.0)))
    raw = (hist.where(F.col("cma") > 0).groupBy("Month")
           .agg(F.avg(F.col("Revenue") / F.col("cma")).alias("raw_index")))
    calendar = (hist.select(F.explode(F.sequence(F.lit(1), F.lit(12))).alias("Month")).distinct()
                .join(raw, "Month", "left"))
    season = calendar.select(
        "Month", F.coalesce(F.col("raw_index") / F.avg("raw_index").over(every), F.lit(1.0)).alias("seasonal_index"))
    hist = hist.join(season, "Month").withColumn("adjusted", F.col("Revenue") / F.col("seasonal_index"))
    sums = {
        "n": F.count(F.lit(1)).over(every), "sx": F.sum("x").over(every),
        "sxx": F.sum(F.col("x") * F.col("x")).over(every), "sy": F.sum("adjusted").over(every),
        "sxy": F.sum(F.col("adjusted") * F.col("x")).over(every),
        "syy": F.sum(F.col("adjusted") * F.col("adjusted")).over(every),
    }
    slope, intercept, _ = _ols_terms(**sums)
    hist = (hist.withColumn("slope", F.coalesce(slope, F.lit(0.0))).withColumn("intercept", intercept)
            .withColumn("last_idx", F.max("idx").over(every))
            .withColumn("trend", F.col("intercept") + F.col("slope") * F.col("x")))
    ahead = (hist.where(F.col("idx") == F.col("last_idx"))
             .select("x", "intercept", "slope", "last_idx",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
             .withColumn("idx", F.col("last_idx") + F.col("step"))
             .withColumn("trend", F.col("intercept") + F.col("slope") * (F.col("x") + F.col("step")))
             .withColumn("Year", F.floor(F.col("idx") / 12).cast("int"))
             .withColumn("Month", (F.col("idx") % 12 + 1).cast("int")))
    out_cols = ["kind", "Year", "Month", "Revenue", "trend", "seasonal_index", "forecast"]
    future = (ahead.join(season, "Month")
              .withColumn("kind", F.lit("forecast")).withColumn("Revenue", F.lit(None).cast("double"))
              .withColumn("forecast", F.col("trend") * F.col("seasonal_index")).select(*out_cols))
    past = (hist.withColumn("kind", F.lit("history"))
            .withColumn("forecast", F.col("trend") * F.col("seasonal_index")).select(*out_cols))
    return past.unionByName(future)


def revenue_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per customer state.

    Lines without a customer, of unknown customers or of customers without a
    state share the NULL group.  Keyless lines are spread over the join's partitions.
    """
    states = customers.select(F.col("customer_id").alias("CustomerID"), "state")
    placed = left_join_nullable(fact.select("CustomerID", "OrderID", "Subtotal"), states, "CustomerID")
    return (placed.groupBy("state")
            .agg(money_sum("Subtotal").alias("TotalRevenue"),
                 F.count_distinct("OrderID").alias("Orders"),
                 F.count_distinct("CustomerID").alias("Customers")))


REVENUE_BY_STATE_SQL = SALES_FACT_CTE + f"""
SELECT c.state, {money_sum_sql('f.Subtotal')} AS TotalRevenue, COUNT(DISTINCT f.OrderID) AS Orders,
       COUNT(DISTINCT f.CustomerID) AS Customers
FROM fact f LEFT JOIN customers c ON f.CustomerID = c.customer_id
GROUP BY c.state
"""


def revenue_by_region(fact: DataFrame, customers: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers per sales region, the level above states.

    Lines without a known customer, state or region share the NULL group.
    """
    # Regions are looked up per customer, of whom there are far fewer than lines.
    placed = left_join_nullable(customers.select("customer_id", "state"), state_regions.select("state", "region"), "state")
    regions = placed.select("customer_id", F.col("region").alias("state"))
    return revenue_by_state(fact, regions).withColumnRenamed("state", "region")


REVENUE_BY_REGION_SQL = SALES_FACT_CTE + f"""
SELECT r.region, {money_sum_sql('f.Subtotal')} AS TotalRevenue, COUNT(DISTINCT f.OrderID) AS Orders,
       COUNT(DISTINCT f.CustomerID) AS Customers
FROM fact f LEFT JOIN customers c ON f.CustomerID = c.customer_id LEFT JOIN state_regions r ON c.state = r.state
GROUP BY r.region
"""
