"""Weekly demand per product: a forecast for sparse sales, tested on held-out weeks.

Most products sell in few weeks, so a line through their sales says little.  Each
product's level is a weighted mean of its weekly units in which older weeks count
less.  How fast they fade is chosen per product by an earlier test period.  Weeks
without sales add nothing to the weighted sums, so they are never generated: all
levels and errors of a product come from one aggregation over the weeks it sold in.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.normalize import is_lost_sale
from tillwise.operators.joins import order_lines, product_catalog
from tillwise.session import cut_lineage

#: What a week's weight loses with each week of age; the forecast tries each of them.
FADING = (0.01, 0.03, 0.1, 0.3)
#: A Monday; weeks are numbered from it.
FIRST_MONDAY = date(1970, 1, 5)
#: A level is a mean over at least so many weeks, or the shop's whole history if that is shorter.
FEWEST_WEEKS = 52
#: Standard errors that ``high_units`` lies above the forecast: nine weeks in ten stay below it.
HIGH = 1.28


def week_number(day: Column) -> Column:
    """Whole weeks, Monday to Sunday, since the first Monday of 1970."""
    return F.floor(F.datediff(day, F.lit(FIRST_MONDAY)) / 7).cast("int")


def _monday(week: int) -> date:
    return FIRST_MONDAY + timedelta(weeks=week)


def weekly_units(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units sold per (product_id, week); cancelled and returned orders and return lines don't count."""
    sold = order_lines(order_headers, order_items).where(
        F.col("order_ts").isNotNull() & (F.col("quantity") > 0) & ~is_lost_sale("order_status"))
    return (sold.groupBy("product_id", week_number(F.col("order_ts").cast("date")).alias("week"))
            .agg(F.sum("quantity").alias("units")))


def monthly_season(units: DataFrame, before: int) -> dict[int, float]:
    """How much the shop sells in a week of each calendar month, against a mean of 1, from weeks up to ``before``.

    The index is the mean ratio of a week's units to the 53 weeks around it.  It is 1 for all months
    unless each of them has such a week.  Sums run over one row per week of history.
    """
    around = Window.orderBy("week").rangeBetween(-26, 26)
    totals = units.where(F.col("week") <= before).groupBy("week").agg(F.sum("units").alias("units"))
    ratios = (totals.withColumn("weeks", F.count(F.lit(1)).over(around))
              .withColumn("ratio", F.col("units") / F.avg("units").over(around)).where(F.col("weeks") == 53))
    month = F.month(F.date_add(F.lit(FIRST_MONDAY), F.col("week") * 7))
    index = {r["month"]: r["index"] for r in
             ratios.groupBy(month.alias("month")).agg(F.avg("ratio").alias("index")).collect()}
    if len(index) < 12:
        return dict.fromkeys(range(1, 13), 1.0)
    mean = sum(index.values()) / 12
    return {m: v / mean for m, v in index.items()}


def _best_fading(horizon: int, season_squares: float) -> Column:
    """The error and place in :data:`FADING` with the least squared error in the first test period."""
    return F.array_min(F.array(*[F.struct(
        _squared_error(F.col(f"level0_{i}"), "0", season_squares).alias("error"), F.lit(i).alias("i"))
        for i in range(len(FADING))]))


def _squared_error(level: Column, period: str, season_squares: float) -> Column:
    """Summed squared error of ``level`` times season over a test period, weeks without sales included."""
    return F.greatest(F.lit(0.0), F.col(f"squares{period}") - 2 * level * F.col(f"seasonal{period}")
                      + level * level * season_squares)


def product_demand_forecast(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                            categories: DataFrame, weeks: int = 8) -> DataFrame:
    """Units each product will sell in each of the next ``weeks`` weeks.

    One row per product with a sale and week, beginning after the last complete week of sales.
    ``forecast_units`` is the expected number and ``high_units`` a stock that covers nine weeks in ten.
    ``model_error`` and ``last_week_error`` are root mean squared errors over the last ``weeks`` weeks of
    history, forecast from earlier weeks only: by this model, and by repeating the week before them.
    Products that sold nothing before those weeks have no errors, and ``high_units`` is NULL.
    """
    units = cut_lineage(weekly_units(order_headers, order_items))
    days = order_headers.agg(F.max(F.when(~is_lost_sale("order_status"), F.col("order_ts"))).cast("date")).first()[0]
    first, latest = units.agg(F.min("week"), F.max("week")).first()
    catalog = product_catalog(products, categories).select(
        F.col("product_id").alias("ProductID"), F.col("category_id").alias("CategoryID"),
        F.col("category_name").alias("Name"))
    first, latest = (first, latest) if latest is not None else (0, 0)
    # The week of the last order is complete only if that order came on a Sunday.
    end = latest if days is None or days >= _monday(latest) + timedelta(days=6) else latest - 1
    cuts = (end - 2 * weeks, end - weeks, end)
    season = monthly_season(units, cuts[0])
    in_week = F.element_at(F.create_map(*[F.lit(v) for pair in season.items() for v in pair]),
                           F.month(F.date_add(F.lit(FIRST_MONDAY), F.col("week") * 7)))
    seen = units.where(F.col("week") <= end).withColumn("season", in_week)

    def squares(cut: int) -> float:
        return sum(season[_monday(w).month] ** 2 for w in range(cut + 1, cut + weeks + 1))

    def over(cut: int, value: Column) -> Column:
        inside = F.col("week").between(cut + 1, cut + weeks)
        return F.coalesce(F.sum(F.when(inside, value)), F.lit(0.0))

    sums = [F.min("week").alias("first")]
    for c, cut in enumerate(cuts):
        for i, fading in enumerate(FADING):
            weight = F.pow(F.lit(1 - fading), F.lit(cut) - F.col("week"))
            weighted = weight * F.col("units") / F.col("season")
            sums.append(F.sum(F.when(F.col("week") <= cut, weighted)).alias(f"sum{c}_{i}"))
    for c, cut in enumerate(cuts[:2]):
        sums += [over(cut, F.col("units") * F.col("units")).alias(f"squares{c}"),
                 over(cut, F.col("units") * F.col("season")).alias(f"seasonal{c}")]
    sums += [over(cuts[1], F.col("units")).alias("tested_units"),
             F.coalesce(F.sum(F.when(F.col("week") == cuts[1], F.col("units"))), F.lit(0.0)).alias("last_week")]
    by_product = seen.groupBy("product_id").agg(*sums)

    levels = []
    for c, cut in enumerate(cuts):
        age = F.greatest(cut - F.col("first") + 1, F.lit(max(1, min(FEWEST_WEEKS, cut - first + 1))))
        for i, fading in enumerate(FADING):
            weights = (1 - F.pow(F.lit(1 - fading), age)) / fading
            levels.append((F.coalesce(F.col(f"sum{c}_{i}"), F.lit(0.0)) / weights).alias(f"level{c}_{i}"))
    kept = ["product_id", "first", "last_week", "tested_units", "squares0", "squares1", "seasonal0", "seasonal1"]
    chosen = by_product.select(*kept, *levels).withColumn("chosen", _best_fading(weeks, squares(cuts[0]))["i"])

    def level(c: int) -> Column:
        return F.element_at(F.array(*[F.col(f"level{c}_{i}") for i in range(len(FADING))]), F.col("chosen") + 1)

    known = F.col("first") <= cuts[1]
    repeated = (F.col("squares1") - 2 * F.col("last_week") * F.col("tested_units")
                + weeks * F.col("last_week") * F.col("last_week"))
    tested = chosen.select(
        F.col("product_id").alias("ProductID"), level(2).alias("level"),
        F.when(known, F.sqrt(_squared_error(level(1), "1", squares(cuts[1])) / weeks)).alias("model_error"),
        F.when(known, F.sqrt(F.greatest(F.lit(0.0), repeated) / weeks)).alias("last_week_error"))
    ahead = F.array(*[F.struct(F.lit(_monday(w)).alias("week_start"), F.lit(season[_monday(w).month]).alias("season"))
                      for w in range(end + 1, end + weeks + 1)])
    forecast = F.col("level") * F.col("season")
    return (tested.join(catalog, "ProductID").select("*", F.inline(ahead))
            .select("ProductID", "CategoryID", "Name", "week_start", forecast.alias("forecast_units"),
                    (forecast + HIGH * F.col("model_error")).alias("high_units"), "model_error", "last_week_error"))
