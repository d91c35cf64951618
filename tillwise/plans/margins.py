"""What sales leave after costs, lost orders and discounts.

A product's cost and list price are known per product, so lines are first summed
per product (and, for discounts, per price and quantity) and only then meet them.
The best-selling product thus sends one row per task and combination to the join.
Costs may be finer than a cent and are summed as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import money_sum_exact, ratio
from tillwise.functions.normalize import LOST_SALE_STATUSES
from tillwise.operators.joins import SALES_FACT_CTE, order_lines, product_catalog, sales_by_product
from tillwise.plans.orders import CURRENT_ORDER_STATUS_SQL, current_order_status
from tillwise.plans.sqlparts import money_sum_sql

#: Differences up to half a cent are rounding, not discounts.
ROUNDING = 0.005


def _unit_costs(product_costs: DataFrame) -> DataFrame:
    return product_costs.select(F.col("product_id").alias("ProductID"), "unit_cost")


def _known_measures(keep: Column) -> list[Column]:
    """Lines, revenue and units over the lines in ``keep`` whose quantity and subtotal are both known."""
    known = keep & F.col("quantity").isNotNull() & F.col("subtotal").isNotNull()
    return [F.count(F.when(known, 1)).alias("known"),
            money_sum_exact(F.when(known, F.col("subtotal"))).alias("revenue"),
            F.sum(F.when(known, F.col("quantity"))).alias("units")]


def basket_margin_by_category(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                              categories: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Per category: revenue less the cost of the goods, over lines whose cost is known, and how many those are."""
    sold = sales_by_product(order_headers, order_items, products, categories,
                            F.count(F.lit(1)).alias("lines"), *_known_measures(F.lit(True)))
    costed = F.col("unit_cost").isNotNull()
    out = (sold.join(_unit_costs(product_costs), "ProductID", "left").groupBy("CategoryID", "Name")
           .agg(F.coalesce(F.sum(F.when(costed, F.col("known"))), F.lit(0)).alias("CostedLines"),
                F.sum("lines").alias("lines"),
                F.sum(F.when(costed, F.col("revenue"))).cast("double").alias("Revenue"),
                F.sum(F.col("units") * F.col("unit_cost")).alias("Cost")))
    margin = F.col("Revenue") - F.col("Cost")
    return out.select("CategoryID", "Name", "CostedLines",
                      (F.col("lines") - F.col("CostedLines")).alias("UncostedLines"),
                      "Revenue", "Cost", margin.alias("Margin"), ratio(margin, F.col("Revenue")).alias("MarginRate"))


BASKET_MARGIN_BY_CATEGORY_SQL = SALES_FACT_CTE + f"""
, l AS (SELECT f.*, c.unit_cost, f.Quantity IS NOT NULL AND f.Subtotal IS NOT NULL AND c.unit_cost IS NOT NULL AS costed
        FROM fact f LEFT JOIN product_costs c ON f.ProductID = c.product_id),
s AS (SELECT CategoryID, Name, COUNT(*) FILTER (WHERE costed) AS CostedLines,
             COUNT(*) FILTER (WHERE NOT costed) AS UncostedLines,
             {money_sum_sql('CASE WHEN costed THEN Subtotal END')} AS Revenue,
             SUM(Quantity * unit_cost) FILTER (WHERE costed) AS Cost
      FROM l GROUP BY CategoryID, Name)
SELECT *, Revenue - Cost AS Margin, (Revenue - Cost) / NULLIF(Revenue, 0) AS MarginRate FROM s
"""


def discounts_by_category(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                          categories: DataFrame) -> DataFrame:
    """Per category: revenue given away by prices below the list price and by discounts on the line.

    Surcharges never offset discounts.  Lines without a positive quantity and list price, or without
    a charged price or subtotal, are left out.
    """
    charged = F.col("quantity") * F.col("product_price")
    off_line = charged - F.col("subtotal")
    lines = order_lines(order_headers, order_items).where(
        (F.col("quantity") > 0) & F.col("product_price").isNotNull() & F.col("subtotal").isNotNull())
    sums = (lines.groupBy("product_id", "quantity", "product_price")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(off_line > ROUNDING, off_line).otherwise(0.0)).alias("off_lines")))
    listed = F.col("quantity") * F.col("price")
    cut = F.col("quantity") * (F.col("price") - F.col("product_price"))
    catalog = product_catalog(products, categories).select("product_id", "price", "category_id", "category_name")
    out = (sums.join(catalog.where(F.col("price") > 0), "product_id")
           .groupBy(F.col("category_id").alias("CategoryID"), F.col("category_name").alias("Name"))
           .agg(F.sum(F.col("lines") * listed).alias("ListValue"),
                F.sum(F.when(cut > ROUNDING, F.col("lines") * cut).otherwise(0.0)).alias("PriceCuts"),
                F.sum("off_lines").alias("LineDiscounts")))
    return out.withColumn("DiscountShare", ratio(F.col("PriceCuts") + F.col("LineDiscounts"), F.col("ListValue")))


DISCOUNTS_BY_CATEGORY_SQL = SALES_FACT_CTE + """
, l AS (SELECT CategoryID, Name, Quantity * Price AS listed, Quantity * (Price - ProductPrice) AS cut,
               Quantity * ProductPrice - Subtotal AS off
        FROM fact WHERE Quantity > 0 AND Price > 0 AND ProductPrice IS NOT NULL AND Subtotal IS NOT NULL),
s AS (SELECT CategoryID, Name, SUM(listed) AS ListValue, SUM(CASE WHEN cut > 0.005 THEN cut ELSE 0.0 END) AS PriceCuts,
             SUM(CASE WHEN off > 0.005 THEN off ELSE 0.0 END) AS LineDiscounts
      FROM l GROUP BY CategoryID, Name)
SELECT *, (PriceCuts + LineDiscounts) / ListValue AS DiscountShare FROM s
"""


def monthly_profit_statement(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                             categories: DataFrame, order_status_log: DataFrame, product_costs: DataFrame) -> DataFrame:
    """Per month: gross revenue, what cancelled and returned orders take from it, and the profit on the rest.

    An order is lost by its latest status.  Profit covers only lines whose cost is known, with their own
    revenue beside it, so sales of unknown cost never pass for profit.  Undated orders form a month of NULLs.
    """
    status = current_order_status(order_headers, order_status_log).select(
        "order_id", F.coalesce(F.col("status").isin(*LOST_SALE_STATUSES), F.lit(False)).alias("lost"))
    sums = (order_lines(order_headers, order_items).join(status, "order_id")
            .groupBy("product_id", F.year("order_ts").alias("Year"), F.month("order_ts").alias("Month"))
            .agg(money_sum_exact("subtotal").alias("gross"),
                 money_sum_exact(F.when(F.col("lost"), F.col("subtotal"))).alias("gone"),
                 *_known_measures(~F.col("lost"))))
    catalog = product_catalog(products, categories).select(F.col("product_id").alias("ProductID"))
    costs = catalog.join(_unit_costs(product_costs), "ProductID", "left")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value).cast("double"), F.lit(0.0)).alias(name)

    out = (sums.withColumnRenamed("product_id", "ProductID").join(costs, "ProductID").groupBy("Year", "Month")
           .agg(total(F.col("gross"), "GrossRevenue"), total(F.col("gone"), "LostRevenue"),
                total(F.when(F.col("unit_cost").isNotNull(), F.col("revenue")), "CostedRevenue"),
                total(F.col("units") * F.col("unit_cost"), "Cost")))
    profit = F.col("CostedRevenue") - F.col("Cost")
    return out.select("Year", "Month", "GrossRevenue", "LostRevenue",
                      (F.col("GrossRevenue") - F.col("LostRevenue")).alias("NetRevenue"), "CostedRevenue", "Cost",
                      profit.alias("Profit"), ratio(profit, F.col("CostedRevenue")).alias("ProfitRate"))


MONTHLY_PROFIT_STATEMENT_SQL = SALES_FACT_CTE + f"""
, st AS ({CURRENT_ORDER_STATUS_SQL}),
l AS (SELECT f.*, COALESCE(st.status IN ('CANCELED', 'RETURNED'), false) AS lost, c.unit_cost
      FROM fact f JOIN st ON f.OrderID = st.order_id LEFT JOIN product_costs c ON f.ProductID = c.product_id),
k AS (SELECT *, NOT lost AND Quantity IS NOT NULL AND Subtotal IS NOT NULL AND unit_cost IS NOT NULL AS costed FROM l),
s AS (SELECT CAST(year(OrderDate) AS INTEGER) AS Year, CAST(month(OrderDate) AS INTEGER) AS Month,
             COALESCE({money_sum_sql('Subtotal')}, 0.0) AS GrossRevenue,
             COALESCE({money_sum_sql('CASE WHEN lost THEN Subtotal END')}, 0.0) AS LostRevenue,
             COALESCE({money_sum_sql('CASE WHEN costed THEN Subtotal END')}, 0.0) AS CostedRevenue,
             COALESCE(SUM(Quantity * unit_cost) FILTER (WHERE costed), 0.0) AS Cost
      FROM k GROUP BY 1, 2)
SELECT Year, Month, GrossRevenue, LostRevenue, GrossRevenue - LostRevenue AS NetRevenue, CostedRevenue, Cost,
       CostedRevenue - Cost AS Profit, (CostedRevenue - Cost) / NULLIF(CostedRevenue, 0) AS ProfitRate
FROM s
"""
