"""The snowflake joins that build the sales fact at order-line grain.

``order line -> order`` and ``order line -> product -> category`` are inner
equi-joins, so lines of unknown orders, lines of unknown products and products
without a known category drop out, exactly as the shop's reports expect.

Scale notes
-----------
* Order lines are hash-partitioned on ``order_id`` once; the same shuffle
  de-duplicates repeated lines and feeds the join to the order headers.
* No join carries a broadcast hint.  Products and orders grow with the data, so
  Spark's size threshold (checked against the measured plan statistics, and
  again at run time by adaptive execution) decides when a side is small enough
  to broadcast; beyond it the join stays a sort-merge join.  Reports by product
  use :func:`sales_by_product`, which aggregates lines below that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import text_month, text_year
from tillwise.session import shuffle_partitions
from tillwise.sources.stored import order_items_once, orders_once

ORDER_LINE_COLUMNS = (
    "order_id", "order_ts", "customer_id", "order_status",
    "order_item_id", "product_id", "quantity", "subtotal", "product_price",
)

PRODUCT_CATALOG_COLUMNS = (
    "product_id", "description", "price", "image_url", "category_id",
    "department_id", "category_name",
)

SALES_FACT_COLUMNS = (
    "OrderID", "OrderDate", "CustomerID", "OrderStatus", "OrderItemID", "ProductID",
    "Quantity", "Subtotal", "ProductPrice", "Descriptione", "Price", "Image",
    "CategoryID", "DepartmentID", "Name", "Year", "Month", "OrderTs",
)


def order_lines(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Each order line with its order header; lines of unknown orders are dropped."""
    # A set number, in proportion to the lines: joined again by their few bytes, partitions would give a task ever more rows.
    partitions = shuffle_partitions(order_items.sparkSession)
    headers = orders_once(order_headers, partitions).select("order_id", "order_ts", "customer_id", "order_status")
    lines = order_items_once(order_items, partitions=partitions).select(
        "order_id", "order_item_id", "product_id", "quantity", "subtotal", "product_price")
    return lines.join(headers, "order_id", "inner").select(*ORDER_LINE_COLUMNS)


def product_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose category is known, with the category's department and name."""
    cats = categories.select("category_id", "department_id", "category_name")
    return products.join(cats, "category_id", "inner").select(*PRODUCT_CATALOG_COLUMNS)


def sales_by_product(order_headers: DataFrame, order_items: DataFrame, products: DataFrame, categories: DataFrame,
                     *measures: Column) -> DataFrame:
    """``measures`` of the sales fact's lines per product, with the product's ``CategoryID``, ``Name`` and ``Price``.

    Lines are aggregated before they meet their product, and each task sends one
    row for a product, so the best-selling one never fills a partition.  Measures
    use the columns of :func:`order_lines`.
    """
    sums = order_lines(order_headers, order_items).groupBy("product_id").agg(*measures)
    catalog = product_catalog(products, categories).select(
        "product_id", F.col("category_id").alias("CategoryID"), F.col("category_name").alias("Name"),
        F.col("price").alias("Price"))
    return sums.join(catalog, "product_id").withColumnRenamed("product_id", "ProductID")


def sales_fact(order_headers: DataFrame, order_items: DataFrame,
               products: DataFrame, categories: DataFrame) -> DataFrame:
    """The denormalised sales fact: one row per order line with a known order,
    product and category, plus the order's date and its text year and month."""
    lines = order_lines(order_headers, order_items)
    # Lines meet products first and then the category lookup, rather than the
    # product-category join as one side: without column statistics Spark sizes
    # a join as the product of its inputs, so the small sides stay the
    # broadcast candidates only when each is joined on its own.
    prods = products.select("product_id", "category_id", "description", "price", "image_url")
    cats = categories.select("category_id", "department_id", "category_name")
    joined = lines.join(prods, "product_id", "inner").join(cats, "category_id", "inner")
    order_date = F.col("order_ts").cast("date")
    return joined.select(
        F.col("order_id").alias("OrderID"),
        order_date.alias("OrderDate"),
        F.col("customer_id").alias("CustomerID"),
        F.col("order_status").alias("OrderStatus"),
        F.col("order_item_id").alias("OrderItemID"),
        F.col("product_id").alias("ProductID"),
        F.col("quantity").alias("Quantity"),
        F.col("subtotal").alias("Subtotal"),
        F.col("product_price").alias("ProductPrice"),
        F.col("description").alias("Descriptione"),
        F.col("price").alias("Price"),
        F.col("image_url").alias("Image"),
        F.col("category_id").alias("CategoryID"),
        F.col("department_id").alias("DepartmentID"),
        F.col("category_name").alias("Name"),
        text_year(order_date).alias("Year"),
        text_month(order_date).alias("Month"),
        F.col("order_ts").alias("OrderTs"),
    )


# Reference SQL (DuckDB dialect) over the stored tables, used by the tests to
# check the joins above.  Each report's SQL starts from the ``fact`` CTE.
ORDER_LINES_SQL = """
SELECT oh.order_id, oh.order_ts, oh.customer_id, oh.order_status,
       oi.order_item_id, oi.product_id, oi.quantity, oi.subtotal, oi.product_price
FROM (SELECT DISTINCT * FROM order_items) oi
JOIN (SELECT DISTINCT * FROM order_headers) oh ON oi.order_id = oh.order_id
"""

PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.description, p.price, p.image_url, p.category_id,
       c.department_id, c.category_name
FROM products p JOIN categories c ON p.category_id = c.category_id
"""

SALES_FACT_CTE = """
WITH fact AS (
  SELECT oh.order_id AS OrderID, CAST(oh.order_ts AS DATE) AS OrderDate,
         oh.customer_id AS CustomerID, oh.order_status AS OrderStatus,
         oi.order_item_id AS OrderItemID, oi.product_id AS ProductID,
         oi.quantity AS Quantity, oi.subtotal AS Subtotal, oi.product_price AS ProductPrice,
         p.description AS Descriptione, p.price AS Price, p.image_url AS Image,
         p.category_id AS CategoryID, c.department_id AS DepartmentID, c.category_name AS Name,
         strftime(CAST(oh.order_ts AS DATE), '%Y') AS Year,
         strftime(CAST(oh.order_ts AS DATE), '%m') AS Month,
         oh.order_ts AS OrderTs
  FROM (SELECT DISTINCT * FROM order_items) oi
  JOIN (SELECT DISTINCT * FROM order_headers) oh ON oi.order_id = oh.order_id
  JOIN products p ON oi.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id
)
"""

SALES_FACT_SQL = SALES_FACT_CTE + "SELECT * FROM fact"
