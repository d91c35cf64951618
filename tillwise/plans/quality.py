"""Data-quality checks of the stored tables: rule violations per row (for
quarantine), column profiles, duplicate counts and the order lines the sales
fact drops.

Reference lookups (is this customer / order / product known?) de-duplicate the
reference keys first and spread NULL keys over the join's partitions, so
neither a hot key nor a mass of NULLs lands in one task.  Each check builds the
rows once with an array of the rules they break; violations, quarantine and
clean rows are all derived from that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.normalize import ORDER_STATUSES, status_code
from tillwise.operators.keys import flag_membership, left_join_nullable
from tillwise.session import cut_lineage
from tillwise.sources.stored import order_items_once, orders_once


def _checked(df: DataFrame, columns: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """The rows' own columns plus ``reasons``: the names of the rules each row breaks, in rule order."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(*columns, reasons.alias("reasons"))


def violations_of(checked: DataFrame, key: str) -> DataFrame:
    """One row per (key, reason) broken."""
    return checked.select(key, F.explode("reasons").alias("reason"))


def write_checked(checked: DataFrame, key: str, out_dir: str) -> None:
    """Write the (key, reason) ``violations``, the failing rows with their
    reasons (``quarantine``) and the passing rows (``clean``) under ``out_dir``,
    replacing an earlier run.  ``checked`` is materialised once for all three."""
    checked = cut_lineage(checked)
    violations_of(checked, key).write.mode("overwrite").parquet(f"{out_dir}/violations")
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out_dir}/clean")


def validate_order_headers(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Broken order rules per order: missing time or customer, unknown customer,
    unknown status, or a load more than 24 hours after the order."""
    return violations_of(check_order_headers(order_headers, customers), "order_id")


def check_order_headers(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order once, with the order rules it breaks."""
    orders = orders_once(order_headers)
    flagged = flag_membership(orders, "customer_id", customers, "customer_id", "known_customer")
    late = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("loaded_at")) > F.lit(86_400_000_000)
    rules = [
        ("missing_ts", F.col("order_ts").isNull()),
        ("missing_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("customer_id").isNotNull() & ~F.col("known_customer")),
        ("bad_status", F.coalesce(~status_code("order_status").isin(*ORDER_STATUSES), F.lit(True))),
        ("late_load", F.col("order_ts").isNotNull() & F.coalesce(late, F.lit(False))),
    ]
    return _checked(flagged, orders.columns, rules)


VALIDATE_ORDER_HEADERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers),
r AS (
  SELECT order_id, 'missing_ts' AS reason FROM o WHERE order_ts IS NULL
  UNION ALL SELECT order_id, 'missing_customer' FROM o WHERE customer_id IS NULL
  UNION ALL SELECT order_id, 'unknown_customer' FROM o
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT order_id, 'bad_status' FROM o
    WHERE order_status IS NULL OR upper(trim(order_status)) NOT IN
      ('COMPLETE', 'PENDING_PAYMENT', 'PROCESSING', 'PENDING', 'CLOSED', 'ON_HOLD', 'SUSPECTED_FRAUD',
       'CANCELED', 'PAYMENT_REVIEW', 'RETURNED')
  UNION ALL SELECT order_id, 'late_load' FROM o
    WHERE order_ts IS NOT NULL AND epoch_us(loaded_at) - epoch_us(order_ts) > 86400000000)
SELECT * FROM r
"""


def validate_order_items(order_items: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Broken line rules per order line: unknown order or product, missing or
    non-positive quantity, missing subtotal or price, subtotal above quantity x price."""
    return violations_of(check_order_items(order_items, order_headers, products), "order_item_id")


def check_order_items(order_items: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line once, with the line rules it breaks."""
    items = order_items_once(order_items, by_order=False)
    columns = items.columns
    items = flag_membership(items, "order_id", order_headers, "order_id", "known_order")
    items = flag_membership(items, "product_id", products, "product_id", "known_product")
    q, p, s = (F.col(c).cast("decimal(18,6)") for c in ("quantity", "product_price", "subtotal"))
    rules = [
        ("unknown_order", ~F.col("known_order")),
        ("unknown_product", ~F.col("known_product")),
        ("missing_quantity", F.col("quantity").isNull()),
        ("nonpositive_quantity", F.coalesce(F.col("quantity") <= 0, F.lit(False))),
        ("missing_subtotal", F.col("subtotal").isNull()),
        ("missing_price", F.col("product_price").isNull()),
        ("subtotal_above_price", F.coalesce(s - q * p > F.lit(1).cast("decimal(18,2)") / 100, F.lit(False))),
    ]
    return _checked(items, columns, rules)


VALIDATE_ORDER_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT order_item_id, 'unknown_order' AS reason FROM i
    WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
  UNION ALL SELECT order_item_id, 'unknown_product' FROM i
    WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT order_item_id, 'missing_quantity' FROM i WHERE quantity IS NULL
  UNION ALL SELECT order_item_id, 'nonpositive_quantity' FROM i WHERE quantity <= 0
  UNION ALL SELECT order_item_id, 'missing_subtotal' FROM i WHERE subtotal IS NULL
  UNION ALL SELECT order_item_id, 'missing_price' FROM i WHERE product_price IS NULL
  UNION ALL SELECT order_item_id, 'subtotal_above_price' FROM i
    WHERE CAST(subtotal AS DECIMAL(18,2)) - CAST(quantity AS DECIMAL(18,2)) * CAST(product_price AS DECIMAL(18,2))
          > 0.01)
SELECT * FROM r
"""


def validate_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Broken product rules: missing or unknown category, missing or non-positive
    price, missing description or image."""
    return violations_of(check_products(products, categories), "product_id")


def check_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product with the product rules it breaks."""
    flagged = flag_membership(products, "category_id", categories, "category_id", "known_category")
    rules = [
        ("missing_category", F.col("category_id").isNull()),
        ("unknown_category", F.col("category_id").isNotNull() & ~F.col("known_category")),
        ("missing_price", F.col("price").isNull()),
        ("nonpositive_price", F.coalesce(F.col("price") <= 0, F.lit(False))),
        ("missing_description", F.coalesce(F.trim(F.col("description")) == "", F.lit(True))),
        ("missing_image", F.coalesce(F.col("image_url") == "", F.lit(True))),
    ]
    return _checked(flagged, products.columns, rules)


VALIDATE_PRODUCTS_SQL = """
SELECT product_id, 'missing_category' AS reason FROM products WHERE category_id IS NULL
UNION ALL SELECT product_id, 'unknown_category' FROM products
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL SELECT product_id, 'missing_price' FROM products WHERE price IS NULL
UNION ALL SELECT product_id, 'nonpositive_price' FROM products WHERE price <= 0
UNION ALL SELECT product_id, 'missing_description' FROM products WHERE description IS NULL OR trim(description) = ''
UNION ALL SELECT product_id, 'missing_image' FROM products WHERE image_url IS NULL OR image_url = ''
"""


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of one table."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in df.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls__{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"distinct__{c}"))
    one = df.agg(*aggs)
    cols = F.array(*[F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"nulls__{c}").alias("nulls"),
                              F.col(f"distinct__{c}").alias("distinct_values")) for c in df.columns])
    return (one.select(F.lit(table_name).alias("table_name"), "rows", F.explode(cols).alias("c"))
            .select("table_name", "c.column_name", "rows", "c.nulls", "c.distinct_values"))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of every given table, one row per (table, column)."""
    return reduce(lambda a, b: a.unionByName(b), [column_profile(n, df) for n, df in tables.items()])


def data_quality_report_sql(table_columns: dict[str, list[str]]) -> str:
    parts = []
    for t, cols in table_columns.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c.lower()}' AS column_name, COUNT(*) AS rows, "
                         f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values FROM {t}")
    return "\nUNION ALL ".join(parts)


def duplicate_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct first-column keys and extra copies of one table."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    key = df.columns[0]
    return groups.agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                      F.count_distinct(key).alias("distinct_keys")) \
        .select(F.lit(table_name).alias("table_name"), F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                "distinct_rows", "distinct_keys",
                (F.coalesce("rows", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("extra_copies"))


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats per table: rows, distinct rows, distinct keys and extra copies."""
    return reduce(lambda a, b: a.unionByName(b), [duplicate_profile(n, df) for n, df in tables.items()])


def duplicate_rows_report_sql(table_columns: dict[str, list[str]]) -> str:
    parts = []
    for t, cols in table_columns.items():
        parts.append(f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows, "
                     f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
                     f"(SELECT COUNT(DISTINCT {cols[0]}) FROM {t}) AS distinct_keys, "
                     f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies")
    return "\nUNION ALL ".join(parts)


def orphan_order_items(order_headers: DataFrame, order_items: DataFrame, products: DataFrame,
                       categories: DataFrame) -> DataFrame:
    """Order lines the sales fact drops, with the first cause that applies:
    unknown order, unknown product, or a product without a known category."""
    items = order_items_once(order_items, by_order=False).select(
        "order_item_id", "order_id", "product_id", "subtotal")
    items = flag_membership(items, "order_id", order_headers, "order_id", "known_order")
    prods = products.select("product_id", "category_id", F.lit(True).alias("known_product"))
    items = left_join_nullable(items, prods, "product_id")
    items = flag_membership(items, "category_id", categories, "category_id", "known_category")
    cause = (F.when(~F.col("known_order"), "unknown_order")
             .when(F.col("known_product").isNull(), "unknown_product")
             .when(~F.col("known_category"), "no_category"))
    return (items.select("order_item_id", "order_id", "product_id", "subtotal", cause.alias("cause"))
            .where(F.col("cause").isNotNull()))


ORPHAN_ORDER_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT i.order_item_id, i.order_id, i.product_id, i.subtotal,
       CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers oh WHERE oh.order_id = i.order_id) THEN 'unknown_order'
            WHEN p.product_id IS NULL THEN 'unknown_product'
            WHEN c.category_id IS NULL THEN 'no_category' END AS cause
FROM i LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
WHERE NOT EXISTS (SELECT 1 FROM order_headers oh WHERE oh.order_id = i.order_id)
   OR p.product_id IS NULL OR c.category_id IS NULL
"""
