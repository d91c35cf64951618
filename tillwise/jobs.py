"""Runnable jobs: each takes a session and the folder of stored tables and
returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the transformations
themselves live in :mod:`tillwise.plans`, :mod:`tillwise.operators` and
:mod:`tillwise.sources` and take DataFrames, so they can run on any input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets, graph, itemsets, joins
from tillwise.operators.keys import rows_with_keys
from tillwise.plans import (
    customers, demand, incremental, margins, models, nightly, orders, products, quality, recommendations, revenue, summaries,
    timelines,
)
from tillwise.session import cut_lineage, fit_shuffles, shared_dir, table_dir
from tillwise.sources import catalog, export, landing, merge, ranged, snapshots
from tillwise.sources.stored import SHOP_TABLES, ShopTables, table_path
from tillwise.streaming import landed, status


def _kept(spark: SparkSession, base_dir: str, name: str, source: str) -> str:
    """The lasting folder of what a job keeps for the stored table ``source``."""
    return table_dir(spark, name, table_path(base_dir, source))


def _sales_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ...]:
    t = ShopTables(spark, base_dir)
    fit_shuffles(t.order_items)
    return t.order_headers, t.order_items, t.products, t.categories


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return joins.sales_fact(*_sales_tables(spark, base_dir))


# --- the sales model and its shared views ---------------------------------

def sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact, published as global view ``joined_all``."""
    fact = _fact(spark, base_dir)
    summaries.publish_views({"joined_all": fact})
    return summaries.read_view(spark, "joined_all")


def customer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer summary, published as global view ``customer``."""
    summaries.publish_views({"customer": summaries.customer_summary(_fact(spark, base_dir))})
    return summaries.read_view(spark, "customer")


def product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product summary, published as global view ``product``."""
    summaries.publish_views({"product": summaries.product_summary_of_tables(*_sales_tables(spark, base_dir))})
    return summaries.read_view(spark, "product")


def refresh_sales_views(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the fact and both summaries and republish the three shared views.

    The fact is written once to a new folder (under ``store_dir``, by default
    the shared checkpoint folder) and the views read that copy, so queries on
    the views do not redo the de-duplication and joins.  Views published by an
    earlier run keep reading their own copy until they are replaced.
    """
    path = f"{store_dir.rstrip('/')}/joined_all-{uuid.uuid4().hex[:12]}" if store_dir else \
        shared_dir(spark, "joined_all")
    _fact(spark, base_dir).write.mode("overwrite").parquet(path)
    fact = spark.read.parquet(path)
    summaries.publish_views({
        "joined_all": fact,
        "customer": summaries.customer_summary(fact),
        "product": summaries.product_summary(fact),
    })
    return summaries.view_row_counts(spark)


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line with its order header; lines of unknown orders are left out."""
    return joins.order_lines(*_sales_tables(spark, base_dir)[:2])


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose category is known, with the category's department and name."""
    t = ShopTables(spark, base_dir)
    return joins.product_catalog(t.products, t.categories)


# --- revenue ----------------------------------------------------------------

def revenue_by_month(spark, base_dir):
    """Revenue per year and month with text keys ('2024', '07')."""
    return revenue.revenue_by_month(_fact(spark, base_dir))


def daily_revenue(spark, base_dir):
    """Revenue per order date that has sales."""
    return revenue.daily_revenue(_fact(spark, base_dir))


def monthly_revenue_trend(spark, base_dir):
    """Revenue per year and month with integer keys, listed month first then year."""
    return revenue.monthly_revenue_trend(_fact(spark, base_dir))


def revenue_by_category(spark, base_dir):
    """Revenue, units, lines and distinct orders per category."""
    return revenue.revenue_by_category(_fact(spark, base_dir))


def revenue_by_department(spark, base_dir):
    """Revenue, distinct orders and categories per department."""
    return revenue.revenue_by_department(_fact(spark, base_dir), ShopTables(spark, base_dir).departments)


def revenue_rollup_month_category(spark, base_dir):
    """Revenue per year, month and category with month, year and grand subtotals."""
    return revenue.revenue_rollup_month_category(_fact(spark, base_dir))


def monthly_revenue_growth(spark, base_dir):
    """Each month's revenue against the calendar month before."""
    return revenue.monthly_revenue_growth(_fact(spark, base_dir))


def revenue_year_over_year(spark, base_dir):
    """Each month's revenue against the same month a year earlier."""
    return revenue.revenue_year_over_year(_fact(spark, base_dir))


def cumulative_daily_revenue(spark, base_dir):
    """Daily revenue with the running total since the first sale."""
    return revenue.cumulative_daily_revenue(_fact(spark, base_dir))


def daily_revenue_gap_filled(spark, base_dir):
    """Revenue and lines for every calendar day from the first to the last sale."""
    return revenue.daily_revenue_gap_filled(_fact(spark, base_dir))


def revenue_moving_average_7d(spark, base_dir):
    """Seven-day moving average of gap-filled daily revenue."""
    return revenue.revenue_moving_average_7d(_fact(spark, base_dir))


def revenue_trend_line(spark, base_dir):
    """Least-squares line through monthly revenue: slope, intercept and r2."""
    return revenue.revenue_trend_line(_fact(spark, base_dir))


def monthly_revenue_forecast(spark, base_dir):
    """Seasonal forecast of the next twelve months, with the fitted history."""
    return revenue.monthly_revenue_forecast(_fact(spark, base_dir))


def revenue_by_state(spark, base_dir):
    """Revenue, distinct orders and customers per customer state."""
    return revenue.revenue_by_state(_fact(spark, base_dir), ShopTables(spark, base_dir).customers)


def revenue_by_region(spark, base_dir):
    """Revenue, distinct orders and customers per sales region, the level above states."""
    t = ShopTables(spark, base_dir)
    return revenue.revenue_by_region(_fact(spark, base_dir), t.customers, t.state_regions)


# --- customers ---------------------------------------------------------------

def loyal_customers(spark, base_dir):
    """Customers by number of order lines, most first, with their revenue."""
    return customers.loyal_customers(_fact(spark, base_dir))


def customer_order_value(spark, base_dir):
    """Per customer: distinct orders, lines, revenue, revenue per order, first and last date."""
    return customers.customer_order_value(_fact(spark, base_dir))


def top_customers_by_revenue(spark, base_dir):
    """The customers whose revenue ranks in the top ten, ties kept."""
    return customers.top_customers_by_revenue(_fact(spark, base_dir))


def customer_rfm(spark, base_dir):
    """Recency, frequency and monetary value per customer with 1-5 scores."""
    return customers.customer_rfm(_fact(spark, base_dir))


def cohort_retention(spark, base_dir):
    """Share of each first-purchase month's customers buying in each later month."""
    return customers.cohort_retention(_fact(spark, base_dir))


def new_vs_returning_customers(spark, base_dir):
    """Per month, buying customers split into first-time and returning."""
    return customers.new_vs_returning_customers(_fact(spark, base_dir))


def customer_purchase_gaps(spark, base_dir):
    """Mean and longest days between consecutive orders of repeat buyers."""
    return customers.customer_purchase_gaps(_fact(spark, base_dir))


# --- products ----------------------------------------------------------------

def least_sold_products(spark, base_dir):
    """Sold products by revenue, lowest first."""
    return products.least_sold_products(summaries.product_summary_of_tables(*_sales_tables(spark, base_dir)))


def top_products_per_category(spark, base_dir):
    """The three highest-revenue products of each category, ties kept."""
    return products.top_products_per_category(summaries.product_summary_of_tables(*_sales_tables(spark, base_dir)))


def cancel_rate_by_product(spark, base_dir):
    """Share of each product's lines in cancelled or returned orders, and revenue lost."""
    return products.cancel_rate_by_product(*_sales_tables(spark, base_dir))


def unsold_products(spark, base_dir):
    """Products on no order line, with their category."""
    t = ShopTables(spark, base_dir)
    return products.unsold_products(t.products, t.order_items, t.categories)


def category_coverage(spark, base_dir):
    """Per category: department, products and sold products."""
    t = ShopTables(spark, base_dir)
    return products.category_coverage(t.categories, t.departments, t.products, t.order_items)


def repeat_purchase_rate_by_category(spark, base_dir):
    """Share of each category's buyers who buy from it again within 90 days."""
    return products.repeat_purchase_rate_by_category(_fact(spark, base_dir))


def category_pair_affinity(spark, base_dir):
    """Rules 'bought from category A, also from category B' with support, confidence and lift."""
    return baskets.pair_association_rules(_fact(spark, base_dir), item_col="CategoryID")


def approx_top_products(spark, base_dir):
    """Products holding at least one percent of all order lines."""
    return products.approx_top_products(*_sales_tables(spark, base_dir))


# --- orders ------------------------------------------------------------------

def peak_hours(spark, base_dir):
    """Order lines per hour of day, busiest first."""
    return orders.peak_hours(_fact(spark, base_dir))


def canceled_or_returned(spark, base_dir):
    """Every line of cancelled or returned orders, with description, list price and status."""
    return orders.canceled_or_returned(_fact(spark, base_dir))


def basket_size_distribution(spark, base_dir):
    """Orders per (lines, distinct products) basket shape."""
    return orders.basket_size_distribution(_fact(spark, base_dir))


def order_value_distribution(spark, base_dir):
    """Orders and revenue per order-value band."""
    return orders.order_value_distribution(_fact(spark, base_dir))


def hourly_weekday_heatmap(spark, base_dir):
    """Lines, orders and revenue per ISO weekday and hour."""
    return orders.hourly_weekday_heatmap(_fact(spark, base_dir))


def status_mix_by_month(spark, base_dir):
    """Orders and share of the month per normalised status."""
    return orders.status_mix_by_month(ShopTables(spark, base_dir).order_headers)


def approx_distinct_customers_by_month(spark, base_dir):
    """Estimated distinct buying customers per month (HyperLogLog)."""
    return orders.approx_distinct_customers_by_month(_fact(spark, base_dir))


def approx_order_value_quantiles(spark, base_dir):
    """Approximate median, 90th and 99th percentile of order value per month."""
    return orders.approx_order_value_quantiles(_fact(spark, base_dir))


def late_loaded_orders(spark, base_dir):
    """Orders loaded more than a day after they were placed, with the delay."""
    return orders.late_loaded_orders(ShopTables(spark, base_dir).order_headers)


def empty_orders(spark, base_dir):
    """Orders that no order line references."""
    t = ShopTables(spark, base_dir)
    return orders.empty_orders(t.order_headers, t.order_items)


def current_order_status(spark, base_dir):
    """Latest status of every order, written as the current-status table (replacing the previous one)."""
    t = ShopTables(spark, base_dir)
    out = _kept(spark, base_dir, "current_order_status", "order_headers")
    orders.current_order_status(t.order_headers, t.order_status_log).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def order_backlog_by_day(spark, base_dir):
    """Orders still open at the end of each day, per status."""
    t = ShopTables(spark, base_dir)
    return timelines.order_backlog_by_day(t.order_headers, t.order_status_log)


def order_resolution_time(spark, base_dir):
    """Hours from placing an order to its final status, per month and status."""
    t = ShopTables(spark, base_dir)
    return timelines.order_resolution_time(t.order_headers, t.order_status_log)


def cancel_return_reasons(spark, base_dir):
    """Changes and orders per cancelled/returned status and normalised reason."""
    return orders.cancel_return_reasons(ShopTables(spark, base_dir).order_status_log)


def price_deviation_lines(spark, base_dir):
    """Lines sold at a unit price off the list price, with the relative deviation."""
    return orders.price_deviation_lines(_fact(spark, base_dir))


def subtotal_mismatch_lines(spark, base_dir):
    """Lines whose subtotal differs from quantity x unit price by more than a cent."""
    return orders.subtotal_mismatch_lines(_fact(spark, base_dir))


# --- data quality ------------------------------------------------------------

def _write_checked(spark, base_dir: str, name: str, checked: DataFrame, key: str) -> DataFrame:
    out = _kept(spark, base_dir, f"{name}_checked", name)
    quality.write_checked(checked, key, out)
    return spark.read.parquet(f"{out}/violations")


def validate_order_headers(spark, base_dir):
    """Broken order rules per order; writes violations, quarantined and clean orders."""
    t = ShopTables(spark, base_dir)
    return _write_checked(spark, base_dir, "order_headers",
                          quality.check_order_headers(t.order_headers, t.customers), "order_id")


def validate_order_items(spark, base_dir):
    """Broken line rules per order line; writes violations, quarantined and clean lines."""
    t = ShopTables(spark, base_dir)
    return _write_checked(spark, base_dir, "order_items",
                          quality.check_order_items(t.order_items, t.order_headers, t.products), "order_item_id")


def validate_products(spark, base_dir):
    """Broken product rules; writes violations, quarantined and clean products."""
    t = ShopTables(spark, base_dir)
    return _write_checked(spark, base_dir, "products", quality.check_products(t.products, t.categories), "product_id")


def _stored(spark, base_dir) -> dict[str, DataFrame]:
    t = ShopTables(spark, base_dir)
    return {name: getattr(t, name) for name in SHOP_TABLES}


def data_quality_report(spark, base_dir):
    """Rows, NULLs and distinct values of every column of the stored tables."""
    return quality.data_quality_report(_stored(spark, base_dir))


def duplicate_rows_report(spark, base_dir):
    """Rows, distinct rows, distinct keys and extra copies per stored table."""
    return quality.duplicate_rows_report(_stored(spark, base_dir))


def orphan_order_items(spark, base_dir):
    """Order lines the sales fact drops, with the cause."""
    t = ShopTables(spark, base_dir)
    return quality.orphan_order_items(t.order_headers, t.order_items, t.products, t.categories)


# --- baskets -----------------------------------------------------------------

def product_pair_counts(spark, base_dir):
    """Distinct orders containing both products, for every co-purchased pair."""
    return baskets.product_pair_counts(_fact(spark, base_dir))


def top_product_pairs(spark, base_dir):
    """Pairs whose co-purchase count ranks in the top ten, ties kept."""
    return baskets.top_product_pairs(_fact(spark, base_dir))


def pair_quantity_correlation(spark, base_dir):
    """Pairs whose quantities on lines of shared orders correlate above 0.5."""
    return baskets.pair_quantity_correlation(_fact(spark, base_dir))


def pair_quantity_correlation_min_support(spark, base_dir):
    """As pair_quantity_correlation, for pairs with at least ten points."""
    return baskets.pair_quantity_correlation_min_support(_fact(spark, base_dir))


def pair_association_rules(spark, base_dir):
    """Rules 'bought A, also bought B' with support, confidence and lift."""
    return baskets.pair_association_rules(_fact(spark, base_dir))


# --- landing, merging and exporting -----------------------------------------

def _landed(spark, base_dir) -> DataFrame:
    return ShopTables(spark, base_dir).landed_lines


def land_orders_csv(spark, base_dir):
    """Landed order lines parsed and quarantined; writes and returns the typed orders."""
    return landing.land_feed(spark, _landed(spark, base_dir), landing.ORDERS,
                             _kept(spark, base_dir, "landed-orders", "landed_lines"))


def land_order_items_csv(spark, base_dir):
    """Landed order-line lines parsed and quarantined; writes and returns typed lines."""
    return landing.land_feed(spark, _landed(spark, base_dir), landing.ORDER_ITEMS,
                             _kept(spark, base_dir, "landed-order-items", "landed_lines"))


def land_products_csv(spark, base_dir):
    """Landed product lines (quoted fields) parsed and quarantined; writes and returns products."""
    return landing.land_feed(spark, _landed(spark, base_dir), landing.PRODUCTS,
                             _kept(spark, base_dir, "landed-products", "landed_lines"))


def land_categories_csv(spark, base_dir):
    """Landed category lines parsed and quarantined; writes and returns categories."""
    return landing.land_feed(spark, _landed(spark, base_dir), landing.CATEGORIES,
                             _kept(spark, base_dir, "landed-categories", "landed_lines"))


def load_product_catalog_inferred(spark, base_dir):
    """The second catalogue with header names and inferred types."""
    typed, bad = catalog.load_product_catalog(_landed(spark, base_dir))
    out = _kept(spark, base_dir, "product-catalog", "landed_lines")
    typed.write.mode("overwrite").parquet(f"{out}/typed")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed")


def source_manifest(spark, base_dir):
    """Every landed file with its feed, line count and arrival times."""
    return landing.source_manifest(_landed(spark, base_dir))


def _seed_once(spark: SparkSession, rows: DataFrame, table_dir: str, key: str) -> None:
    """Fill a range table with one row for each ``key``, unless an earlier run finished doing so.

    A half-written one is filled again.
    """
    seeded = f"{table_dir.rstrip('/')}_seeded"
    if not snapshots.is_complete(spark, seeded):
        ranged.write_ranges_once(rows, table_dir, key)
        spark.createDataFrame([(table_dir,)], "path string").write.mode("overwrite").parquet(seeded)


def merge_landed_orders_into(spark: SparkSession, table_dir: str, landed_lines: DataFrame,
                             initial: DataFrame | None = None) -> DataFrame:
    """Upsert the valid landed orders into the range-partitioned orders table at
    ``table_dir`` (created from ``initial`` when missing) and return the table."""
    if initial is not None:
        _seed_once(spark, merge.order_rows(initial), table_dir, "order_id")
    landed = landing.latest_records(landing.ORDERS.parsed(landed_lines), landing.ORDERS, keep_arrival=True)
    ranged.upsert_ranges(spark, table_dir, merge.landed_orders_for_table(landed), "order_id", merge.ORDER_COLUMNS,
                         merge.upsert_orders)
    return ranged.read_ranged(spark, table_dir, merge.ORDER_COLUMNS)


def merge_landed_order_items_into(spark: SparkSession, table_dir: str, landed_lines: DataFrame,
                                  initial: DataFrame | None = None) -> DataFrame:
    """Upsert the valid landed order lines into the range-partitioned lines table at ``table_dir``."""
    if initial is not None:
        _seed_once(spark, initial.select(*merge.ORDER_ITEM_COLUMNS), table_dir, "order_item_id")
    landed = landing.latest_records(landing.ORDER_ITEMS.parsed(landed_lines), landing.ORDER_ITEMS)
    ranged.upsert_ranges(spark, table_dir, landed, "order_item_id", merge.ORDER_ITEM_COLUMNS, merge.upsert_order_items)
    return ranged.read_ranged(spark, table_dir, merge.ORDER_ITEM_COLUMNS)


def merge_landed_orders(spark, base_dir):
    """Valid landed orders upserted into a range-partitioned orders table."""
    t = ShopTables(spark, base_dir)
    fit_shuffles(t.order_headers)
    return merge_landed_orders_into(spark, _kept(spark, base_dir, "orders-table", "order_headers"), t.landed_lines,
                                    t.order_headers)


def merge_landed_order_items(spark, base_dir):
    """Valid landed order lines upserted into a range-partitioned lines table."""
    t = ShopTables(spark, base_dir)
    fit_shuffles(t.order_items)
    return merge_landed_order_items_into(spark, _kept(spark, base_dir, "order-items-table", "order_items"),
                                         t.landed_lines, t.order_items)


def _drop_id(drop_lines: DataFrame) -> str:
    """A content id of a landed drop: the same lines always give the same id."""
    row = drop_lines.agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.xxhash64("file_name", "line_no", "line").cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}_{row['h']}" if row["h"] is not None else "empty"


def apply_drop_to_customer_summary(spark: SparkSession, orders_dir: str, items_dir: str, state_dir: str,
                                   drop_lines: DataFrame, products_df: DataFrame,
                                   categories_df: DataFrame) -> DataFrame:
    """Merge one landed drop into the order tables and fold it into the stored
    customer summary state; returns the current summary.

    Every table is range-partitioned, and only the ranges the drop touches are
    rewritten.  The drop is identified by its content and applied in steps
    that can each be repeated:

    1. the rows of the orders it touches are saved before the tables change;
    2. orders and lines are upserted;
    3. the new content of the touched state ranges is staged in full;
    4. the staged ranges replace the stored ones, and the drop is marked done.

    A stopped run resumes at its step on the next call; a drop already done is
    skipped.
    """
    drop = _drop_id(drop_lines)
    pending = f"{state_dir.rstrip('/')}_drops/drop={drop}"
    staged = f"{pending}/state_ranges"
    if not snapshots.is_complete(spark, f"{pending}/done"):
        if not snapshots.is_complete(spark, staged):
            # Each is read several times below.
            landed_orders = cut_lineage(merge.landed_orders_for_table(
                landing.latest_records(landing.ORDERS.parsed(drop_lines), landing.ORDERS, keep_arrival=True)))
            landed_items = cut_lineage(landing.latest_records(landing.ORDER_ITEMS.parsed(drop_lines), landing.ORDER_ITEMS))
            # A landed line can move to another order; the order that it leaves changes too.
            # The list is saved before the tables change, so a resumed run uses the same one.
            if not snapshots.is_complete(spark, f"{pending}/touched"):
                left = rows_with_keys(ranged.read_ranged(spark, items_dir, merge.ORDER_ITEM_COLUMNS),
                                      landed_items.select("order_item_id").distinct(), "order_item_id")
                (landed_orders.select("order_id").unionByName(landed_items.select("order_id"))
                 .unionByName(left.select("order_id")).distinct().write.mode("overwrite").parquet(f"{pending}/touched"))
            touched = spark.read.parquet(f"{pending}/touched")
            saved = f"{pending}/old_orders", f"{pending}/old_items"
            if not snapshots.is_complete(spark, f"{pending}/before"):
                stored = (ranged.read_ranged(spark, orders_dir, merge.ORDER_COLUMNS),
                          ranged.read_ranged(spark, items_dir, merge.ORDER_ITEM_COLUMNS))
                for rows, path in zip(stored, saved):
                    rows_with_keys(rows, touched, "order_id").write.mode("overwrite").parquet(path)
                incremental.removed_rows(*map(spark.read.parquet, saved), touched, products_df, categories_df) \
                    .write.mode("overwrite").parquet(f"{pending}/before")
            before = spark.read.parquet(f"{pending}/before")
            old_orders, old_items = map(spark.read.parquet, saved)
            ranged.upsert_ranges(spark, orders_dir, landed_orders, "order_id", merge.ORDER_COLUMNS, merge.upsert_orders)
            ranged.upsert_ranges(spark, items_dir, landed_items, "order_item_id", merge.ORDER_ITEM_COLUMNS,
                                 merge.upsert_order_items)
            new_orders = ranged.read_ranged(spark, orders_dir, merge.ORDER_COLUMNS)
            new_items = ranged.read_ranged(spark, items_dir, merge.ORDER_ITEM_COLUMNS)
            state = ranged.read_ranged(spark, state_dir, incremental.STATE_COLUMNS)
            # Stored first: in one stage with the joins of the fact, these would add to the memory of its tasks.
            changed = (cut_lineage(merge.upsert_orders(old_orders, landed_orders)),
                       cut_lineage(merge.upsert_order_items(old_items, landed_items)))
            updated = cut_lineage(incremental.fold_affected(state, before, *changed, touched, products_df, categories_df,
                                                            history=(new_orders, new_items)))
            ranges = ranged.touched_ranges(updated, "CustomerID", ranged.DEFAULT_WIDTH)
            with_null = updated.where(F.col("CustomerID").isNull()).limit(1).count() > 0
            current = ranged.rows_in_ranges(spark, state_dir, incremental.STATE_COLUMNS, ranges, with_null)
            incremental.state_ranges_after(current, updated).write.mode("overwrite").parquet(staged)
        ranged.write_ranges(spark.read.parquet(staged), state_dir, "CustomerID")
        spark.createDataFrame([(drop,)], "drop_id string").write.mode("overwrite").parquet(f"{pending}/done")
    return incremental.present_summary(ranged.read_ranged(spark, state_dir, incremental.STATE_COLUMNS))


def start_customer_summary(spark: SparkSession, root: str, orders_df: DataFrame, items_df: DataFrame,
                           products_df: DataFrame, categories_df: DataFrame) -> tuple[str, str, str]:
    """Store the order tables and the summary state computed from scratch under ``root``, unless an earlier run did."""
    orders_dir, items_dir, state_dir = f"{root}/orders", f"{root}/order_items", f"{root}/customer_state"
    if snapshots.is_complete(spark, f"{root}/started"):
        return orders_dir, items_dir, state_dir
    ranged.write_ranges_once(merge.order_rows(orders_df), orders_dir, "order_id")
    ranged.write_ranges_once(items_df.select(*merge.ORDER_ITEM_COLUMNS), items_dir, "order_item_id")
    fact = joins.sales_fact(ranged.read_ranged(spark, orders_dir, merge.ORDER_COLUMNS),
                            ranged.read_ranged(spark, items_dir, merge.ORDER_ITEM_COLUMNS), products_df, categories_df)
    ranged.write_ranges(incremental.summary_state(fact), state_dir, "CustomerID")
    spark.createDataFrame([(root,)], "path string").write.mode("overwrite").parquet(f"{root}/started")
    return orders_dir, items_dir, state_dir


def incremental_customer_summary(spark, base_dir):
    """Customer summary kept current by folding the landed drop into stored state."""
    t = ShopTables(spark, base_dir)
    fit_shuffles(t.order_items)
    orders_dir, items_dir, state_dir = start_customer_summary(
        spark, _kept(spark, base_dir, "customer-summary", "order_headers"), t.order_headers, t.order_items, t.products,
        t.categories)
    return apply_drop_to_customer_summary(spark, orders_dir, items_dir, state_dir, t.landed_lines, t.products,
                                          t.categories)


def export_sales_fact_partitioned(spark, base_dir):
    """The fact written as Parquet partitioned by year and month, read back."""
    fact = _fact(spark, base_dir)
    out = _kept(spark, base_dir, "sales-fact-export", "order_items")
    export.write_partitioned(fact, out)
    return export.read_partitioned(spark, out, fact.schema)


def nightly_sales_load(spark, base_dir):
    """All landed files merged into the kept tables, and the sales fact and views rebuilt, in one commit."""
    return nightly.nightly_load(spark, _kept(spark, base_dir, "nightly", "order_headers"), *_sales_tables(spark, base_dir),
                                _landed(spark, base_dir))


def sales_report(spark, base_dir):
    """The nine sales analyses written as tables from one state of the shop, with their row counts."""
    return nightly.write_sales_report(_fact(spark, base_dir), _kept(spark, base_dir, "sales-report", "order_headers"))


def preview_rows(spark, base_dir, n: int = 20):
    """The first ``n`` rows of the order headers, in no set order, for a visual check."""
    return ShopTables(spark, base_dir).order_headers.limit(n)


# --- streaming ---------------------------------------------------------------

def _stream_source(base_dir: str, name: str) -> str:
    """Stream path for a stored table: its file or folder (a glob, as file streams need one)."""
    return f"{table_path(base_dir, name)}*"


def _run_feed_stream(spark, base_dir, layout, name):
    root = _kept(spark, base_dir, name, "landed_lines")
    lines = landed.read_landed_stream(spark, _stream_source(base_dir, "landed_lines"))
    landed.start_feed_ingest(lines, layout, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return landed.ingested_table(spark, layout, f"{root}/sink")


def stream_landed_orders_ingest(spark, base_dir):
    """Landed orders ingested as a stream; returns the resulting orders table."""
    return _run_feed_stream(spark, base_dir, landing.ORDERS, "stream-landed-orders")


def stream_landed_items_ingest(spark, base_dir):
    """Landed order lines ingested as a stream; returns the resulting lines table."""
    return _run_feed_stream(spark, base_dir, landing.ORDER_ITEMS, "stream-landed-order-items")


def stream_landed_daily_revenue(spark, base_dir):
    """Revenue per order date kept current as order and line files stream in."""
    root = _kept(spark, base_dir, "stream-landed-daily-revenue", "landed_lines")
    lines = landed.read_landed_stream(spark, _stream_source(base_dir, "landed_lines"))
    landed.start_daily_revenue(lines, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return landed.streamed_daily_revenue(spark, f"{root}/sink")


def stream_current_status(spark, base_dir):
    """Each order's latest status maintained from the streamed status log."""
    root = _kept(spark, base_dir, "stream-current-status", "order_status_log")
    log = status.read_stream(spark, _stream_source(base_dir, "order_status_log"), status.STATUS_LOG_SCHEMA)
    status.start_current_status(log, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return status.current_status_table(spark, f"{root}/out")


def stream_status_changes_per_hour(spark, base_dir):
    """Status changes and orders per hour and status from the streamed log."""
    root = _kept(spark, base_dir, "stream-status-changes", "order_status_log")
    log = status.read_stream(spark, _stream_source(base_dir, "order_status_log"), status.STATUS_LOG_SCHEMA)
    status.start_status_changes_per_hour(log, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return status.status_changes_per_hour_table(spark, f"{root}/out")


def stream_hourly_orders_watermarked(spark, base_dir):
    """Hourly order counts closed by a two-hour watermark."""
    root = _kept(spark, base_dir, "stream-hourly-orders", "order_headers")
    orders_stream = status.read_stream(spark, _stream_source(base_dir, "order_headers"),
                                       status.ORDER_HEADERS_SCHEMA)
    status.start_hourly_orders_watermarked(orders_stream, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return status.hourly_orders_table(spark, f"{root}/out")


def frequent_itemsets(spark, base_dir):
    """Product sets in at least 0.1% of orders (and two), of any size."""
    return itemsets.frequent_itemsets(_fact(spark, base_dir))


def product_copurchase_components(spark, base_dir):
    """Each sold product's co-purchase cluster and its size."""
    return graph.product_copurchase_components(_fact(spark, base_dir))


# --- margins, discounts and accounts ----------------------------------------

def basket_margin_by_category(spark, base_dir):
    """Revenue less the cost of the goods, per category."""
    return margins.basket_margin_by_category(*_sales_tables(spark, base_dir), ShopTables(spark, base_dir).product_costs)


def discounts_by_category(spark, base_dir):
    """Revenue given away per category, by lower prices and by discounts on lines."""
    return margins.discounts_by_category(*_sales_tables(spark, base_dir))


def monthly_profit_statement(spark, base_dir):
    """From gross revenue to profit, per month."""
    t = ShopTables(spark, base_dir)
    return margins.monthly_profit_statement(*_sales_tables(spark, base_dir), t.order_status_log, t.product_costs)


def product_abc_classes(spark, base_dir):
    """All products sorted into A, B and C by their share of revenue."""
    return products.product_abc_classes(*_sales_tables(spark, base_dir))


def lost_order_rate_by_checkout(spark, base_dir):
    """Share of orders cancelled or returned, per payment method and promised delivery days."""
    t = ShopTables(spark, base_dir)
    return orders.lost_order_rate_by_checkout(t.order_headers, t.order_status_log, t.order_checkouts)


def duplicate_customer_accounts(spark, base_dir):
    """Accounts that share an e-mail address, each with the one to keep."""
    return customers.duplicate_customer_accounts(ShopTables(spark, base_dir).customers)


# --- models ------------------------------------------------------------------

def customer_segments(spark, base_dir):
    """Customers clustered by recency, frequency and spend."""
    return models.customer_segments(_fact(spark, base_dir))


def cancellation_risk_model(spark, base_dir):
    """Lost-sale risk of every order from a logistic regression, with held-out AUC."""
    t = ShopTables(spark, base_dir)
    return models.cancellation_risk_model(_fact(spark, base_dir), t.order_headers, t.order_status_log, t.customers)


def product_recommendations(spark, base_dir):
    """Five products for each customer that they have not bought, by what is bought together."""
    return recommendations.product_recommendations(_fact(spark, base_dir))


def product_demand_forecast(spark, base_dir):
    """Units each product will sell in each of the next eight weeks, with the errors of a test on the last eight."""
    return demand.product_demand_forecast(*_sales_tables(spark, base_dir))


def runnable() -> dict:
    """Every job of this module callable as ``job(spark, tables_dir)``, by name."""
    import inspect
    out = {}
    for name, fn in sorted(globals().items()):
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != __name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if [p.name for p in params[:2]] == ["spark", "base_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]):
            out[name] = fn
    return out
