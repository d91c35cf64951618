"""Laws that tie the reports together, and results that must not depend on partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from tillwise import jobs


@pytest.fixture(scope="module")
def fact_total(spark, medium_dir):
    return math.fsum(r[0] for r in jobs._fact(spark, medium_dir).select("Subtotal").collect() if r[0] is not None)


@pytest.mark.parametrize("job,col", [
    (jobs.customer_summary, "TotalRevenue"), (jobs.product_summary, "TotalRevenue"),
    (jobs.revenue_by_month, "TotalRevenue"), (jobs.daily_revenue, "Revenue"),
    (jobs.monthly_revenue_trend, "Revenue"), (jobs.revenue_by_category, "TotalRevenue"),
    (jobs.revenue_by_department, "TotalRevenue"), (jobs.revenue_by_state, "TotalRevenue"),
    (jobs.customer_order_value, "TotalRevenue"),
])
def test_revenue_totals_agree(spark, medium_dir, fact_total, job, col):
    total = math.fsum(r[0] for r in job(spark, medium_dir).select(col).collect() if r[0] is not None)
    assert total == pytest.approx(fact_total, rel=1e-12)


def test_rollup_levels_each_sum_to_the_grand_total(spark, medium_dir, fact_total):
    rows = jobs.revenue_rollup_month_category(spark, medium_dir).collect()
    for level in ("category", "month", "year", "total"):
        assert math.fsum(r.Revenue for r in rows if r.level == level) == pytest.approx(fact_total, rel=1e-12)


def test_loyal_customers_project_the_customer_summary(spark, medium_dir):
    loyal = {r.CustomerID: (r.TotalOrders, r.TotalRevenue) for r in jobs.loyal_customers(spark, medium_dir).collect()}
    summary = {r.CustomerID: (r.TotalOrders, r.TotalRevenue) for r in jobs.customer_summary(spark, medium_dir).collect()}
    assert loyal == summary


def test_fact_and_orphans_cover_all_lines(spark, medium_dir):
    fact = jobs._fact(spark, medium_dir).select("OrderItemID")
    orphans = jobs.orphan_order_items(spark, medium_dir).select(F.col("order_item_id").alias("OrderItemID"))
    items = spark.read.parquet(f"{medium_dir}/order_items.parquet").select("order_item_id").distinct()
    assert fact.count() + orphans.count() == items.count()
    assert fact.join(orphans, "OrderItemID").count() == 0


def test_basket_sizes_add_up_to_the_fact(spark, medium_dir):
    rows = jobs.basket_size_distribution(spark, medium_dir).collect()
    assert sum(r.lines * r.orders for r in rows) == jobs._fact(spark, medium_dir).count()


def test_shares_and_retention(spark, medium_dir):
    by_month = {}
    for r in jobs.status_mix_by_month(spark, medium_dir).collect():
        by_month[(r.Year, r.Month)] = by_month.get((r.Year, r.Month), 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in by_month.values())
    first = jobs.cohort_retention(spark, medium_dir).where("months_since = 0").collect()
    assert first and all(r.retention == 1.0 for r in first)


@pytest.mark.parametrize("job", [jobs.revenue_by_category, jobs.customer_rfm, jobs.customer_summary,
                                 jobs.pair_quantity_correlation, jobs.revenue_moving_average_7d])
def test_results_do_not_depend_on_partitioning(spark, small_dir, job):
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append(sorted((tuple(r) for r in job(spark, small_dir).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]   # exact equality: money sums are exact decimals
