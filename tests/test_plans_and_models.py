"""Physical-plan properties that keep the jobs scalable, approximation bounds,
and the models on made-up data with a known answer."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tillwise import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.sales_fact, jobs.customer_summary, jobs.revenue_by_month, jobs.product_pair_counts,
    jobs.pair_quantity_correlation, jobs.customer_rfm, jobs.canceled_or_returned, jobs.revenue_by_state,
    jobs.validate_order_items, jobs.orphan_order_items,
])
def test_no_cartesian_products_or_python_rows(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.revenue_by_month(spark, small_dir))
    items_scan = [line for line in plan.splitlines() if "order_items" in line and "ReadSchema" in line][0]
    assert "quantity" not in items_scan and "subtotal" in items_scan
    headers_scan = [line for line in plan.splitlines() if "order_headers" in line and "ReadSchema" in line][0]
    assert "loaded_at" not in headers_scan and "order_status" not in headers_scan


def test_top_k_is_limited_before_the_global_ranking(spark, small_dir):
    assert "WindowGroupLimit" in plan_text(jobs.top_product_pairs(spark, small_dir))
    assert "WindowGroupLimit" in plan_text(jobs.top_customers_by_revenue(spark, small_dir))


def test_lines_are_shuffled_once_for_deduplication_and_the_order_join(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(jobs.order_lines(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan
    # one exchange per input table: lines on order_id, headers on order_id
    assert plan.count("Exchange hashpartitioning") == 2


def test_approximate_counts_within_bounds(spark, medium_dir):
    fact = jobs._fact(spark, medium_dir)
    exact = {(r.Year, r.Month): r.n for r in fact.groupBy(F.year("OrderDate").alias("Year"),
                                                          F.month("OrderDate").alias("Month"))
             .agg(F.count_distinct("CustomerID").alias("n")).collect()}
    approx = {(r.Year, r.Month): r.customers for r in jobs.approx_distinct_customers_by_month(spark, medium_dir)
              .collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_heavy_hitters_within_bounds(spark, medium_dir):
    fact = jobs._fact(spark, medium_dir)
    total = fact.count()
    true = {r.ProductID: r["count"] for r in fact.groupBy("ProductID").count().collect()}
    got = {r.ProductID: r.lines for r in jobs.approx_top_products(spark, medium_dir).collect()}
    assert {p for p, c in true.items() if c >= 0.01 * total} <= set(got)
    assert all(true[p] >= 0.009 * total and abs(c - true[p]) <= 0.001 * total for p, c in got.items())


def test_order_value_quantiles_within_rank_bounds(spark, medium_dir):
    fact = jobs._fact(spark, medium_dir)
    values = (fact.where(F.col("OrderDate").isNotNull()).groupBy("OrderID")
              .agg(F.min("OrderDate").alias("d"), F.sum("Subtotal").alias("v")).where(F.col("v").isNotNull())
              .select(F.year("d").alias("y"), F.month("d").alias("m"), "v").collect())
    by_month = {}
    for r in values:
        by_month.setdefault((r.y, r.m), []).append(round(r.v, 2))
    for r in jobs.approx_order_value_quantiles(spark, medium_dir).collect():
        vs = by_month[(r.Year, r.Month)]
        assert r.orders == len(vs)
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(p - v) < 1e-6 for v in vs)
            assert sum(v <= p + 1e-9 for v in vs) >= (q - 0.01) * len(vs)
            assert sum(v < p - 1e-9 for v in vs) <= (q + 0.01) * len(vs)


def made_up_fact(spark, rows):
    schema = ("OrderID bigint, OrderDate date, CustomerID bigint, OrderStatus string, ProductID bigint, "
              "Quantity double, Subtotal double, ProductPrice double, OrderTs timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def monthly_fact(spark, revenue_by_month):
    """Made-up fact rows: one line per month with the given revenue."""
    rows = []
    for i, (year, month, rev) in enumerate(revenue_by_month):
        d = dt.date(year, month, 15)
        rows.append((i, d, 1, "COMPLETE", 1, 1.0, rev, rev, dt.datetime.combine(d, dt.time(12))))
    return made_up_fact(spark, rows)


def test_forecast_continues_a_straight_line(spark):
    from tillwise.plans import revenue
    months = [(2023 + (m // 12), m % 12 + 1, 1000.0 + 50.0 * m) for m in range(24)]
    out = revenue.monthly_revenue_forecast(monthly_fact(spark, months), horizon=3).collect()
    future = sorted((r.Year, r.Month, r.forecast) for r in out if r.kind == "forecast")
    assert [(y, m) for y, m, _ in future] == [(2025, 1), (2025, 2), (2025, 3)]
    for step, (_, _, value) in enumerate(future):
        assert value == pytest.approx(1000.0 + 50.0 * (24 + step), rel=1e-9)


def test_forecast_repeats_a_flat_seasonal_pattern(spark):
    from tillwise.plans import revenue
    pattern = [0.8, 0.9, 1.0, 1.0, 1.0, 1.1, 1.0, 0.9, 1.0, 1.0, 1.1, 1.2]
    months = [(2022 + (m // 12), m % 12 + 1, 1000.0 * pattern[m % 12]) for m in range(36)]
    out = revenue.monthly_revenue_forecast(monthly_fact(spark, months), horizon=12).collect()
    future = {(r.Year, r.Month): r.forecast for r in out if r.kind == "forecast"}
    assert len(future) == 12
    for (year, month), value in future.items():
        assert year == 2025 and value == pytest.approx(1000.0 * pattern[month - 1], rel=0.02)
