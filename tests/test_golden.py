"""Hand-derived expectations on the edge-case shop (see tests/shop_fixture.py)."""

import datetime as dt

import pytest

from tillwise import jobs
from tillwise.sources import catalog
from tillwise.sources.stored import ShopTables

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fact_keeps_lines_with_known_order_product_and_category(spark, shop_dir):
    fact = jobs.sales_fact(spark, shop_dir)
    assert sorted(r.OrderItemID for r in fact.collect()) == [10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 23, 24]
    row = fact.where("OrderItemID = 12").first()
    assert (row.Year, row.Month, row.OrderDate, row.Name, row.DepartmentID) == ("2024", "01", D(2024, 1, 5), "Swim", 1)
    undated = fact.where("OrderItemID = 17").first()
    assert (undated.Year, undated.Month, undated.OrderDate) == (None, None, None)


def test_customer_summary_counts_lines_and_averages_unit_prices(spark, shop_dir):
    got = {r.CustomerID: r for r in jobs.customer_summary(spark, shop_dir).collect()}
    assert set(got) == {100, 200, 999, None}
    assert (got[100].TotalOrders, got[100].TotalRevenue, got[100].AvgOrderValue) == (4, 363.0, 86.25)
    assert (got[200].TotalOrders, got[200].TotalRevenue, got[200].AvgOrderValue) == (4, 90.0, 15.0)
    assert got[200].LastOrderDate == D(2024, 2, 29)
    assert (got[None].TotalOrders, got[None].TotalRevenue) == (1, -300.0)
    assert got[999].TotalRevenue == 621.06


def test_product_summary_uses_category_name_and_list_price(spark, shop_dir):
    got = {r.ProductID: r for r in jobs.product_summary(spark, shop_dir).collect()}
    assert set(got) == {1, 2, 3, 4}
    p1 = got[1]
    assert (p1.Name, p1.TotalOrders, p1.TotalQuantity, p1.TotalRevenue, p1.AvgPrice) == ("Swim", 5, 8.0, 158.01, 20.0)
    assert got[2].TotalQuantity == 3.0 and got[2].AvgQuantityOrder == 1.5


def test_canceled_or_returned_matches_padded_and_lower_case_status(spark, shop_dir):
    got = rows(jobs.canceled_or_returned(spark, shop_dir), "OrderID", "Descriptione", "OrderStatus")
    assert got == [(2, "Board", "CANCELED"), (2, "Goggles", "CANCELED"), (3, 'Cap, "pro"', "RETURNED"),
                   (3, "Goggles", "RETURNED"), (3, "Goggles", "RETURNED")]


def test_peak_hours_use_the_order_time(spark, shop_dir):
    got = jobs.peak_hours(spark, shop_dir).collect()
    assert {(r.hour, r.TotalOrders) for r in got} == {(0, 3), (8, 3), (9, 2), (17, 2), (12, 1), (None, 1)}
    counts = [r.TotalOrders for r in got]
    assert counts == sorted(counts, reverse=True)


def test_monthly_trend_sorted_month_first(spark, shop_dir):
    got = [(r.Year, r.Month) for r in jobs.monthly_revenue_trend(spark, shop_dir).collect()]
    assert got == [(None, None), (2024, 1), (2024, 2), (2023, 3), (2024, 3)]


def test_subtotal_mismatch_ignores_exactly_one_cent(spark, shop_dir):
    assert rows(jobs.subtotal_mismatch_lines(spark, shop_dir), "OrderItemID") == [(12,), (24,)]


def test_current_status_takes_latest_change_and_breaks_ties_by_id(spark, shop_dir):
    got = {r.order_id: r for r in jobs.current_order_status(spark, shop_dir).collect()}
    assert (got[2].status, got[2].reason, got[2].changes) == ("CANCELED", "  Changed \t MIND ", 2)
    assert (got[3].status, got[3].reason, got[3].changes) == ("RETURNED", "too  small", 2)
    assert (got[1].status, got[1].status_at, got[1].changes) == ("COMPLETE", None, 0)
    assert got[5].status is None and 77 not in got


def test_cancel_reasons_are_normalised(spark, shop_dir):
    got = {(r.status, r.reason, r.changes, r.orders) for r in jobs.cancel_return_reasons(spark, shop_dir).collect()}
    assert got == {("CANCELED", "changed mind", 1, 1), ("RETURNED", "too small", 2, 1), ("CANCELED", None, 1, 1)}


def test_landing_orders_quarantines_and_keeps_last_arrival(spark, shop_dir):
    got = rows(jobs.land_orders_csv(spark, shop_dir), "order_id", "customer_id", "order_status")
    assert got == [(1, 100, "COMPLETE"), (8, 100, "CANCELED"), (13, None, "PROCESSING")]


def test_landing_order_items_rejects_words_and_extra_fields(spark, shop_dir):
    got = rows(jobs.land_order_items_csv(spark, shop_dir), "order_item_id", "quantity", "subtotal")
    assert got == [(30, 3.0, 60.0), (32, 1.0, None), (34, 1.0, 20.0)]


def test_landing_products_reads_quoted_fields(spark, shop_dir):
    got = rows(jobs.land_products_csv(spark, shop_dir), "product_id", "category_id", "description", "price",
               "image_url")
    assert got[:2] == [(50, 10, 'Fins, "long"', 35.5, "f.png"), (51, None, "Plain", None, None)]
    long_id, long_cat, long_text, long_price, _ = got[2]
    assert (long_id, long_cat, long_price) == (54, 11, 7.25)
    assert long_text == "Long text, " * 2000 + '"ok"'



def test_landing_categories_keeps_names_exactly(spark, shop_dir):
    got = rows(jobs.land_categories_csv(spark, shop_dir), "category_id", "department_id", "category_name")
    assert got == [(10, 1, "Swim"), (15, None, "Trail & Camp ")]


def test_catalog_header_names_and_inferred_types(spark, shop_dir):
    typed, bad = catalog.load_product_catalog(ShopTables(spark, shop_dir).landed_lines)
    assert [(f.name, f.dataType.simpleString()) for f in typed.schema.fields] == [
        ("sku", "string"), ("product_name", "string"), ("unit_cost", "double"), ("launched", "date"),
        ("active", "boolean")]
    assert rows(typed, "sku", "product_name", "unit_cost") == [("A-1", "Ball, Red", 1.5), ("A-2", "Net", 2.0)]
    assert [r.line_no for r in bad.collect()] == [4]


def test_merge_replaces_resent_orders_and_normalises_status(spark, shop_dir):
    got = {r.order_id: r for r in jobs.merge_landed_orders(spark, shop_dir).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 8, 13}
    assert got[2].order_status == "CANCELED"
    assert got[8].loaded_at == dt.datetime(2024, 3, 11, 12)


def test_refresh_views_twice_and_read_from_new_session(spark, shop_dir):
    first = {r.view_name: r.row_count for r in jobs.refresh_sales_views(spark, shop_dir).collect()}
    second = {r.view_name: r.row_count for r in jobs.refresh_sales_views(spark, shop_dir).collect()}
    assert first == second == {"joined_all": 12, "customer": 4, "product": 4}
    other = spark.newSession()
    assert other.table("global_temp.customer").count() == 4


def test_preview_returns_existing_rows(spark, shop_dir):
    assert jobs.preview_rows(spark, shop_dir, 3).count() == 3
    assert jobs.preview_rows(spark, shop_dir, 100).count() == 8


@pytest.mark.parametrize("job", [jobs.approx_distinct_customers_by_month, jobs.approx_order_value_quantiles])
def test_approximate_jobs_run_on_edge_cases(spark, shop_dir, job):
    assert job(spark, shop_dir).count() > 0


def test_validation_writes_quarantine_and_clean_rows(spark, shop_dir):
    from tillwise.session import table_dir
    got = {(r.order_id, r.reason) for r in jobs.validate_order_headers(spark, shop_dir).collect()}
    assert got == {(2, "late_load"), (4, "missing_ts"), (5, "missing_customer"), (5, "bad_status"),
                   (6, "unknown_customer")}
    out = table_dir(spark, "order_headers_checked", f"{shop_dir}/order_headers.parquet")
    quarantine = {r.order_id: r.reasons for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine[5] == ["missing_customer", "bad_status"]   # in rule order
    assert {r.order_id for r in spark.read.parquet(f"{out}/clean").collect()} == {1, 3, 7}


def test_republished_views_show_the_latest_tables(spark, shop_dir, small_dir):
    jobs.refresh_sales_views(spark, shop_dir)
    assert spark.newSession().table("global_temp.joined_all").count() == 12
    counts = {r.view_name: r.row_count for r in jobs.refresh_sales_views(spark, small_dir).collect()}
    other = spark.newSession()
    assert other.table("global_temp.joined_all").count() == counts["joined_all"] != 12
    assert other.table("global_temp.customer").count() == counts["customer"]
    assert other.sql("SELECT COUNT(*) AS n FROM global_temp.product").first().n == counts["product"]
