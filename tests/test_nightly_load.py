"""The nightly load and the sales report: one state for all tables, safe to stop and to repeat."""

import os

import pytest

from tillwise import jobs


def lines(df) -> list[str]:
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_report_writes_nine_tables(spark, small_dir):
    for _ in range(2):
        counts = {r.report: r.row_count for r in jobs.sales_report(spark, small_dir).collect()}
    assert len(counts) == 9
    assert all(getattr(jobs, name)(spark, small_dir).count() == n for name, n in counts.items())


def test_kept_tables_are_the_same_in_every_run(spark, shop_dir):
    first = lines(jobs.merge_landed_orders(spark, shop_dir))
    folder = jobs._kept(spark, shop_dir, "orders-table", "order_headers")
    assert os.path.isdir(folder.removeprefix("file:")) and lines(jobs.merge_landed_orders(spark, shop_dir)) == first
    assert lines(jobs.stream_current_status(spark, shop_dir)) == lines(jobs.stream_current_status(spark, shop_dir))
    assert jobs._kept(spark, shop_dir, "orders-table", "order_items") != folder
