"""Streams fed in several files with a stop and a restart must end where the
batch jobs end; folding drops into the customer summary must equal a
from-scratch summary after every drop and after a re-run."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, rows_of
from tillwise import jobs
from tillwise.operators.joins import sales_fact
from tillwise.plans import orders as order_plans
from tillwise.sources.stored import ShopTables
from tillwise.streaming import landed, status


def same(a, b):
    assert_same_rows(rows_of(a.toPandas()), rows_of(b.toPandas()))


def split_into_files(df, folder, key, parts, which=None):
    """Write ``df`` as ``parts`` Parquet files (or only the parts in ``which``), rows split by ``key``."""
    buckets = df.withColumn("_b", F.abs(F.xxhash64(key)) % parts)
    for i in (which if which is not None else range(parts)):
        buckets.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_status_streams_in_several_batches_match_batch_results(spark, small_dir):
    log = ShopTables(spark, small_dir).order_status_log
    root = tempfile.mkdtemp(prefix="tillwise-stream-")
    # Repeated events go to different files, so copies arrive in different batches.
    split_into_files(log.unionByName(log.limit(50)), os.path.join(root, "src"), "changed_at", 5)
    stream = status.read_stream(spark, f"{root}/src/*", status.STATUS_LOG_SCHEMA, max_files_per_trigger=1)
    status.start_current_status(stream, f"{root}/cur", f"{root}/ckpt1").awaitTermination()
    expected = order_plans.latest_status_changes(log)
    same(status.current_status_table(spark, f"{root}/cur").select(*expected.columns), expected)
    # After five batches the table itself holds one row per order.
    assert spark.read.parquet(f"{root}/cur").count() == expected.count()
    stream = status.read_stream(spark, f"{root}/src/*", status.STATUS_LOG_SCHEMA, max_files_per_trigger=2)
    status.start_status_changes_per_hour(stream, f"{root}/hourly", f"{root}/ckpt2").awaitTermination()
    once = log.dropDuplicates(["change_id"])
    expected_hourly = (once.groupBy(status.hour_start("changed_at").alias("window_start"),
                                    F.upper(F.trim("status")).alias("status"))
                       .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("order_id").alias("orders")))
    same(status.status_changes_per_hour_table(spark, f"{root}/hourly"), expected_hourly)


def test_watermarked_hours_drop_late_orders(spark):
    root = tempfile.mkdtemp(prefix="tillwise-stream-")
    schema = status.ORDER_HEADERS_SCHEMA
    t = __import__("datetime").datetime
    first = [(1, t(2024, 1, 1, 10, 5), 1, "COMPLETE", t(2024, 1, 1, 10, 6)),
             (2, t(2024, 1, 1, 10, 50), 1, "COMPLETE", t(2024, 1, 1, 10, 51)),
             (3, t(2024, 1, 1, 14, 0), 1, "COMPLETE", t(2024, 1, 1, 14, 1))]
    # Arrives after the watermark has moved past 10:00-11:00 (14:00 - 2 hours = 12:00).
    late = [(4, t(2024, 1, 1, 10, 30), 1, "COMPLETE", t(2024, 1, 2, 9, 0)),
            (5, t(2024, 1, 1, 17, 0), 1, "COMPLETE", t(2024, 1, 2, 9, 0))]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{root}/src/a")
    stream = status.read_stream(spark, f"{root}/src/*", schema, max_files_per_trigger=1)
    status.start_hourly_orders_watermarked(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(f"{root}/src/b")
    stream = status.read_stream(spark, f"{root}/src/*", schema, max_files_per_trigger=1)
    status.start_hourly_orders_watermarked(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = {(r.window_start, r.orders) for r in status.hourly_orders_table(spark, f"{root}/out").collect()}
    assert (t(2024, 1, 1, 10), 2) in got   # the late 10:30 order is not counted
    assert all(w != t(2024, 1, 1, 17) for w, _ in got)  # 17:00 is still open


def test_bounded_dedupe_matches_exact_when_nothing_is_later_than_the_horizon(spark, small_dir):
    log = ShopTables(spark, small_dir).order_status_log
    root = tempfile.mkdtemp(prefix="tillwise-stream-")
    split_into_files(log.unionByName(log.limit(50)), os.path.join(root, "src"), "changed_at", 4)
    stream = status.read_stream(spark, f"{root}/src/*", status.STATUS_LOG_SCHEMA, max_files_per_trigger=1)
    status.start_current_status(stream, f"{root}/cur", f"{root}/ckpt", dedupe_horizon="36500 days").awaitTermination()
    expected = order_plans.latest_status_changes(log)
    same(status.current_status_table(spark, f"{root}/cur").select(*expected.columns), expected)


def _landed(spark, rows):
    """Landed lines made up for a test: (feed, line) pairs that arrive one after another."""
    import datetime as dtm

    return spark.createDataFrame(
        [(f"{feed}/2024-04-0{day}/{feed}_000.csv", i, line, dtm.datetime(2024, 4, day, 0, i)) for i, (day, feed, line) in enumerate(rows, 1)],
        "file_name string, line_no int, line string, arrived_at timestamp_ntz")


def test_revenue_survives_a_range_that_is_emptied_and_filled_again(spark):
    from tillwise.streaming import landed

    sink = tempfile.mkdtemp(prefix="tillwise-stream-")
    far = 3_000_000
    batches = [[(1, "orders", "5,2024-03-01 09:00:00.0,1,COMPLETE"), (1, "orders", f"{far},2024-03-02 09:00:00.0,1,COMPLETE"),
                (1, "order_items", "1,5,1,1.0,20.00,20.00")],
               [(2, "order_items", f"1,{far},1,1.0,20.00,20.00")], [(3, "order_items", "1,5,1,1.0,20.00,20.00")]]
    for i, rows in enumerate(batches):
        landed._apply_daily_batch(_landed(spark, rows), sink, i)
    rows = landed.streamed_daily_revenue(spark, sink).collect()
    assert [(str(r.order_date), r.revenue, r.lines, r.orders) for r in rows] == [("2024-03-01", 20.0, 1, 1)]


def test_fold_reads_all_lines_only_if_a_latest_date_was_lost(spark, shop_dir, monkeypatch):
    from tillwise.plans import incremental

    t = ShopTables(spark, shop_dir)
    dirs = jobs.start_customer_summary(spark, tempfile.mkdtemp(prefix="tillwise-incremental-"), t.order_headers,
                                       t.order_items, t.products, t.categories)
    facts = []
    monkeypatch.setattr(incremental, "sales_fact", lambda *tables: facts.append(1) or sales_fact(*tables))
    # Made-up drops: a new order, then customer 100's latest orders move back.
    new = _landed(spark, [(1, "orders", "20,2024-04-02 09:00:00.0,300,COMPLETE"), (1, "order_items", "40,20,1,1.0,20.00,20.00")])
    jobs.apply_drop_to_customer_summary(spark, *dirs, new, t.products, t.categories).collect()
    assert len(facts) == 2   # the changed orders before and after
    moved = _landed(spark, [(2, "orders", f"{i},2023-01-05 09:00:00.0,100,COMPLETE") for i in (1, 2)])
    got = jobs.apply_drop_to_customer_summary(spark, *dirs, moved, t.products, t.categories).collect()
    assert len(facts) == 5 and {str(r.LastOrderDate) for r in got if r.CustomerID == 100} == {"2023-01-05"}
