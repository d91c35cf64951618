"""Shuffles fit the tables that a job reads."""

from tillwise import session
from tillwise.operators.joins import order_lines


def test_lines_meet_their_orders_in_a_set_number_of_partitions(spark):
    headers = spark.range(40).selectExpr("id % 20 AS order_id", "timestamp'2024-01-01' AS order_ts",
                                         "1L AS customer_id", "'COMPLETE' AS order_status")
    items = spark.range(120).selectExpr("id % 60 AS order_item_id", "id % 20 AS order_id", "id % 3 AS product_id",
                                        "1 AS quantity", "1.5 AS subtotal", "1.5 AS product_price")
    lines = order_lines(headers, items)
    assert lines.count() == lines.select("order_item_id").distinct().count() == 60
    # However few bytes they take, they are not put together in fewer tasks.
    assert lines.rdd.getNumPartitions() == session.shuffle_partitions(spark) > 1
