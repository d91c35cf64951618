"""A tiny shop whose every row is there to exercise an edge case.

All names, people and values are made up for the tests.  The tables are
written as Parquet folders so that Spark and DuckDB read the same files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

T = dt.datetime

SCHEMAS = {
    "state_regions": "state string, region string",
    "product_costs": "product_id bigint, unit_cost double",
    "order_checkouts": ("order_id bigint, payment_method string, payment_attempts int, promised_days int, "
                        "billing_differs boolean, fraud_score double"),
    "departments": "department_id bigint, department_name string",
    "categories": "category_id bigint, department_id bigint, category_name string",
    "products": "product_id bigint, category_id bigint, description string, price double, image_url string",
    "customers": ("customer_id bigint, first_name string, last_name string, email string, street string, "
                  "city string, state string, zipcode string, created_at timestamp_ntz"),
    "order_headers": ("order_id bigint, order_ts timestamp_ntz, customer_id bigint, order_status string, "
                      "loaded_at timestamp_ntz"),
    "order_items": ("order_item_id bigint, order_id bigint, product_id bigint, quantity double, subtotal double, "
                    "product_price double"),
    "order_status_log": "change_id bigint, order_id bigint, status string, changed_at timestamp_ntz, reason string",
    "landed_lines": "file_name string, line_no int, line string, arrived_at timestamp_ntz",
}

ROWS = {
    "product_costs": [(1, 12.5), (2, None), (3, 310.125), (4, 0.0), (60, 1.0)],  # no price, a loss, free, not listed
    "order_checkouts": [
        (1, "card", 1, 3, False, 0.1), (2, "CARD ", 2, 3, True, 0.7), (2, "CARD ", 2, 3, True, 0.7),  # repeated
        (3, " ", 1, None, False, None), (5, None, 1, None, None, None), (6, "invoice", 1, 5, False, 0.2),
        (88, "invoice", 1, 5, False, 0.2),  # unknown order
    ],
    "state_regions": [("CA", "West"), ("TX", None), ("ZZ", "Nowhere")],
    "departments": [(1, "Water"), (2, "Court"), (8, "Empty department")],
    "categories": [
        (10, 1, "Swim"), (11, 1, "Surf "), (12, 2, "surf"), (13, None, "No department"),
        (14, 2, "Kids' Ski & Snow"),
    ],
    "products": [
        (1, 10, "Goggles", 20.0, "g.png"),
        (2, 10, 'Cap, "pro"', 5.0, ""),
        (3, 11, "Board", 300.0, None),
        (4, 12, None, 0.0, "x.png"),
        (5, 99, "Stray", 1.0, "s.png"),          # unknown category
        (6, None, "No category", None, "n.png"),  # NULL category
        (7, 13, "Never sold", 2.0, "v.png"),
    ],
    "customers": [
        (100, "Ana", "Lee", "ana@example.test", "1 Main St", "Springfield", "CA", "01234", T(2022, 5, 1)),
        (200, " Bo", "Kim", None, "2 Side St", "Shelbyville", "NY", "00000", T(2023, 1, 1)),
        (300, "Cy", "Ng", "CY@EXAMPLE.TEST ", "3 Hill Rd", "Ogdenville", None, None, T(2023, 6, 1)),
        (400, "Cy", "Ng", "cy@example.test", "3 Hill Rd", "Ogdenville", None, None, T(2023, 6, 1)),  # second account
        (500, "Di", "Oz", " ", None, None, None, None, T(2023, 7, 1)),
        (600, "Ed", "Po", "", None, None, None, None, T(2023, 7, 1)),
    ],
    "order_headers": [
        (1, T(2024, 1, 5, 9, 15), 100, "COMPLETE", T(2024, 1, 5, 9, 20)),
        (1, T(2024, 1, 5, 9, 15), 100, "COMPLETE", T(2024, 1, 5, 9, 20)),   # delivered twice
        (2, T(2024, 1, 5, 17, 0), 100, "canceled ", T(2024, 1, 7, 18, 0)),  # late load, odd status
        (3, T(2024, 2, 29, 0, 0), 200, "RETURNED", T(2024, 2, 29, 0, 5)),
        (4, None, 200, "PENDING", T(2024, 3, 1, 0, 0)),                      # no time
        (5, T(2024, 3, 1, 12, 0), None, None, T(2024, 3, 1, 12, 1)),         # no customer, no status
        (6, T(2023, 3, 1, 8, 0), 999, "COMPLETE", T(2023, 3, 1, 8, 0)),      # unknown customer
        (7, T(2024, 3, 2, 10, 0), 300, "CLOSED", T(2024, 3, 2, 10, 0)),      # no lines
    ],
    "order_items": [
        (10, 1, 1, 2.0, 40.0, 20.0),
        (11, 1, 2, 1.0, 5.0, 5.0),
        (11, 1, 2, 1.0, 5.0, 5.0),        # repeated line
        (12, 2, 1, 1.0, 18.0, 20.0),      # discounted
        (13, 2, 3, 1.0, 300.0, 300.0),
        (14, 3, 1, 3.0, 60.0, 20.0),
        (15, 3, 1, 1.0, 20.0, 20.0),      # same product twice in one order
        (16, 3, 2, 2.0, None, 5.0),       # no subtotal
        (17, 4, 2, None, 10.0, None),     # no quantity, no price
        (18, 5, 3, -1.0, -300.0, 300.0),  # a return line
        (19, 6, 4, 5.0, 0.05, 0.01),      # product with zero list price
        (20, 99, 1, 1.0, 20.0, 20.0),     # unknown order
        (21, 1, 5, 1.0, 1.0, 1.0),        # product of an unknown category
        (22, 3, 42, 1.0, 9.0, 9.0),       # unknown product
        (23, 6, 1, 1.0, 20.01, 20.0),     # exactly one cent above quantity x price
        (24, 6, 3, 2.0, 601.0, 300.0),    # more than a cent above
    ],
    "order_status_log": [
        (1, 2, "PROCESSING", T(2024, 1, 5, 18, 0), None),
        (2, 2, "CANCELED", T(2024, 1, 6, 9, 0), "  Changed \t MIND "),
        (2, 2, "CANCELED", T(2024, 1, 6, 9, 0), "  Changed \t MIND "),  # repeated event
        (3, 3, "returned", T(2024, 3, 5, 10, 0), "Too small"),
        (4, 3, "RETURNED ", T(2024, 3, 5, 10, 0), "too  small"),        # same time; larger id wins
        (5, 77, "CANCELED", T(2024, 3, 9, 11, 0), ""),                  # unknown order
        (6, 6, "PROCESSING", T(2023, 3, 1, 9, 30), None),
    ],
    "landed_lines": [
        ("orders/2024-03-10/orders_000.csv", 1, "8,2024-03-10 10:00:00.0,100,PENDING", T(2024, 3, 10, 11)),
        ("orders/2024-03-10/orders_000.csv", 2, "9,2024-02-30 10:00:00.0,100,COMPLETE", T(2024, 3, 10, 11)),
        ("orders/2024-03-10/orders_000.csv", 3, '10,2024-03-10 11:00:00.0,200,"CANCELED"', T(2024, 3, 10, 11)),
        ("orders/2024-03-10/orders_000.csv", 4, "", T(2024, 3, 10, 11)),
        ("orders/2024-03-10/orders_000.csv", 5, "1,2024-01-05 09:15:00.0,100,complete ", T(2024, 3, 10, 11)),
        ("orders/2024-03-10/orders_000.csv", 6, "11,2024-03-10 12:00:00.0,,ON_HOLD,EXTRA", T(2024, 3, 10, 11)),
        ("orders/2024-03-10/orders_000.csv", 7, "x12,2024-03-10 12:00:00.0,100,ON_HOLD", T(2024, 3, 10, 11)),
        ("orders/2024-03-11/orders_000.csv", 1, "8,2024-03-10 10:00:00.0,100,CANCELED", T(2024, 3, 11, 11)),
        ("orders/2024-03-11/orders_000_retry.csv", 1, "8,2024-03-10 10:00:00.0,100,CANCELED", T(2024, 3, 11, 12)),
        ("orders/2024-03-11/orders_000.csv", 2, "13,2024-03-11 08:00:00,,PROCESSING", T(2024, 3, 11, 11)),
        ("order_items/2024-03-10/order_items_000.csv", 1, "30,8,1,2.0,40.00,20.00", T(2024, 3, 10, 11)),
        ("order_items/2024-03-10/order_items_000.csv", 2, "31,8,2,two,10.00,5.00", T(2024, 3, 10, 11)),
        ("order_items/2024-03-10/order_items_000.csv", 3, "32,13,3,1.0,,300.00", T(2024, 3, 10, 11)),
        ("order_items/2024-03-10/order_items_000.csv", 4, "33,13,3,1.0,300.00,300.00,9", T(2024, 3, 10, 11)),
        ("order_items/2024-03-12/order_items_000.csv", 1, "30,8,1,3.0,60.00,20.00", T(2024, 3, 12, 11)),
        ("order_items/2024-03-09/order_items_000.csv", 1, "34,77,1,1.0,20.00,20.00", T(2024, 3, 9, 11)),
        ("products/products_000.csv", 1, '50,10,"Fins, ""long""",35.5,f.png', T(2024, 3, 10, 1)),
        ("products/products_000.csv", 2, "51,,Plain,,", T(2024, 3, 10, 1)),
        ("products/products_000.csv", 3, '52,10,"unclosed,1.0,u.png', T(2024, 3, 10, 1)),
        ("products/products_000.csv", 4, "53,10,Short", T(2024, 3, 10, 1)),
        ("products/products_000.csv", 5, '54,11,"' + "Long text, " * 2000 + '""ok""",7.25,l.png',
         T(2024, 3, 10, 1)),
        ("categories/categories.csv", 1, "10,1,Swim", T(2024, 3, 10, 0)),
        ("categories/categories.csv", 2, "15,,Trail & Camp ", T(2024, 3, 10, 0)),
        ("categories/categories.csv", 3, "16,2", T(2024, 3, 10, 0)),
        ("categories/categories.csv", 4, "x,2,Bad", T(2024, 3, 10, 0)),
        ("catalog/product_catalog.csv", 1, "sku,product_name,unit_cost,launched,active", T(2024, 3, 10, 0)),
        ("catalog/product_catalog.csv", 2, 'A-1,"Ball, Red",1.5,2020-01-02,true', T(2024, 3, 10, 0)),
        ("catalog/product_catalog.csv", 3, "A-2,Net,2,2021-05-06,false", T(2024, 3, 10, 0)),
        ("catalog/product_catalog.csv", 4, "A-3,Broken", T(2024, 3, 10, 0)),
    ],
}


def write_shop(spark: SparkSession, folder: str) -> str:
    """Write every table as ``<folder>/<name>.parquet`` and return ``folder``."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(ROWS[name], schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
