"""Small hand-built landed tables with the awkward cases the jobs must handle.

All names, keys and values here are made up for the tests.
"""

from datetime import datetime, timezone

ORDER_LOG_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity string, unit_price string, "
    "order_ts string, _ingested_at timestamp, _source_file string"
)
CUSTOMER_LOG_SCHEMA = (
    "customer_id string, name string, email string, region string, signup_date string, "
    "_ingested_at timestamp, _source_file string"
)

BATCH1 = datetime(2026, 1, 11, 2, 0, tzinfo=timezone.utc)
BATCH2 = datetime(2026, 1, 12, 2, 0, tzinfo=timezone.utc)

# Two loads; order 1 is corrected in the second one.
EDGE_ORDERS = [
    ("1", "1", "1", "1", "100.00", "2026-01-01 09:00:00", BATCH1, "orders_b1.csv"),
    ("1", "1", "1", "5", "1000.00", "2026-01-01 09:00:00", BATCH2, "orders_b2.csv"),
    ("2", "2", "1", "4", "500.00", "2026-01-01 23:59:59", BATCH1, "orders_b1.csv"),
    ("3", "3", "2", "1", "500.00", "2026-01-02 00:00:00", BATCH1, "orders_b1.csv"),
    ("4", "4", "2", "1", "499.99", "2026-01-02 12:00:00", BATCH1, "orders_b1.csv"),
    ("5", "4", "2", "x", "10.00", "2026-01-02 13:00:00", BATCH1, "orders_b1.csv"),
    ("6", None, "1", "1", "20.00", "2026-01-10 08:00:00", BATCH1, "orders_b1.csv"),
    ("7", "99", "1", "1", "30.00", "2026-01-10 09:00:00", BATCH1, "orders_b1.csv"),
    ("bad", "1", "1", "1", "10.00", "2026-01-10 10:00:00", BATCH1, "orders_b1.csv"),
]

EDGE_CUSTOMERS = [
    (str(i), f"Customer {i}", f"c{i}@example.test", "North", "2025-01-01", BATCH1, "customers_b1.csv")
    for i in range(1, 6)
]


def order_log(spark, rows=EDGE_ORDERS):
    return spark.createDataFrame(rows, ORDER_LOG_SCHEMA)


def customer_log(spark, rows=EDGE_CUSTOMERS):
    return spark.createDataFrame(rows, CUSTOMER_LOG_SCHEMA)
