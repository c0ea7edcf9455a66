"""Small hand-made inputs.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LANDED_DDL = (
    "transaction_id string, store_id string, product_id string, quantity int, unit_price double, "
    "discount_pct int, transaction_ts string, payment_method string, customer_id string, "
    "source_file string, ingestion_ts timestamp"
)

D2 = dt.datetime(2025, 1, 2)
D3 = dt.datetime(2025, 1, 3)
F = "landing/pos/date=2025-01-02/drop_000.csv"

# Twelve landed lines that reach every branch of the cleaning rules.
EDGE_SALES = [
    ("T1", "STR001", "P0001", 1, 10.00, 0, "2025-01-01T09:00:00", "CARD", "C1", F, D2),
    ("T1", "STR001", "P0001", 3, 10.00, 0, "2025-01-01T09:00:00", "CARD", "C1", F, D3),
    ("T2", "STR001", "P0001", 2, 10.00, 0, "2025-01-01T10:00:00", "CASH", "C1", F, D2),
    ("T2", "STR001", "P0001", 0, 10.00, 0, "2025-01-01T10:00:00", "CASH", "C1", F, D3),
    ("T3", "STR001", "P0001", 2, None, 10, "2025-01-01T11:00:00", "UPI", None, F, D2),
    ("T4", "STR001", "P0002", 5, 5.02, 5, "2025-01-01T12:00:00", "CARD", None, F, D2),
    ("T5", "STR999", "P0001", 1, 10.00, 0, "2025-01-01T13:00:00", "CARD", "C2", F, D2),
    ("T6", "STR002", "P9999", 1, None, 0, "2025-01-01T14:00:00", "CARD", "C2", F, D2),
    ("T7", "STR002", "P0001", 1, 10.00, None, "2025-01-01T15:00:00", "CARD", "C2", F, D2),
    ("T8", "STR002", "P0001", 1, 10.00, 0, "not-a-time", "CARD", "C2", F, D2),
    (None, "STR001", "P0001", 1, 10.00, 0, "2025-01-01T16:00:00", "CARD", "C3", F, D2),
    ("T9", None, "P0001", 1, 10.00, 0, "2025-01-01T17:00:00", "CARD", "C3", F, D2),
]

EDGE_PRODUCTS = [("P0001", "Grocery", 10.00, D2), ("P0002", "Home", 5.02, D2)]
EDGE_STORES = [("STR001", "One", "North", "2022-01-01", D2), ("STR002", "Two", "South", "2022-01-01", D2)]


def edge_feeds(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    sales = spark.createDataFrame(EDGE_SALES, LANDED_DDL)
    products = spark.createDataFrame(
        EDGE_PRODUCTS, "product_id string, category string, unit_price double, ingestion_ts timestamp"
    )
    stores = spark.createDataFrame(
        EDGE_STORES,
        "store_id string, store_name string, region string, opened_date string, ingestion_ts timestamp",
    )
    return sales, products, stores
