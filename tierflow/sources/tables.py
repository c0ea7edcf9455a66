"""Landed feed tables.

A landing root is a folder holding one Parquet table per feed:
``pos_transactions`` (sale lines with their lineage), ``product_feed``,
``store_feed``, ``store_updates`` (later rows of the store list), ``receipt_lines``
(sale lines of tills that send a receipt number) and ``feed_lines`` (text lines
of CSV drops not yet read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "pos_transactions"
PRODUCTS = "product_feed"
STORES = "store_feed"
STORE_UPDATES = "store_updates"
RECEIPTS = "receipt_lines"
DROP_LINES = "feed_lines"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed feed table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, SALES)


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, PRODUCTS)


def stores(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, STORES)


def drop_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, DROP_LINES)


def store_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, STORE_UPDATES)


def receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, RECEIPTS)
