"""Fact-to-dimension joins.

Dimensions are deduplicated before any join, so a repeated dimension key can
never multiply sale lines.  No join carries a hint: Spark broadcasts a side
whose measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
shuffles both sides otherwise, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import REASON_UNKNOWN_STORE

_CATALOG_PRICE = "__catalog_price"


def backfill_price(sales: DataFrame, current_products: DataFrame) -> DataFrame:
    """Fill a NULL ``unit_price`` with the catalog price; a present price is never replaced.

    ``current_products`` must hold one row per product (see ``latest_products``).
    Unknown products keep their row, with a NULL price if they had none.
    """
    prices = current_products.select("product_id", F.col("unit_price").alias(_CATALOG_PRICE))
    cols = sales.columns
    return (
        sales.join(prices, "product_id", "left")
        .withColumn("unit_price", F.coalesce(F.col("unit_price"), F.col(_CATALOG_PRICE)))
        .select(*cols)
    )


def known_store_ids(store_list: DataFrame) -> DataFrame:
    """The distinct store ids of the store feed."""
    return store_list.select("store_id").filter(F.col("store_id").isNotNull()).distinct()


def keep_known_stores(sales: DataFrame, store_list: DataFrame) -> DataFrame:
    """Sale lines whose store id equals a store id of the feed exactly."""
    return sales.join(known_store_ids(store_list), "store_id", "left_semi").select(*sales.columns)


def quarantine_orphans(sales: DataFrame, store_list: DataFrame) -> DataFrame:
    """Sale lines with a non-NULL store id that no store of the feed has, with a reason."""
    return (
        sales.filter(F.col("store_id").isNotNull())
        .join(known_store_ids(store_list), "store_id", "left_anti")
        .select(*sales.columns)
        .withColumn("rejection_reason", F.lit(REASON_UNKNOWN_STORE))
    )


def attach_category(sales: DataFrame, current_products: DataFrame) -> DataFrame:
    """Add the product's category as stored in the current catalog; NULL when unknown."""
    cats = current_products.select("product_id", "category")
    return sales.join(cats, "product_id", "left").select(*sales.columns, "category")


def attach_region(sales: DataFrame, current_stores: DataFrame) -> DataFrame:
    """Add the store's region as stored in the current store list; NULL when unknown."""
    regions = current_stores.select("store_id", "region")
    return sales.join(regions, "store_id", "left").select(*sales.columns, "region")
