"""The layer jobs: raw feeds to bronze, bronze to silver, silver to gold.

Each job takes explicit input and output locations, writes its tables with
overwrite semantics (the quarantine replaces only its batch's folder) and
returns the rows it wrote per table, as observed on the writes.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sales as gold
from ..operators.cleaning import OUTCOME, cleaned_from_tagged, tag_survivors
from ..operators.dedup import latest_products, latest_stores
from ..schemas import (
    GOLD_TABLES,
    REASON_INVALID,
    REASON_NULL_ID,
    REASON_UNKNOWN_STORE,
    SILVER_FIELDS,
)
from ..sources import writers
from .inputs import Feeds

log = logging.getLogger("tierflow")

SILVER_EXACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.IntegerType()),
        T.StructField("transaction_ts", T.TimestampType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("gross_amount", T.DecimalType(18, 2)),
        T.StructField("net_amount", T.DecimalType(18, 2)),
        T.StructField("transaction_date", T.DateType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.IntegerType()),
        T.StructField("transaction_ts", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("rejection_reason", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def silver_paths(out: str) -> dict[str, str]:
    """Locations of the silver tables under ``out``."""
    base = out.rstrip("/")
    return {
        "transactions": f"{base}/transactions",
        "quarantine": f"{base}/_quarantine",
        "products": f"{base}/products",
        "stores": f"{base}/stores",
    }


def gold_paths(out: str) -> dict[str, str]:
    """Locations of the four aggregate tables under ``out``."""
    base = out.rstrip("/")
    return {name: f"{base}/{name}" for name in GOLD_TABLES}


def run_silver_dimensions(spark: SparkSession, feeds: Feeds, out: str, fmt: str = "parquet") -> dict[str, int]:
    """Write the current product and store rows, replacing both tables."""
    paths = silver_paths(out)
    return {
        "products": writers.overwrite(latest_products(feeds.catalog), paths["products"], fmt),
        "stores": writers.overwrite(latest_stores(feeds.store_list), paths["stores"], fmt),
    }


def run_silver(spark: SparkSession, feeds: Feeds, out: str, batch_id: str, fmt: str = "parquet") -> dict[str, int]:
    """Clean the landed sale lines and write the clean table and this batch's quarantine.

    The tagged survivors feed both writes, so they are persisted once; the
    window and the store join run a single time.  The clean table is replaced
    whole, laid out by sale date; the quarantine replaces only the folder of
    ``batch_id``, so a replay of a batch is safe and earlier batches stay.
    """
    paths = silver_paths(out)
    tagged = tag_survivors(feeds.sales, feeds.store_list).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cleaned = cleaned_from_tagged(feeds.sales, tagged, feeds.catalog)
        clean_rows = writers.write_partitioned(cleaned.clean, paths["transactions"], "transaction_date", fmt)[
            writers.ROWS
        ]
        reason = F.col(OUTCOME)
        q = writers.counted_write(
            cleaned.quarantine,
            lambda w: w.mode("overwrite").format(fmt).save(f"{paths['quarantine']}/batch_id={batch_id}"),
            null_id=F.count_if(reason == REASON_NULL_ID),
            invalid=F.count_if(reason == REASON_INVALID),
            unknown_store=F.count_if(reason == REASON_UNKNOWN_STORE),
        )
        raw = feeds.sales.select("transaction_id").agg(F.count(F.lit(1)).alias("raw")).first()["raw"]
    finally:
        tagged.unpersist()
    survivors = clean_rows + q["invalid"] + q["unknown_store"]
    counts = {
        "raw": raw,
        "clean": clean_rows,
        "quarantined": q[writers.ROWS],
        "null_id": q["null_id"],
        "invalid": q["invalid"],
        "unknown_store": q["unknown_store"],
        "duplicates": raw - q["null_id"] - survivors,
    }
    log.info("silver transactions: %s", counts)
    return counts


def read_silver(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """The clean table written by :func:`run_silver`, with exact decimal amounts."""
    return writers.read_table(spark, silver_paths(out)["transactions"], fmt, SILVER_EXACT_SCHEMA).select(
        *SILVER_FIELDS
    )


def read_quarantine(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """Every batch of the quarantine written by :func:`run_silver`."""
    return writers.read_table(spark, silver_paths(out)["quarantine"], fmt, QUARANTINE_SCHEMA)


def build_gold(clean: DataFrame, current_products: DataFrame, current_stores: DataFrame) -> dict[str, DataFrame]:
    """The four aggregate tables over exact clean rows."""
    return {
        "daily_store_sales": gold.daily_store_sales(clean),
        "category_performance": gold.category_performance(clean, current_products),
        "customer_summary": gold.customer_summary(clean),
        "region_performance": gold.region_performance(clean, current_stores),
    }


def run_gold(
    spark: SparkSession,
    clean: DataFrame,
    current_products: DataFrame,
    current_stores: DataFrame,
    out: str,
    fmt: str = "parquet",
) -> dict[str, int]:
    """Write the four aggregate tables, each replacing the last.

    The clean rows are read once and persisted for the four aggregates.
    """
    paths = gold_paths(out)
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = build_gold(clean, current_products, current_stores)
        return {name: writers.overwrite(df, paths[name], fmt) for name, df in tables.items()}
    finally:
        clean.unpersist()


def read_gold(spark: SparkSession, out: str, name: str, fmt: str = "parquet") -> DataFrame:
    return writers.read_table(spark, gold_paths(out)[name], fmt)
