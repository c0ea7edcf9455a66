"""Raw feeds to the bronze layer.

Sales drops are read with the declared schema bound by position and stamped
with their file and the run time; the catalog JSON array and the store CSV
are read as they are and stamped with the run time.  Each job replaces its
bronze table and returns the rows it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BRONZE_SALE_FIELDS, SALE_FIELDS
from ..session import configure
from ..sources import drops, files, writers
from ..sources.lineage import add_lineage, stamp_ingestion_time

BRONZE_SALES_SCHEMA = T.StructType(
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
        T.StructField("ingestion_date", T.StringType()),
    ]
)


def bronze_paths(out: str) -> dict[str, str]:
    base = out.rstrip("/")
    return {
        "transactions": f"{base}/transactions",
        "products": f"{base}/products",
        "stores": f"{base}/stores",
    }


def bronze_sales_from_files(spark: SparkSession, landing_root: str, run_ts, headers: DataFrame | None = None) -> DataFrame:
    """Every drop file under the landing root, typed by position, with lineage columns.

    Files with another header than the declared one would be misread, so they are left out.
    ``headers`` is the result of :func:`drops.declared_files`, if it is known already.
    """
    headers = drops.declared_files(spark, landing_root) if headers is None else headers
    declared = headers.filter("header_matches").select("source_file")
    raw = drops.read_sale_csv(spark, landing_root).join(declared, "source_file", "left_semi")
    return add_lineage(raw.select(*SALE_FIELDS, "source_file"), run_ts).select(*BRONZE_SALE_FIELDS)


def run_bronze_transactions(spark: SparkSession, landing_root: str, out: str, run_ts) -> int:
    """Ingest all daily CSV drops into the bronze sales table, replacing it.

    Files that were left out for their header are listed in ``_set_aside``.
    """
    configure(spark)
    # Finding the headers reads every file, so it is done once for both tables.
    headers = drops.declared_files(spark, landing_root).persist()
    try:
        misread = headers.filter("NOT header_matches").select("source_file")
        writers.overwrite(misread, f"{out.rstrip('/')}/_set_aside")
        rows = bronze_sales_from_files(spark, landing_root, run_ts, headers)
        return writers.overwrite(rows, bronze_paths(out)["transactions"])
    finally:
        headers.unpersist()


def run_bronze_products(spark: SparkSession, json_path: str, out: str, run_ts) -> int:
    """Ingest the catalog JSON array into the bronze products table, replacing it."""
    configure(spark)
    df = stamp_ingestion_time(files.read_json_array(spark, json_path), run_ts)
    return writers.overwrite(df, bronze_paths(out)["products"])


def run_bronze_stores(spark: SparkSession, csv_path: str, out: str, run_ts) -> int:
    """Ingest the store list CSV (every column text) into the bronze stores table, replacing it."""
    configure(spark)
    df = stamp_ingestion_time(files.read_csv_text(spark, csv_path), run_ts)
    return writers.overwrite(df, bronze_paths(out)["stores"])


def bronze_from_tables(sales: DataFrame, catalog: DataFrame, store_list: DataFrame) -> dict[str, DataFrame]:
    """Bronze tables from feeds already landed as tables, keeping their own landing lineage."""
    return {
        "transactions": sales.withColumn(
            "ingestion_date", F.date_format("ingestion_ts", "yyyy-MM-dd")
        ).select(*BRONZE_SALE_FIELDS),
        "products": catalog.select("category", "product_id", "unit_price", "ingestion_ts"),
        "stores": store_list.select("store_id", "store_name", "region", "opened_date", "ingestion_ts"),
    }


def read_bronze(spark: SparkSession, out: str, name: str) -> DataFrame:
    schema = BRONZE_SALES_SCHEMA if name == "transactions" else None
    return writers.read_table(spark, bronze_paths(out)[name], schema=schema)
