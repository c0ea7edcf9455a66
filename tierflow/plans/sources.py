"""Refreshing the clean sales and the aggregate tables from every source of sale lines at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pending
from ..operators.cleaning import as_report
from ..schemas import LANDED_FIELDS, SALE_FIELDS
from ..session import scratch_path
from ..sources import tables, writers
from . import layers
from .corrections import joint_stores
from .inputs import Feeds, load_feeds


def pending_sales(read: DataFrame, landed_at: dt.datetime) -> DataFrame:
    """Lines of pending drop files as landed ones: the readable lines, of those with the same id the last.

    ``read`` comes from :func:`pending.read_by_header`.  Lines without an id are kept;
    the cleaning rejects them with a reason.
    """
    unkeyed = read.filter("problem IS NULL AND transaction_id IS NULL")
    lines = pending.without_copies(read).filter("NOT copy").select(*SALE_FIELDS, "file_path")
    lines = lines.unionByName(unkeyed.select(*SALE_FIELDS, "file_path"))
    return lines.withColumnRenamed("file_path", "source_file").withColumn("ingestion_ts", F.lit(landed_at))


def refresh_sources(spark: SparkSession, root: str, out: str, batch_id: str) -> dict[str, int]:
    """Clean the lines of both till feeds and the pending files, by the joint store list; write all tables.

    A line that several sources send counts once.  Pending lines land now, so they count as
    later than all others.  Returns the rows of each table.
    """
    feeds = load_feeds(spark, root)
    landed = feeds.sales.select(*LANDED_FIELDS).unionByName(tables.receipts(spark, root).select(*LANDED_FIELDS))
    latest = landed.agg(F.max("ingestion_ts")).first()[0] or dt.datetime(1970, 1, 1)
    read = pending.read_by_header(tables.drop_lines(spark, root)).drop("line")
    # The files are parsed once; the cleaning reads its input several times.
    writers.overwrite(read, f"{out}/_pending")
    read = writers.read_table(spark, f"{out}/_pending", schema=read.schema)
    everything = landed.unionByName(pending_sales(read, latest + dt.timedelta(seconds=1)))
    joint = Feeds(sales=everything, catalog=feeds.catalog, store_list=joint_stores(spark, root))
    counts = layers.run_silver(spark, joint, f"{out}/silver", batch_id)
    clean = layers.read_silver(spark, f"{out}/silver")
    return counts | layers.run_gold(spark, clean, joint.current_products, joint.current_stores, f"{out}/gold")


def all_sources_refresh(spark: SparkSession, root: str, out: str | None = None, batch_id: str = "batch-0001") -> DataFrame:
    """Refresh all tables from every source and return the daily store sales."""
    out = out or scratch_path(spark, "all-sources")
    refresh_sources(spark, root, out, batch_id)
    return as_report(layers.read_gold(spark, f"{out}/gold", "daily_store_sales"))
