"""Jobs that follow late, re-sent and corrected data: restated revenue, change log, history, replays.

Jobs that keep tables write them below ``out``, or below a new folder in the
session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..operators import history, stores
from ..operators.cleaning import OUTCOME, as_report, clean_sales, derive_columns, tag_winners
from ..operators.dedup import latest_products, latest_stores
from ..operators.lookup import backfill_price
from ..schemas import LANDED_FIELDS, SILVER_FIELDS
from ..session import scratch_path
from ..sources import fs, tables, writers
from . import layers
from .inputs import Feeds, load_feeds


def revenue_restatements(spark: SparkSession, root: str, close_days: int = 1) -> DataFrame:
    """How each store's daily revenue changed after the day was first reported, ``close_days`` after it."""
    feeds = load_feeds(spark, root)
    versions = history.clean_versions(feeds.sales, feeds.catalog, feeds.store_list)
    return as_report(history.revenue_restatements(versions, close_days))


CHANGE_FIELDS = ["change_date", "change", *[c for c in SILVER_FIELDS if c not in history.LINEAGE]]


def record_changes(feeds: Feeds, log: str, until: dt.date | None = None) -> list[dt.date]:
    """Append the changes of every landing date that ``log`` doesn't have yet; return those dates.

    Dates are recorded in order, each in a folder of its own, and earlier folders are never
    written again.  A date counts as recorded once ``log`` names it in its list of dates,
    which is written last: after a stop the job writes the same folders anew and goes on.
    """
    spark = feeds.sales.sparkSession
    changes, done = f"{log}/changes", f"{log}/recorded"
    last = None
    if fs.exists(spark, done):
        last = writers.read_table(spark, done, schema="last date").agg(F.max("last")).first()[0]
    landed = feeds.sales.select(utc_date("ingestion_ts").alias("day")).distinct()
    landed = landed.filter(F.lit(True) if until is None else F.col("day") <= F.lit(until))
    days = sorted(r["day"] for r in landed.filter(F.lit(True) if last is None else F.col("day") > F.lit(last)).collect())
    if not days:
        return []
    new = history.sales_changes(feeds.sales, feeds.catalog, feeds.store_list)
    new = new.filter((F.col("change_date") >= F.lit(days[0])) & (F.col("change_date") <= F.lit(days[-1])))
    replacing = new.hint("rebalance", "change_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    replacing.partitionBy("change_date").parquet(changes)
    writers.append(spark.createDataFrame([(days[-1],)], "last date"), done)
    return days


def read_changes(spark: SparkSession, log: str) -> DataFrame:
    """All recorded changes, with exact amounts."""
    types = {f.name: f.dataType.simpleString() for f in layers.SILVER_EXACT_SCHEMA} | {"change_date": "date", "change": "string"}
    schema = ", ".join(f"{c} {types[c]}" for c in CHANGE_FIELDS)
    return writers.read_table(spark, f"{log}/changes", schema=schema).select(*CHANGE_FIELDS)


def sales_change_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Record what each landing date changed in the clean sales, and return the log."""
    log = out or scratch_path(spark, "sales-changes")
    record_changes(load_feeds(spark, root), log)
    return as_report(read_changes(spark, log))


def sales_as_sold(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean sales with the category, list price and region in force when each was sold; writes both histories."""
    feeds = load_feeds(spark, root)
    out = out or scratch_path(spark, "history")
    versions = {"products": history.product_history(feeds.catalog), "stores": history.store_history(feeds.store_list)}
    for name, table in versions.items():
        writers.overwrite(table, f"{out}/{name}")
        versions[name] = writers.read_table(spark, f"{out}/{name}", schema=table.schema)
    lines = feeds.cleaned().clean
    lines = history.in_force(lines, versions["products"], "product_id", {"category": "category", "unit_price": "list_price"})
    lines = history.in_force(lines, versions["stores"], "store_id", {"region": "region"})
    columns = "transaction_id, transaction_date, store_id, region, product_id, category, list_price, quantity, net_amount"
    return as_report(lines.select(*columns.split(", ")))


def joint_stores(spark: SparkSession, root: str) -> DataFrame:
    """The store list together with its later rows."""
    return tables.stores(spark, root).unionByName(tables.store_updates(spark, root))


def store_opening_check(spark: SparkSession, root: str) -> DataFrame:
    """Stores with sales dated before their opening date, by the store list and its later rows."""
    feeds = load_feeds(spark, root)
    store_list = joint_stores(spark, root)
    clean = clean_sales(feeds.sales, feeds.catalog, store_list).clean
    return stores.early_sales(clean, latest_stores(store_list))


def open_quarantine(spark: SparkSession, silver: str) -> DataFrame:
    """Quarantined rows that no replay has released yet."""
    rejected = layers.read_quarantine(spark, silver)
    released = f"{silver}/_released"
    if not fs.exists(spark, released):
        return rejected
    # Rows with a NULL id can't be released; an anti join keeps them.
    return rejected.join(writers.read_table(spark, released, schema="transaction_id string"), "transaction_id", "left_anti")


def replay_quarantine(spark: SparkSession, silver: str, catalog: DataFrame, store_list: DataFrame) -> int:
    """Judge the open quarantine again and move the rows that pass now to the clean table; return how many.

    Clean rows are appended first, and only those whose id the clean table lacks; then
    their ids are listed as released.  A replay after a stop in between adds what is
    missing and nothing twice, and no table is ever replaced.
    """
    waiting = open_quarantine(spark, silver).filter("transaction_id IS NOT NULL").select(*LANDED_FIELDS)
    judged = tag_winners(waiting, store_list).filter(F.col(OUTCOME).isNull()).drop(OUTCOME)
    passing = derive_columns(backfill_price(judged, latest_products(catalog))).checkpoint()
    path = layers.silver_paths(silver)["transactions"]
    present = layers.read_silver(spark, silver).select("transaction_id").join(passing.select("transaction_id"), "transaction_id", "left_semi")
    missing = passing.join(present, "transaction_id", "left_anti").select(*SILVER_FIELDS)
    missing.hint("rebalance", "transaction_date").write.mode("append").partitionBy("transaction_date").parquet(path)
    return writers.append(passing.select("transaction_id"), f"{silver}/_released")


def quarantine_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the sales, correct the store list, replay the quarantine; return the rows that it released."""
    feeds = load_feeds(spark, root)
    silver = out or scratch_path(spark, "silver")
    layers.run_silver(spark, feeds, silver, batch_id="batch-0001")
    replay_quarantine(spark, silver, feeds.catalog, joint_stores(spark, root))
    released = writers.read_table(spark, f"{silver}/_released", schema="transaction_id string").distinct()
    clean = layers.read_silver(spark, silver)
    return as_report(clean.join(released, "transaction_id", "left_semi").select(*SILVER_FIELDS))
