"""Erasing customers who ask to be forgotten, from every table that names them.

Sales stay as they are: an erased customer's lines become guest lines, so lines,
units and revenue don't change.  Ids are compared without case and surrounding white
space, because tills spell them in several ways.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import sales
from ..operators.cleaning import cleaned_from_tagged, tag_survivors
from ..schemas import GUEST
from ..sources import tables, writers
from .inputs import load_feeds

REPORT = "table_name string, rows_before bigint, rows_changed bigint, rows_after bigint"
_ERASED = "__erased"


class StillNamed(RuntimeError):
    """A written table still holds the id of a customer who was to be erased."""


def same_customer(customer: Column | str) -> Column:
    """What all spellings of one customer id have in common."""
    text = F.col(customer) if isinstance(customer, str) else customer
    return F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def requested_ids(requests: DataFrame) -> DataFrame:
    """The ids of the column ``customer_id``, each once; blank ones and spellings of the guest marker aren't customers."""
    ids = requests.select(same_customer("customer_id").alias("requested"))
    return ids.filter((F.col("requested") != "") & (F.col("requested") != GUEST)).distinct()


def marked(table: DataFrame, requested: DataFrame) -> DataFrame:
    """``table`` with a column that says whether the row's customer is to be erased."""
    ids = requested.withColumn(_ERASED, F.lit(True))
    joined = table.join(ids, same_customer(table["customer_id"]) == F.col("requested"), "left").drop("requested")
    return joined.withColumn(_ERASED, F.coalesce(_ERASED, F.lit(False)))


def as_guests(rows: DataFrame) -> DataFrame:
    """Marked rows with the guest marker in place of erased customers."""
    return rows.withColumn("customer_id", F.when(F.col(_ERASED), F.lit(GUEST)).otherwise(F.col("customer_id")))


def recounted(clean: DataFrame) -> DataFrame:
    """Daily store sales after the erasure, marked where the number of customers changed; ``clean`` is marked."""
    before = sales.daily_store_sales(clean).select(
        F.col("transaction_date").alias("__date"), F.col("store_id").alias("__store"), F.col("unique_customers").alias("__customers")
    )
    after = sales.daily_store_sales(as_guests(clean))
    same = F.col("transaction_date").eqNullSafe(F.col("__date")) & (F.col("store_id") == F.col("__store"))
    return after.join(before, same).withColumn(_ERASED, F.col("unique_customers") != F.col("__customers")).select(*after.columns, _ERASED)


def erase_customers(spark: SparkSession, root: str, requests: DataFrame, out: str) -> DataFrame:
    """Write the landed, clean, rejected and aggregate tables below ``out`` without the customers of ``requests``.

    No table that names them is written on the way.  The tables below
    ``root`` are only read: once this has succeeded, ``out`` takes their place.  Returns a
    row per table with its rows before and after, and how many were changed or removed.
    Raises :class:`StillNamed` if a written table holds a requested id in any spelling.
    """
    feeds = load_feeds(spark, root)
    requested = requested_ids(requests).persist(StorageLevel.MEMORY_AND_DISK)
    # Clean and rejected lines both come from the deduplicated ones.
    tagged = tag_survivors(feeds.sales, feeds.store_list).persist(StorageLevel.MEMORY_AND_DISK)
    cleaned = cleaned_from_tagged(feeds.sales, tagged, feeds.catalog)
    clean = marked(cleaned.clean, requested).persist(StorageLevel.MEMORY_AND_DISK)
    summary = marked(sales.customer_summary(clean), requested)
    marked_tables = {
        tables.SALES: as_guests(marked(feeds.sales, requested)),
        tables.RECEIPTS: as_guests(marked(tables.receipts(spark, root), requested)),
        "silver_transactions": as_guests(clean),
        "silver_quarantine": as_guests(marked(cleaned.quarantine, requested)),
        "customer_summary": summary,
        "daily_store_sales": recounted(clean),
    }
    try:
        report = []
        for name, rows in marked_tables.items():
            seen = Observation()
            counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(_ERASED).alias("changed"))
            kept = counted.filter(~F.col(_ERASED)) if name == "customer_summary" else counted
            written = writers.overwrite(kept.drop(_ERASED), f"{out}/{name}")
            report.append((name, seen.get["rows"], seen.get["changed"], written))
        check_erased(spark, out, marked_tables, requested)
    finally:
        clean.unpersist()
        tagged.unpersist()
        requested.unpersist()
    return spark.createDataFrame(report, REPORT)


def check_erased(spark: SparkSession, out: str, names: Iterable[str], requested: DataFrame) -> None:
    """Read the tables back and raise if one still holds a requested id."""
    for name in names:
        table = writers.read_table(spark, f"{out}/{name}")
        if "customer_id" in table.columns and not marked(table, requested).filter(_ERASED).isEmpty():
            raise StillNamed(f"{name} still holds the id of an erased customer")
