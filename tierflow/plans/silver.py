"""Cleaning jobs: dimension refresh, sale-line steps and the silver table.

The step functions (``dedup_latest`` ... ``attach_region``) apply one cleaning
rule to every landed sale line, so each rule can be inspected on its own.
``silver_transactions`` and ``silver_quarantine`` run the whole cleaning job
and write its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.amounts import gross_amount as gross_expr
from ..functions.amounts import net_amount as net_expr
from ..functions.text import default_guest as guest_expr
from ..functions.times import parse_sale_time, utc_date
from ..operators import dedup, lookup, validate
from ..operators.cleaning import as_report
from ..schemas import LANDED_FIELDS
from ..session import scratch_path
from .inputs import load_feeds
from . import layers


def latest_products(spark: SparkSession, root: str) -> DataFrame:
    """One current row per product of the catalog feed."""
    return dedup.latest_products(load_feeds(spark, root).catalog).select(
        "product_id", "category", "unit_price", "ingestion_ts"
    )


def latest_stores(spark: SparkSession, root: str) -> DataFrame:
    """One current row per store of the store feed."""
    return dedup.latest_stores(load_feeds(spark, root).store_list)


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return load_feeds(spark, root).sales.select(*LANDED_FIELDS)


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest landed version of each sale line; NULL-id lines pass through."""
    return dedup.dedup_latest(_landed(spark, root))


def filter_valid(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines that pass the basic validity rules."""
    return validate.filter_valid(_landed(spark, root))


def quarantine_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines that break a basic rule, with the reason and the broken rules."""
    return validate.quarantine_invalid(_landed(spark, root))


def keep_known_stores(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines whose store is in the store feed."""
    feeds = load_feeds(spark, root)
    return lookup.keep_known_stores(feeds.sales.select(*LANDED_FIELDS), feeds.store_list)


def quarantine_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines naming a store the store feed does not have."""
    feeds = load_feeds(spark, root)
    return lookup.quarantine_orphans(feeds.sales.select(*LANDED_FIELDS), feeds.store_list)


def backfill_price(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines with a missing price taken from the current catalog."""
    feeds = load_feeds(spark, root)
    return lookup.backfill_price(feeds.sales.select(*LANDED_FIELDS), feeds.current_products)


def default_guest(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines with a NULL customer replaced by the guest marker."""
    return _landed(spark, root).withColumn("customer_id", guest_expr("customer_id"))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines with the sale time parsed and the sale date derived."""
    return (
        _landed(spark, root)
        .withColumn("transaction_ts", parse_sale_time("transaction_ts"))
        .withColumn("transaction_date", utc_date("transaction_ts"))
    )


def gross_amount(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines with quantity times unit price, exact."""
    return _landed(spark, root).withColumn(
        "gross_amount", gross_expr("quantity", "unit_price").cast("double")
    )


def net_amount(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines with the discounted amount, rounded half-up to cents."""
    gross = gross_expr("quantity", "unit_price")
    return _landed(spark, root).withColumn(
        "net_amount", net_expr(gross, "discount_pct").cast("double")
    )


def attach_category(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines with their product's current category."""
    feeds = load_feeds(spark, root)
    return lookup.attach_category(feeds.sales.select(*LANDED_FIELDS), feeds.current_products)


def attach_region(spark: SparkSession, root: str) -> DataFrame:
    """Landed sale lines with their store's current region."""
    feeds = load_feeds(spark, root)
    return lookup.attach_region(feeds.sales.select(*LANDED_FIELDS), feeds.current_stores)


def silver_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the cleaning job and return the clean table it wrote (money as double)."""
    out = out or scratch_path(spark, "silver")
    layers.run_silver(spark, load_feeds(spark, root), out, batch_id="batch-0001")
    return as_report(layers.read_silver(spark, out))


def silver_quarantine(
    spark: SparkSession, root: str, batch_id: str = "batch-0001", out: str | None = None
) -> DataFrame:
    """Run the cleaning job and return the rejected lines of its batch."""
    out = out or scratch_path(spark, "silver")
    layers.run_silver(spark, load_feeds(spark, root), out, batch_id=batch_id)
    table = layers.read_quarantine(spark, out)
    return table.filter(F.col("batch_id") == batch_id).select(*LANDED_FIELDS, "rejection_reason", "batch_id")


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row accounting for every landed line: clean, rejected by reason, or a duplicate."""
    from ..operators.quality import reconcile_counts as reconcile

    feeds = load_feeds(spark, root)
    return reconcile(feeds.sales, feeds.cleaned().tagged)


def silver_dimensions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated products and stores and report their row counts."""
    out = out or scratch_path(spark, "silver")
    counts = layers.run_silver_dimensions(spark, load_feeds(spark, root), out)
    return spark.createDataFrame(
        [(name, int(n)) for name, n in counts.items()], "table_name string, row_count bigint"
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Business keys that landed more than once, with copies and distinct versions."""
    from ..operators.quality import duplicate_report as report

    return report(_landed(spark, root))


def store_rejection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each store's deduplicated lines rejected by the cleaning rules, per landing month."""
    from ..operators.quality import store_rejection_rate as rate

    return rate(load_feeds(spark, root).cleaned().tagged)
