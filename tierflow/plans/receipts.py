"""Jobs over the sale lines of tills that also send a receipt number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import default_guest
from ..operators import receipts, recommend
from ..operators.cleaning import OUTCOME, as_report, derive_columns, tag_survivors
from ..operators.lookup import backfill_price
from ..schemas import GUEST
from ..session import scratch_path
from ..sources import tables, writers
from .inputs import load_feeds


def _valid(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated lines that pass all rules, with their receipt number."""
    tagged = tag_survivors(tables.receipts(spark, root), tables.stores(spark, root), ["receipt_id"])
    return tagged.filter(F.col(OUTCOME).isNull()).drop(OUTCOME)


def basket_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and net revenue of each receipt."""
    feeds = load_feeds(spark, root)
    clean = derive_columns(backfill_price(_valid(spark, root), feeds.current_products))
    return as_report(receipts.basket_sizes(clean))


def _written(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    writers.overwrite(table, path)
    return writers.read_table(spark, path, schema=table.schema)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products on common receipts, and how much more often than chance they meet."""
    load_feeds(spark, root)
    return receipts.bought_together(_written(spark, receipts.receipt_products(_valid(spark, root)), "receipt-products"))


def product_recommendations(spark: SparkSession, root: str, count: int = 10, damping: int = 10) -> DataFrame:
    """For each known customer, ``count`` products they haven't bought yet that sell together with theirs.

    ``damping`` is added to a product's receipts, so that rare products don't lead by chance.
    """
    load_feeds(spark, root)
    lines = _valid(spark, root).select("customer_id", *receipts.RECEIPT, "product_id")
    lines = _written(spark, lines, "receipt-lines")
    products = _written(spark, receipts.receipt_products(lines), "receipt-products")
    known = lines.withColumn("customer_id", default_guest("customer_id")).filter(F.col("customer_id") != GUEST)
    owned = _written(spark, known.select("customer_id", "product_id").distinct(), "owned-products")
    near = _written(spark, recommend.partners(receipts.bought_together(products), damping), "partner-products")
    found = recommend.recommendations(owned, near, count)
    return found.select("customer_id", "product_id", "score", "suggestion_rank")
