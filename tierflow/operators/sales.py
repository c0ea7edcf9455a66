"""The four aggregate (gold) tables over cleaned sale lines.

Each is one ``groupBy().agg()``: Spark aggregates partially before the
shuffle, so a hot store or date sends one partial row per map task, not its
lines.  Money columns are exact decimals; reports cast them to double last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import mean_to_cents
from ..schemas import GUEST
from .lookup import attach_category, attach_region


def daily_store_sales(clean: DataFrame) -> DataFrame:
    """Per sale date and store: lines, units, net revenue, mean line value and distinct customers.

    A NULL date is a group of its own.  The mean covers non-NULL amounts only
    and is rounded half-up to cents.  Guests count as one customer.  The
    distinct count stays exact: Spark first deduplicates on (date, store,
    customer), then counts, so no group is collected in one place.
    """
    agg = clean.groupBy("transaction_date", "store_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("net_amount").alias("net_revenue"),
        F.count("net_amount").alias("priced_count"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    return agg.select(
        "transaction_date",
        "store_id",
        "transaction_count",
        "units_sold",
        "net_revenue",
        mean_to_cents("net_revenue", "priced_count").alias("avg_order_value"),
        "unique_customers",
    )


def category_performance(clean: DataFrame, current_products: DataFrame) -> DataFrame:
    """Per sale date and category as stored in the catalog: net revenue and units.

    Lines meet the catalog where they are read while it is small enough to send to
    all tasks; beyond that adaptive execution splits the hot products of the join.
    """
    return (
        attach_category(clean, current_products)
        .groupBy("transaction_date", "category")
        .agg(
            F.sum("net_amount").cast("decimal(28,2)").alias("net_revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
        )
    )


def exclude_guests(clean: DataFrame) -> DataFrame:
    """Sale lines of known customers: every id other than exactly the guest marker."""
    return clean.filter(F.col("customer_id") != F.lit(GUEST))


def customer_summary(clean: DataFrame) -> DataFrame:
    """Per known customer: lines, lifetime value, and last and first purchase dates."""
    return (
        exclude_guests(clean)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lifetime_orders"),
            F.sum("net_amount").alias("lifetime_value"),
            F.max("transaction_date").alias("last_purchase_date"),
            F.min("transaction_date").alias("first_purchase_date"),
        )
    )


def region_performance(clean: DataFrame, current_stores: DataFrame) -> DataFrame:
    """Per sale date and store region as stored: net revenue and lines."""
    return (
        attach_region(clean, current_stores)
        .groupBy("transaction_date", "region")
        .agg(F.sum("net_amount").alias("net_revenue"), F.count(F.lit(1)).alias("transaction_count"))
    )


def filter_trailing_days(df: DataFrame, as_of, days: int, date_col: str = "transaction_date") -> DataFrame:
    """Rows dated on or after ``as_of`` minus ``days``; no upper bound, NULL dates dropped."""
    return df.filter(F.col(date_col) >= F.date_sub(F.lit(as_of).cast("date"), days))


def top_categories(category_perf: DataFrame, as_of, k: int = 5, days: int = 30) -> DataFrame:
    """The ``k`` categories with the highest revenue over the trailing window.

    Revenue descending with NULL last, ties broken by category with NULL last.
    The limit is the feature: Spark keeps only ``k`` rows per task.
    """
    return (
        filter_trailing_days(category_perf, as_of, days)
        .groupBy("category")
        .agg(F.sum("net_revenue").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
        .limit(k)
    )
