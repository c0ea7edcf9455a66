"""Analytic reports over the cleaned sale lines of a landing root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.times import reporting_date
from ..operators import approx, models
from ..operators import reports as ops
from ..operators import sales
from ..operators.cleaning import as_report
from ..session import scratch_path
from ..sources import writers
from .inputs import load_feeds


def _clean(spark: SparkSession, root: str):
    feeds = load_feeds(spark, root)
    return feeds, feeds.cleaned().clean


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    """Lines, gross and net revenue and discount given per discount level."""
    _, clean = _clean(spark, root)
    return as_report(ops.discount_impact(clean))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Lines and net revenue per store and normalised payment method."""
    _, clean = _clean(spark, root)
    return as_report(ops.payment_mix(clean))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lines that landed two or more days after the sale, per store and sale date."""
    _, clean = _clean(spark, root)
    return as_report(ops.late_arrivals(clean))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Each day's known-customer lines split into first-time and returning buyers."""
    _, clean = _clean(spark, root)
    return as_report(ops.new_vs_returning_customers(clean))


def price_discrepancies(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines charged a price other than the current catalog price."""
    feeds, clean = _clean(spark, root)
    return as_report(ops.price_discrepancies(clean, feeds.current_products))


def unknown_product_report(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines whose product is missing from the catalog, per product."""
    feeds, clean = _clean(spark, root)
    return as_report(ops.unknown_product_report(clean, feeds.catalog))


def orphan_store_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines rejected for an unknown store, per store id as written."""
    feeds = load_feeds(spark, root)
    return ops.orphan_store_report(feeds.cleaned().quarantine)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per reason and landing day."""
    feeds = load_feeds(spark, root)
    return ops.quarantine_summary(feeds.cleaned().quarantine)


def store_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days without clean sales between a store's first and last sale day."""
    _, clean = _clean(spark, root)
    return ops.store_day_gaps(clean)


def store_revenue_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Daily net revenue per store with its trailing seven-day sum."""
    _, clean = _clean(spark, root)
    return as_report(ops.store_revenue_rolling_7d(clean))


def daily_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Store-days whose net revenue is far from the store's previous four weeks."""
    _, clean = _clean(spark, root)
    return ops.daily_revenue_anomalies(ops.store_daily_revenue(clean))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of its day's net revenue."""
    feeds, clean = _clean(spark, root)
    return as_report(ops.category_share(sales.category_performance(clean, feeds.current_products)))


def monthly_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net revenue and lines at store, region and overall levels."""
    feeds, clean = _clean(spark, root)
    return as_report(ops.monthly_sales_rollup(clean, feeds.current_stores))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue and units over every combination of region, category and month."""
    feeds, clean = _clean(spark, root)
    return as_report(ops.revenue_cube(clean, feeds.current_products, feeds.current_stores))


def store_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked within their region by monthly net revenue."""
    feeds, clean = _clean(spark, root)
    return as_report(ops.store_rankings(clean, feeds.current_stores))


def top_products_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The best-selling products by net revenue in each category, ties included."""
    feeds, clean = _clean(spark, root)
    return as_report(ops.top_products_per_category(clean, feeds.current_products, k))


def customer_rfm(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per known customer, with quintile scores."""
    _, clean = _clean(spark, root)
    return ops.customer_rfm(sales.customer_summary(clean), reporting_date(as_of))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first purchase."""
    _, clean = _clean(spark, root)
    return ops.customer_cohorts(clean)


def weekday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Lines and net revenue by ISO day of week and hour of day."""
    _, clean = _clean(spark, root)
    return as_report(ops.weekday_hour_profile(clean))


def approx_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per store and day."""
    _, clean = _clean(spark, root)
    return approx.approx_unique_customers(clean)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line net amount per store."""
    _, clean = _clean(spark, root)
    return approx.approx_order_value_quantiles(clean)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products making up at least half a percent of units sold, in one bounded-memory pass."""
    _, clean = _clean(spark, root)
    return approx.approx_top_products(clean)


def customer_segments_kmeans(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Four behaviour segments of known customers from recency, frequency and value."""
    _, clean = _clean(spark, root)
    return models.kmeans_segments(ops.customer_rfm(sales.customer_summary(clean), reporting_date(as_of)), k=4)


def customer_churn_model(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each known customer's probability of buying nothing in the 30 days after ``as_of``.

    Training and scoring read the purchases several times, so these are written once.
    """
    _, clean = _clean(spark, root)
    purchases = sales.exclude_guests(clean).select("customer_id", "transaction_date", "net_amount")
    path = scratch_path(spark, "purchases")
    writers.overwrite(purchases, path)
    written = writers.read_table(spark, path, schema=purchases.schema)
    return models.churn_scores(written, reporting_date(as_of), horizon_days=30)


def daily_sales_forecast(spark: SparkSession, root: str, horizon_days: int = 28) -> DataFrame:
    """Each store's daily net revenue forecast for the days after its last sale day."""
    _, clean = _clean(spark, root)
    return models.forecast_store_revenue(models.store_daily_series(clean), horizon_days)


def catalog_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Catalog versions whose price or category differ from the product's previous version."""
    feeds = load_feeds(spark, root)
    return ops.catalog_price_changes(feeds.catalog)


def store_region_history(spark: SparkSession, root: str) -> DataFrame:
    """Per store: snapshots, distinct regions, first and latest region."""
    feeds = load_feeds(spark, root)
    return ops.store_region_history(feeds.store_list)


def landing_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines and net revenue by landing delay in days and kind of drop."""
    _, clean = _clean(spark, root)
    return as_report(ops.landing_delay_profile(clean))
