"""Aggregate (gold) jobs and the analyst queries and checks over them.

Trailing windows and the freshness gate look back from ``as_of``, or from today without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import reporting_date
from ..operators import quality
from ..operators import sales as ops
from ..operators.cleaning import as_report
from ..schemas import GOLD_TABLES
from ..session import scratch_path
from ..sources import writers
from ..sources.lineage import timestamp_literal
from . import layers
from .inputs import Feeds, load_feeds


def gold_frames(feeds: Feeds) -> dict[str, DataFrame]:
    """The four aggregate tables (exact decimals) of the landed feeds."""
    return layers.build_gold(feeds.cleaned().clean, feeds.current_products, feeds.current_stores)


def _written(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    path = (out or scratch_path(spark, "gold")).rstrip("/") + f"/{name}"
    writers.overwrite(df, path)
    return as_report(writers.read_table(spark, path, schema=df.schema))


def daily_store_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return what each store sold each day."""
    feeds = load_feeds(spark, root)
    return _written(spark, ops.daily_store_sales(feeds.cleaned().clean), "daily_store_sales", out)


def category_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return daily net revenue and units per product category."""
    feeds = load_feeds(spark, root)
    df = ops.category_performance(feeds.cleaned().clean, feeds.current_products)
    return _written(spark, df, "category_performance", out)


def customer_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return lifetime orders, value and purchase dates per known customer."""
    feeds = load_feeds(spark, root)
    return _written(spark, ops.customer_summary(feeds.cleaned().clean), "customer_summary", out)


def region_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return daily net revenue and lines per store region."""
    feeds = load_feeds(spark, root)
    df = ops.region_performance(feeds.cleaned().clean, feeds.current_stores)
    return _written(spark, df, "region_performance", out)


def gold_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four aggregate tables from one read of the clean rows; report their sizes."""
    feeds = load_feeds(spark, root)
    out = out or scratch_path(spark, "gold")
    counts = layers.run_gold(spark, feeds.cleaned().clean, feeds.current_products, feeds.current_stores, out)
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in GOLD_TABLES], "table_name string, row_count bigint"
    )


def top_categories(spark: SparkSession, root: str, as_of=None, k: int = 5, days: int = 30) -> DataFrame:
    """The ``k`` categories with the highest net revenue over the trailing ``days``."""
    feeds = load_feeds(spark, root)
    perf = ops.category_performance(feeds.cleaned().clean, feeds.current_products)
    return as_report(ops.top_categories(perf, reporting_date(as_of), k, days))


def filter_trailing_days(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily store sales rows dated on or after ``as_of`` minus ``days``."""
    feeds = load_feeds(spark, root)
    return as_report(ops.filter_trailing_days(ops.daily_store_sales(feeds.cleaned().clean), reporting_date(as_of), days))


def freshness_gate(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Whether the day before ``as_of`` has daily store sales."""
    feeds = load_feeds(spark, root)
    return quality.freshness_gate(ops.daily_store_sales(feeds.cleaned().clean), reporting_date(as_of))


def written_gold(spark: SparkSession, root: str, out: str | None = None) -> dict[str, DataFrame]:
    """The four aggregate tables, built in one cleaning run and read back from where they were written."""
    feeds = load_feeds(spark, root)
    out = out or scratch_path(spark, "gold")
    layers.run_gold(spark, feeds.cleaned().clean, feeds.current_products, feeds.current_stores, out)
    return {name: layers.read_gold(spark, out, name) for name in GOLD_TABLES}


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the serving contract of each aggregate table, as written."""
    return quality.check_constraints(written_gold(spark, root))


def write_alerts(tables: dict[str, DataFrame], as_of, run_ts, path: str) -> int:
    """Check written aggregate tables and write one alert row per failed check; return how many."""
    freshness = quality.freshness_gate(tables["daily_store_sales"], as_of)
    stamp = timestamp_literal(run_ts) if run_ts is not None else F.current_timestamp()
    return writers.overwrite(quality.quality_alerts(freshness, quality.check_constraints(tables), stamp), path)


def quality_alerts(spark: SparkSession, root: str, as_of=None, run_ts=None, out: str | None = None) -> DataFrame:
    """Write alert records for every failed freshness or constraint check, and return them."""
    path = (out or scratch_path(spark, "alerts")).rstrip("/") + "/_alerts"
    write_alerts(written_gold(spark, root), reporting_date(as_of), run_ts, path)
    return writers.read_table(spark, path, schema="table_name string, check_name string, alert_time timestamp, message string")
