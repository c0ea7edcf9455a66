"""Raw-layer jobs over a landing root: landing zone writes, header checks, layout writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import reporting_date
from ..operators.cleaning import as_report
from ..session import configure, scratch_path
from ..sources import drops, files, tables, writers
from . import layers
from .inputs import load_feeds
from .refresh import refresh_from_feeds, tables_frame


def land_raw(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every landed sale line to a CSV landing zone, one folder per landing date."""
    configure(spark)
    out = out or scratch_path(spark, "landing")
    return files.land_raw(tables.sales(spark, root), out)


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Per pending drop file: whether its header is the declared nine names in order."""
    configure(spark)
    return drops.header_checks(tables.drop_lines(spark, root))


def write_partitioned(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean sale lines in one folder per sale date and report each folder's rows."""
    feeds = load_feeds(spark, root)
    out = out or scratch_path(spark, "silver-layout")
    path = f"{out.rstrip('/')}/transactions"
    writers.write_partitioned(feeds.cleaned().clean, path, "transaction_date")
    written = writers.read_table(spark, path, schema=layers.SILVER_EXACT_SCHEMA)
    return written.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("row_count"))


def table_row_counts(spark: SparkSession, root: str, out: str | None = None, as_of=None) -> DataFrame:
    """Rows written to each layer table by a full refresh of the landed feeds."""
    feeds = load_feeds(spark, root)
    report = refresh_from_feeds(spark, feeds, out or scratch_path(spark, "refresh"), reporting_date(as_of))
    return tables_frame(spark, report)


def read_written_silver(spark: SparkSession, out: str) -> DataFrame:
    return as_report(layers.read_silver(spark, out))
