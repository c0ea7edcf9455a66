"""Publishing checked aggregate tables to serving and querying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import reporting_date
from ..operators import quality
from ..schemas import GOLD_TABLES
from ..sources import serving
from .gold import gold_frames, written_gold
from .inputs import load_feeds


class ChecksFailed(RuntimeError):
    """Raised when a table is conformed or published although its checks failed."""


def check_results(tables: dict[str, DataFrame], as_of) -> dict[str, bool]:
    """Per aggregate table: whether all its constraint checks and the freshness gate pass."""
    constraints = quality.check_constraints(tables)
    failing = {r["table_name"] for r in constraints.filter(~F.col("passed")).select("table_name").distinct().collect()}
    fresh = quality.freshness_gate(tables["daily_store_sales"], as_of).first()["passed"]
    return {name: bool(fresh) and name not in failing for name in tables}


def publish(
    spark: SparkSession, tables: dict[str, DataFrame], serving_root: str | None, as_of, schema: str = serving.SERVING_SCHEMA
) -> DataFrame:
    """Create the serving tables if absent and load each table whose checks pass.

    A blocked table keeps its earlier serving content.  Returns one row per
    table: whether it was published and the rows loaded.
    """
    serving.create_serving_tables(spark, serving_root, schema)
    ok = check_results(tables, as_of)
    rows = []
    for name in GOLD_TABLES:
        loaded = serving.load_serving_table(spark, tables[name], name, schema) if ok[name] else 0
        rows.append((name, ok[name], int(loaded)))
    return spark.createDataFrame(rows, "table_name string, published boolean, rows bigint")


def publish_serving(spark: SparkSession, root: str, as_of=None, serving_root: str | None = None) -> DataFrame:
    """Build the aggregate tables, check them and publish those that pass."""
    return publish(spark, written_gold(spark, root), serving_root, reporting_date(as_of))


def conform_serving_types(spark: SparkSession, root: str, table: str = "customer_summary") -> DataFrame:
    """An aggregate table shaped to its serving types; refused when its checks fail."""
    tables = gold_frames(load_feeds(spark, root))
    failed = quality.table_constraints(table, tables[table]).filter(~F.col("passed")).limit(1).collect()
    if failed:
        raise ChecksFailed(f"{table} breaks its serving contract: {failed[0]['check_name']}")
    return serving.conform_serving_types(tables[table], table)


def scan_serving(spark: SparkSession, as_of=None, schema: str = serving.SERVING_SCHEMA) -> DataFrame:
    """The analyst query (top categories over the trailing 30 days) on the serving tables."""
    return serving.scan_serving(spark, reporting_date(as_of), schema=schema)
