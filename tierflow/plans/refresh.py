"""A full refresh, raw feeds to serving, in one Spark application.

Stages run in order -- bronze, silver, gold -- each reading only what the
previous stage wrote.  The first stage to fail ends the run with its error.
After gold, the freshness gate and the serving constraints are checked;
failed checks are written as alert rows and block publishing of the tables
they concern.  Every row count comes from the writes themselves.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..schemas import GOLD_TABLES
from ..session import configure
from ..sources import writers
from . import bronze, layers
from .gold import write_alerts
from .inputs import Feeds
from .serving import publish


class StageFailed(RuntimeError):
    """A refresh stage failed; ``completed`` lists the stages that finished before it."""

    def __init__(self, stage: str, completed: list, cause: BaseException):
        super().__init__(f"refresh stage {stage!r} failed: {cause}")
        self.stage = stage
        self.completed = completed


@dataclass
class RefreshReport:
    stages: list[tuple[str, int, float]] = field(default_factory=list)
    tables: dict[str, int] = field(default_factory=dict)
    published: DataFrame | None = None
    alerts: int = 0


BronzeWriter = Callable[[str], dict[str, int]]


def _bronze_from_files(spark: SparkSession, landing_root: str, products_json: str, stores_csv: str, run_ts) -> BronzeWriter:
    def write(out: str) -> dict[str, int]:
        return {
            "bronze_transactions": bronze.run_bronze_transactions(spark, landing_root, out, run_ts),
            "bronze_products": bronze.run_bronze_products(spark, products_json, out, run_ts),
            "bronze_stores": bronze.run_bronze_stores(spark, stores_csv, out, run_ts),
        }

    return write


def _bronze_from_feeds(feeds: Feeds) -> BronzeWriter:
    def write(out: str) -> dict[str, int]:
        tables = bronze.bronze_from_tables(feeds.sales, feeds.catalog, feeds.store_list)
        paths = bronze.bronze_paths(out)
        return {f"bronze_{name}": writers.overwrite(df, paths[name]) for name, df in tables.items()}

    return write


def run_refresh(
    spark: SparkSession,
    write_bronze: BronzeWriter,
    out: str,
    batch_id: str,
    as_of,
    serving_root: str | None = None,
    run_ts=None,
) -> RefreshReport:
    """Run bronze, silver and gold under ``out``, then checks, alerts and publishing."""
    configure(spark)
    base = out.rstrip("/")
    bronze_out, silver_out, gold_out = f"{base}/bronze", f"{base}/silver", f"{base}/gold"
    report = RefreshReport()

    def silver_stage() -> dict[str, int]:
        feeds = Feeds(
            sales=bronze.read_bronze(spark, bronze_out, "transactions"),
            catalog=bronze.read_bronze(spark, bronze_out, "products"),
            store_list=bronze.read_bronze(spark, bronze_out, "stores"),
        )
        dims = layers.run_silver_dimensions(spark, feeds, silver_out)
        facts = layers.run_silver(spark, feeds, silver_out, batch_id)
        return {
            "silver_products": dims["products"],
            "silver_stores": dims["stores"],
            "silver_transactions": facts["clean"],
            "silver_quarantine": facts["quarantined"],
        }

    def gold_stage() -> dict[str, int]:
        paths = layers.silver_paths(silver_out)
        products = writers.read_table(spark, paths["products"])
        stores = writers.read_table(spark, paths["stores"])
        return layers.run_gold(spark, layers.read_silver(spark, silver_out), products, stores, gold_out)

    for name, stage in (("bronze", lambda: write_bronze(bronze_out)), ("silver", silver_stage), ("gold", gold_stage)):
        start = time.perf_counter()
        try:
            counts = stage()
        except Exception as exc:
            raise StageFailed(name, list(report.stages), exc) from exc
        report.tables.update(counts)
        report.stages.append((name, int(sum(counts.values())), time.perf_counter() - start))

    gold_tables = {n: writers.read_table(spark, layers.gold_paths(gold_out)[n]) for n in GOLD_TABLES}
    report.alerts = write_alerts(gold_tables, as_of, run_ts, f"{base}/_alerts/batch_id={batch_id}")
    if serving_root:
        report.published = publish(spark, gold_tables, serving_root, as_of)
    return report


def refresh_from_files(
    spark: SparkSession,
    landing_root: str,
    products_json: str,
    stores_csv: str,
    out: str,
    run_ts,
    as_of,
    batch_id: str = "batch-0001",
    serving_root: str | None = None,
) -> RefreshReport:
    """Full refresh from raw files: CSV drops, the catalog JSON array and the store CSV."""
    writer = _bronze_from_files(spark, landing_root, products_json, stores_csv, run_ts)
    return run_refresh(spark, writer, out, batch_id, as_of, serving_root, run_ts)


def refresh_from_feeds(
    spark: SparkSession, feeds: Feeds, out: str, as_of, batch_id: str = "batch-0001", serving_root: str | None = None
) -> RefreshReport:
    """Full refresh from feeds already landed as tables, keeping their landing lineage."""
    return run_refresh(spark, _bronze_from_feeds(feeds), out, batch_id, as_of, serving_root)


def stages_frame(spark: SparkSession, report: RefreshReport) -> DataFrame:
    return spark.createDataFrame(report.stages, "stage string, rows_written bigint, seconds double")


def tables_frame(spark: SparkSession, report: RefreshReport) -> DataFrame:
    return spark.createDataFrame(
        [(k, int(v)) for k, v in report.tables.items()], "table_name string, row_count bigint"
    )
