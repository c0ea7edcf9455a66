"""Incremental maintenance of the silver table and two aggregates, landing day by landing day.

A *batch* is the set of landed sale lines of one UTC landing day.  A
:class:`SalesLedger` keeps, for every transaction id, the winning version so
far (first in the deduplication order) with its rejection tag.  Merging a
batch is "keep the first version in a total order", which is associative and
idempotent: applying batches one by one, several at a time, or replaying one
gives the same state.  Consecutive pending batches may therefore share one
commit (``batches_per_commit``), which catches up with a long backlog sooner.

The ledger, the clean table and the customer summary are keyed logs
(:mod:`tierflow.sources.keyed`): a commit writes the rows that it changes, not the
tables.  Each commit writes, in this order, the ledger's changes, the outputs that
depend on them, and finally a progress row naming the last batch applied.  A
run that stops before the progress row is redone from the previous commit,
and every write of a commit overwrites its own location, so a replay never
double counts.  The aggregates are maintained for only what changed:
customers or sale dates of ids whose clean state changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.times import parse_sale_time, utc_date
from ..operators import sales as ops
from ..operators.cleaning import OUTCOME, derive_columns, null_id_rejects, tag_winners
from ..operators.dedup import latest_products, sale_version_order
from ..operators.lookup import backfill_price
from ..operators.membership import keep_latest_in_place, probable_rows_of
from ..schemas import GUEST, LANDED_FIELDS
from ..session import configure
from ..sources import fs, writers
from ..sources.keyed import KeyedLog
from .layers import SILVER_EXACT_SCHEMA

PROGRESS_SCHEMA = "commit int, last_batch date, batches int"

TAGGED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.IntegerType()),
        T.StructField("transaction_ts", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField(OUTCOME, T.StringType()),
    ]
)


@dataclass
class Changes:
    """What one commit changed: the previous and new winners of ids whose winner changed."""

    before: DataFrame
    after: DataFrame


class SalesLedger:
    """Winning version of every sale line id, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame, store_list: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog
        self.store_list = store_list
        self.winners = KeyedLog(f"{self.root}/ledger", TAGGED_SCHEMA, "transaction_id")

    def _progress_path(self) -> str:
        return f"{self.root}/_progress"

    def progress(self) -> list[tuple[int, dt.date, int]]:
        """Committed (commit, last batch, batches) rows, oldest first."""
        if not fs.exists(self.spark, self._progress_path()):
            return []
        rows = writers.read_table(self.spark, self._progress_path(), schema=PROGRESS_SCHEMA).distinct().collect()
        return sorted((r["commit"], r["last_batch"], r["batches"]) for r in rows)

    def last_commit(self) -> tuple[int, dt.date | None]:
        done = self.progress()
        return (done[-1][0], done[-1][1]) if done else (0, None)

    def clean(self, tagged: DataFrame) -> DataFrame:
        """Exact clean rows of tagged winners: price backfill and derived columns.

        Only lines without a price meet the catalog, so a large one doesn't move the others.
        """
        valid = tagged.filter(F.col(OUTCOME).isNull()).select(*LANDED_FIELDS)
        priced, unpriced = valid.filter(F.col("unit_price").isNotNull()), valid.filter(F.col("unit_price").isNull())
        return derive_columns(priced.unionByName(backfill_price(unpriced, latest_products(self.catalog))))

    def clean_where(self, commit: int, value: Column, wanted: DataFrame) -> DataFrame:
        """Clean rows as of ``commit`` whose ``value`` is in the single column of ``wanted``, NULL included.

        ``wanted`` has each value once.  Most rows of other values are left out where they are read.
        """
        keys = wanted.toDF("__wanted")
        valid = self.winners.read(self.spark, commit).filter(F.col(OUTCOME).isNull()).withColumn("__value", value)
        near = probable_rows_of(valid, keys.toDF("__value"), "__value")
        return self.clean(near.join(keys, F.col("__value").eqNullSafe(F.col("__wanted"))).select(*TAGGED_SCHEMA.names))

    def apply(self, batch: DataFrame, commit: int) -> Changes:
        """Merge ``batch`` into the state of the commit before ``commit``; write the winners that it changes.

        Only ids that come again, in the batch or among the stored versions, go through the
        deduplication window; all other lines are written where they were read.
        Stored versions win ties, and are written again only if they are judged otherwise now.
        """
        keyed = batch.filter(F.col("transaction_id").isNotNull()).select(*LANDED_FIELDS)
        before = self.winners.read(self.spark, commit - 1, keyed.select("transaction_id")).checkpoint()
        stored = before.select(*LANDED_FIELDS, F.struct(OUTCOME).alias("__stored"))
        versions = stored.unionByName(keyed, allowMissingColumns=True)
        order = [*sale_version_order(), F.col("__stored").isNull()]
        merged = tag_winners(keep_latest_in_place(versions, "transaction_id", order), self.store_list)
        changed = merged.filter(F.col("__stored").isNull() | ~F.col(OUTCOME).eqNullSafe(F.col(f"__stored.{OUTCOME}")))
        self.winners.write(changed, commit, older=before)
        after = self.winners.changed(self.spark, commit)
        return Changes(before=before.join(after.select("transaction_id"), "transaction_id", "left_semi"), after=after)

    def record(self, commit: int, last_batch, batches: int) -> None:
        row = self.spark.createDataFrame([(commit, last_batch, batches)], PROGRESS_SCHEMA)
        writers.overwrite(row, f"{self._progress_path()}/entry={commit:08d}")


def landing_days(sales: DataFrame) -> list[dt.date]:
    """Distinct UTC landing days of the sale lines, in order (one entry per calendar day)."""
    return sorted(r[0] for r in sales.select(utc_date("ingestion_ts").alias("d")).distinct().collect())


def batch_of(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Sale lines that landed on days ``first`` to ``last``; a range on the timestamp prunes the scan."""
    lo = F.to_timestamp(F.lit(first.isoformat()))
    hi = F.to_timestamp(F.lit((last + dt.timedelta(days=1)).isoformat()))
    return sales.filter((F.col("ingestion_ts") >= lo) & (F.col("ingestion_ts") < hi))


def pending_groups(days: list[dt.date], after: dt.date | None, per_commit: int) -> list[list[dt.date]]:
    todo = [d for d in days if after is None or d > after]
    return [todo[i : i + per_commit] for i in range(0, len(todo), per_commit)]


class Maintained:
    """An output kept current from ledger changes; subclasses say how."""

    def update(self, ledger: SalesLedger, changes: Changes, batch: DataFrame, commit: int) -> None:
        raise NotImplementedError


def commit_batch(
    ledger: SalesLedger, outputs: list[Maintained], batch: DataFrame, commit: int, last_batch, batches: int
) -> None:
    """Merge ``batch`` into the ledger and its outputs as commit ``commit``, then record it.

    The lines are read from their source once and kept while the commit needs them.
    """
    batch = batch.select(*LANDED_FIELDS).persist()
    try:
        changes = ledger.apply(batch, commit)
        for out in outputs:
            out.update(ledger, changes, batch, commit)
    finally:
        batch.unpersist()
    ledger.record(commit, last_batch, batches)


class CleanTable(Maintained):
    """The clean sale-line table, merged by transaction id, plus a per-commit quarantine."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.rows = KeyedLog(f"{self.root}/clean", SILVER_EXACT_SCHEMA, "transaction_id")

    def update(self, ledger, changes, batch, commit):
        rejected = changes.after.filter(F.col(OUTCOME).isNotNull())
        was_clean = changes.before.filter(F.col(OUTCOME).isNull())
        left = was_clean.join(rejected.select("transaction_id"), "transaction_id", "left_semi")
        self.rows.write(ledger.clean(changes.after), commit, removed=left, older=changes.before)
        writers.overwrite(rejected.unionByName(null_id_rejects(batch)), f"{self.root}/quarantine/commit={commit:08d}")

    def read(self, spark: SparkSession, commit: int) -> DataFrame:
        return self.rows.read(spark, commit)


class CustomerSummaryTable(Maintained):
    """Customer summary upserted for the customers whose clean lines changed."""

    SCHEMA = T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("lifetime_orders", T.LongType()),
            T.StructField("lifetime_value", T.DecimalType(28, 2)),
            T.StructField("last_purchase_date", T.DateType()),
            T.StructField("first_purchase_date", T.DateType()),
        ]
    )

    def __init__(self, root: str):
        self.rows = KeyedLog(f"{root.rstrip('/')}/customer_summary", self.SCHEMA, "customer_id")

    def update(self, ledger, changes, batch, commit):
        lines = changes.before.unionByName(changes.after).filter(F.col(OUTCOME).isNull())
        touched = lines.select("customer_id").filter(F.col("customer_id") != F.lit(GUEST)).distinct().checkpoint()
        fresh = ops.customer_summary(ledger.clean_where(commit, F.col("customer_id"), touched)).checkpoint()
        self.rows.write(fresh, commit, removed=touched.join(fresh, "customer_id", "left_anti"))

    def read(self, spark: SparkSession, commit: int) -> DataFrame:
        return self.rows.read(spark, commit)


DSS_SCHEMA = (
    "store_id string, transaction_count bigint, units_sold bigint, net_revenue decimal(28,2), "
    "avg_order_value decimal(18,2), unique_customers bigint, transaction_date date"
)
DSS_COLUMNS = [
    "transaction_date",
    "store_id",
    "transaction_count",
    "units_sold",
    "net_revenue",
    "avg_order_value",
    "unique_customers",
]


class DailyStoreSalesTable(Maintained):
    """Daily store sales, laid out by sale date; only touched dates are rewritten.

    A touched date's folder is replaced with its recomputed rows (dynamic
    partition overwrite); a touched date left with no clean rows is
    overwritten with an empty result, so it reads back as no rows.
    """

    def __init__(self, path: str):
        self.path_ = path.rstrip("/")

    def update(self, ledger, changes, batch, commit):
        spark = ledger.spark
        sold_on = utc_date(parse_sale_time("transaction_ts"))
        lines = changes.before.unionByName(changes.after).filter(F.col(OUTCOME).isNull())
        touched = lines.select(sold_on.alias("transaction_date")).distinct().checkpoint()
        dates = [r[0] for r in touched.collect()]
        if not dates:
            return
        rows = ledger.clean_where(commit, sold_on, touched)
        fresh = ops.daily_store_sales(rows).select(*DSS_COLUMNS)
        fresh = fresh.checkpoint(eager=True)
        # Without the hint each task writes a file for every date, and their number grows with the tasks.
        (
            fresh.hint("rebalance", "transaction_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("transaction_date")
            .parquet(self.path_)
        )
        present = {r[0] for r in fresh.select("transaction_date").distinct().collect()}
        empty = spark.createDataFrame([], T.StructType([f for f in fresh.schema.fields if f.name != "transaction_date"]))
        for d in dates:
            if d not in present:
                folder = "__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()
                empty.write.mode("overwrite").parquet(f"{self.path_}/transaction_date={folder}")

    def read(self, spark: SparkSession) -> DataFrame:
        return writers.read_table(spark, self.path_, schema=DSS_SCHEMA).select(*DSS_COLUMNS)


def run_incremental(
    spark: SparkSession,
    sales: DataFrame,
    catalog: DataFrame,
    store_list: DataFrame,
    root: str,
    outputs: list[Maintained],
    batches_per_commit: int = 64,
    max_commits: int | None = None,
) -> int:
    """Apply every landing day not yet applied, in order; return the number of commits made.

    ``max_commits`` stops the run early (a later run resumes at the first
    unapplied batch).
    """
    configure(spark)
    from ..session import checkpoint_dir

    checkpoint_dir(spark)
    ledger = SalesLedger(spark, root, catalog, store_list)
    commit, last = ledger.last_commit()
    made = 0
    for group in pending_groups(landing_days(sales), last, batches_per_commit):
        if max_commits is not None and made >= max_commits:
            break
        commit += 1
        commit_batch(ledger, outputs, batch_of(sales, group[0], group[-1]), commit, group[-1], len(group))
        made += 1
    return made


def replay(
    spark: SparkSession,
    sales: DataFrame,
    catalog: DataFrame,
    store_list: DataFrame,
    root: str,
    outputs: list[Maintained],
    day: dt.date,
) -> None:
    """Apply an already applied landing day again as a new commit; the state does not change."""
    ledger = SalesLedger(spark, root, catalog, store_list)
    commit, last = ledger.last_commit()
    commit_batch(ledger, outputs, batch_of(sales, day, day), commit + 1, last, 0)


def _feeds(spark: SparkSession, root: str):
    from .inputs import load_feeds

    return load_feeds(spark, root)


def incremental_silver_merge(
    spark: SparkSession, root: str, out: str | None = None, batches_per_commit: int = 64
) -> DataFrame:
    """Maintain the clean sale-line table by merging each landing day; return it after the last."""
    from ..operators.cleaning import as_report
    from ..schemas import SILVER_FIELDS
    from ..session import scratch_path

    feeds = _feeds(spark, root)
    out = out or scratch_path(spark, "incremental-silver")
    table = CleanTable(out)
    run_incremental(spark, feeds.sales, feeds.catalog, feeds.store_list, out, [table], batches_per_commit)
    commit, _ = SalesLedger(spark, out, feeds.catalog, feeds.store_list).last_commit()
    return as_report(table.read(spark, commit)).select(*SILVER_FIELDS)


def customer_summary_upsert(
    spark: SparkSession, root: str, out: str | None = None, batches_per_commit: int = 64
) -> DataFrame:
    """Keep the customer summary current by upserting the customers each landing day touches."""
    from ..operators.cleaning import as_report
    from ..session import scratch_path

    feeds = _feeds(spark, root)
    out = out or scratch_path(spark, "incremental-customers")
    table = CustomerSummaryTable(out)
    run_incremental(spark, feeds.sales, feeds.catalog, feeds.store_list, out, [table], batches_per_commit)
    commit, _ = SalesLedger(spark, out, feeds.catalog, feeds.store_list).last_commit()
    return as_report(table.read(spark, commit))


def daily_store_sales_refresh_dates(
    spark: SparkSession, root: str, out: str | None = None, batches_per_commit: int = 64
) -> DataFrame:
    """Refresh daily store sales by rewriting only the sale dates each landing day touches."""
    from ..operators.cleaning import as_report
    from ..session import scratch_path

    feeds = _feeds(spark, root)
    out = out or scratch_path(spark, "incremental-daily")
    table = DailyStoreSalesTable(f"{out.rstrip('/')}/daily_store_sales")
    run_incremental(spark, feeds.sales, feeds.catalog, feeds.store_list, out, [table], batches_per_commit)
    return as_report(table.read(spark))
