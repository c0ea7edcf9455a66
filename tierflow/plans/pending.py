"""Cleaning drop files that no job has read yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pending
from ..operators.cleaning import as_report
from ..session import scratch_path
from ..sources import tables, writers
from .inputs import Feeds, load_feeds


def clean_drops(lines: DataFrame, feeds: Feeds, out: str) -> DataFrame:
    """Judge every line, write the clean ones by sale date and the others with reason and text.

    Both tables are replaced by what ``lines`` holds, so a rerun on the same files changes
    nothing.  Returns one row per data line.
    """

    def written(table: DataFrame, name: str) -> DataFrame:
        writers.overwrite(table, f"{out}/{name}")
        return writers.read_table(lines.sparkSession, f"{out}/{name}", schema=table.schema)

    read = written(pending.read_by_header(lines), "_read")
    judged = written(pending.judge_lines(read, feeds.catalog, feeds.store_list), "_judged")
    clean = judged.filter(F.col("outcome") == pending.CLEAN).drop("outcome", "line")
    writers.write_partitioned(clean, f"{out}/transactions", "transaction_date")
    rejected = judged.filter(F.col("outcome") != pending.CLEAN).select("file_path", "line_no", "outcome", "line")
    writers.overwrite(rejected, f"{out}/_quarantine")
    return judged


def clean_pending_drops(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean all pending drop files and account for each of their lines."""
    feeds = load_feeds(spark, root)
    judged = clean_drops(tables.drop_lines(spark, root), feeds, out or scratch_path(spark, "pending"))
    columns = "file_path, line_no, outcome, transaction_id, store_id, product_id, quantity, unit_price, net_amount"
    return as_report(judged.select(*columns.split(", "), "transaction_date", "customer_id"))
