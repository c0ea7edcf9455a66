"""Incremental merges: stop and resume, replay, deletions, and equality with a full rebuild."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tierflow.operators.cleaning import as_report, clean_sales
from tierflow.operators.membership import keep_latest_in_place
from tierflow.operators.sales import customer_summary, daily_store_sales
from tierflow.plans import incremental
from tierflow.plans.inputs import load_feeds
from tierflow.schemas import SILVER_FIELDS

from .conftest import normalised, sf_dir
from .fixtures import LANDED_DDL, edge_feeds

F1 = "landing/pos/date=2025-01-02/drop_000.csv"


def _outputs(root):
    return [
        incremental.CleanTable(root),
        incremental.CustomerSummaryTable(root),
        incremental.DailyStoreSalesTable(root + "/daily_store_sales"),
    ]


def _read(spark, root, outputs):
    ledger = incremental.SalesLedger(spark, root, None, None)
    commit, _ = ledger.last_commit()
    clean, customers, daily = outputs
    return (
        as_report(clean.read(spark, commit)).select(*SILVER_FIELDS),
        as_report(customers.read(spark, commit)),
        as_report(daily.read(spark)),
    )


def test_stop_resume_and_replay_equal_a_rebuild(spark):
    feeds = load_feeds(spark, sf_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outs = _outputs(root)
    made = incremental.run_incremental(spark, feeds.sales, feeds.catalog, feeds.store_list, root, outs, 40, max_commits=3)
    assert made == 3
    ledger = incremental.SalesLedger(spark, root, feeds.catalog, feeds.store_list)
    commit, last = ledger.last_commit()
    assert commit == 3
    days = incremental.landing_days(feeds.sales)
    assert last == days[119]
    rest = incremental.run_incremental(spark, feeds.sales, feeds.catalog, feeds.store_list, root, outs, 40)
    assert rest == -(-len(days) // 40) - 3
    clean, customers, daily = _read(spark, root, outs)
    full = feeds.cleaned().clean
    assert normalised(clean.collect()) == normalised(as_report(full).select(*SILVER_FIELDS).collect())
    assert normalised(customers.collect()) == normalised(as_report(customer_summary(full)).collect())
    assert normalised(daily.collect()) == normalised(as_report(daily_store_sales(full)).collect())
    incremental.replay(spark, feeds.sales, feeds.catalog, feeds.store_list, root, outs, days[5])
    again = _read(spark, root, outs)
    assert normalised(again[0].collect()) == normalised(clean.collect())
    assert normalised(again[2].collect()) == normalised(daily.collect())
    assert incremental.run_incremental(spark, feeds.sales, feeds.catalog, feeds.store_list, root, outs, 40) == 0


def test_a_correction_moves_a_line_and_empties_a_date(spark):
    sales, products, stores = edge_feeds(spark)
    # Made-up correction landing a day later: T4 moves to 2 January and T7 becomes invalid.
    later = dt.datetime(2025, 1, 5)
    fix = spark.createDataFrame(
        [
            ("T4", "STR001", "P0002", 5, 5.02, 5, "2025-01-02T12:00:00", "CARD", None, F1, later),
            ("T7", "STR002", "P0001", 0, 10.00, None, "2025-01-01T15:00:00", "CARD", "C2", F1, later),
            ("T10", "STR002", "P0001", 1, 1.00, 0, "2025-01-09T15:00:00", "CARD", "C9", F1, dt.datetime(2025, 1, 4)),
        ],
        LANDED_DDL,
    )
    undo = spark.createDataFrame(
        [("T10", "STR002", "P0001", -1, 1.00, 0, "2025-01-09T15:00:00", "CARD", "C9", F1, dt.datetime(2025, 1, 6))],
        LANDED_DDL,
    )
    everything = sales.unionByName(fix).unionByName(undo)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    outs = _outputs(root)
    assert incremental.run_incremental(spark, everything, products, stores, root, outs, 1) == 5
    clean, customers, daily = _read(spark, root, outs)
    full = clean_sales(everything, products, stores).clean
    assert normalised(clean.collect()) == normalised(as_report(full).select(*SILVER_FIELDS).collect())
    assert normalised(daily.collect()) == normalised(as_report(daily_store_sales(full)).collect())
    assert dt.date(2025, 1, 9) not in {r.transaction_date for r in daily.collect()}
    assert "C9" not in {r.customer_id for r in customers.collect()}
    # The last day landed one line, so its commit wrote one row of each log, not the tables.
    ledger = incremental.SalesLedger(spark, root, products, stores)
    assert [r.transaction_id for r in ledger.winners.changed(spark, 5).collect()] == ["T10"]
    assert outs[0].rows.changed(spark, 5).count() == 0


def test_each_sale_date_is_one_file_however_many_tasks_write(spark):
    _, products, _ = edge_feeds(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up sales of one date in 40 stores, so that every task of the aggregation has some.
    many = spark.range(40).selectExpr(
        "concat('N', id) AS transaction_id", "concat('S', id) AS store_id", "'P0001' AS product_id", "1 AS quantity",
        "2.0D AS unit_price", "0 AS discount_pct", "'2025-01-01T10:00:00' AS transaction_ts", "'CARD' AS payment_method",
        "'C1' AS customer_id", "'f' AS source_file", "TIMESTAMP'2025-01-02' AS ingestion_ts",
    )
    known = spark.range(40).selectExpr("concat('S', id) AS store_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1500b")
    try:
        daily = incremental.DailyStoreSalesTable(root + "/daily")
        incremental.run_incremental(spark, many, products, known, root, [daily])
    finally:
        for name in ("coalescePartitions.parallelismFirst", "coalescePartitions.minPartitionSize", "advisoryPartitionSizeInBytes"):
            spark.conf.unset(f"spark.sql.adaptive.{name}")
    assert daily.read(spark).count() == 40
    files = [f for f in os.listdir(root + "/daily/transaction_date=2025-01-01") if f.endswith(".parquet")]
    assert len(files) == 1


def test_lines_that_come_once_stay_where_they_lie(spark):
    rows = spark.range(0, 1000, 1, 4).selectExpr("concat('k', id % 990) AS key", "id AS n").withColumn("was", F.spark_partition_id())
    kept = keep_latest_in_place(rows, "key", [F.col("n").desc()])
    found = {r.key: r.n for r in kept.collect()}
    assert found == {f"k{n % 990}": n for n in range(1000)} and kept.count() == 990
    once = kept.filter("n BETWEEN 10 AND 989").withColumn("now", F.spark_partition_id())
    # By chance a few lines may be taken for repeated ones.
    assert once.filter("now = was").count() > 950
