"""Streams survive stops and restarts: every line once, late lines update their own date."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tierflow.operators.cleaning import as_report, clean_sales
from tierflow.operators.sales import daily_store_sales
from tierflow.schemas import LANDED_FIELDS, SALE_FIELDS
from tierflow.streaming import bronze_stream, sales_stream

from .conftest import normalised
from .fixtures import LANDED_DDL, edge_feeds

HEADER = ",".join(SALE_FIELDS)


def _drop(root, day, n, start):
    path = os.path.join(root, f"landing/pos/date={day}/pending_{start:07d}.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(HEADER + "\n")
        for i in range(start, start + n):
            handle.write(f"TXN{i},STR001,P1,1,2.00,0,{day}T10:00:00,CARD,C{i}\n")


def test_bronze_stream_restarts_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = base + "/landing", base + "/bronze", base + "/ckpt"
    # Made-up drop files arriving in two groups.
    _drop(landing, "2025-06-01", 5, 0)
    _drop(landing, "2025-06-02", 3, 100)
    bronze_stream.start_bronze_stream(spark, landing, table, ckpt).awaitTermination()
    bronze_stream.start_bronze_stream(spark, landing, table, ckpt).awaitTermination()
    assert bronze_stream.read_bronze_stream_table(spark, table).count() == 8
    _drop(landing, "2025-06-03", 4, 200)
    bronze_stream.start_bronze_stream(spark, landing, table, ckpt).awaitTermination()
    rows = bronze_stream.read_bronze_stream_table(spark, table)
    assert rows.count() == 12
    assert rows.select("file_path", "line_no").distinct().count() == 12
    assert rows.filter(F.col("line_no") < 2).count() == 0
    assert {r.transaction_id for r in rows.collect()} == {f"TXN{i}" for i in list(range(5)) + list(range(100, 103)) + list(range(200, 204))}


def test_sales_stream_matches_batch_with_late_lines(spark):
    sales, products, stores = edge_feeds(spark)
    # Made-up late line: lands on 20 January for a sale on 1 January.
    late = spark.createDataFrame(
        [("T20", "STR001", "P0001", 2, 10.0, 0, "2025-01-01T18:00:00", "CARD", "C7", "f", dt.datetime(2025, 1, 20))],
        LANDED_DDL,
    )
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, state, table, ckpt = base + "/src", base + "/state", base + "/dss", base + "/ckpt"
    sales.write.parquet(source + "/group=1")
    sales_stream.start_daily_store_sales_stream(spark, source, products, stores, state, table, ckpt).awaitTermination()
    first = as_report(daily_store_sales(clean_sales(sales, products, stores).clean))
    assert normalised(sales_stream.read_daily_store_sales(spark, table).collect()) == normalised(first.collect())
    late.write.parquet(source + "/group=2")
    sales_stream.start_daily_store_sales_stream(spark, source, products, stores, state, table, ckpt).awaitTermination()
    both = sales.unionByName(late).select(*LANDED_FIELDS)
    want = as_report(daily_store_sales(clean_sales(both, products, stores).clean))
    assert normalised(sales_stream.read_daily_store_sales(spark, table).collect()) == normalised(want.collect())
