"""Erased customers leave every table, and the sales figures stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierflow.plans import erasure, gold, silver
from tierflow.sources import tables

from .conftest import normalised, sf_dir


def spelled(customer: str | None) -> str:
    return (customer or "").strip().upper()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_without_the_customers(spark, tmp_path, folder):
    root = sf_dir(folder)
    requests = tables.receipts(spark, root).filter("receipt_id LIKE '%7'").select("customer_id")
    gone = {spelled(r[0]) for r in requests.collect()} - {"", "GUEST"}
    assert gone
    report = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_customers(spark, root, requests, str(tmp_path)).collect()}
    before = {
        "pos_transactions": tables.sales(spark, root),
        "receipt_lines": tables.receipts(spark, root),
        "silver_transactions": silver.silver_transactions(spark, root),
        "silver_quarantine": silver.silver_quarantine(spark, root).drop("batch_id"),
        "customer_summary": gold.customer_summary(spark, root),
    }
    for name, table in before.items():
        place = table.columns.index("customer_id")
        old = [tuple(r) for r in table.collect()]
        hit = [spelled(r[place]) in gone for r in old]
        if name == "customer_summary":
            new = [r for r, h in zip(old, hit) if not h]
        else:
            new = [(*r[:place], "GUEST", *r[place + 1 :]) if h else r for r, h in zip(old, hit)]
        written = spark.read.parquet(f"{tmp_path}/{name}").select(*table.columns)
        assert normalised(written.collect()) == normalised(new)
        assert report[name] == (len(old), sum(hit), len(new))
    figures = ["transaction_date", "store_id", "transaction_count", "units_sold", "net_revenue", "avg_order_value"]
    old, new = gold.daily_store_sales(spark, root), spark.read.parquet(f"{tmp_path}/daily_store_sales")
    assert normalised(new.select(*figures).collect()) == normalised(old.select(*figures).collect())
    lines = spark.read.parquet(f"{tmp_path}/silver_transactions")
    customers = lines.groupBy("transaction_date", "store_id").agg(F.countDistinct("customer_id"))
    assert normalised(new.select("transaction_date", "store_id", "unique_customers").collect()) == normalised(customers.collect())
    counts = [{tuple(r)[:2]: r["unique_customers"] for r in t.collect()} for t in (old.select("transaction_date", "store_id", "unique_customers"), new.select("transaction_date", "store_id", "unique_customers"))]
    assert report["daily_store_sales"] == (len(counts[0]), sum(counts[0][k] != counts[1][k] for k in counts[0]), len(counts[1]))


def test_a_table_that_still_names_a_customer_is_found(spark, tmp_path):
    # Made-up customer ids.
    spark.createDataFrame([(" c1\t",), ("GUEST",), (None,)], "customer_id string").write.parquet(f"{tmp_path}/lines")
    ids = spark.createDataFrame([("C1",), ("guest ",), (" ",), (None,)], "customer_id string")
    requested = erasure.requested_ids(ids)
    assert [r[0] for r in requested.collect()] == ["C1"]
    with pytest.raises(erasure.StillNamed):
        erasure.check_erased(spark, str(tmp_path), ["lines"], requested)
