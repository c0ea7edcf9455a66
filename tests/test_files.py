"""Round trips through files: drop-file scans, landing zone, feeds, appends and layouts."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import tempfile

from pyspark.sql import functions as F

from tierflow.operators.cleaning import as_report
from tierflow.operators.validate import quarantine_invalid
from tierflow.schemas import LANDED_FIELDS, SALE_FIELDS
from tierflow.sources import drops, files, writers
from tierflow.sources.lineage import add_lineage

from .conftest import normalised, sf_dir


HEADER = ",".join(SALE_FIELDS)

# Made-up drop files with the defects real drops have: a byte-order mark,
# carriage returns, blank lines, short and long lines, quoted commas and
# values that do not parse.
DROPS = {
    "landing/pos/date=2025-03-01/pending_0000001.csv": "﻿" + HEADER + "\n"
    + "TXN1,STR001,P000000001,2,10.50,5,2025-03-01T10:00:00,CARD,C1\n"
    + "\n"
    + "TXN2,STR001,P000000002,two,3.00,0,2025-03-01T11:00:00,CASH,C2\n"
    + "TXN3,STR002,P000000003,1,12,50,10,2025-03-01T12:00:00,UPI,C3\n"
    + "TXN4,STR002,\"P0,X\",1,4.00,5.5,2025-03-01T13:00:00,WALLET,C4\n"
    + ",STR003,P000000004,1,1.00\n",
    "landing/pos/date=2025-03-02/pending_0000002.csv": HEADER.replace("store_id,product_id", "product_id,store_id")
    + "\r\n"
    + "TXN5,P000000005,STR004,3,2.00,0,2025-03-02 09:00:00,CARD,C5\r\n"
    + "TXN6,P000000006,STR004,1,1.00,0,02/03/2025 09:00,card,\r\n",
}


def _write_drops(root: str) -> None:
    for rel, text in DROPS.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write(text)


def _parse(field: str, kind: str):
    if field == "":
        return None
    try:
        return {"int": int, "double": float}.get(kind, str)(field)
    except ValueError:
        return None


KINDS = ["str", "str", "str", "int", "double", "int", "str", "str", "str"]


def _brute_force() -> dict:
    """Expected rows per (file, line): Python's csv module, then the permissive typing rules."""
    out = {}
    for rel, text in DROPS.items():
        for no, line in enumerate(text.split("\n")[:-1], start=1):
            line = line.rstrip("\r")
            if no == 1 or not line.strip():
                continue
            fields = next(csv.reader(io.StringIO(line)))
            padded = (fields + [""] * 9)[:9]
            values = [_parse(f, k) for f, k in zip(padded, KINDS)]
            malformed = len(fields) != 9 or any(
                f != "" and v is None for f, v in zip(padded, values)
            )
            out[(rel, no)] = (tuple(values), line if malformed else None)
    return out


def test_scan_matches_python_csv(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_drops(root)
    got = {
        (r.file_path, r.line_no): (tuple(r[f] for f in SALE_FIELDS), r[drops.CORRUPT])
        for r in drops.scan_drops(spark, root, capture_corrupt=True).collect()
    }
    assert got == _brute_force()


def test_header_check_flags_swapped_columns(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_drops(root)
    got = {r.file_path: r.header_matches for r in drops.header_checks(drops.read_numbered_lines(spark, root)).collect()}
    assert got == {
        "landing/pos/date=2025-03-01/pending_0000001.csv": True,
        "landing/pos/date=2025-03-02/pending_0000002.csv": False,
    }


def test_line_numbers_survive_split_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rel = "landing/pos/date=2025-04-01/pending_big.csv"
    os.makedirs(os.path.join(root, os.path.dirname(rel)))
    with open(os.path.join(root, rel), "w") as handle:
        handle.write(HEADER + "\n")
        for i in range(2, 40002):
            handle.write(f"TXN{i},STR001,P1,{i % 7},1.00,0,2025-04-01T10:00:00,CARD,C{i}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = drops.read_numbered_lines(spark, root)
        assert lines.select(F.spark_partition_id()).distinct().count() > 1
        bad = lines.filter((F.col("line_no") > 1) & (F.col("line") != F.concat(F.lit("TXN"), F.col("line_no"), F.lit(",STR001,P1,"), F.col("line_no") % 7, F.lit(",1.00,0,2025-04-01T10:00:00,CARD,C"), F.col("line_no"))))
        assert bad.count() == 0
        assert lines.count() == 40001
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_lineage_columns(spark):
    df = spark.createDataFrame([("a",)], "x string")
    row = add_lineage(df, "2026-01-02T03:00:00", F.lit("landing/f.csv")).first()
    assert str(row.ingestion_ts) == "2026-01-02 03:00:00"
    assert row.ingestion_date == "2026-01-02" and row.source_file == "landing/f.csv"


def test_land_raw_round_trip(spark):
    sales = spark.read.parquet(f"{sf_dir('odd')}/pos_transactions.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landing"
    counts = {r.date: r.row_count for r in files.land_raw(sales, root).collect()}
    back = files.read_landed(spark, root)
    assert sum(counts.values()) == sales.count() == back.count()
    per_folder = {r.date: r["count"] for r in back.groupBy("date").count().collect()}
    assert per_folder == counts
    blank = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in sales.select(*SALE_FIELDS).dtypes]
    assert normalised(back.select(*SALE_FIELDS).collect()) == normalised(sales.select(*blank).collect())
    folders = [d for d in os.listdir(root) if d.startswith("date=")]
    for d in folders:
        for name in os.listdir(os.path.join(root, d)):
            if name.endswith(".csv"):
                with open(os.path.join(root, d, name), encoding="utf-8") as handle:
                    assert handle.readline().rstrip("\n") == HEADER


def test_store_csv_and_catalog_json_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up stores: a long non-ASCII name, spaces, an empty and a NULL field.
    rows = [("STR001", "Ålesund Øst " + "é" * 250, " North ", "2020-01-01"), ("STR002", "", None, "01/02/2021")]
    df = spark.createDataFrame(rows, "store_id string, store_name string, region string, opened_date string")
    df.coalesce(1).write.options(**files.CSV_WRITE_OPTIONS).option("quoteAll", "true").csv(root + "/stores")
    back = files.read_csv_text(spark, root + "/stores")
    assert back.columns == ["store_id", "store_name", "region", "opened_date"]
    assert normalised(back.collect()) == normalised([rows[0], ("STR002", None, None, "01/02/2021")])
    with open(root + "/products.json", "w") as handle:
        handle.write('[\n  {"product_id": "P1", "category": "Home", "unit_price": 2.5},\n  {"product_id": "P2", "category": null, "unit_price": null}\n]\n')
    cat = files.read_json_array(spark, root + "/products.json")
    assert cat.columns == ["category", "product_id", "unit_price"]
    assert dict(cat.dtypes)["unit_price"] == "double"
    assert normalised(cat.collect()) == normalised([("Home", "P1", 2.5), (None, "P2", None)])


def test_append_accepts_a_new_column(spark):
    sales = spark.read.parquet(f"{sf_dir('odd')}/pos_transactions.parquet").select(*LANDED_FIELDS)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/q"
    first, second = sales.filter(F.col("quantity") < 0), sales.filter(~(F.col("quantity") < 0) | F.col("quantity").isNull())
    writers.append(quarantine_invalid(first, with_rules=False), path)
    writers.append(quarantine_invalid(second), path)
    back = writers.read_table(spark, path, merge_schema=True)
    assert back.count() == quarantine_invalid(sales).count()
    assert back.filter(F.col("failed_rules").isNull()).count() == first.count()


def test_partitioned_write_keeps_one_date_per_folder(spark):
    from tierflow.plans.inputs import load_feeds
    from tierflow.plans.layers import SILVER_EXACT_SCHEMA

    clean = load_feeds(spark, sf_dir("sf0.001")).cleaned().clean
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    writers.write_partitioned(clean, path, "transaction_date")
    writers.write_partitioned(clean.filter(F.col("transaction_date") < "2025-02-01"), path, "transaction_date")
    back = writers.read_table(spark, path, schema=SILVER_EXACT_SCHEMA)
    assert back.count() == clean.filter(F.col("transaction_date") < "2025-02-01").count()
    folders = [d for d in os.listdir(path) if d.startswith("transaction_date=")]
    assert len(folders) == back.select("transaction_date").distinct().count()
    files_per_folder = [len([f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]) for d in folders]
    assert max(files_per_folder) <= 2
    assert normalised(as_report(back).collect()) == normalised(
        as_report(clean.filter(F.col("transaction_date") < "2025-02-01")).select(*back.columns).collect()
    )


def test_empty_drop_folder_gives_empty_scan(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rel = os.path.join(root, "landing/pos/date=2025-05-01/pending_empty.csv")
    os.makedirs(os.path.dirname(rel))
    with open(rel, "w") as handle:
        handle.write(HEADER + "\n")
    assert drops.scan_drops(spark, root).count() == 0


def test_serving_tables_follow_the_requested_root(spark):
    from tierflow.sources import serving

    a = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    b = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame(
        [("C1", 2, 10.5, None, None)],
        "customer_id string, lifetime_orders bigint, lifetime_value double, first_purchase_date date, last_purchase_date date",
    )
    serving.create_serving_tables(spark, a, "gold_roots")
    serving.load_serving_table(spark, rows, "customer_summary", "gold_roots")
    serving.create_serving_tables(spark, schema="gold_roots")
    assert serving.read_serving_table(spark, "customer_summary", "gold_roots").count() == 1
    serving.create_serving_tables(spark, b, "gold_roots")
    serving.load_serving_table(spark, rows, "customer_summary", "gold_roots")
    assert spark.read.parquet(b + "/customer_summary").count() == 1
    assert spark.read.parquet(a + "/customer_summary").count() == 1


def test_blocked_tables_keep_their_serving_content(spark):
    from tierflow.plans import serving as plans
    from tierflow.sources import serving

    root = sf_dir("sf0.001")
    published = plans.publish_serving(spark, root, dt.date(2026, 1, 1)).filter("published")
    assert "customer_summary" in {r.table_name for r in published.collect()}
    before = serving.read_serving_table(spark, "customer_summary").count()
    # No sales exist for the day before this date, so the freshness gate blocks every table.
    blocked = plans.publish_serving(spark, root, dt.date(2050, 1, 1)).collect()
    assert not any(r.published or r.rows for r in blocked)
    assert serving.read_serving_table(spark, "customer_summary").count() == before > 0


def test_rerunning_a_batch_changes_nothing(spark):
    from tierflow.plans import layers
    from tierflow.plans.inputs import load_feeds

    feeds = load_feeds(spark, sf_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = layers.run_silver(spark, feeds, out, batch_id="b1")
    q1 = normalised(layers.read_quarantine(spark, out).collect())
    s1 = normalised(as_report(layers.read_silver(spark, out)).collect())
    again = layers.run_silver(spark, feeds, out, batch_id="b1")
    assert again == first
    assert normalised(layers.read_quarantine(spark, out).collect()) == q1
    assert normalised(as_report(layers.read_silver(spark, out)).collect()) == s1
    layers.run_silver(spark, feeds, out, batch_id="b2")
    both = layers.read_quarantine(spark, out)
    assert {r.batch_id for r in both.select("batch_id").distinct().collect()} == {"b1", "b2"}
    assert both.filter(F.col("batch_id") == "b1").count() == first["quarantined"]
    assert first["raw"] == first["clean"] + first["quarantined"] + first["duplicates"]
