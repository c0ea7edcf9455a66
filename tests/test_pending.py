"""Pending drop files against Python's own CSV reader, and the delivery profile against its SQL."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tierflow.operators import pending as ops
from tierflow.plans import deliveries, deliveries_sql, pending
from tierflow.plans.inputs import load_feeds
from tierflow.schemas import SALE_FIELDS
from tierflow.sources import tables

from .conftest import assert_matches_sql, sf_dir

NUMBERS = {"quantity": int, "discount_pct": int, "unit_price": float}


def parsed(field: str, text: str):
    return NUMBERS[field](text) if text and field in NUMBERS else text or None


def expected(lines: list, stores: set) -> dict:
    """Outcome, id and product of each data line."""
    heads = {r["file_path"]: r["line"].lstrip("﻿").rstrip("\r").split(",") for r in lines if r["line_no"] == 1}
    out, last = {}, {}
    for r in sorted(lines, key=lambda r: (r["file_path"], r["line_no"])):
        place, text = (r["file_path"], r["line_no"]), r["line"].rstrip("\r")
        if r["line_no"] == 1 or not text.strip():
            continue
        names, fields = heads.get(r["file_path"], []), next(csv.reader([text]))
        if sorted(names) != sorted(SALE_FIELDS):
            out[place] = ("bad_header", None, None)
            continue
        try:
            row = {n: parsed(n, f) for n, f in zip(names, fields, strict=True)}
        except ValueError:
            out[place] = ("malformed", None, None)
            continue
        if row["transaction_id"] is None:
            out[place] = ("null_transaction_id", None, None)
            continue
        if row["transaction_id"] in last:
            out[last[row["transaction_id"]]] = ("duplicate", None, None)
        last[row["transaction_id"]] = place
        if (row["quantity"] or 0) <= 0 or row["store_id"] is None or row["product_id"] is None:
            out[place] = ("invalid_quantity_or_null_key", None, None)
        elif row["store_id"] not in stores:
            out[place] = ("unknown_store", None, None)
        else:
            out[place] = ("clean", row["transaction_id"], row["product_id"])
    return out


def shuffled(lines: list) -> list[tuple]:
    """The same files with their columns in another order; lines without nine fields stay as they are."""
    draw, orders, out = random.Random(3), {}, []
    for r in sorted(lines, key=lambda r: (r["file_path"], r["line_no"])):
        fields = next(csv.reader([r["line"].lstrip("\ufeff").rstrip("\r")]), [])
        order, text = orders.setdefault(r["file_path"], draw.sample(range(9), 9)), io.StringIO()
        csv.writer(text, lineterminator="").writerow([fields[k] for k in order] if len(fields) == 9 else [])
        out.append((r["file_path"], r["line_no"], text.getvalue() if len(fields) == 9 else r["line"]))
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_line_is_accounted_for(spark, name):
    root = sf_dir(name)
    lines = tables.drop_lines(spark, root)
    found = pending.clean_pending_drops(spark, root).collect()
    stores = {r["store_id"] for r in tables.stores(spark, root).collect()}
    want = expected(lines.collect(), stores)
    assert len(found) == len(want)
    assert {(r["file_path"], r["line_no"]): (r["outcome"], r["transaction_id"], r["product_id"]) for r in found} == want


def test_column_order_makes_no_difference_and_reruns_agree(spark, tmp_path):
    root = sf_dir("sf0.01")
    feeds, lines = load_feeds(spark, root), tables.drop_lines(spark, root)
    turned = spark.createDataFrame(shuffled(lines.collect()), "file_path string, line_no int, line string")
    results = []
    for table in (lines, turned, turned):
        pending.clean_drops(table, feeds, str(tmp_path / "out"))
        clean = spark.read.parquet(str(tmp_path / "out/transactions"))
        rejected = spark.read.parquet(str(tmp_path / "out/_quarantine")).select("file_path", "line_no", "outcome")
        columns = sorted(clean.columns)
        results.append([sorted(map(tuple, df.collect()), key=repr) for df in (clean.select(*columns), rejected)])
    assert results[0] == results[1] == results[2]


def test_odd_headers_and_fields(spark):
    # Made-up drop lines with faults of every kind.
    good = ",".join(SALE_FIELDS)
    row = "T{},S1,P1,2,1.5,0,2025-01-02T03:04:05,CARD,C1"
    files = {
        "a": ["﻿" + good + "\r", row.format(1) + "\r", "  ", row.format(2) + ",extra", 'T3,S1,"P,1",2,1.5,0,,CARD,'],
        "b": [good.replace("store_id", "shop"), row.format(4)],
        "c": [good + ",store_id", row.format(5)],
        "d": [good, row.format(1), row.format(6).replace(",2,", ",two,"), row.format("")[1:], row.format(7).replace("S1", "S9")],
    }
    lines = [(f, k + 1, text) for f, texts in files.items() for k, text in enumerate(texts)] + [("e", 2, row.format(8))]
    catalog = spark.createDataFrame([], "product_id string, category string, unit_price double, ingestion_ts timestamp")
    stores = spark.createDataFrame([("S1",)], "store_id string")
    read = ops.read_by_header(spark.createDataFrame(lines, "file_path string, line_no int, line string")).checkpoint()
    judged = ops.judge_lines(read, catalog, stores)
    outcomes = {(r["file_path"], r["line_no"]): r["outcome"] for r in judged.collect()}
    assert outcomes == {
        ("a", 2): "duplicate", ("a", 4): "malformed", ("a", 5): "clean", ("b", 2): "bad_header", ("c", 2): "bad_header",
        ("d", 2): "clean", ("d", 3): "malformed", ("d", 4): "null_transaction_id", ("d", 5): "unknown_store", ("e", 2): "bad_header",
    }
    assert judged.filter(F.col("product_id") == "P,1").count() == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delivery_profile_matches_its_sql(spark, name):
    root = sf_dir(name)
    assert_matches_sql(deliveries.delivery_profile(spark, root), deliveries_sql.DELIVERY_PROFILE_SQL, root)
