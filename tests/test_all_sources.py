"""The refresh from every source, against SQL over lines that Python's CSV reader parsed."""

from __future__ import annotations

import csv

import pyarrow as pa
import pytest

from tierflow.plans import layers, sources
from tierflow.plans.silver_sql import LANDED_COLUMNS, clean_ctes
from tierflow.schemas import SALE_FIELDS

from .conftest import normalised, oracle, sf_dir

NUMBERS = {"quantity": int, "discount_pct": int, "unit_price": float}

CLEANED = f"""
WITH everything AS (
  SELECT {LANDED_COLUMNS} FROM pos_transactions UNION ALL SELECT {LANDED_COLUMNS} FROM receipt_lines
  UNION ALL SELECT {", ".join(SALE_FIELDS)}, source_file, TIMESTAMPTZ '2100-01-01' FROM pending),
all_stores AS (SELECT store_id FROM store_feed UNION ALL SELECT store_id FROM store_updates),
{clean_ctes("everything", stores="all_stores")}
"""
DAILY = f"""{CLEANED}
SELECT transaction_date, store_id, count(*) AS n, sum(quantity) AS units, CAST(sum(net_amount) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM clean GROUP BY ALL
"""
REJECTED = f"{CLEANED} SELECT source_file, rejection_reason, count(*) AS n FROM quarantine GROUP BY ALL"


def parsed_lines(con) -> pa.Table:
    """Readable lines of the pending files; of those with the same id the last."""
    names, rows, unkeyed = {}, {}, []
    for path, number, line in con.execute("SELECT file_path, line_no, line FROM feed_lines ORDER BY ALL").fetchall():
        text = line.rstrip("\r")
        if number == 1:
            names[path] = text.lstrip("﻿").split(",")
            continue
        if not text.strip() or sorted(names.get(path, [])) != sorted(SALE_FIELDS):
            continue
        fields = next(csv.reader([text]))
        try:
            row = {n: NUMBERS.get(n, str)(f) if f else None for n, f in zip(names[path], fields, strict=True)}
        except ValueError:
            continue
        row["source_file"] = path
        if row["transaction_id"] is None:
            unkeyed.append(row)
        else:
            rows[row["transaction_id"]] = row
    types = {"quantity": pa.int32(), "discount_pct": pa.int32(), "unit_price": pa.float64()}
    schema = pa.schema([(n, types.get(n, pa.string())) for n in [*SALE_FIELDS, "source_file"]])
    return pa.Table.from_pylist([*rows.values(), *unkeyed], schema=schema)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_source_counts_each_line_once(spark, tmp_path, tables):
    root, out = sf_dir(tables), str(tmp_path / "out")
    con = oracle(root)
    con.register("pending", parsed_lines(con))
    daily = sources.all_sources_refresh(spark, root, out)
    kept = daily.select("transaction_date", "store_id", "transaction_count", "units_sold", "net_revenue", "unique_customers")
    assert normalised(kept.collect()) == normalised(con.execute(DAILY).fetchall())
    clean = layers.read_silver(spark, f"{out}/silver")
    assert clean.count() == sum(r["transaction_count"] for r in daily.collect())
    assert clean.filter("source_file LIKE '%pending_%'").count() > 0
    rejected = layers.read_quarantine(spark, f"{out}/silver").groupBy("source_file", "rejection_reason").count()
    assert normalised(rejected.collect()) == normalised(con.execute(REJECTED).fetchall())
