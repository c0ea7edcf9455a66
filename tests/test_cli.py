"""The command line runs named jobs and a full refresh."""

from __future__ import annotations

import os
import tempfile

from tierflow.__main__ import main, named_jobs

from .conftest import sf_dir


def test_named_jobs_cover_the_reports():
    jobs = named_jobs()
    for name in ("daily_store_sales", "silver_transactions", "customer_rfm", "reconcile_counts", "land_raw"):
        assert name in jobs


def test_report_writes_its_result(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dss"
    assert main(["report", "daily_store_sales", "--root", sf_dir("sf0.001"), "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["report", "no_such_job", "--root", sf_dir("sf0.001"), "--out", out], spark=spark) == 2


def test_refresh_from_raw_files(spark):
    from pyspark.sql import functions as F

    from tierflow.sources import files

    root = sf_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files.land_raw(spark.read.parquet(f"{root}/pos_transactions.parquet"), base + "/landing")
    stores = spark.read.parquet(f"{root}/store_feed.parquet").select("store_id", "store_name", "region", "opened_date")
    stores.coalesce(1).write.options(**files.CSV_WRITE_OPTIONS).csv(base + "/stores")
    products = spark.read.parquet(f"{root}/product_feed.parquet").select(
        F.to_json(F.struct("product_id", "category", "unit_price")).alias("j")
    )
    with open(os.path.join(base, "products.json"), "w") as handle:
        handle.write("[\n" + ",\n".join(r.j for r in products.collect()) + "\n]\n")
    code = main(
        [
            "refresh",
            "--landing", base + "/landing",
            "--products", base + "/products.json",
            "--stores", base + "/stores",
            "--out", base + "/lake",
            "--run-ts", "2026-01-02T03:00:00",
            "--as-of", "2026-01-01",
            "--serving", base + "/serving",
        ],
        spark=spark,
    )
    assert code == 0
    assert spark.read.parquet(base + "/lake/gold/daily_store_sales").count() > 0
