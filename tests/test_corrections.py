"""Jobs over late and corrected data, receipts, the star schema and pending drops, against their reference SQL."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tierflow.operators import receipts as receipt_ops
from tierflow.operators import star as star_ops
from tierflow.plans import corrections, corrections_sql, layers, receipts, receipts_sql, star, star_sql
from tierflow.plans.inputs import load_feeds
from tierflow.schemas import SILVER_FIELDS

from .conftest import assert_matches_sql, normalised, sf_dir

CASES = {
    "revenue_restatements": (corrections.revenue_restatements, corrections_sql.REVENUE_RESTATEMENTS_SQL),
    "sales_change_log": (corrections.sales_change_log, corrections_sql.SALES_CHANGE_LOG_SQL),
    "sales_as_sold": (corrections.sales_as_sold, corrections_sql.SALES_AS_SOLD_SQL),
    "store_opening_check": (corrections.store_opening_check, corrections_sql.STORE_OPENING_CHECK_SQL),
    "quarantine_replay": (corrections.quarantine_replay, corrections_sql.QUARANTINE_REPLAY_SQL),
    "basket_size_report": (receipts.basket_size_report, receipts_sql.BASKET_SIZE_REPORT_SQL),
    "bought_together": (receipts.bought_together, receipts_sql.BOUGHT_TOGETHER_SQL),
    "product_recommendations": (receipts.product_recommendations, receipts_sql.PRODUCT_RECOMMENDATIONS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_jobs_match_their_sql(spark, name, tables):
    job, sql = CASES[name]
    root = sf_dir(tables)
    assert_matches_sql(job(spark, root), sql, root)


def test_long_receipts_lose_no_pair(spark):
    rows = [("S1", "R1", f"P{i:04d}") for i in range(1500)] + [("S2", "R1", p) for p in ("P0001", "P0002", "é")]
    products = spark.createDataFrame(rows + [("S3", "R9", "P0001")], "store_id string, receipt_id string, product_id string")
    found = receipt_ops.bought_together(products, part=100)
    assert found.count() == 1500 * 1499 // 2 + 2
    row = found.filter("product_a = 'P0001' AND product_b = 'P0002'").first()
    assert tuple(row)[2:] == (2, 3, 2, 2 * 3 / 6)


def test_change_log_resumes_and_replays(spark, tmp_path):
    feeds = load_feeds(spark, sf_dir("sf0.001"))
    log, whole = str(tmp_path / "log"), str(tmp_path / "whole")
    stop = dt.date(2025, 6, 1)
    first = corrections.record_changes(feeds, log, until=stop)
    assert first[-1] <= stop
    before = normalised(corrections.read_changes(spark, log).collect())
    assert corrections.record_changes(feeds, log, until=stop) == []
    assert corrections.record_changes(feeds, log)[0] > stop
    after = corrections.read_changes(spark, log)
    assert normalised(after.filter(F.col("change_date") <= F.lit(stop)).collect()) == before
    corrections.record_changes(feeds, whole)
    assert normalised(after.collect()) == normalised(corrections.read_changes(spark, whole).collect())
    # Applied in date order, the log gives the clean table.
    table = {}
    for _, day in itertools.groupby(sorted(after.collect(), key=lambda r: r["change_date"]), key=lambda r: r["change_date"]):
        day = list(day)
        for r in day:
            if r["change"] in ("delete", "update_before"):
                assert table.pop(r["transaction_id"]) == tuple(r[2:])
        table |= {r["transaction_id"]: tuple(r[2:]) for r in day if r["change"] in ("insert", "update_after")}
    clean = feeds.cleaned().clean.select(*[c for c in SILVER_FIELDS if c not in ("source_file", "ingestion_ts")])
    assert normalised(table.values()) == normalised(clean.collect())


def test_replay_stopped_half_way_adds_nothing_twice(spark, tmp_path):
    root, silver = sf_dir("sf0.001"), str(tmp_path / "silver")
    feeds = load_feeds(spark, root)
    layers.run_silver(spark, feeds, silver, batch_id="b1")
    stores, held = corrections.joint_stores(spark, root), corrections.open_quarantine(spark, silver).count()
    moved = corrections.replay_quarantine(spark, silver, feeds.catalog, stores)
    assert moved > 0 and corrections.open_quarantine(spark, silver).count() == held - moved
    lines = layers.read_silver(spark, silver).count()
    assert corrections.replay_quarantine(spark, silver, feeds.catalog, stores) == 0
    # As if the job had stopped before it listed the released ids: nothing is listed, all rows are there.
    spark.createDataFrame([], "transaction_id string").write.mode("overwrite").parquet(f"{silver}/_released")
    assert corrections.replay_quarantine(spark, silver, feeds.catalog, stores) == moved
    assert layers.read_silver(spark, silver).count() == lines
    assert corrections.open_quarantine(spark, silver).count() == held - moved


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_star_schema_joins_back_to_the_clean_sales(spark, tables):
    root = sf_dir(tables)
    joined = star.star_schema(spark, root)
    keys = [key for key, _ in star.KEYS.values()]
    assert_matches_sql(joined.drop(*keys), star_sql.STAR_WITHOUT_KEYS_SQL, root)
    for key, natural in star.KEYS.values():
        pairs = joined.select(key, natural).distinct()
        assert pairs.count() == pairs.select(key).distinct().count() == pairs.select(natural).distinct().count()
        assert joined.filter(F.col(key).isNull()).count() == 0


def test_facts_without_one_member_are_found(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k long")
    dimension = spark.createDataFrame([(1,), (2,), (2,)], "k long")
    assert tuple(star_ops.broken_keys(facts, {"k": dimension}).first()) == ("k", 2, 1)
