"""Refreshes that stop, alerts that are written, and drop files that are set aside."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tierflow.functions.times import reporting_date
from tierflow.plans import bronze, gold, refresh, serving
from tierflow.plans.inputs import load_feeds
from tierflow.schemas import GOLD_TABLES, SALE_FIELDS
from tierflow.sources import writers

from .conftest import sf_dir


def test_a_failed_silver_stage_ends_the_refresh(spark, tmp_path):
    feeds = load_feeds(spark, sf_dir("sf0.001"))

    def without_quantities(out: str) -> dict[str, int]:
        tables = bronze.bronze_from_tables(feeds.sales, feeds.catalog, feeds.store_list)
        tables["stores"] = tables["stores"].drop("store_id")
        return {name: writers.overwrite(df, bronze.bronze_paths(out)[name]) for name, df in tables.items()}

    with pytest.raises(refresh.StageFailed) as failed:
        refresh.run_refresh(spark, without_quantities, str(tmp_path), "b1", dt.date(2026, 1, 1))
    assert failed.value.stage == "silver"
    assert [stage for stage, _, _ in failed.value.completed] == ["bronze"]
    assert not os.path.exists(tmp_path / "gold") and not os.path.exists(tmp_path / "_alerts")


def test_failed_checks_are_written_as_alerts_and_block_publishing(spark, tmp_path):
    tables = gold.written_gold(spark, sf_dir("sf0.001"))
    as_of, path = dt.date(2026, 1, 1), str(tmp_path / "alerts")
    assert serving.check_results(tables, as_of)["customer_summary"]
    twice = tables["customer_summary"].limit(5)
    tables["customer_summary"] = tables["customer_summary"].unionByName(twice)
    written = gold.write_alerts(tables, as_of, "2026-01-02T03:00:00", path)
    alerts = spark.read.parquet(path).collect()
    assert written == len(alerts)
    assert ("customer_summary", "primary_key_unique") in {(r["table_name"], r["check_name"]) for r in alerts}
    assert {r["alert_time"] for r in alerts} == {dt.datetime(2026, 1, 2, 3)}
    published = {r["table_name"]: r["published"] for r in serving.publish(spark, tables, None, as_of, "alerted").collect()}
    assert set(published) == set(GOLD_TABLES)
    assert not published["customer_summary"]


def test_alerts_of_a_stale_table(spark):
    alerts = gold.quality_alerts(spark, sf_dir("sf0.001"), as_of=dt.date(2050, 1, 1)).collect()
    assert ("daily_store_sales", "freshness") in {(r["table_name"], r["check_name"]) for r in alerts}


def test_files_with_another_header_are_set_aside(spark, tmp_path):
    # Made-up drop files: the second one has two columns swapped.
    row = "T{},S1,P1,2,1.5,0,2025-01-02T03:04:05,CARD,C1"
    swapped = [SALE_FIELDS[0], SALE_FIELDS[2], SALE_FIELDS[1], *SALE_FIELDS[3:]]
    for name, header in (("a", ["\ufeff" + SALE_FIELDS[0], *SALE_FIELDS[1:]]), ("b", swapped)):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{name}.csv").write_text("\n".join([",".join(header), row.format(name)]) + "\n")
    out = str(tmp_path / "out")
    assert bronze.run_bronze_transactions(spark, str(tmp_path / "in"), out, "2026-01-02T03:00:00") == 1
    assert bronze.read_bronze(spark, out, "transactions").first()["transaction_id"] == "Ta"
    assert [os.path.basename(r["source_file"]) for r in spark.read.parquet(out + "/_set_aside").collect()] == ["b.csv"]


def test_reporting_date_follows_the_clock():
    today = dt.datetime.now(dt.timezone.utc).date()
    assert today <= reporting_date(None) <= today + dt.timedelta(days=1)
    assert reporting_date("2026-01-01") == reporting_date(dt.date(2026, 1, 1)) == dt.date(2026, 1, 1)


def test_headers_are_looked_up_once_for_both_bronze_tables(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    # A made-up drop file.
    line = "TXN1,STR001,P1,1,2.00,0,2025-06-01T10:00:00,CARD,C1"
    (tmp_path / "in" / "a.csv").write_text(bronze.drops.EXPECTED_HEADER + "\n" + line + "\n")
    looked, real = [], bronze.drops.declared_files
    monkeypatch.setattr(bronze.drops, "declared_files", lambda *a: looked.append(a) or real(*a))
    assert bronze.run_bronze_transactions(spark, str(tmp_path / "in"), str(tmp_path / "out"), "2026-01-02T03:00:00") == 1
    assert len(looked) == 1
