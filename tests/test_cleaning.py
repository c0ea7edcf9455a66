"""The cleaning rules on hand-made lines: validity, latest version, amounts, guest default, edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tierflow.functions.amounts import gross_amount, net_amount
from tierflow.functions.text import default_guest
from tierflow.operators import dedup, validate
from tierflow.operators.cleaning import as_report, clean_sales
from tierflow.operators.quality import reconcile_counts
from tierflow.operators.sales import daily_store_sales

from .fixtures import LANDED_DDL, edge_feeds


def test_validity_rules_at_their_boundaries(spark):
    # Made-up sale lines, as in every test of this module.
    lines = {
        "one unit": ("S-a", "P-a", 1),
        "no units": ("S-a", "P-a", 0),
        "units unknown": ("S-a", "P-a", None),
        "largest return": ("S-a", "P-a", -(2**31)),
        "store unknown": (None, "P-a", 3),
        "product unknown": ("S-a", None, 3),
        "empty ids": ("", "", 3),
    }
    rows = [(name, *line) for name, line in lines.items()]
    df = spark.createDataFrame(rows, "transaction_id string, store_id string, product_id string, quantity int")
    valid = {r.transaction_id for r in validate.filter_valid(df).collect()}
    assert valid == {"one unit", "empty ids"}
    assert {r.transaction_id for r in validate.quarantine_invalid(df).collect()} == set(lines) - valid


def test_version_with_latest_landing_wins_to_the_microsecond(spark):
    noon = dt.datetime(2024, 2, 29, 12)
    landed = {"first": noon, "last": noon + dt.timedelta(microseconds=1), "untimed": None}
    rows = [("sale-7", *[None] * 8, source, at) for source, at in landed.items()]
    kept = dedup.dedup_latest(spark.createDataFrame(rows, LANDED_DDL)).collect()
    assert [r.source_file for r in kept] == ["last"]


def test_large_prices_are_exact_and_too_large_ones_raise(spark):
    import pytest

    df = spark.createDataFrame([(3, 1e10), (1, 1e17)], "q int, p double")
    gross = df.select("p", gross_amount("q", "p").cast("string").alias("g"))
    assert gross.filter("p < 1e11").first().g == "30000000000.00"
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        gross.collect()


def test_amounts(spark):
    df = spark.createDataFrame([(7, 3.35, 15), (5, 5.02, 5), (1, 0.05, 150)], "q int, p double, d int")
    gross = gross_amount("q", "p")
    out = df.select(gross.cast("double").alias("g"), net_amount(gross, "d").cast("double").alias("n")).collect()
    assert (out[0].g, out[0].n) == (23.45, 19.93)
    assert out[1].n == 23.85
    assert out[2].n == -0.03


def test_guest_default(spark):
    df = spark.createDataFrame([(None,), (" ",), ("",), ("Guest",), ("k-09",)], "customer_id string")
    assert [r[0] for r in df.select(default_guest("customer_id")).collect()] == ["GUEST", " ", "", "Guest", "k-09"]


def test_edge_fixture_outcomes(spark):
    sales, products, stores = edge_feeds(spark)
    cleaned = clean_sales(sales, products, stores)
    clean = {r.transaction_id: r for r in as_report(cleaned.clean).collect()}
    assert sorted(clean) == ["T1", "T3", "T4", "T6", "T7", "T8"]
    assert clean["T1"].net_amount == 30.0
    assert (clean["T3"].unit_price, clean["T3"].net_amount, clean["T3"].customer_id) == (10.0, 18.0, "GUEST")
    assert clean["T4"].net_amount == 23.85
    assert clean["T6"].unit_price is None and clean["T6"].net_amount is None
    assert clean["T7"].gross_amount == 10.0 and clean["T7"].net_amount is None
    assert clean["T8"].transaction_ts is None and clean["T8"].transaction_date is None
    reasons = {(r.transaction_id, r.rejection_reason) for r in cleaned.quarantine.collect()}
    assert reasons == {
        ("T2", "invalid_quantity_or_null_key"),
        ("T5", "unknown_store"),
        (None, "null_transaction_id"),
        ("T9", "invalid_quantity_or_null_key"),
    }
    counts = reconcile_counts(sales, cleaned.tagged).first().asDict()
    assert counts == {
        "raw_rows": 12,
        "null_id_rows": 1,
        "duplicate_rows": 2,
        "invalid_rows": 2,
        "unknown_store_rows": 1,
        "clean_rows": 6,
    }


def test_edge_fixture_daily_store_sales(spark):
    sales, products, stores = edge_feeds(spark)
    out = as_report(daily_store_sales(clean_sales(sales, products, stores).clean))
    got = {(r.transaction_date, r.store_id): tuple(r)[2:] for r in out.collect()}
    d = dt.date(2025, 1, 1)
    assert got == {
        (d, "STR001"): (3, 10, 71.85, 23.95, 2),
        (d, "STR002"): (2, 2, None, None, 1),
        (None, "STR002"): (1, 1, 10.0, 10.0, 1),
    }


def test_mean_rounds_half_up_exactly(spark):
    from tierflow.functions.amounts import mean_to_cents

    df = spark.createDataFrame([(0.01,), (0.02,)], "v double").select(F.col("v").cast("decimal(18,2)").alias("v"))
    agg = df.agg(F.sum("v").alias("s"), F.count("v").alias("n")).select(mean_to_cents("s", "n").cast("double"))
    assert agg.first()[0] == 0.02
    neg = spark.createDataFrame([(-0.01,), (-0.02,)], "v double").select(F.col("v").cast("decimal(18,2)").alias("v"))
    agg = neg.agg(F.sum("v").alias("s"), F.count("v").alias("n")).select(mean_to_cents("s", "n").cast("double"))
    assert agg.first()[0] == -0.02


def test_serving_cast_raises_instead_of_losing_a_value(spark):
    import pytest

    from tierflow.sources.serving import conform_serving_types

    # Made-up summary row whose lifetime value does not fit NUMERIC(14,2).
    df = spark.createDataFrame(
        [("C1", 3, 1.0e13, dt.date(2025, 1, 2), dt.date(2025, 1, 1))],
        "customer_id string, lifetime_orders bigint, lifetime_value double, last_purchase_date date, first_purchase_date date",
    )
    with pytest.raises(Exception, match="does not fit"):
        conform_serving_types(df, "customer_summary").collect()
    ok = conform_serving_types(df.withColumn("lifetime_value", F.lit(12.5)), "customer_summary").first()
    assert ok.lifetime_orders == 3 and float(ok.lifetime_value) == 12.5
