"""Physical plans: built-ins only on the hot path, no cartesian joins, pruned and pushed-down scans."""

from __future__ import annotations

import datetime as dt

from tierflow.operators import sales as ops
from tierflow.plans import incremental
from tierflow.plans.inputs import load_feeds

from .conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cleaning_and_aggregates_stay_in_the_jvm(spark):
    feeds = load_feeds(spark, sf_dir("sf0.001"))
    clean = feeds.cleaned().clean
    for df in (
        clean,
        ops.daily_store_sales(clean),
        ops.category_performance(clean, feeds.current_products),
        ops.customer_summary(clean),
        ops.region_performance(clean, feeds.current_stores),
    ):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        assert not any(node in plan for node in PAIR_NODES), plan


def test_aggregates_run_in_whole_stage_codegen(spark):
    feeds = load_feeds(spark, sf_dir("sf0.001"))
    df = ops.daily_store_sales(feeds.cleaned().clean)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "*(" in final


def test_dedup_limits_each_key_before_the_shuffle(spark):
    clean = load_feeds(spark, sf_dir("sf0.001")).cleaned().clean
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "WindowGroupLimit" in _plan(clean)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_landing_day_batches_push_their_range_into_the_scan(spark):
    feeds = load_feeds(spark, sf_dir("sf0.001"))
    batch = incremental.batch_of(feeds.sales, dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    plan = _plan(batch)
    assert "PushedFilters" in plan and "ingestion_ts" in plan.split("PushedFilters")[1][:400]


def test_counts_read_only_the_column_they_need(spark):
    feeds = load_feeds(spark, sf_dir("sf0.001"))
    from pyspark.sql import functions as F

    plan = _plan(feeds.sales.agg(F.count_if(F.col("transaction_id").isNull())))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<transaction_id:string>"


def test_top_categories_is_a_bounded_top_k(spark):
    feeds = load_feeds(spark, sf_dir("sf0.001"))
    perf = ops.category_performance(feeds.cleaned().clean, feeds.current_products)
    plan = _plan(ops.top_categories(perf, dt.date(2026, 1, 1)))
    assert "TakeOrderedAndProject" in plan


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from tierflow.operators.cleaning import as_report, clean_sales

    from .fixtures import LANDED_DDL

    # Made-up lines: one store holds a third of all lines and one id is re-sent
    # thousands of times.
    rows = []
    for i in range(3000):
        store = "STR001" if i % 3 == 0 else f"STR{2 + i % 7:03d}"
        rows.append((f"T{i}", store, "P1", 1, 2.0, 0, "2025-01-01T10:00:00", "CARD", f"C{i % 50}", "f", dt.datetime(2025, 1, 2)))
    for j in range(1500):
        rows.append(("HOT", "STR001", "P1", 1 + j % 3, 2.0, 0, "2025-01-01T11:00:00", "CARD", "C1", "f", dt.datetime(2025, 1, 2) + dt.timedelta(seconds=j)))
    sales = spark.createDataFrame(rows, LANDED_DDL).repartition(8)
    products = spark.createDataFrame([("P1", "Home", 2.0, dt.datetime(2025, 1, 1))], "product_id string, category string, unit_price double, ingestion_ts timestamp")
    stores = spark.createDataFrame([(f"STR{k:03d}", "s", "North", "2020-01-01", dt.datetime(2025, 1, 1)) for k in range(1, 10)], "store_id string, store_name string, region string, opened_date string, ingestion_ts timestamp")
    clean = clean_sales(sales, products, stores).clean
    assert clean.filter(F.col("transaction_id") == "HOT").first().quantity == 1 + 1499 % 3
    out = ops.daily_store_sales(clean)
    got = {r.store_id: r.transaction_count for r in as_report(out).collect()}
    assert got["STR001"] == 1000 + 1 and sum(got.values()) == 3001
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_sum" in plan and "partial_count" in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_date_filters_prune_the_silver_layout(spark, scratch_dir):
    from pyspark.sql import functions as F

    from tierflow.plans import layers

    feeds = load_feeds(spark, sf_dir("sf0.001"))
    out = scratch_dir + "/pruned"
    layers.run_silver(spark, feeds, out, batch_id="b1")
    one_day = layers.read_silver(spark, out).filter(F.col("transaction_date") == F.lit("2025-06-01").cast("date"))
    plan = _plan(one_day)
    filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "transaction_date" in filters
