"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tierflow.operators import approx
from tierflow.operators.sales import daily_store_sales
from tierflow.plans.inputs import load_feeds

from .conftest import sf_dir


def _clean(spark):
    return load_feeds(spark, sf_dir("sf0.01")).cleaned().clean


def test_unique_customers_within_five_percent(spark):
    clean = _clean(spark)
    exact = daily_store_sales(clean).select("transaction_date", "store_id", "transaction_count", "unique_customers")
    est = approx.approx_unique_customers(clean)
    want = {(r.transaction_date, r.store_id): (r.transaction_count, r.unique_customers) for r in exact.collect()}
    got = {(r.transaction_date, r.store_id): (r.transaction_count, r.approx_unique_customers) for r in est.collect()}
    assert set(got) == set(want)
    for key, (count, unique) in want.items():
        assert got[key][0] == count
        assert abs(got[key][1] - unique) <= max(2, 0.05 * unique)


def test_quantiles_are_values_of_nearby_rank(spark):
    clean = _clean(spark)
    est = {r.store_id: r for r in approx.approx_order_value_quantiles(clean).collect()}
    values = {}
    for r in clean.select("store_id", F.col("net_amount").cast("double").alias("v")).collect():
        if r.v is not None:
            values.setdefault(r.store_id, []).append(r.v)
    for store, row in est.items():
        vals = sorted(values.get(store, []))
        assert row.n_lines == len(vals)
        if not vals:
            assert row.p50 is None
            continue
        n = len(vals)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters_report_every_large_product(spark):
    clean = _clean(spark)
    total = clean.agg(F.sum("quantity")).first()[0]
    exact = {r.product_id: r.u for r in clean.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    got = {r.product_id: r.units_estimate for r in approx.approx_top_products(clean).collect()}
    for p, u in exact.items():
        if u >= 0.005 * total:
            assert p in got
        if u < 0.004 * total:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.001 * total


def test_heavy_hitters_with_few_counters_stay_within_bound(spark):
    # Made-up keys: fifty ordinary ones and one that holds about 13% of the weight.
    rows = [(f"k{i % 50}", 1 + (i % 7)) for i in range(5000)] + [("hot", 1)] * 3000
    df = spark.createDataFrame(rows, "key string, w int").repartition(7)
    total = sum(w for _, w in rows)
    counters = 20
    got = {r.key: r.estimate for r in approx.heavy_hitters(df, "key", "w", 0.1, counters).collect()}
    assert "hot" in got
    assert 3000 - total / (counters + 1) <= got["hot"] <= 3000
