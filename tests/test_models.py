"""Segments are a k-means fixed point; churn and forecast beat simple baselines on held-out data."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tierflow.operators import models
from tierflow.operators.reports import customer_rfm
from tierflow.operators.sales import customer_summary
from tierflow.plans import reports
from tierflow.plans.inputs import load_feeds
from tierflow.sources import writers

from .conftest import sf_dir


def _clean(spark):
    return load_feeds(spark, sf_dir("sf0.01")).cleaned().clean


def test_auc_matches_brute_force(spark):
    # Made-up labels and scores with ties.
    rows = [(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.3), (1, 0.3), (0, 0.1), (0, 0.1), (1, 0.95)]
    df = spark.createDataFrame(rows, "label int, s double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(models.auc(df, "label", "s") - want) < 1e-12


def test_kmeans_is_a_fixed_point(spark):
    rfm = customer_rfm(customer_summary(_clean(spark)), dt.date(2026, 1, 1))
    seg = models.kmeans_segments(rfm, k=4)
    feats = {r.customer_id: (r.f_frequency, r.f_monetary, r.f_recency) for r in models.segment_features(rfm).collect()}
    rows = seg.collect()
    assert len(rows) == len(feats)
    members = {}
    for r in rows:
        members.setdefault(r.segment, []).append(feats[r.customer_id])
    assert sorted(members) == [0, 1, 2, 3]
    centres = {s: [sum(x[i] for x in pts) / len(pts) for i in range(3)] for s, pts in members.items()}
    for r in rows:
        x = feats[r.customer_id]
        d = [math.dist(x, centres[s]) for s in range(4)]
        assert d[r.segment] <= min(d) + 1e-9
        assert abs(r.distance - d[r.segment]) <= 1e-6


def test_churn_model_beats_recency_on_a_later_month(spark, tmp_path):
    clean = _clean(spark)
    # Jobs share a session with counted writes, which models must survive.
    assert writers.overwrite(spark.range(3), str(tmp_path / "counted")) == 3
    auc = models.churn_auc(clean, dt.date(2025, 10, 1), dt.date(2025, 11, 1), horizon_days=30)
    held_out = models.churn_labels(clean, dt.date(2025, 11, 1), 30)
    recency_auc = models.auc(held_out, "label", "recency_days")
    assert auc > recency_auc
    assert auc > 0.55
    scores = models.churn_scores(clean, dt.date(2026, 1, 1))
    stats = scores.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0


def test_forecast_is_no_worse_than_a_flat_mean(spark):
    clean = _clean(spark)
    cutoff = dt.date(2025, 11, 30)
    history = models.store_daily_series(clean, end=cutoff)
    forecast = models.forecast_store_revenue(history, horizon_days=28)
    actual = models.store_daily_series(clean).filter(
        (F.col("transaction_date") > F.lit(cutoff)) & (F.col("transaction_date") <= F.date_add(F.lit(cutoff), 28))
    )
    level = history.filter(F.col("transaction_date") > F.date_sub(F.lit(cutoff), 28)).groupBy("store_id").agg(
        F.avg("revenue").alias("flat")
    )
    joined = (
        forecast.join(actual, (forecast.store_id == actual.store_id) & (forecast.forecast_date == actual.transaction_date))
        .drop(actual.store_id)
        .join(level, "store_id")
    )
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_revenue") - F.col("revenue"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("revenue"))).alias("flat"),
    ).first()
    assert err["model"] <= err["flat"] * 1.05


def test_churn_reads_the_landed_lines_once(spark, sf001, monkeypatch):
    seen = []
    monkeypatch.setattr(models, "churn_scores", lambda purchases, *args, **kwargs: seen.append(purchases) or purchases)
    reports.customer_churn_model(spark, sf001, dt.date(2026, 1, 1))
    files = seen[0].inputFiles()
    assert files and not [f for f in files if sf001 in f]
