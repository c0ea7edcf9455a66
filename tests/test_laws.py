"""Laws the cleaned tables and aggregates must obey on the landed test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierflow.operators import dedup, lookup, validate
from tierflow.operators.sales import category_performance, customer_summary, daily_store_sales, region_performance
from tierflow.plans.inputs import load_feeds
from tierflow.schemas import GUEST, LANDED_FIELDS

from .conftest import normalised, sf_dir


def _feeds(spark):
    return load_feeds(spark, sf_dir("odd"))


def test_valid_and_invalid_split_the_input(spark):
    sales = _feeds(spark).sales.select(*LANDED_FIELDS)
    valid = validate.filter_valid(sales).count()
    invalid = validate.quarantine_invalid(sales)
    assert valid + invalid.count() == sales.count()
    assert invalid.filter(F.size("failed_rules") == 0).count() == 0


def test_dedup_is_idempotent_and_counts(spark):
    sales = _feeds(spark).sales.select(*LANDED_FIELDS)
    once = dedup.dedup_latest(sales)
    twice = dedup.dedup_latest(once)
    assert normalised(once.collect()) == normalised(twice.collect())
    ids = sales.filter(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().count()
    nulls = sales.filter(F.col("transaction_id").isNull()).count()
    assert once.count() == ids + nulls


def test_orphans_and_known_split_keyed_rows(spark):
    feeds = _feeds(spark)
    sales = feeds.sales.select(*LANDED_FIELDS)
    keyed = sales.filter(F.col("store_id").isNotNull()).count()
    known = lookup.keep_known_stores(sales, feeds.store_list).count()
    orphans = lookup.quarantine_orphans(sales, feeds.store_list).count()
    assert known + orphans == keyed


def test_lookups_never_multiply_rows(spark):
    feeds = _feeds(spark)
    sales = feeds.sales.select(*LANDED_FIELDS)
    n = sales.count()
    assert lookup.backfill_price(sales, feeds.current_products).count() == n
    assert lookup.attach_category(sales, feeds.current_products).count() == n
    assert lookup.attach_region(sales, feeds.current_stores).count() == n


def test_raw_equals_clean_plus_rejected_plus_duplicates(spark):
    feeds = _feeds(spark)
    cleaned = feeds.cleaned()
    raw = feeds.sales.count()
    keyed = feeds.sales.filter(F.col("transaction_id").isNotNull())
    duplicates = keyed.count() - keyed.select("transaction_id").distinct().count()
    assert raw == cleaned.clean.count() + cleaned.quarantine.count() + duplicates


def test_aggregates_sum_to_the_clean_total(spark):
    feeds = _feeds(spark)
    clean = feeds.cleaned().clean
    total = clean.agg(F.sum("net_amount")).first()[0]
    for agg in (
        daily_store_sales(clean),
        category_performance(clean, feeds.current_products),
        region_performance(clean, feeds.current_stores),
    ):
        assert agg.agg(F.sum("net_revenue")).first()[0] == total
    known = clean.filter(F.col("customer_id") != GUEST).agg(F.sum("net_amount")).first()[0]
    assert customer_summary(clean).agg(F.sum("lifetime_value")).first()[0] == known
    assert daily_store_sales(clean).agg(F.sum("transaction_count")).first()[0] == clean.count()


def test_results_survive_repartitioning(spark):
    feeds = _feeds(spark)
    shuffled = feeds.sales.repartition(13, F.rand(seed=3))
    a = daily_store_sales(feeds.cleaned().clean)
    b = daily_store_sales(load_feeds(spark, sf_dir("odd")).__class__(shuffled, feeds.catalog, feeds.store_list).cleaned().clean)
    assert normalised(a.collect()) == normalised(b.collect())
