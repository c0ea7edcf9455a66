"""Every library query over the landed test tables equals its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

from tierflow.plans import (
    gold,
    gold_sql,
    incremental,
    incremental_sql,
    raw,
    raw_sql,
    reports,
    reports_sql,
    serving,
    serving_sql,
    silver,
    silver_sql,
)

from .conftest import assert_matches_sql, sf_dir

#: The sales of the test tables end with 2025.
AS_OF = dt.date(2026, 1, 1)

CASES = {
    "latest_products": (silver.latest_products, silver_sql.LATEST_PRODUCTS_SQL),
    "latest_stores": (silver.latest_stores, silver_sql.LATEST_STORES_SQL),
    "dedup_latest": (silver.dedup_latest, silver_sql.DEDUP_LATEST_SQL),
    "filter_valid": (silver.filter_valid, silver_sql.FILTER_VALID_SQL),
    "quarantine_invalid": (silver.quarantine_invalid, silver_sql.QUARANTINE_INVALID_SQL),
    "keep_known_stores": (silver.keep_known_stores, silver_sql.KEEP_KNOWN_STORES_SQL),
    "quarantine_orphans": (silver.quarantine_orphans, silver_sql.QUARANTINE_ORPHANS_SQL),
    "backfill_price": (silver.backfill_price, silver_sql.BACKFILL_PRICE_SQL),
    "default_guest": (silver.default_guest, silver_sql.DEFAULT_GUEST_SQL),
    "parse_event_time": (silver.parse_event_time, silver_sql.PARSE_EVENT_TIME_SQL),
    "gross_amount": (silver.gross_amount, silver_sql.GROSS_AMOUNT_SQL),
    "net_amount": (silver.net_amount, silver_sql.NET_AMOUNT_SQL),
    "attach_category": (silver.attach_category, silver_sql.ATTACH_CATEGORY_SQL),
    "attach_region": (silver.attach_region, silver_sql.ATTACH_REGION_SQL),
    "silver_transactions": (silver.silver_transactions, silver_sql.SILVER_TRANSACTIONS_SQL),
    "silver_quarantine": (silver.silver_quarantine, silver_sql.SILVER_QUARANTINE_SQL),
    "reconcile_counts": (silver.reconcile_counts, silver_sql.RECONCILE_COUNTS_SQL),
    "silver_dimensions": (silver.silver_dimensions, silver_sql.SILVER_DIMENSIONS_SQL),
    "duplicate_report": (silver.duplicate_report, reports_sql.DUPLICATE_REPORT_SQL),
    "store_rejection_rate": (silver.store_rejection_rate, silver_sql.STORE_REJECTION_RATE_SQL),
    "daily_store_sales": (gold.daily_store_sales, gold_sql.DAILY_STORE_SALES_SQL),
    "category_performance": (gold.category_performance, gold_sql.CATEGORY_PERFORMANCE_SQL),
    "customer_summary": (gold.customer_summary, gold_sql.CUSTOMER_SUMMARY_SQL),
    "region_performance": (gold.region_performance, gold_sql.REGION_PERFORMANCE_SQL),
    "gold_tables": (gold.gold_tables, gold_sql.GOLD_TABLES_SQL),
    "top_categories": (partial(gold.top_categories, as_of=AS_OF), gold_sql.TOP_CATEGORIES_SQL),
    "filter_trailing_days": (partial(gold.filter_trailing_days, as_of=AS_OF), gold_sql.FILTER_TRAILING_DAYS_SQL),
    "freshness_gate": (partial(gold.freshness_gate, as_of=AS_OF), gold_sql.FRESHNESS_GATE_SQL),
    "check_constraints": (gold.check_constraints, gold_sql.CHECK_CONSTRAINTS_SQL),
    "discount_impact": (reports.discount_impact, reports_sql.DISCOUNT_IMPACT_SQL),
    "payment_mix": (reports.payment_mix, reports_sql.PAYMENT_MIX_SQL),
    "late_arrivals": (reports.late_arrivals, reports_sql.LATE_ARRIVALS_SQL),
    "new_vs_returning_customers": (reports.new_vs_returning_customers, reports_sql.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "price_discrepancies": (reports.price_discrepancies, reports_sql.PRICE_DISCREPANCIES_SQL),
    "unknown_product_report": (reports.unknown_product_report, reports_sql.UNKNOWN_PRODUCT_REPORT_SQL),
    "orphan_store_report": (reports.orphan_store_report, reports_sql.ORPHAN_STORE_REPORT_SQL),
    "quarantine_summary": (reports.quarantine_summary, reports_sql.QUARANTINE_SUMMARY_SQL),
    "store_day_gaps": (reports.store_day_gaps, reports_sql.STORE_DAY_GAPS_SQL),
    "store_revenue_rolling_7d": (reports.store_revenue_rolling_7d, reports_sql.STORE_REVENUE_ROLLING_7D_SQL),
    "daily_revenue_anomalies": (reports.daily_revenue_anomalies, reports_sql.DAILY_REVENUE_ANOMALIES_SQL),
    "category_share": (reports.category_share, reports_sql.CATEGORY_SHARE_SQL),
    "monthly_sales_rollup": (reports.monthly_sales_rollup, reports_sql.MONTHLY_SALES_ROLLUP_SQL),
    "revenue_cube": (reports.revenue_cube, reports_sql.REVENUE_CUBE_SQL),
    "store_rankings": (reports.store_rankings, reports_sql.STORE_RANKINGS_SQL),
    "top_products_per_category": (reports.top_products_per_category, reports_sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "customer_rfm": (partial(reports.customer_rfm, as_of=AS_OF), reports_sql.CUSTOMER_RFM_SQL),
    "customer_cohorts": (reports.customer_cohorts, reports_sql.CUSTOMER_COHORTS_SQL),
    "weekday_hour_profile": (reports.weekday_hour_profile, reports_sql.WEEKDAY_HOUR_PROFILE_SQL),
    "catalog_price_changes": (reports.catalog_price_changes, reports_sql.CATALOG_PRICE_CHANGES_SQL),
    "store_region_history": (reports.store_region_history, reports_sql.STORE_REGION_HISTORY_SQL),
    "landing_delay_profile": (reports.landing_delay_profile, reports_sql.LANDING_DELAY_PROFILE_SQL),
    "csv_header_check": (raw.csv_header_check, raw_sql.CSV_HEADER_CHECK_SQL),
    "land_raw": (raw.land_raw, raw_sql.LAND_RAW_SQL),
    "write_partitioned": (raw.write_partitioned, raw_sql.WRITE_PARTITIONED_SQL),
    "table_row_counts": (partial(raw.table_row_counts, as_of=AS_OF), raw_sql.TABLE_ROW_COUNTS_SQL),
    "conform_serving_types": (serving.conform_serving_types, serving_sql.CONFORM_SERVING_TYPES_SQL),
    "publish_serving": (partial(serving.publish_serving, as_of=AS_OF), serving_sql.PUBLISH_SERVING_SQL),
    "incremental_silver_merge": (incremental.incremental_silver_merge, incremental_sql.INCREMENTAL_SILVER_MERGE_SQL),
    "customer_summary_upsert": (incremental.customer_summary_upsert, incremental_sql.CUSTOMER_SUMMARY_UPSERT_SQL),
    "daily_store_sales_refresh_dates": (
        incremental.daily_store_sales_refresh_dates,
        incremental_sql.DAILY_STORE_SALES_REFRESH_DATES_SQL,
    ),
}

SLOW = {"incremental_silver_merge", "customer_summary_upsert", "daily_store_sales_refresh_dates", "table_row_counts"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, name):
    fn, sql = CASES[name]
    root = sf_dir("sf0.001")
    assert_matches_sql(fn(spark, root), sql, root)


@pytest.mark.parametrize("name", sorted(set(CASES) - SLOW))
def test_odd_tables(spark, name):
    fn, sql = CASES[name]
    root = sf_dir("odd")
    assert_matches_sql(fn(spark, root), sql, root)
