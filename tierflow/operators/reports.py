"""Analytic reports over cleaned sale lines.

Inputs are the exact clean rows of the cleaning job (decimal amounts) and,
where needed, the current dimension rows.  Windows are only ever partitioned
by a store, a category, a date or a (month, region) pair, whose sizes are
bounded by the calendar or by the dimension, never by the number of lines.
Money stays decimal; the plans cast it to double for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.amounts import as_money
from ..functions.text import normalise_payment
from ..functions.times import month_start, parse_sale_time, utc_date
from ..schemas import REASON_UNKNOWN_STORE
from ..session import checkpoint_dir
from .lookup import attach_category, attach_region
from .ranking import bucket_bounds, with_rank
from .sales import exclude_guests


def _net_sum(alias: str = "net_revenue"):
    return F.sum("net_amount").alias(alias)


def _dated(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("transaction_date").isNotNull())


def discount_impact(clean: DataFrame) -> DataFrame:
    """Per discount level: lines, gross and net revenue, and discount given."""
    both = F.col("gross_amount").isNotNull() & F.col("net_amount").isNotNull()
    return clean.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("gross_amount").alias("gross_revenue"),
        _net_sum(),
        F.sum(F.when(both, F.col("gross_amount") - F.col("net_amount"))).alias("discount_given"),
    )


def payment_mix(clean: DataFrame) -> DataFrame:
    """Per store and normalised payment method: lines and net revenue."""
    return (
        clean.withColumn("payment", normalise_payment("payment_method"))
        .groupBy("store_id", "payment")
        .agg(F.count(F.lit(1)).alias("transaction_count"), _net_sum())
    )


def late_arrivals(clean: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Per sale date and store: lines that landed ``min_lag_days`` or more after the sale."""
    lag = F.datediff(utc_date("ingestion_ts"), F.col("transaction_date"))
    return (
        _dated(clean)
        .withColumn("lag_days", lag)
        .filter(F.col("lag_days") >= min_lag_days)
        .groupBy("transaction_date", "store_id")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            _net_sum("late_net_revenue"),
        )
    )


def first_purchase(clean: DataFrame) -> DataFrame:
    """Each known customer's earliest sale date."""
    return (
        exclude_guests(_dated(clean)).groupBy("customer_id").agg(F.min("transaction_date").alias("first_date"))
    )


def new_vs_returning_customers(clean: DataFrame) -> DataFrame:
    """Per date, known-customer lines split into first-day ('new') and later ('returning') buyers.

    The first date per customer is an aggregate joined back on the customer,
    not a window, so a very active customer is split by adaptive skew handling.
    """
    known = exclude_guests(_dated(clean))
    typed = known.join(first_purchase(clean), "customer_id").withColumn(
        "buyer_type",
        F.when(F.col("transaction_date") == F.col("first_date"), F.lit("new")).otherwise(F.lit("returning")),
    )
    return typed.groupBy("transaction_date", "buyer_type").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("transaction_count"),
        _net_sum(),
    )


def price_discrepancies(clean: DataFrame, current_products: DataFrame) -> DataFrame:
    """Clean lines charged a price other than the current catalog price.

    A backfilled price equals the catalog price, so only landed prices can differ.
    """
    catalog = current_products.select("product_id", F.col("unit_price").alias("catalog_price")).filter(
        F.col("catalog_price").isNotNull()
    )
    charged = as_money("unit_price")
    listed = as_money("catalog_price")
    return (
        clean.filter(F.col("unit_price").isNotNull())
        .join(catalog, "product_id")
        .filter(F.col("unit_price") != F.col("catalog_price"))
        .select(
            "transaction_id",
            "product_id",
            F.col("unit_price").alias("charged_price"),
            "catalog_price",
            (charged - listed).alias("diff"),
        )
    )


def unknown_product_report(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product id missing from the catalog feed: lines, units, priced lines and net revenue."""
    ids = catalog.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return (
        clean.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count("unit_price").alias("priced_rows"),
            _net_sum(),
        )
        .join(ids, "product_id", "left_anti")
    )


def orphan_store_report(quarantine: DataFrame) -> DataFrame:
    """Per unknown store id as written: rejected lines, first and last sale date, units."""
    sale_date = utc_date(parse_sale_time("transaction_ts"))
    return (
        quarantine.filter(F.col("rejection_reason") == REASON_UNKNOWN_STORE)
        .withColumn("sale_date", sale_date)
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected lines per reason and landing day."""
    return (
        quarantine.withColumn("ingestion_date", utc_date("ingestion_ts"))
        .groupBy("rejection_reason", "ingestion_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def store_day_gaps(clean: DataFrame) -> DataFrame:
    """Calendar days without clean sales between a store's first and last sale date.

    Distinct (store, date) pairs are ordered per store; each pair with a
    later neighbour more than a day away opens a gap, which is expanded to
    its missing days.  The window per store holds at most one row per day.
    """
    days = _dated(clean).select("store_id", "transaction_date").distinct()
    w = Window.partitionBy("store_id").orderBy("transaction_date")
    nxt = days.withColumn("next_date", F.lead("transaction_date").over(w))
    gaps = nxt.withColumn("gap_days", F.datediff("next_date", "transaction_date") - 1).filter(F.col("gap_days") > 0)
    return gaps.select(
        "store_id",
        F.explode(F.sequence(F.date_add("transaction_date", 1), F.date_sub("next_date", 1))).alias("gap_date"),
        F.col("gap_days").cast("int").alias("gap_days"),
    )


def store_daily_revenue(clean: DataFrame) -> DataFrame:
    """Net revenue per store and dated day (0 when all amounts are NULL)."""
    return (
        _dated(clean)
        .groupBy("store_id", "transaction_date")
        .agg(F.coalesce(F.sum("net_amount"), F.lit(0).cast("decimal(28,2)")).alias("net_revenue"))
    )


def _day_number(col: str = "transaction_date"):
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def store_revenue_rolling_7d(clean: DataFrame) -> DataFrame:
    """Daily net revenue per store with the sum over that day and the six before it."""
    daily = store_daily_revenue(clean).withColumn("__day", _day_number())
    w = Window.partitionBy("store_id").orderBy("__day").rangeBetween(-6, 0)
    return daily.select(
        "store_id", "transaction_date", "net_revenue", F.sum("net_revenue").over(w).alias("rolling_7d_revenue")
    )


def daily_revenue_anomalies(
    daily: DataFrame, lookback_days: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Store-days whose net revenue is more than ``threshold`` standard deviations from the
    mean of the store's previous ``lookback_days`` calendar days (days with sales only)."""
    d = daily.withColumn("__day", _day_number()).withColumn("__rev", F.col("net_revenue").cast("double"))
    w = Window.partitionBy("store_id").orderBy("__day").rangeBetween(-lookback_days, -1)
    stats = d.select(
        "store_id",
        "transaction_date",
        "__rev",
        F.count("__rev").over(w).alias("__n"),
        F.avg("__rev").over(w).alias("baseline_mean"),
        F.stddev_pop("__rev").over(w).alias("baseline_std"),
    )
    z = (F.col("__rev") - F.col("baseline_mean")) / F.col("baseline_std")
    return (
        stats.filter((F.col("__n") >= min_days) & (F.col("baseline_std") > 0))
        .withColumn("z_score", z)
        .filter(F.abs(F.col("z_score")) > threshold)
        .select(
            "store_id",
            "transaction_date",
            F.col("__rev").alias("net_revenue"),
            "baseline_mean",
            "baseline_std",
            "z_score",
        )
    )


def category_share(category_perf: DataFrame) -> DataFrame:
    """Each category's share of its date's net revenue (rows with a date and revenue only)."""
    rows = category_perf.filter(F.col("transaction_date").isNotNull() & F.col("net_revenue").isNotNull())
    day_total = F.sum("net_revenue").over(Window.partitionBy("transaction_date"))
    return rows.select(
        "transaction_date",
        "category",
        "net_revenue",
        F.when(day_total != 0, F.col("net_revenue").cast("double") / day_total.cast("double")).alias("share"),
    )


def monthly_sales_rollup(clean: DataFrame, current_stores: DataFrame) -> DataFrame:
    """Monthly net revenue and lines at store, region, month and grand-total levels.

    One ``rollup(month, region, store_id)`` gives exactly those four grouping
    sets; ``grouping_id`` names the level, so a NULL region stays a real group.
    Only the sums per store and month are copied for the coarser levels.
    """
    rows = attach_region(_dated(clean), current_stores).withColumn("month", month_start("transaction_date"))
    return (
        rows.groupBy("month", "region", "store_id")
        .agg(_net_sum(), F.count(F.lit(1)).alias("transaction_count"))
        .rollup("month", "region", "store_id")
        .agg(
            F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue"),
            F.sum("transaction_count").alias("transaction_count"),
            F.grouping_id().alias("__gid"),
        )
        .select(
            F.when(F.col("__gid") == 0, "store")
            .when(F.col("__gid") == 1, "region")
            .when(F.col("__gid") == 3, "month")
            .otherwise("total")
            .alias("level"),
            "region",
            "store_id",
            "month",
            "net_revenue",
            "transaction_count",
        )
    )


def revenue_cube(clean: DataFrame, current_products: DataFrame, current_stores: DataFrame) -> DataFrame:
    """Net revenue and units over all eight grouping sets of (region, category, month).

    Lines are summed to the finest set first; only those sums are copied for the others.
    """
    rows = attach_category(attach_region(_dated(clean), current_stores), current_products).withColumn(
        "month", month_start("transaction_date")
    )
    finest = rows.groupBy("region", "category", "month").agg(_net_sum(), F.sum("quantity").alias("units"))
    return finest.cube("region", "category", "month").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("net_revenue").cast("decimal(28,2)").alias("net_revenue"),
        F.sum("units").cast("bigint").alias("units"),
    ).select("grouping_id", "region", "category", "month", "net_revenue", "units")


def store_rankings(clean: DataFrame, current_stores: DataFrame) -> DataFrame:
    """Stores ranked (dense) by monthly net revenue within their region."""
    monthly = (
        attach_region(_dated(clean), current_stores)
        .withColumn("month", month_start("transaction_date"))
        .groupBy("month", "region", "store_id")
        .agg(F.coalesce(F.sum("net_amount"), F.lit(0).cast("decimal(28,2)")).alias("net_revenue"))
    )
    w = Window.partitionBy("month", "region").orderBy(F.col("net_revenue").desc())
    return monthly.withColumn("revenue_rank", F.dense_rank().over(w).cast("int"))


def top_products_per_category(
    clean: DataFrame, current_products: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` best-selling products by net revenue per category, ties included.

    ``rank() <= k`` lets Spark keep only the top rows of each category on the
    map side before the shuffle, so a large category never sorts in one task.
    Lines are summed per product before the catalog is joined.
    """
    sold = clean.groupBy("product_id").agg(
        F.coalesce(F.sum("net_amount"), F.lit(0).cast("decimal(28,2)")).alias("net_revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    per_product = (
        attach_category(sold, current_products)
        .filter(F.col("category").isNotNull())
        .select("category", "product_id", "net_revenue", "units")
    )
    w = Window.partitionBy("category").orderBy(F.col("net_revenue").desc())
    return per_product.withColumn("revenue_rank", F.rank().over(w)).filter(F.col("revenue_rank") <= k).withColumn(
        "revenue_rank", F.col("revenue_rank").cast("int")
    )


def customer_rfm(customer_summary: DataFrame, as_of, quantiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary value per known customer, with quintile scores.

    score = 1 + floor(q * (rank - 1) / n), ranks shared by ties; ranks are
    exact and computed without a global window (see :mod:`.ranking`).  The
    per-customer base is checkpointed once, so the cleaning job is not rerun
    for each of the three ranks.
    """
    base = customer_summary.filter(F.col("last_purchase_date").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase_date")).cast("int").alias("recency_days"),
        F.col("lifetime_orders").cast("bigint").alias("frequency"),
        F.coalesce(F.col("lifetime_value").cast("double"), F.lit(0.0)).alias("monetary"),
    )
    checkpoint_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    n = base.count()
    bounds = bucket_bounds(base, ["recency_days", "frequency", "monetary"])
    ranked = with_rank(base, "recency_days", "__r", ascending=False, bounds=bounds["recency_days"])
    ranked = with_rank(ranked, "frequency", "__f", bounds=bounds["frequency"])
    ranked = with_rank(ranked, "monetary", "__m", bounds=bounds["monetary"])

    def score(r):
        return (F.floor(F.lit(quantiles) * (F.col(r) - 1) / F.lit(max(n, 1))) + 1).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("__r").alias("r_score"),
        score("__f").alias("f_score"),
        score("__m").alias("m_score"),
    )


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """Monthly retention of known customers grouped by the month of their first purchase."""
    known = exclude_guests(_dated(clean))
    active = known.select("customer_id", month_start("transaction_date").alias("month")).distinct()
    cohorts = first_purchase(clean).select("customer_id", month_start("first_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        active.join(cohorts, "customer_id")
        .withColumn("months_since", months_since)
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        )
    )


def weekday_hour_profile(clean: DataFrame) -> DataFrame:
    """Lines and net revenue by ISO day of week (1 = Monday) and hour of the sale time."""
    return (
        clean.filter(F.col("transaction_ts").isNotNull())
        .groupBy(
            (F.weekday("transaction_ts") + 1).cast("int").alias("weekday"),
            F.hour("transaction_ts").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("transaction_count"), _net_sum())
    )


def catalog_price_changes(catalog: DataFrame) -> DataFrame:
    """Successive catalog versions of a product whose price or category changed.

    Versions are the distinct (ingestion_ts, category, unit_price) rows of a
    product in landing order; each row pairs a version with the one before
    it.  The window per product holds only that product's versions.
    """
    versions = catalog.select("product_id", "ingestion_ts", "category", "unit_price").distinct()
    w = Window.partitionBy("product_id").orderBy(
        F.col("ingestion_ts").asc(), F.col("category").asc_nulls_last(), F.col("unit_price").asc_nulls_last()
    )
    paired = versions.select(
        "product_id",
        "ingestion_ts",
        F.lag("category").over(w).alias("old_category"),
        F.col("category").alias("new_category"),
        F.lag("unit_price").over(w).alias("old_price"),
        F.col("unit_price").alias("new_price"),
        F.lag("ingestion_ts").over(w).alias("__prev"),
    )
    changed = ~F.col("old_category").eqNullSafe(F.col("new_category")) | ~F.col("old_price").eqNullSafe(
        F.col("new_price")
    )
    price_change = as_money("new_price") - as_money("old_price")
    return (
        paired.filter(F.col("__prev").isNotNull() & changed)
        .select(
            "product_id",
            F.col("ingestion_ts").alias("changed_at"),
            "old_category",
            "new_category",
            "old_price",
            "new_price",
            price_change.cast("double").alias("price_change"),
        )
    )


def store_region_history(store_list: DataFrame) -> DataFrame:
    """Per store: snapshots seen, distinct regions over time, and the first and latest region.

    Snapshots at the same time are ordered by region ascending, NULL last,
    as in :func:`~tierflow.operators.dedup.latest_stores`.
    """
    micros = F.unix_micros("ingestion_ts")
    region_order = [F.col("region").isNull(), F.col("region")]
    return store_list.groupBy("store_id").agg(
        F.countDistinct("ingestion_ts").alias("snapshots"),
        F.count_distinct(F.col("region")).alias("regions"),
        F.min_by("region", F.struct(micros, *region_order)).alias("first_region"),
        F.min_by("region", F.struct(-micros, *region_order)).alias("latest_region"),
    )


def landing_delay_profile(clean: DataFrame) -> DataFrame:
    """Clean lines and revenue by how many days after the sale they landed, per kind of drop.

    The kind is read from the landing path: ``backfill`` for recovered
    drops, ``resend`` for re-sent files, ``drop`` otherwise.
    """
    kind = (
        F.when(F.col("source_file").contains("/backfill/"), F.lit("backfill"))
        .when(F.col("source_file").contains("resend_"), F.lit("resend"))
        .otherwise(F.lit("drop"))
    )
    lag = F.datediff(utc_date("ingestion_ts"), F.col("transaction_date")).cast("int")
    return (
        _dated(clean)
        .groupBy(kind.alias("drop_kind"), lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("transaction_count"), _net_sum())
    )
