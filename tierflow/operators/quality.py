"""Quality checks: accounting of landed lines, duplicates, freshness, serving constraints, alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import LANDED_FIELDS, REASON_INVALID, REASON_UNKNOWN_STORE, SERVING_TABLES
from ..session import checkpoint_dir
from .cleaning import OUTCOME
from .membership import rows_of

RECONCILE_COLUMNS = [
    "raw_rows",
    "null_id_rows",
    "duplicate_rows",
    "invalid_rows",
    "unknown_store_rows",
    "clean_rows",
]


def reconcile_counts(sales: DataFrame, tagged: DataFrame) -> DataFrame:
    """One row: raw, NULL-id, duplicate, invalid, unknown-store and clean line counts.

    Two single-row aggregates (over the raw lines and over the tagged
    survivors) are stacked and summed, so every count is exact and the law
    raw = clean + null ids + invalid + unknown store + duplicates holds.
    """
    reason = F.col(OUTCOME)
    raw = sales.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_id_rows"),
    )
    survivors = tagged.agg(
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(reason == REASON_INVALID).alias("invalid_rows"),
        F.count_if(reason == REASON_UNKNOWN_STORE).alias("unknown_store_rows"),
        F.count_if(reason.isNull()).alias("clean_rows"),
    )
    cols = ["raw_rows", "null_id_rows", "survivors", "invalid_rows", "unknown_store_rows", "clean_rows"]
    total = raw.unionByName(survivors, allowMissingColumns=True).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    return total.select(
        "raw_rows",
        "null_id_rows",
        (F.col("raw_rows") - F.col("null_id_rows") - F.col("survivors")).alias("duplicate_rows"),
        "invalid_rows",
        "unknown_store_rows",
        "clean_rows",
    )


def duplicate_report(sales: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keys that landed more than once: copies, distinct versions, first and last landing.

    Keys are counted first, so that whole rows are compared only where a key came
    again; most keys land once.  These rows are grouped by (key, landing time),
    which splits even a very hot key; the distinct version count compares all
    columns with NULL equal to NULL.  ``tied_latest`` flags keys whose latest landing
    time holds two or more different versions.
    """
    checkpoint_dir(sales.sparkSession)
    row = F.struct(*[F.col(c) for c in LANDED_FIELDS])
    keyed = sales.filter(F.col(key).isNotNull())
    again = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(key).checkpoint()
    per_time = (
        rows_of(keyed, again, key)
        .groupBy(key, "ingestion_ts")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(row).alias("versions"))
    )
    return (
        per_time.groupBy(key)
        .agg(
            F.sum("copies").cast("bigint").alias("copies"),
            F.sum("versions").cast("bigint").alias("versions"),
            F.min("ingestion_ts").alias("first_ingestion_ts"),
            F.max("ingestion_ts").alias("last_ingestion_ts"),
            (F.max_by("versions", "ingestion_ts") > 1).alias("tied_latest"),
        )
        .filter(F.col("copies") > 1)
    )


def freshness_gate(daily_store_sales: DataFrame, as_of) -> DataFrame:
    """One row: the day before ``as_of``, its count of daily store rows, and whether it is non-zero."""
    check_date = F.date_sub(F.lit(as_of).cast("date"), 1)
    return (
        daily_store_sales.filter(F.col("transaction_date") == check_date)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(check_date.alias("check_date"), "row_count", (F.col("row_count") > 0).alias("passed"))
    )


# Numeric bounds of the serving types: NUMERIC(14,2) and NUMERIC(10,2) magnitudes
# and the 32-bit INT range.
NUMERIC_BOUNDS = {"net_revenue": 10**12, "lifetime_value": 10**12, "avg_order_value": 10**8}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _column_checks(table: str, df: DataFrame) -> list[tuple[str, object]]:
    contract = SERVING_TABLES[table]
    checks: list[tuple[str, object]] = []
    for col in contract["key"]:
        checks.append((f"not_null:{col}", F.count_if(F.col(col).isNull())))
    for col, limit in contract["max_length"].items():
        checks.append((f"max_length:{col}", F.count_if(F.length(col) > limit)))
    for col, sql_type in contract["columns"]:
        if col in NUMERIC_BOUNDS:
            checks.append((f"fits_numeric:{col}", F.count_if(F.abs(F.col(col)) >= F.lit(NUMERIC_BOUNDS[col]))))
        elif sql_type == "int":
            c = F.col(col)
            checks.append((f"fits_int:{col}", F.count_if((c < INT_MIN) | (c > INT_MAX))))
    return checks


def table_constraints(table: str, df: DataFrame) -> DataFrame:
    """Violations of one aggregate table's serving contract, one row per check.

    All column checks run in one aggregate over the table; the key check is
    a group-by on the key.  Both results are turned into rows with ``stack``.
    """
    key = SERVING_TABLES[table]["key"]
    checks = _column_checks(table, df)
    names = [f"c{i}" for i in range(len(checks))]
    wide = df.agg(*[expr.alias(n) for (_, expr), n in zip(checks, names)])
    stack_args = ", ".join(f"'{name}', CAST({n} AS BIGINT)" for (name, _), n in zip(checks, names))
    col_rows = wide.select(F.expr(f"stack({len(checks)}, {stack_args}) AS (check_name, violations)"))
    pk = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).cast("bigint").alias("violations"))
        .select(F.lit("primary_key_unique").alias("check_name"), "violations")
    )
    return (
        pk.unionByName(col_rows)
        .select(F.lit(table).alias("table_name"), "check_name", "violations")
        .withColumn("passed", F.col("violations") == 0)
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of every aggregate table's serving contract, one row per table and check."""
    out = None
    for name, df in tables.items():
        part = table_constraints(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def quality_alerts(freshness: DataFrame, constraints: DataFrame, alert_time) -> DataFrame:
    """One alert row per failed check, in place of a web call."""
    gate = freshness.select(
        F.lit("daily_store_sales").alias("table_name"),
        F.lit("freshness").alias("check_name"),
        (F.lit(1) - F.col("passed").cast("int")).cast("bigint").alias("violations"),
        "passed",
    )
    failed = gate.unionByName(constraints).filter(~F.col("passed"))
    return failed.select(
        "table_name",
        "check_name",
        (alert_time if isinstance(alert_time, Column) else F.lit(alert_time)).cast("timestamp").alias("alert_time"),
        F.format_string(
            "check %s failed on table %s (%d violations)", F.col("check_name"), F.col("table_name"), F.col("violations")
        ).alias("message"),
    )


def store_rejection_rate(tagged: DataFrame) -> DataFrame:
    """Per store id as landed and landing month: deduplicated lines, rejected lines and their share.

    Lines with a NULL transaction id are not deduplicated and are left out;
    a NULL store id is a group of its own.
    """
    month = F.trunc(F.to_date("ingestion_ts"), "month")
    return (
        tagged.groupBy("store_id", month.alias("landing_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col(OUTCOME).isNotNull()).alias("rejected"),
        )
        .withColumn("rejected_share", F.col("rejected") / F.col("lines"))
    )
