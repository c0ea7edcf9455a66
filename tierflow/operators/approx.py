"""Approximate aggregates for reports that must stay cheap at any scale.

* distinct customers: HyperLogLog sketches (``hll_sketch_agg``), which stay
  small for small groups and are merged across tasks;
* quantiles of line value: Greenwald-Khanna summaries (``percentile_approx``);
* products with a large share of units: a weighted Misra-Gries summary per
  partition (bounded number of counters), merged once.  A counter never
  over-estimates and under-estimates by at most total / (counters + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def approx_unique_customers(clean: DataFrame, lg_size: int = 12) -> DataFrame:
    """Per sale date and store: exact lines and estimated distinct customers.

    A sketch has at most 2 ** ``lg_size`` registers; 12 gives a standard error of about 1.6%.
    """
    return clean.groupBy("transaction_date", "store_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(lg_size))).alias("approx_unique_customers"),
    )


def approx_order_value_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per store: count of priced lines and estimated 50th, 90th and 99th percentile line value.

    The rank error of each estimate is at most n / ``accuracy``.
    """
    value = F.col("net_amount").cast("double")
    return (
        clean.groupBy("store_id")
        .agg(
            F.count("net_amount").alias("n_lines"),
            F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("__q"),
        )
        .select(
            "store_id",
            "n_lines",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


_TOTAL_KEY = "\u0000total"


def _misra_gries(counters: int):
    """Per-partition weighted Misra-Gries summary of (key, weight) batches."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            batch = batch.dropna(subset=["key"])
            total += int(batch["weight"].sum())
            merged = summary.add(batch.groupby("key")["weight"].sum().astype("int64"), fill_value=0)
            if len(merged) > counters:
                cut = merged.nlargest(counters + 1).iloc[-1]
                merged = merged - cut
                merged = merged[merged > 0]
            summary = merged.astype("int64")
        out = pd.DataFrame({"key": summary.index.astype(str), "weight": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"key": [_TOTAL_KEY], "weight": [total]})], ignore_index=True)

    return summarise


def heavy_hitters(
    df: DataFrame, key: str, weight: str, report_share: float, counters: int = 10000
) -> DataFrame:
    """Keys whose share of total ``weight`` is at least ``report_share``, with estimated weight.

    Each partition keeps at most ``counters`` counters; the summaries are
    summed per key and the (counters + 1)-th largest sum is subtracted, the
    merge rule of mergeable Misra-Gries summaries.  The merged summary (at
    most partitions x counters rows) is checkpointed once and read by the
    three small steps that follow.  Estimates are at most
    total / (counters + 1) below the exact weight, so every key at or above
    ``report_share`` is reported and none below
    ``report_share - 1 / (counters + 1)``.
    """
    pairs = df.select(F.col(key).cast("string").alias("key"), F.col(weight).cast("bigint").alias("weight"))
    partial = pairs.mapInPandas(_misra_gries(counters), "key string, weight bigint")
    checkpoint_dir(df.sparkSession)
    summed = partial.groupBy("key").agg(F.sum("weight").alias("weight")).checkpoint(eager=True)
    total = summed.filter(F.col("key") == _TOTAL_KEY).first()
    total_weight = int(total["weight"]) if total else 0
    keyed = summed.filter(F.col("key") != _TOTAL_KEY)
    cut_row = keyed.orderBy(F.col("weight").desc()).offset(counters).limit(1).first()
    cut = int(cut_row["weight"]) if cut_row else 0
    threshold = report_share * total_weight - total_weight / (counters + 1)
    return (
        keyed.withColumn("estimate", F.col("weight") - F.lit(cut))
        .filter((F.col("estimate") > 0) & (F.col("estimate") >= F.lit(threshold)))
        .select(F.col("key").alias(key), F.col("estimate").cast("bigint").alias("estimate"))
    )


def approx_top_products(clean: DataFrame, min_share: float = 0.005, counters: int = 10000) -> DataFrame:
    """Products holding at least ``min_share`` of all units sold, with estimated units."""
    return heavy_hitters(clean, "product_id", "quantity", min_share, counters).withColumnRenamed(
        "estimate", "units_estimate"
    )
