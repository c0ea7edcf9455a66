"""Exact ranks over a whole table without a single-task window.

A window with no ``partitionBy`` sorts every row in one task.  Here ranks are
computed from counts instead:

1. rows are counted per distinct value, so a value shared by many rows is a
   single row from here on;
2. the distinct values are cut into buckets at approximate quantiles of the
   rows (at most ``buckets - 1`` boundary values reach the driver), and each
   bucket's total is summed;
3. a row's rank is 1 + the rows in earlier buckets + the rows of smaller
   values in its own bucket, a window inside one bucket only.

Ties share the lowest rank, as SQL ``rank()`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS = 64


def bucket_bounds(df: DataFrame, cols: list[str], buckets: int = _BUCKETS) -> dict[str, list[float]]:
    """Approximate ``buckets``-quantiles of each column, from one aggregate over ``df``.

    Each bucket then holds about 1/``buckets`` of the rows, hence at most
    that many distinct values; a value shared by many rows only repeats a
    boundary.
    """
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, 10000).alias(c) for c in cols]
    ).first()
    return {c: sorted(set(float(b) for b in (row[c] or []))) for c in cols}


def rank_values(
    df: DataFrame, col: str, ascending: bool = True, buckets: int = _BUCKETS, bounds: list[float] | None = None
) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their ``rank`` (ties share the lowest).

    ``bounds`` are quantiles of ``col`` (see :func:`bucket_bounds`); they are
    computed here when not given.
    """
    if bounds is None:
        bounds = bucket_bounds(df, [col], buckets)[col]
    if not ascending:
        bounds = sorted(-b for b in bounds)
    key = F.col(col) if ascending else -F.col(col)
    counts = (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__k", key.cast("double"))
    )
    bucket = F.lit(0)
    if bounds:
        bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda x: x < F.col("__k")))
    bucketed = counts.withColumn("__bucket", bucket)
    totals = bucketed.groupBy("__bucket").agg(F.sum("__n").alias("__bucket_rows"))
    offsets = totals.select(
        "__bucket",
        F.coalesce(
            F.sum("__bucket_rows").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    inside = Window.partitionBy("__bucket").orderBy("__k").rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.withColumn("__before", F.coalesce(F.sum("__n").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "__bucket")
        .select(col, (F.col("__offset") + F.col("__before") + 1).cast("bigint").alias("rank"))
    )


def with_rank(
    df: DataFrame, col: str, name: str, ascending: bool = True, bounds: list[float] | None = None
) -> DataFrame:
    """``df`` plus column ``name``: the rank of ``col`` over the whole table (NULL for NULL)."""
    ranks = rank_values(df, col, ascending, bounds=bounds).withColumnRenamed("rank", name)
    return df.join(ranks, col, "left")
