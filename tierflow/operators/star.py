"""Dimensions with surrogate keys, and a fact table that refers to them.

Keys are numbered within each task, so no step orders all members in one place.
They are fixed once a dimension is written: build facts from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def members(natural: DataFrame, key: str) -> DataFrame:
    """Rows of a dimension with a unique, never-NULL number in ``key``.  Write it before use."""
    return natural.select(F.monotonically_increasing_id().alias(key), *natural.columns)


def with_key(lines: DataFrame, dimension: DataFrame, key: str, natural: str) -> DataFrame:
    """Lines with the surrogate key of the member that has their natural value; NULL is a value too."""
    lookup = dimension.select(key, F.col(natural).alias("__natural"))
    found = lines.join(lookup, F.col(natural).eqNullSafe(F.col("__natural")), "left")
    return found.select(*lines.columns, key)


def broken_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Per key column: the distinct keys of the facts that have no member, or several.

    ``dimensions`` maps each key column to its dimension.  All counts are 0 in a sound schema.
    """
    out = None
    for key, dimension in dimensions.items():
        rows = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
        used = facts.select(key).distinct().join(rows, key, "left")
        part = used.agg(
            F.count_if(F.col("members").isNull()).alias("missing"), F.count_if(F.col("members") > 1).alias("repeated")
        ).select(F.lit(key).alias("key_column"), "missing", "repeated")
        out = part if out is None else out.unionByName(part)
    return out
