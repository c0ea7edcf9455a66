"""Writing and reading layer tables.

Every writer returns the number of rows it wrote, taken from the write itself
through an :class:`~pyspark.sql.Observation`, so counting never reruns a plan.
Parquet is the default format; the format is an argument everywhere.  A
Parquet overwrite is not atomic: a failed overwrite can leave a table
half-written, and a table must never be overwritten by a query that reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS = "rows"


def counted_write(df: DataFrame, write: Callable[[DataFrameWriter], None], **metrics) -> dict:
    """Run ``write`` on ``df.write`` and return the observed row count and any extra metrics."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias(ROWS), *[e.alias(k) for k, e in metrics.items()])
    write(observed.write)
    return dict(obs.get)


def overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the table at ``path`` (rows and schema); return the rows written."""
    return counted_write(df, lambda w: w.mode("overwrite").format(fmt).save(path))[ROWS]


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet", **metrics) -> dict:
    """Replace the whole table at ``path`` with one folder per value of ``column``.

    The rebalance hint asks adaptive execution to cluster rows by ``column``
    before the write, so each folder gets few files, while a skewed value is
    split over several tasks instead of landing in one.
    """
    balanced = df.hint("rebalance", column)
    return counted_write(
        balanced, lambda w: w.mode("overwrite").partitionBy(column).format(fmt).save(path), **metrics
    )


def append(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Append rows to the table at ``path``; a new column is accepted (merge schemas on read)."""
    return counted_write(df, lambda w: w.mode("append").format(fmt).save(path))[ROWS]


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read a layer table; pass ``schema`` when the table may be empty or partitioned."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)
