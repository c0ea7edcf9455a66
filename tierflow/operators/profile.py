"""Profiles of landed tables: how each column of each day's delivery is filled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from ..functions.times import utc_date


def _as_text(field: StructField) -> Column:
    """A value as text that differs exactly where values do."""
    value = F.col(f"`{field.name}`")
    # Adding zero turns a negative zero into the plain one.
    return (value + F.lit(0.0) if field.dataType == DoubleType() else value).cast("string")


def delivery_profile(landed: DataFrame, landing_time: str = "ingestion_ts") -> DataFrame:
    """Per UTC landing date and column: rows, NULLs, blank texts, distinct values and rows with the most frequent one.

    Equal values are counted before anything else looks at them, so a value that fills
    a whole column crosses the network once for each task that read it.
    """
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType == StringType()).alias("is_text"), _as_text(f).alias("value"))
        for f in landed.schema.fields
    ]
    listed = landed.select(utc_date(landing_time).alias("landing_date"), F.explode(F.array(*cells)).alias("cell"))
    values = listed.select("landing_date", "cell.*").groupBy("landing_date", "column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    present, blank = F.col("value").isNotNull(), F.col("is_text") & F.col("value").rlike(r"^\s*\z")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return values.groupBy("landing_date", "column_name").agg(
        F.sum("n").alias("row_count"),
        count(~present).alias("null_count"),
        count(blank).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("top_count"),
    )
