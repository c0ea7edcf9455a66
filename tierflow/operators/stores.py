"""Checks on the store list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How opening dates are written; the day always comes before the month.
DATE_FORMS = ("yyyy-MM-dd", "dd/MM/yyyy")


def opening_date(text: str) -> Column:
    """The date of an opening-date text; NULL for other text and for dates that don't exist."""
    return F.coalesce(*[F.try_to_timestamp(F.col(text), F.lit(form)) for form in DATE_FORMS]).cast("date")


def early_sales(clean: DataFrame, current_stores: DataFrame) -> DataFrame:
    """Stores with clean lines dated before their opening day, and how many.

    Lines are counted per store and day before they meet the store list.
    """
    opened = current_stores.select("store_id", opening_date("opened_date").alias("opened_date")).filter("opened_date IS NOT NULL")
    days = clean.filter("transaction_date IS NOT NULL").groupBy("store_id", "transaction_date").agg(F.count(F.lit(1)).alias("n"))
    early = F.col("transaction_date") < F.col("opened_date")
    return (
        days.join(opened, "store_id")
        .groupBy("store_id", "opened_date")
        .agg(F.min("transaction_date").alias("first_sale_date"), F.sum(F.when(early, F.col("n"))).alias("early_lines"))
        .filter("early_lines > 0")
    )
