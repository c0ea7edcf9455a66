"""Loading the landed feeds and the cleaned sales that most reports start from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import Cleaned, clean_sales
from ..operators.dedup import latest_products, latest_stores
from ..session import configure
from ..sources import tables


@dataclass
class Feeds:
    """The landed feeds of one landing root."""

    sales: DataFrame
    catalog: DataFrame
    store_list: DataFrame

    @property
    def current_products(self) -> DataFrame:
        return latest_products(self.catalog)

    @property
    def current_stores(self) -> DataFrame:
        return latest_stores(self.store_list)

    def cleaned(self) -> Cleaned:
        return clean_sales(self.sales, self.catalog, self.store_list)


def load_feeds(spark: SparkSession, root: str) -> Feeds:
    """Configure the session and load the three sale feeds under ``root``."""
    configure(spark)
    return Feeds(
        sales=tables.sales(spark, root),
        catalog=tables.products(spark, root),
        store_list=tables.stores(spark, root),
    )


def clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact clean sale lines (decimal amounts) of the landed feeds."""
    return load_feeds(spark, root).cleaned().clean
