"""Watching what feeds deliver, before anything is cleaned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile
from ..session import configure
from ..sources import tables

#: Landed tables whose rows carry their landing time.
DELIVERED = (tables.SALES, tables.RECEIPTS, tables.PRODUCTS, tables.STORES, tables.STORE_UPDATES)


def delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of every landed table, day by day."""
    configure(spark)
    profiles = [
        profile.delivery_profile(tables.read_feed(spark, root, name)).select(F.lit(name).alias("table_name"), "*")
        for name in DELIVERED
    ]
    return reduce(DataFrame.unionByName, profiles)
