"""Keeping one version per business key.

The survivor of each key is the first row in a total order, so the result is
the same on every run and every partitioning.  ``row_number() == 1`` lets
Spark insert a partial group limit before the shuffle, which cuts each key to
one row per map task; a hot key therefore cannot pile up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LANDED_FIELDS, PRODUCT_FIELDS, STORE_FIELDS

_RANK = "__version_rank"


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.  Output columns are the input's."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def newest_first(ts: str, then: Sequence[str]) -> list[Column]:
    """Order: ``ts`` descending, then ``then`` ascending, NULLs last at every level."""
    return [F.col(ts).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in then]


def sale_version_order(more: Sequence[str] = ()) -> list[Column]:
    """Order of the versions of one sale line: latest landing first, then every other column, ``more`` last."""
    rest = [c for c in LANDED_FIELDS if c not in ("transaction_id", "ingestion_ts")]
    return newest_first("ingestion_ts", [*rest, *more])


def dedup_latest(sales: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The most recently landed version of each sale line, before any validation.

    Rows whose key is NULL are not versions of one line; they pass through
    unchanged, and never share a window partition.
    """
    keyed = sales.filter(F.col(key).isNotNull())
    unkeyed = sales.filter(F.col(key).isNull())
    return keep_latest(keyed, [key], sale_version_order()).unionByName(unkeyed)


def latest_products(catalog: DataFrame, at_each_time: bool = False) -> DataFrame:
    """One current row per product: latest snapshot, then category and price ascending.

    With ``at_each_time`` one row per product and snapshot time.
    """
    keys = ["product_id", "ingestion_ts"] if at_each_time else ["product_id"]
    order = newest_first("ingestion_ts", ["category", "unit_price"])
    return keep_latest(catalog.select(*PRODUCT_FIELDS), keys, order)


def latest_stores(store_list: DataFrame, at_each_time: bool = False) -> DataFrame:
    """One current row per store: latest snapshot, then name, region and opening date ascending.

    With ``at_each_time`` one row per store and snapshot time.
    """
    keys = ["store_id", "ingestion_ts"] if at_each_time else ["store_id"]
    order = newest_first("ingestion_ts", ["store_name", "region", "opened_date"])
    return keep_latest(store_list.select(*STORE_FIELDS), keys, order)
