"""Cleaning landed sale lines into the silver table.

Order of the steps, each one deliberate:

1. Lines with a NULL ``transaction_id`` are rejected outright; they are not
   versions of one line, so they never enter the deduplication window.
2. The rest are deduplicated (latest landing wins) *before* validation, so
   an invalid latest version hides a valid older one.
3. Each survivor is tagged with the first rule it breaks: the basic validity
   rules, then an unknown store.  One left join against the distinct store
   ids does the store check, so clean rows, orphans and counts all come
   from one pass.
4. Clean survivors get the catalog price where theirs is missing, exact
   decimal amounts, a parsed sale time and date, and the guest default.

Amounts stay decimal in the cleaned frame; reports turn them into doubles
only at the end, so every sum is exact to the cent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import gross_amount, net_amount
from ..functions.rules import any_failed, sale_rules
from ..functions.text import default_guest
from ..functions.times import parse_sale_time, utc_date
from ..schemas import (
    LANDED_FIELDS,
    REASON_INVALID,
    REASON_NULL_ID,
    REASON_UNKNOWN_STORE,
    SILVER_FIELDS,
)
from .dedup import keep_latest, latest_products, sale_version_order
from .lookup import backfill_price, known_store_ids

OUTCOME = "rejection_reason"
_KNOWN = "__store_known"


def tag_survivors(sales: DataFrame, store_list: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Deduplicated lines with a non-NULL id, tagged with their rejection reason (NULL if clean).

    ``more`` names columns of the feed that are kept besides those of every sale line.
    """
    keyed = sales.filter(F.col("transaction_id").isNotNull()).select(*LANDED_FIELDS, *more)
    return tag_winners(keep_latest(keyed, ["transaction_id"], sale_version_order(more)), store_list)


def tag_winners(winners: DataFrame, store_list: DataFrame) -> DataFrame:
    """Lines that are already one version per id, tagged with the first rule that each breaks."""
    known = known_store_ids(store_list).withColumn(_KNOWN, F.lit(True))
    return (
        winners.join(known, "store_id", "left")
        .withColumn(
            OUTCOME,
            F.when(any_failed(sale_rules()), F.lit(REASON_INVALID))
            .when(F.col(_KNOWN).isNull(), F.lit(REASON_UNKNOWN_STORE)),
        )
        .select(*winners.columns, OUTCOME)
    )


def null_id_rejects(sales: DataFrame) -> DataFrame:
    """Every line with a NULL transaction id, labelled with its reason."""
    return (
        sales.filter(F.col("transaction_id").isNull())
        .select(*LANDED_FIELDS)
        .withColumn(OUTCOME, F.lit(REASON_NULL_ID))
    )


def derive_columns(valid: DataFrame) -> DataFrame:
    """Amounts, parsed sale time and date, and the guest default, in silver column order; other columns last."""
    gross = gross_amount("quantity", "unit_price")
    ts = parse_sale_time("transaction_ts")
    return (
        valid.withColumn("gross_amount", gross)
        .withColumn("net_amount", net_amount(F.col("gross_amount"), "discount_pct"))
        .withColumn("transaction_ts", ts)
        .withColumn("transaction_date", utc_date("transaction_ts"))
        .withColumn("customer_id", default_guest("customer_id"))
        .select(*SILVER_FIELDS, *[c for c in valid.columns if c not in SILVER_FIELDS])
    )


@dataclass
class Cleaned:
    """Outcome of cleaning: exact clean rows, rejected rows and the tagged survivors."""

    clean: DataFrame
    quarantine: DataFrame
    tagged: DataFrame


def clean_sales(sales: DataFrame, catalog: DataFrame, store_list: DataFrame) -> Cleaned:
    """Clean landed sale lines against the product and store feeds."""
    tagged = tag_survivors(sales, store_list)
    return cleaned_from_tagged(sales, tagged, catalog)


def cleaned_from_tagged(sales: DataFrame, tagged: DataFrame, catalog: DataFrame) -> Cleaned:
    """Build the clean and quarantine frames from already tagged survivors."""
    valid = tagged.filter(F.col(OUTCOME).isNull()).select(*LANDED_FIELDS)
    clean = derive_columns(backfill_price(valid, latest_products(catalog)))
    rejected = tagged.filter(F.col(OUTCOME).isNotNull())
    quarantine = null_id_rejects(sales).unionByName(rejected)
    return Cleaned(clean=clean, quarantine=quarantine, tagged=tagged)


def as_report(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, keeping names and order."""
    out = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "decimal":
            out.append(F.col(field.name).cast("double").alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)
