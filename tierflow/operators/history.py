"""What the clean sales looked like on earlier landing dates, without rebuilding them date by date.

A later landing can replace the version that stands for a sale line.  Each
version is therefore given the landing dates on which it was the one that
counted; any earlier state is then a filter on those dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..schemas import LANDED_FIELDS, SILVER_FIELDS
from .cleaning import OUTCOME, derive_columns, tag_winners
from .dedup import latest_products, latest_stores, sale_version_order
from .lookup import backfill_price

#: Columns of a clean line that say where it came from, not what was sold.
LINEAGE = ("source_file", "ingestion_ts")


def winning_versions(sales: DataFrame) -> DataFrame:
    """Every version that stood for its id at the end of some landing date.

    ``valid_from`` is the first landing date on which it did, ``valid_to`` the one on
    which another version took over (NULL for the current ones).  Lines with a NULL
    id have no versions and are left out.
    """
    dated = sales.filter(F.col("transaction_id").isNotNull()).select(
        *LANDED_FIELDS, utc_date("ingestion_ts").alias("valid_from")
    )
    # In this order the first row of each landing date won that date, and the row before it took over.
    newest = Window.partitionBy("transaction_id").orderBy(*sale_version_order())
    winners = dated.withColumn("valid_to", F.lag("valid_from").over(newest))
    return winners.filter(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from")))


def clean_versions(sales: DataFrame, catalog: DataFrame, store_list: DataFrame) -> DataFrame:
    """The clean rows of all winning versions, with the dates on which each counted."""
    tagged = tag_winners(winning_versions(sales), store_list)
    valid = tagged.filter(F.col(OUTCOME).isNull()).drop(OUTCOME)
    return derive_columns(backfill_price(valid, latest_products(catalog)))


def revenue_restatements(versions: DataFrame, close_days: int) -> DataFrame:
    """Per sale date and store: lines and revenue when the date was first reported, and now.

    A date is first reported from what landed up to ``close_days`` later.  Unchanged
    days are kept; a state without clean lines has 0 lines and NULL revenue.
    """
    cutoff = F.date_add("transaction_date", close_days)
    closed = (F.col("valid_from") <= cutoff) & (F.col("valid_to").isNull() | (F.col("valid_to") > cutoff))
    current = F.col("valid_to").isNull()
    sums = (
        versions.filter(F.col("transaction_date").isNotNull() & (closed | current))
        .groupBy("transaction_date", "store_id")
        .agg(
            F.count_if(closed).alias("closed_lines"),
            F.count_if(current).alias("current_lines"),
            F.sum(F.when(closed, F.col("net_amount"))).alias("closed_revenue"),
            F.sum(F.when(current, F.col("net_amount"))).alias("current_revenue"),
        )
    )
    zero = F.lit(0).cast("decimal(18,2)")
    change = F.coalesce("current_revenue", zero) - F.coalesce("closed_revenue", zero)
    return sums.withColumn("revenue_change", change)


def sales_changes(sales: DataFrame, catalog: DataFrame, store_list: DataFrame) -> DataFrame:
    """What each landing date changed in the clean sales: inserts, deletes and updates.

    An update gives two rows, the old line and the new one.  Where a line came from is
    no difference, so one that is re-sent unchanged gives none.
    """
    facts = [c for c in SILVER_FIELDS if c not in LINEAGE]
    tagged = tag_winners(winning_versions(sales), store_list)
    derived = derive_columns(backfill_price(tagged, latest_products(catalog)))
    row = F.when(F.col(OUTCOME).isNull(), F.struct(*facts)).alias("after")
    versions = derived.select("transaction_id", "valid_from", row)
    before = F.lag("after").over(Window.partitionBy("transaction_id").orderBy("valid_from"))
    changed = versions.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("after")))

    def entry(kind: str | Column, line: str) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("change"), F.col(line).alias("line"))

    both = F.array(entry("update_before", "before"), entry("update_after", "after"))
    one = F.when(F.col("before").isNull(), F.array(entry("insert", "after"))).otherwise(F.array(entry("delete", "before")))
    entries = F.when(F.col("before").isNotNull() & F.col("after").isNotNull(), both).otherwise(one)
    listed = changed.select(F.col("valid_from").alias("change_date"), F.explode(entries).alias("x"))
    return listed.select("change_date", "x.change", "x.line.*")


def periods(versions: DataFrame, key: str) -> DataFrame:
    """Dimension rows, one per id and snapshot time, each with the period in which it was in force.

    ``in_force_from`` is NULL for the first version, which also covers all time before
    it; ``in_force_to`` is NULL for the latest one.
    """
    ordered = Window.partitionBy(key).orderBy("ingestion_ts")
    first = F.lag("ingestion_ts").over(ordered).isNull()
    return versions.withColumns(
        {
            "in_force_from": F.when(~first, F.col("ingestion_ts")),
            "in_force_to": F.lead("ingestion_ts").over(ordered),
        }
    )


def product_history(catalog: DataFrame) -> DataFrame:
    """Every version of every product with its period; of versions with one time the usual winner counts."""
    return periods(latest_products(catalog, at_each_time=True), "product_id")


def store_history(store_list: DataFrame) -> DataFrame:
    """Every version of every store with its period."""
    return periods(latest_stores(store_list, at_each_time=True), "store_id")


def in_force(lines: DataFrame, history: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Sale lines with ``columns`` (history name to new name) of the version in force when each was sold.

    A line without a sale time takes the latest version, an unknown id NULLs.  A join on
    the id alone meets each line with the few versions of its product or store.
    """
    renamed = history.select(F.col(key).alias("__id"), "in_force_from", "in_force_to", *[F.col(c).alias(n) for c, n in columns.items()])
    sold = F.col("transaction_ts")
    begun = F.col("in_force_from").isNull() | (sold >= F.col("in_force_from"))
    fits = F.when(sold.isNull(), F.col("in_force_to").isNull()).otherwise(
        begun & (F.col("in_force_to").isNull() | (sold < F.col("in_force_to")))
    )
    return lines.join(renamed, (F.col(key) == F.col("__id")) & fits, "left").select(*lines.columns, *columns.values())
