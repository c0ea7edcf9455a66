"""The star schema for analysts: one fact table of clean sales with four dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import star
from ..operators.cleaning import as_report
from ..session import scratch_path
from ..sources import writers
from .inputs import Feeds, load_feeds

#: Surrogate key and natural column of each dimension.
KEYS = {
    "date": ("date_key", "transaction_date"),
    "store": ("store_key", "store_id"),
    "product": ("product_key", "product_id"),
    "customer": ("customer_key", "customer_id"),
}
MEASURES = ["transaction_id", "quantity", "gross_amount", "net_amount"]


def write_star(feeds: Feeds, out: str) -> dict[str, DataFrame]:
    """Write the four dimensions and the fact table below ``out``, and return all five as written.

    Stores and products are members whether sold or not, and so are products that were
    sold but aren't in the catalog.  Raises if a fact refers to no member, or to several.
    """
    spark = feeds.sales.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        writers.overwrite(table, f"{out}/{name}")
        return writers.read_table(spark, f"{out}/{name}", schema=table.schema)

    clean = written(feeds.cleaned().clean.select(*MEASURES, *[natural for _, natural in KEYS.values()]), "_lines")
    products = feeds.current_products.select("product_id", "category", "unit_price")
    unlisted = clean.select("product_id").distinct().join(products, "product_id", "left_anti")
    natural = {
        "date": clean.select("transaction_date").distinct(),
        "store": feeds.current_stores.select("store_id", "store_name", "region", "opened_date"),
        "product": products.unionByName(unlisted, allowMissingColumns=True),
        "customer": clean.select("customer_id").distinct(),
    }
    out_tables = {name: written(star.members(rows, KEYS[name][0]), name) for name, rows in natural.items()}
    facts = clean
    for name, (key, column) in KEYS.items():
        facts = star.with_key(facts, out_tables[name], key, column)
    facts = written(facts.select(*[key for key, _ in KEYS.values()], *MEASURES), "sales")
    broken = star.broken_keys(facts, {KEYS[name][0]: table for name, table in out_tables.items()})
    faults = broken.filter("missing > 0 OR repeated > 0").collect()
    if faults:
        raise RuntimeError(f"facts without exactly one member: {faults}")
    return out_tables | {"sales": facts}


def star_schema(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the star schema and return its facts joined with all dimensions: one row per clean sale."""
    made = write_star(load_feeds(spark, root), out or scratch_path(spark, "star"))
    joined = made["sales"]
    for name, (key, _) in KEYS.items():
        joined = joined.join(made[name].drop("unit_price"), key)
    columns = "transaction_id, date_key, store_key, product_key, customer_key, transaction_date, store_id, region"
    columns += ", product_id, category, customer_id, quantity, gross_amount, net_amount"
    return as_report(joined.select(*columns.split(", ")))
