"""Receipts: what a customer bought at once, and which products go together.

A receipt is a store together with a receipt number, as every till counts for
itself.  Lines without a number belong to no receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT = ("store_id", "receipt_id")

#: Products of one receipt that meet in one task; longer receipts are split into parts that meet in pairs.
PART = 200


def basket_sizes(clean: DataFrame) -> DataFrame:
    """Lines, units and exact net revenue of each receipt."""
    return (
        clean.filter(F.col("receipt_id").isNotNull())
        .groupBy(*RECEIPT)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("net_amount").alias("net_revenue"),
        )
    )


def receipt_products(clean: DataFrame) -> DataFrame:
    """Each product of each receipt once, however many lines or units it has."""
    return clean.filter(F.col("receipt_id").isNotNull()).select(*RECEIPT, "product_id").distinct()


def shared_receipts(products: DataFrame, part: int = PART) -> DataFrame:
    """Per pair of products with a common receipt: how many they share.

    Every pair of a receipt is made.  The products of a long receipt are dealt into
    parts of about ``part``, and each two parts meet under a key of their own, so that no
    task has to pair a whole receipt.  Pairs are summed up before they are shuffled.
    """
    sizes = products.groupBy(*RECEIPT).agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts"))
    dealt = products.join(sizes, [*RECEIPT]).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    one = dealt.select(*RECEIPT, F.col("product_id").alias("product_a"), F.col("own").alias("i"), others.alias("j"))
    other = dealt.select(*RECEIPT, F.col("product_id").alias("product_b"), F.col("own").alias("j"), others.alias("i"))
    pairs = one.join(other, [*RECEIPT, "i", "j"]).filter("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("receipts_both"))


def bought_together(products: DataFrame, part: int = PART) -> DataFrame:
    """Pairs of products with their common receipts, and how much more often than chance they meet.

    ``products`` is read several times, so it should be a written table.
    """
    alone = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("receipts"))
    receipts = products.select(*RECEIPT).distinct().count()
    out = shared_receipts(products, part)
    for side in ("a", "b"):
        counts = alone.select(F.col("product_id").alias(f"product_{side}"), F.col("receipts").alias(f"receipts_{side}"))
        out = out.join(counts, f"product_{side}")
    lift = F.col("receipts_both") * F.lit(receipts) / (F.col("receipts_a") * F.col("receipts_b"))
    return out.select("product_a", "product_b", "receipts_both", "receipts_a", "receipts_b", lift.alias("lift"))
