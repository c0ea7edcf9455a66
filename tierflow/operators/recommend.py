"""Products to suggest to a customer, judged by what is bought together with the ones they have.

Popular products share a receipt with a good part of the catalog and belong to many
customers, so going from each owner to each partner would grow with customers times
catalog.  Customers who own the same popular products get the same scores from them.
Those are therefore added up once per such set, and a customer only meets the best of
them, and the partners of their other products.  The result is the same as with all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Products with more partners than this count as popular.  Changes the time, not the suggestions.
MANY = 500


def _first(rows: DataFrame, key: str, order: Sequence[Column], count: int, place: str) -> DataFrame:
    """The first ``count`` rows of each ``key`` with their ``place``; Spark cuts each group before it is shuffled."""
    numbered = rows.withColumn(place, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return numbered.filter(F.col(place) <= count)


def partners(pairs: DataFrame, damping: int) -> DataFrame:
    """Pairs from :func:`receipts.bought_together` seen from both products, with what divides the other's score."""

    def seen(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"product_{own}").alias("owned"),
            F.col(f"product_{other}").alias("product_id"),
            "receipts_both",
            (F.col(f"receipts_{other}") + damping).alias("divisor"),
        )

    return pairs.select(F.explode(F.array(seen("a", "b"), seen("b", "a"))).alias("x")).select("x.*")


def _customers(owned: DataFrame, popular: DataFrame) -> DataFrame:
    """Each customer's products, and the popular ones among them."""
    marked = owned.join(F.broadcast(popular.select(F.col("owned").alias("product_id"), F.lit(True).alias("many"))), "product_id", "left")
    return marked.groupBy("customer_id").agg(
        F.collect_set("product_id").alias("products"),
        F.array_sort(F.collect_set(F.when(F.col("many"), F.col("product_id")))).alias("popular"),
    )


def _best_by_popular(customers: DataFrame, strong: DataFrame, count: int) -> DataFrame:
    """For each customer, the partners of their popular products that lead by these alone.

    A customer's own products may be among the leaders, so as many more are taken.  Whatever
    follows has ``count`` new products before it, and needs another product to pass them.
    """
    sets = customers.select("popular").filter(F.size("popular") > 0).distinct()
    each = sets.select("popular", F.explode("popular").alias("owned")).join(strong, "owned")
    sums = each.groupBy("popular", "product_id").agg(F.sum("receipts_both").alias("by_popular"), F.max("divisor").alias("divisor"))
    most = customers.agg(F.max(F.size("products"))).first()[0] or 0
    best = _first(sums, "popular", [F.desc(F.col("by_popular") / F.col("divisor")), F.asc("product_id")], count + most, "place")
    return customers.join(best, "popular").filter(F.col("place") <= F.size("products") + count)


def recommendations(owned: DataFrame, near: DataFrame, count: int = 10, many: int = MANY) -> DataFrame:
    """The ``count`` products with the highest score for each customer, of those that they don't own.

    ``owned`` has each customer's products once, ``near`` comes from :func:`partners`.
    ``near`` is read several times, so it should be a written table.  Equal scores are
    ordered by product id; scores differ as exact fractions do while no product
    is on more than 60 million receipts.
    """
    popular = near.groupBy("owned").agg(F.count(F.lit(1)).alias("partners")).filter(F.col("partners") > many).select("owned").checkpoint()
    customers = _customers(owned, popular).checkpoint()
    strong = near.join(F.broadcast(popular), "owned", "left_semi")
    leading = _best_by_popular(customers, strong, count).select(
        "customer_id", "product_id", F.lit(0).cast("bigint").alias("by_others"), "by_popular", "divisor", F.lit(False).alias("own")
    )
    # What each popular product adds travels with its partners, so that no second join is needed.
    added = strong.groupBy("product_id").agg(F.collect_list(F.struct("owned", "receipts_both")).alias("added"))
    weak = near.join(F.broadcast(popular), "owned", "left_anti").join(added, "product_id", "left")
    theirs = F.filter("added", lambda x: F.array_contains("popular", x["owned"]))
    by_popular = F.aggregate(theirs, F.lit(0).cast("bigint"), lambda total, x: total + x["receipts_both"])
    others = customers.select("customer_id", "popular", F.explode(F.array_except("products", "popular")).alias("owned"))
    met = others.join(weak, "owned").select(
        "customer_id",
        "product_id",
        F.col("receipts_both").alias("by_others"),
        F.coalesce(by_popular, F.lit(0)).alias("by_popular"),
        "divisor",
        F.lit(False).alias("own"),
    )
    own = customers.select("customer_id", F.explode("products").alias("product_id"), F.lit(True).alias("own"))
    # Dealt by customer once: sums, owned products and the last ranking all need no other shuffle.
    dealt = met.unionByName(leading).unionByName(own, allowMissingColumns=True).repartition("customer_id")
    scores = (
        dealt.groupBy("customer_id", "product_id")
        .agg(
            ((F.sum("by_others") + F.max("by_popular")) / F.max("divisor")).alias("score"),
            F.bool_or("own").alias("own"),
        )
        .filter(~F.col("own"))
        .drop("own")
    )
    return _first(scores, "customer_id", [F.desc("score"), F.asc("product_id")], count, "suggestion_rank")
