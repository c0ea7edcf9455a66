"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import settled


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that links lead to, for every node with a link.

    ``links`` has columns ``a`` and ``b``.  In each round a node takes the
    smallest label among its neighbours, and then that label's own label, so
    chains shorten by more than half; rounds end when no label changes.
    """
    both = settled(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = settled(
        both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")),
        "labels",
    )
    while True:
        near = both.join(labels.withColumnsRenamed({"node": "b"}), "b").groupBy("a").agg(F.min("component").alias("near"))
        best = labels.join(near.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = settled(
            best.join(jump, "label", "left").select("node", "before", F.least("label", "next").alias("component")), "labels"
        )
        labels = moved.select("node", "component")
        if moved.filter("before != component").isEmpty():
            return labels
