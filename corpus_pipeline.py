"""A training corpus from raw documents: five stages, each written before the next one reads it.

Each stage takes the session, the documents its predecessor kept and the folder
of the tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import bpe, exact, jobs, mixing, near, toxicity
from tierflow.llm.frames import in_small_batches, settled, unused


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = jobs.toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.score("text", model) < jobs.TOXIC_FROM)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80% shared shingles."""
    return near.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed to their target weights; documents recur as often as the mix takes them."""
    return mixing.take_mix(docs, mixing.cycled_weights(docs, "source", (3, 1, 2)))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids and, as a check, whether they decode to its text."""
    in_small_batches(spark)
    made = unused(docs, "made")
    encoded = docs.withColumn(made, bpe.round_trip("text"))
    same = F.col(made)["text"] == F.coalesce("text", F.lit(""))
    return encoded.withColumn("token_ids", F.col(made)["ids"]).withColumn("round_trip", same).drop("text", made)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one made."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
