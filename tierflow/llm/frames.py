"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path


#: Bytes of text that a Python worker is handed at once; it needs several times as much for them.
BATCH_BYTES = 4 << 20


def in_small_batches(spark: SparkSession) -> None:
    """Hand Python workers few texts at a time: texts are long, and the usual 10,000 rows fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: computed once, safe from lost executors."""
    in_small_batches(df.sparkSession)
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(doc_id: str, text: str) -> Column:
    """Identity of a document: its id together with a hash of its text.

    Ids may be NULL or used twice.  As one struct the two compare and join like any key.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text"))


def lower_ascii(text: Column) -> Column:
    """Letters A-Z in lower case and every other character as it is; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    upper = "".join(map(chr, range(65, 91)))
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number from 0 up to 1 that depends on nothing but the given values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name; Spark ignores case there."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
