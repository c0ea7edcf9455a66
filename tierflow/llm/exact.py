"""Exact copies by progressive refinement: length, then a hash of the beginning, then the whole text.

Each step looks only at texts that the one before it could not tell apart, so
whole texts are hashed only where length and beginning are shared.  Texts are
equal when they are identical after lower-casing A-Z only; NULL counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.membership import marked_rows, probable_rows_of
from .frames import lower_ascii, settled, unused

#: Characters at the beginning of a text that the second step hashes.
BEGINNING = 256


def text_digest(text: str) -> F.Column:
    """SHA-256 of the lower-cased text in UTF-8, as lowercase hex."""
    return F.sha2(lower_ascii(F.col(text)), 256)


def _undecided(docs: DataFrame, text: str, mark: str) -> DataFrame:
    """``docs`` with a column ``mark``: false where length and beginning already tell a text from all others."""
    length = F.coalesce(F.octet_length(text), F.lit(0))
    sized = docs.select(length.alias("length"), F.col(text).alias("text"))
    lengths = settled(sized.groupBy("length").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "shared-lengths")

    beginning = lambda text: F.substring(lower_ascii(text), 1, BEGINNING)
    second = probable_rows_of(sized, lengths, "length").select(F.xxhash64("length", beginning(F.col("text"))).alias("sketch"))
    sketches = settled(second.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "shared-beginnings")

    sketch = unused(docs, "sketch")
    known = sketches.select(F.col("sketch").alias(sketch))
    marked = marked_rows(docs.withColumn(sketch, F.xxhash64(length, beginning(F.col(text)))), known, sketch, mark)
    return marked.drop(sketch)


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal; the one with the largest id stays.

    Returns one row per input row: the id column, ``keep_id`` (id of the document
    that stays), ``group_size`` and ``kept``.  NULL ids count as smallest.  Rows
    that share both id and text count one by one, and all are marked as kept if
    theirs is the largest id.  An empty table gives an empty result.
    """
    marked = _undecided(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), "text", "undecided")
    alone = marked.filter("NOT undecided").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    hashed = settled(marked.filter("undecided").select("id", F.unhex(text_digest("text")).alias("digest")), "text-digests")
    groups = hashed.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    grouped = hashed.join(groups, "digest").select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"))
    return alone.unionByName(grouped).withColumnRenamed("id", doc_id)


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns, whatever those are called; one of rows given twice."""
    mark, digest, place = (unused(docs, name) for name in ("undecided", "digest", "place"))
    marked = _undecided(docs, text, mark)
    hashed = marked.filter(F.col(mark)).withColumn(digest, F.unhex(text_digest(text)))
    first = Window.partitionBy(digest).orderBy(F.col(doc_id).desc_nulls_last())
    kept = hashed.withColumn(place, F.row_number().over(first)).filter(F.col(place) == 1)
    return marked.filter(~F.col(mark)).select(*docs.columns).unionByName(kept.select(*docs.columns))
