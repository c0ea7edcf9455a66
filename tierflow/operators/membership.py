"""Finding the rows of given keys without moving the others: a bitmap of hashed keys goes to every task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dedup import keep_latest

#: Bits of a bitmap filter for each key, and its least and greatest size: 1 MB and 32 MB.
BITS_PER_KEY = 16
LEAST_BITS, MOST_BITS = 1 << 23, 1 << 28
#: Spark's bitmaps have 4,096 bytes a bucket.
BUCKET_WORDS = 512


def _word(i: Column) -> Column:
    """The ``i``-th 8 bytes of a bitmap as a number."""
    return F.conv(F.hex(F.substring("__bits", i * 8 + 1, F.lit(8))), 16, -10).cast("bigint")


def marked_rows(df: DataFrame, keys: DataFrame, key: str, mark: str) -> DataFrame:
    """``df`` with a column ``mark``: true where ``key`` is among ``keys``, and by chance for a few other rows.

    A bitmap of hashed keys goes to every task, so no row moves.  Its size follows
    the number of keys up to a limit; beyond that more rows are marked by chance.
    """
    bits_needed = max(LEAST_BITS, 1 << (keys.count() * BITS_PER_KEY).bit_length())
    place = F.pmod(F.xxhash64(key), F.lit(min(bits_needed, MOST_BITS))) + 1
    bits = keys.groupBy(F.bitmap_bucket_number(place).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits")
    )
    # Each row looks up one bit of a 64-bit word, whose first byte is the highest; bytes count from the lowest bit.
    words = bits.select("__bucket", F.transform(F.sequence(F.lit(0), F.lit(BUCKET_WORDS - 1)), _word).alias("__words"))
    position = F.bitmap_bit_position(place)
    in_word = (7 - F.shiftright(position, 3) % 8) * 8 + position % 8
    set_ = F.getbit(F.get("__words", F.shiftright(position, 6).cast("int")), in_word.cast("int")) == 1
    joined = df.withColumn("__bucket", F.bitmap_bucket_number(place)).join(F.broadcast(words), "__bucket", "left")
    return joined.select(*df.columns, F.coalesce(set_, F.lit(False)).alias(mark))


def probable_rows_of(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``, and a few others by chance, without moving any."""
    return marked_rows(df, keys, key, "__known").filter("__known").select(*df.columns)


def rows_of(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``, without moving most of the others."""
    # Not a semi join: Spark would push that below the bitmap and shuffle every row for it.
    return probable_rows_of(df, keys, key).join(keys.select(key).distinct(), key).select(*df.columns)


def keep_latest_in_place(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The rows of :func:`keep_latest`; those whose ``key`` comes once, mostly all, stay where they lie.

    Only the keys are shuffled to count them, and then the whole rows of keys that come again.
    """
    again = df.groupBy(key).count().filter("count > 1").select(key).checkpoint()
    marked = marked_rows(df, again, key, "__again")
    several = keep_latest(marked.filter("__again"), [key], order)
    return marked.filter("NOT __again").unionByName(several).select(*df.columns)
