"""Line-addressed reading of CSV drop files.

Drop files are read as text, so every data line keeps its file and 1-based
line number, and then parsed with Spark's own CSV parser (``from_csv``)
against the declared nine-column schema, bound by position.

Line numbers are exact without reading a file in one task: the text source
splits large files, each split (``_metadata.file_block_start``) yields its
lines in order, and ``monotonically_increasing_id`` numbers rows inside a
task.  A line's number is its position inside its split plus the lines of
the file's earlier splits, summed over a table with one row per split.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import SALE_DDL, SALE_FIELDS

CORRUPT = "_corrupt_record"
BOM = "﻿"
EXPECTED_HEADER = ",".join(SALE_FIELDS)

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _without_scheme(path: str) -> str:
    return re.sub(_SCHEME, "", path)


def relative_path(file_path: Column, root: str) -> Column:
    """Path of a file relative to ``root``, whatever scheme either is spelled with."""
    base = _without_scheme(root).rstrip("/") + "/"
    bare = F.regexp_replace(file_path, _SCHEME, "")
    return F.when(bare.startswith(base), F.substring(bare, len(base) + 1, 1 << 30)).otherwise(bare)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Exact 1-based line numbers for lines read by the text source.

    ``raw`` holds ``source_file``, ``__block`` (the split's start offset),
    ``__row`` (``monotonically_increasing_id`` taken right after the scan)
    and ``line``.
    """
    splits = raw.groupBy("source_file", "__block").agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__lines")
    )
    earlier = Window.partitionBy("source_file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("__offset", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)))
    return raw.join(splits, ["source_file", "__block"]).select(
        relative_path(F.col("source_file"), root).alias("file_path"),
        "source_file",
        (F.col("__row") - F.col("__first") + F.col("__offset") + 1).cast("int").alias("line_no"),
        "line",
    )


def read_numbered_lines(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every line of every file under ``root``: file_path (relative), source_file, line_no, line."""
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__row"),
            F.col("value").alias("line"),
        )
    )
    return number_lines(raw, root)


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header that are not blank."""
    return lines.filter((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*$"))


def parse_sale_lines(lines: DataFrame, capture_corrupt: bool = False) -> DataFrame:
    """Parse text lines into the nine sale fields, permissively and by position.

    A field that does not parse as its type is NULL and the others keep
    their values; missing fields are NULL and extra fields are ignored.
    With ``capture_corrupt`` the raw text of a malformed line (wrong field
    count or a field that does not parse) is kept in ``_corrupt_record``.
    """
    ddl = SALE_DDL + (f", {CORRUPT} string" if capture_corrupt else "")
    options = {"mode": "PERMISSIVE"}
    if capture_corrupt:
        options["columnNameOfCorruptRecord"] = CORRUPT
    parsed = lines.withColumn("__r", F.from_csv(F.col("line"), ddl, options))
    fields = [F.col(f"__r.{f}").alias(f) for f in SALE_FIELDS]
    keep = [c for c in lines.columns if c != "line"]
    extra = [F.col(f"__r.{CORRUPT}").alias(CORRUPT)] if capture_corrupt else []
    return parsed.select(*fields, *[F.col(c) for c in keep], *extra)


def scan_drops(spark: SparkSession, root: str, capture_corrupt: bool = False) -> DataFrame:
    """Typed sale rows of every drop file under ``root``, with file_path, line_no and source_file."""
    return parse_sale_lines(data_lines(read_numbered_lines(spark, root)), capture_corrupt)


def header_checks(lines: DataFrame) -> DataFrame:
    """One row per file: whether its header, without a byte-order mark, is the declared one."""
    header = F.regexp_replace(F.regexp_replace(F.col("line"), "^" + BOM, ""), "\r$", "")
    return lines.filter(F.col("line_no") == 1).select(
        "file_path", (header == F.lit(EXPECTED_HEADER)).alias("header_matches")
    )


def declared_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Per drop file: ``source_file`` and whether its header, without a byte-order mark, is the declared one."""
    first = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), "value")
        .withColumn("row", F.monotonically_increasing_id())
        .filter("block = 0")
        .groupBy("source_file")
        .agg(F.min_by("value", "row").alias("header"))
    )
    bare = F.regexp_replace(F.regexp_replace("header", "^" + BOM, ""), "\r$", "")
    return first.select("source_file", (bare == F.lit(EXPECTED_HEADER)).alias("header_matches"))


def read_sale_csv(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Every drop file under ``root`` read with Spark's CSV source: declared schema bound by
    position, header line skipped, unparseable fields NULL, plus the file's path."""
    from ..schemas import SALE_SCHEMA

    return (
        spark.read.schema(SALE_SCHEMA)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .csv(root)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
