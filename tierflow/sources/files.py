"""Headered CSV and JSON-array feeds, and the raw landing zone of sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import path_date
from ..schemas import SALE_FIELDS, SALE_SCHEMA

# Options of every CSV this package writes: header line, empty field for
# NULL and for empty text, spaces kept as they are.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with column names from the header and every column as text.

    Quoted fields may hold commas; empty fields read as NULL; spaces are kept.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "false")
        .option("encoding", "UTF-8")
        .option("emptyValue", None)
        .csv(path)
    )


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """A JSON array spread over many lines, one row per element, schema inferred.

    Inferred columns come back in name order.  A multi-line JSON file is
    read by one task, so this is meant for dimension feeds.
    """
    return spark.read.option("multiLine", "true").json(path)


def land_raw(sales: DataFrame, root: str) -> DataFrame:
    """Write the nine feed fields of sale lines as headered CSV, one folder per landing date.

    The date is the ``date=`` segment of each line's ``source_file``.  The
    rebalance hint keeps few files per folder and splits a very large day.
    Returns one row per folder with its date and row count.
    """
    dated = sales.select(*SALE_FIELDS, path_date("source_file").alias("date"))
    (
        dated.hint("rebalance", "date")
        .write.mode("overwrite")
        .partitionBy("date")
        .options(**CSV_WRITE_OPTIONS)
        .csv(root)
    )
    return dated.groupBy("date").agg(F.count(F.lit(1)).alias("row_count"))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw landing zone written by :func:`land_raw` back with the declared schema."""
    return (
        spark.read.schema(T.StructType(SALE_SCHEMA.fields + [T.StructField("date", T.StringType())]))
        .option("header", "true")
        .csv(root)
    )
