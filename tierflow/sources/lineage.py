"""Lineage columns stamped on ingested rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def timestamp_literal(value) -> Column:
    """A UTC timestamp literal from a ``datetime`` (naive means UTC) or ISO text.

    The value goes through text, so the Python process's own time zone
    never shifts it.
    """
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    else:
        text = str(value).replace("T", " ")
    return F.to_timestamp(F.lit(text))


def add_lineage(df: DataFrame, run_ts, source_file: Column | str | None = None) -> DataFrame:
    """Add ``source_file`` (when given), ``ingestion_ts`` = run time and ``ingestion_date`` (UTC day)."""
    out = df
    if source_file is not None:
        out = out.withColumn("source_file", F.col(source_file) if isinstance(source_file, str) else source_file)
    ts = timestamp_literal(run_ts)
    return out.withColumn("ingestion_ts", ts).withColumn("ingestion_date", F.date_format(ts, "yyyy-MM-dd"))


def stamp_ingestion_time(df: DataFrame, run_ts) -> DataFrame:
    """Add only ``ingestion_ts`` = run time (dimension feeds carry no file lineage)."""
    return df.withColumn("ingestion_ts", timestamp_literal(run_ts))
