"""Tables kept by key on plain files: each commit writes what it changes, readers pick the newest row.

Parquet has no MERGE, and rewriting a table for each small batch costs as much as
the table is large.  A :class:`KeyedLog` writes one part per commit instead.  Every
8th commit also joins the last 8 parts into one, every 64th the last 8 of those, and
so on.  A row is thus rewritten once per level, and a table of a thousand commits
is read from at most 28 parts.  Which parts count follows from the commit's number
alone, so there is no list of parts to keep, and a commit done again replaces its own files.

Rows that may replace an older one are marked when they are written.  Readers compare only the
versions of such keys; all other rows are read where they lie, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dedup import keep_latest
from ..operators.membership import marked_rows, rows_of
from . import writers

#: Parts of one size that are joined into the next.
FAN = 8

COMMIT, REMOVED, REPLACES = "__commit", "__removed", "__replaces"


def spans(commit: int) -> list[tuple[int, int]]:
    """The parts that hold commits 1 to ``commit``, oldest first, as (number of commits, last commit)."""
    size = 1
    while size * FAN <= commit:
        size *= FAN
    parts, done = [], 0
    while done < commit:
        while done + size > commit:
            size //= FAN
        done += size
        parts.append((size, done))
    return parts


class KeyedLog:
    """Rows of ``schema`` with one row per ``key``, under ``path``.  Commits are numbered from 1 without gaps."""

    def __init__(self, path: str, schema: T.StructType, key: str):
        self.path = path.rstrip("/")
        self.key = key
        self.columns = schema.names
        marks = [T.StructField(REMOVED, T.BooleanType()), T.StructField(REPLACES, T.BooleanType())]
        self.stored = T.StructType([*schema.fields, T.StructField(COMMIT, T.IntegerType()), *marks])

    def _part(self, size: int, last: int) -> str:
        return f"{self.path}/commits={size:08d}/last={last:08d}"

    def write(self, rows: DataFrame, commit: int, removed: DataFrame | None = None, older: DataFrame | None = None) -> None:
        """Set ``rows`` as commit ``commit``, and remove the keys of ``removed``; both have each key once at most.

        ``older`` has all keys of ``rows`` that an earlier commit set, and maybe others.  Without
        it, every row counts as one that may replace another.
        """
        part = rows.select(*self.columns)
        part = part.withColumn(REPLACES, F.lit(True)) if older is None else marked_rows(part, older, self.key, REPLACES)
        part = part.withColumn(REMOVED, F.lit(False))
        if removed is not None:
            gone = removed.select(self.key).withColumn(REMOVED, F.lit(True)).withColumn(REPLACES, F.lit(True))
            part = part.unionByName(gone, allowMissingColumns=True)
        writers.overwrite(part.withColumn(COMMIT, F.lit(commit)).select(*self.stored.names), self._part(1, commit))
        size = FAN
        while commit % size == 0:
            smaller = size // FAN
            merged = self._newest(self._stored(rows.sparkSession, [(smaller, commit - k * smaller) for k in range(FAN)]))
            if commit == size:
                # Nothing is older than this part, so removed keys need no mark any more.
                merged = merged.filter(~F.col(REMOVED))
            writers.overwrite(merged, self._part(size, commit))
            size *= FAN

    def _stored(self, spark: SparkSession, parts: list[tuple[int, int]]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.stored)
        return spark.read.schema(self.stored).parquet(*[self._part(*p) for p in parts])

    def _latest(self, stored: DataFrame) -> DataFrame:
        return keep_latest(stored, [self.key], [F.col(COMMIT).desc()])

    def _newest(self, stored: DataFrame) -> DataFrame:
        marked = marked_rows(stored, stored.filter(REPLACES).select(self.key), self.key, "__several")
        once, several = marked.filter("NOT __several"), marked.filter("__several")
        return once.unionByName(self._latest(several)).select(*stored.columns)

    def changed(self, spark: SparkSession, commit: int) -> DataFrame:
        """The rows that commit ``commit`` set, without removed keys."""
        return self._stored(spark, [(1, commit)]).filter(~F.col(REMOVED)).select(*self.columns)

    def read(self, spark: SparkSession, commit: int, keys: DataFrame | None = None) -> DataFrame:
        """The table as of ``commit``; with ``keys``, only their rows, looked up before the newest are picked."""
        stored = self._stored(spark, spans(commit))
        newest = self._newest(stored) if keys is None else self._latest(rows_of(stored, keys, self.key))
        return newest.filter(~F.col(REMOVED)).select(*self.columns)
