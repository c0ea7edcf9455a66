"""Judging the lines of drop files by the column names in each file's own header.

Every data line gets one outcome, so nothing is lost on the way to the clean
table: it is either clean or kept with its reason and its original text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LANDED_FIELDS, REASON_NULL_ID, SALE_DDL, SALE_FIELDS
from ..sources.drops import BOM, CORRUPT, data_lines
from .cleaning import OUTCOME, derive_columns, tag_winners
from .dedup import latest_products
from .lookup import backfill_price

BAD_HEADER, MALFORMED, DUPLICATE, CLEAN = "bad_header", "malformed", "duplicate", "clean"

#: Keep blanks around fields as they are when lines are put together again.
_AS_IS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_FIELD_NAMES = [f"f{k}" for k in range(len(SALE_FIELDS))]


def headers(lines: DataFrame) -> DataFrame:
    """Per file: its header's column names, NULL unless they are the declared ones, each once and in any order."""
    bare = F.regexp_replace(F.regexp_replace("line", f"^{BOM}", ""), "\r$", "")
    names = F.split(bare, ",")
    declared = F.array(*map(F.lit, sorted(SALE_FIELDS)))
    return lines.filter("line_no = 1").select("file_path", F.when(F.sort_array(names) == declared, names).alias("names"))


def read_by_header(lines: DataFrame) -> DataFrame:
    """Data lines with their typed sale fields, bound by name, and ``problem`` where a line can't be read.

    A line has a problem if its file's header isn't sound, if it hasn't as many fields,
    or if a number doesn't parse as its column's type.  Empty fields are NULL.
    """
    known = data_lines(lines).join(headers(lines), "file_path", "left")
    keep_raw = {"columnNameOfCorruptRecord": CORRUPT}
    ddl = ", ".join(f"{name} string" for name in [*_FIELD_NAMES, CORRUPT])

    def typed(fields: Column) -> Column:
        """The fields in declared order, typed by Spark's own parser as when files are read by position."""
        listed = F.array(*[fields[name] for name in _FIELD_NAMES])
        place = lambda column: (F.array_position("names", F.lit(column)) - 1).cast("int")
        ordered = F.struct(*[F.get(listed, place(c)).alias(c) for c in SALE_FIELDS])
        row = F.from_csv(F.to_csv(ordered, _AS_IS), f"{SALE_DDL}, {CORRUPT} string", keep_raw)
        return F.struct(fields[CORRUPT].isNotNull().alias("uneven"), row.alias("row"))

    # As the variable of a function, the split line is made once and not for each field.
    split = F.array(F.from_csv(F.regexp_replace("line", "\r$", ""), ddl, keep_raw))
    read = known.withColumn("read", F.when(F.col("names").isNotNull(), F.transform(split, typed)[0]))
    malformed = F.col("read.uneven") | F.col("read.row")[CORRUPT].isNotNull()
    problem = F.when(F.col("names").isNull(), F.lit(BAD_HEADER)).when(malformed, F.lit(MALFORMED))
    return read.select("file_path", "line_no", "line", problem.alias("problem"), *[F.col("read.row")[c].alias(c) for c in SALE_FIELDS])


def without_copies(read: DataFrame) -> DataFrame:
    """Readable lines with an id, and whether each is a ``copy``: a later file or line has the same id."""
    last = Window.partitionBy("transaction_id").orderBy(F.desc("file_path"), F.desc("line_no"))
    keyed = read.filter("problem IS NULL AND transaction_id IS NOT NULL")
    return keyed.withColumn("copy", F.row_number().over(last) > 1)


def judge_lines(read: DataFrame, catalog: DataFrame, store_list: DataFrame) -> DataFrame:
    """One row per data line: where it stands, its original text, its ``outcome`` and, if clean, its clean columns.

    ``read`` comes from :func:`read_by_header`.  It is used several times, so it should
    be a written table.
    """
    place = ["file_path", "line_no", "line"]
    unread = read.filter("problem IS NOT NULL OR transaction_id IS NULL").select(
        *place, F.coalesce("problem", F.lit(REASON_NULL_ID)).alias("outcome")
    )
    keyed = without_copies(read)
    copies = keyed.filter("copy").select(*place, F.lit(DUPLICATE).alias("outcome"))
    landed = keyed.filter("NOT copy").withColumns({"source_file": F.col("file_path"), "ingestion_ts": F.lit(None).cast("timestamp")})
    tagged = tag_winners(landed.select(*LANDED_FIELDS, *place), store_list)
    rejected = tagged.filter(F.col(OUTCOME).isNotNull()).select(*place, F.col(OUTCOME).alias("outcome"))
    valid = tagged.filter(F.col(OUTCOME).isNull()).drop(OUTCOME)
    clean = derive_columns(backfill_price(valid, latest_products(catalog))).drop("source_file", "ingestion_ts")
    out = clean.withColumn("outcome", F.lit(CLEAN))
    for part in (unread, copies, rejected):
        out = out.unionByName(part, allowMissingColumns=True)
    return out
