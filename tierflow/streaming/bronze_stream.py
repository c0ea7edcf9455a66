"""Drop files to the bronze sales table, continuously.

New files under the landing root are picked up as they arrive (the stream
checkpoint remembers which files were seen).  Each micro-batch numbers the
lines of its files, parses them with the declared schema and appends them,
stamped with the batch's run time, under a folder named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import SALE_FIELDS
from ..session import configure
from ..sources import drops, writers

BRONZE_STREAM_COLUMNS = SALE_FIELDS + ["file_path", "line_no", "source_file", "ingestion_ts"]


def _ingest(landing_root: str, table: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select(
            "source_file", "__block", F.monotonically_increasing_id().alias("__row"), "line"
        ).persist()
        try:
            lines = drops.number_lines(raw, landing_root)
            rows = drops.parse_sale_lines(drops.data_lines(lines)).withColumn("ingestion_ts", F.current_timestamp())
            writers.overwrite(rows.select(*BRONZE_STREAM_COLUMNS), f"{table.rstrip('/')}/batch={batch_id:010d}")
        finally:
            raw.unpersist()

    return write_batch


def start_bronze_stream(
    spark: SparkSession,
    landing_root: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting drop files under ``landing_root`` into ``table``.

    With ``available_now`` the query processes every file present and
    stops; otherwise it keeps running and polls for new files.
    """
    configure(spark)
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(landing_root).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("value").alias("line"),
    )
    writer = lines.writeStream.foreachBatch(_ingest(landing_root, table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_bronze_stream_table(spark: SparkSession, table: str) -> DataFrame:
    schema = ", ".join(
        [drops.SALE_DDL, "file_path string", "line_no int", "source_file string", "ingestion_ts timestamp"]
    )
    return writers.read_table(spark, table, schema=schema).select(*BRONZE_STREAM_COLUMNS)
