"""Daily store sales kept current as landed sale lines stream in.

Every micro-batch is merged into the sales ledger (latest version per id
wins, whatever order versions arrive in) and only the sale dates whose
clean lines changed are recomputed and rewritten.  Late lines therefore
update their own date; nothing is dropped for lateness, and no watermark is
needed because the ledger, not the stream, holds the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.incremental import DailyStoreSalesTable, SalesLedger, commit_batch
from ..schemas import LANDED_FIELDS
from ..session import checkpoint_dir, configure

LANDED_DDL = (
    "transaction_id string, store_id string, product_id string, quantity int, unit_price double, "
    "discount_pct int, transaction_ts string, payment_method string, customer_id string, "
    "source_file string, ingestion_ts timestamp"
)


def start_daily_store_sales_stream(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    store_list: DataFrame,
    state_root: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining daily store sales in ``table`` from Parquet sale lines arriving under ``source``."""
    configure(spark)
    checkpoint_dir(spark)
    reader = spark.readStream.schema(LANDED_DDL).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source).select(*LANDED_FIELDS)
    ledger = SalesLedger(spark, state_root, catalog, store_list)
    output = DailyStoreSalesTable(table)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        commit_batch(ledger, [output], batch, batch_id + 1, None, 1)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_daily_store_sales(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table, money as double."""
    from ..operators.cleaning import as_report

    return as_report(DailyStoreSalesTable(table).read(spark))
