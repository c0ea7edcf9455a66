"""Reference SQL (DuckDB dialect) for the incremental jobs: after the last landing day they
must equal the tables a full rebuild gives."""

from .gold_sql import CUSTOMER_SUMMARY_SQL, DAILY_STORE_SALES_SQL
from .silver_sql import SILVER_TRANSACTIONS_SQL

INCREMENTAL_SILVER_MERGE_SQL = SILVER_TRANSACTIONS_SQL
CUSTOMER_SUMMARY_UPSERT_SQL = CUSTOMER_SUMMARY_SQL
DAILY_STORE_SALES_REFRESH_DATES_SQL = DAILY_STORE_SALES_SQL
