"""Reference SQL (DuckDB dialect) for the raw-layer jobs."""

from ..sources.drops import BOM, EXPECTED_HEADER
from .gold_sql import GOLD_CTES
from .silver_sql import LATEST_PRODUCTS_SQL, LATEST_STORES_SQL, with_clean, with_clean_ctes

CSV_HEADER_CHECK_SQL = f"""
SELECT file_path,
       regexp_replace(regexp_replace(line, '^{BOM}', ''), '\\r$', '') = '{EXPECTED_HEADER}' AS header_matches
FROM feed_lines WHERE line_no = 1
"""

LAND_RAW_SQL = r"""
SELECT regexp_extract(source_file, 'date=(\d{4}-\d{2}-\d{2})', 1) AS date, count(*) AS row_count
FROM pos_transactions GROUP BY 1
"""

WRITE_PARTITIONED_SQL = with_clean("SELECT transaction_date, count(*) AS row_count FROM clean GROUP BY 1")

TABLE_ROW_COUNTS_SQL = with_clean_ctes(
    GOLD_CTES,
    f"""
SELECT 'bronze_transactions' AS table_name, (SELECT count(*) FROM pos_transactions) AS row_count
UNION ALL SELECT 'bronze_products', (SELECT count(*) FROM product_feed)
UNION ALL SELECT 'bronze_stores', (SELECT count(*) FROM store_feed)
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM ({LATEST_PRODUCTS_SQL}) AS p)
UNION ALL SELECT 'silver_stores', (SELECT count(*) FROM ({LATEST_STORES_SQL}) AS s)
UNION ALL SELECT 'silver_transactions', (SELECT count(*) FROM clean)
UNION ALL SELECT 'silver_quarantine', (SELECT count(*) FROM quarantine)
UNION ALL SELECT 'daily_store_sales', (SELECT count(*) FROM daily_store_sales)
UNION ALL SELECT 'category_performance', (SELECT count(*) FROM category_performance)
UNION ALL SELECT 'customer_summary', (SELECT count(*) FROM customer_summary)
UNION ALL SELECT 'region_performance', (SELECT count(*) FROM region_performance)
""",
)
