"""Reference SQL (DuckDB dialect) for the delivery profile."""

from ..schemas import LANDED_FIELDS, PRODUCT_FIELDS, STORE_FIELDS

_COLUMNS = {
    "pos_transactions": LANDED_FIELDS,
    "receipt_lines": [*LANDED_FIELDS, "receipt_id"],
    "product_feed": PRODUCT_FIELDS,
    "store_feed": STORE_FIELDS,
    "store_updates": STORE_FIELDS,
}
_NO_TEXT = ("quantity", "unit_price", "discount_pct", "ingestion_ts")


def _profile(table: str, column: str) -> str:
    blank = "0" if column in _NO_TEXT else rf"count(*) FILTER (regexp_full_match({column}, '\s*'))"
    return f"""
SELECT '{table}' AS table_name, t.day AS landing_date, '{column}' AS column_name, row_count, null_count, blank_count,
       distinct_count, coalesce(top_count, 0) AS top_count
FROM (SELECT CAST(ingestion_ts AS DATE) AS day, count(*) AS row_count, count(*) - count({column}) AS null_count,
             {blank} AS blank_count, count(DISTINCT {column}) AS distinct_count FROM {table} GROUP BY 1) AS t
LEFT JOIN (SELECT day, max(n) AS top_count FROM (
             SELECT CAST(ingestion_ts AS DATE) AS day, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1, {column}) AS v
           GROUP BY 1) AS m ON m.day = t.day"""


DELIVERY_PROFILE_SQL = "\nUNION ALL".join(_profile(table, column) for table, columns in _COLUMNS.items() for column in columns)
