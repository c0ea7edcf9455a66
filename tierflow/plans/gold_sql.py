"""Reference SQL (DuckDB dialect) for the aggregate tables and the checks on them."""

from .silver_sql import with_clean, with_clean_ctes

# Exact mean in integer cents, rounded half-up: sign(s) * ((2|s| + n) // 2n).
_MEAN_CENTS = """CASE WHEN count(net_amount) = 0 THEN NULL
     WHEN sum(net_amount) >= 0
       THEN CAST((2 * CAST(sum(net_amount) * 100 AS BIGINT) + count(net_amount)) // (2 * count(net_amount)) AS DOUBLE) / 100
     ELSE -CAST((2 * CAST(-sum(net_amount) * 100 AS BIGINT) + count(net_amount)) // (2 * count(net_amount)) AS DOUBLE) / 100 END"""

DAILY_STORE_SALES_BODY = f"""
SELECT transaction_date, store_id, count(*) AS transaction_count, sum(quantity) AS units_sold,
       CAST(sum(net_amount) AS DOUBLE) AS net_revenue,
       {_MEAN_CENTS} AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM clean GROUP BY transaction_date, store_id
"""
DAILY_STORE_SALES_SQL = with_clean(DAILY_STORE_SALES_BODY)

CATEGORY_PERFORMANCE_BODY = """
SELECT c.transaction_date, lp.category, CAST(sum(c.net_amount) AS DOUBLE) AS net_revenue,
       sum(c.quantity) AS units_sold
FROM clean AS c LEFT JOIN lp ON c.product_id = lp.product_id
GROUP BY c.transaction_date, lp.category
"""
CATEGORY_PERFORMANCE_SQL = with_clean(CATEGORY_PERFORMANCE_BODY)

CUSTOMER_SUMMARY_BODY = """
SELECT customer_id, count(*) AS lifetime_orders, CAST(sum(net_amount) AS DOUBLE) AS lifetime_value,
       max(transaction_date) AS last_purchase_date, min(transaction_date) AS first_purchase_date
FROM clean WHERE customer_id <> 'GUEST' GROUP BY customer_id
"""
CUSTOMER_SUMMARY_SQL = with_clean(CUSTOMER_SUMMARY_BODY)

REGION_PERFORMANCE_BODY = """
SELECT c.transaction_date, ls.region, CAST(sum(c.net_amount) AS DOUBLE) AS net_revenue,
       count(*) AS transaction_count
FROM clean AS c LEFT JOIN ls ON c.store_id = ls.store_id
GROUP BY c.transaction_date, ls.region
"""
REGION_PERFORMANCE_SQL = with_clean(REGION_PERFORMANCE_BODY)

GOLD_TABLES_SQL = with_clean(
    f"""
SELECT 'daily_store_sales' AS table_name, count(*) AS row_count FROM ({DAILY_STORE_SALES_BODY}) AS a
UNION ALL SELECT 'category_performance', count(*) FROM ({CATEGORY_PERFORMANCE_BODY}) AS b
UNION ALL SELECT 'customer_summary', count(*) FROM ({CUSTOMER_SUMMARY_BODY}) AS c
UNION ALL SELECT 'region_performance', count(*) FROM ({REGION_PERFORMANCE_BODY}) AS d
"""
)

TOP_CATEGORIES_SQL = with_clean(
    """
SELECT lp.category, CAST(sum(c.net_amount) AS DOUBLE) AS revenue
FROM clean AS c LEFT JOIN lp ON c.product_id = lp.product_id
WHERE c.transaction_date >= DATE '2026-01-01' - INTERVAL 30 DAY
GROUP BY lp.category
ORDER BY revenue DESC NULLS LAST, lp.category ASC NULLS LAST
LIMIT 5
"""
)

FILTER_TRAILING_DAYS_SQL = with_clean(
    f"""
SELECT * FROM ({DAILY_STORE_SALES_BODY}) AS d
WHERE transaction_date >= DATE '2026-01-01' - INTERVAL 30 DAY
"""
)

FRESHNESS_GATE_SQL = with_clean(
    f"""
SELECT DATE '2025-12-31' AS check_date, count(*) AS row_count, count(*) > 0 AS passed
FROM ({DAILY_STORE_SALES_BODY}) AS d WHERE transaction_date = DATE '2025-12-31'
"""
)


def _constraint_checks_sql() -> str:
    """One SELECT per serving check of every aggregate table, stacked with UNION ALL."""
    from ..operators.quality import INT_MAX, INT_MIN, NUMERIC_BOUNDS
    from ..schemas import SERVING_TABLES

    parts = []
    for table, contract in SERVING_TABLES.items():
        key = ", ".join(contract["key"])
        parts.append(
            f"SELECT '{table}' AS table_name, 'primary_key_unique' AS check_name, "
            f"(SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key} HAVING count(*) > 1) AS k) AS violations"
        )
        for col in contract["key"]:
            parts.append(f"SELECT '{table}', 'not_null:{col}', (SELECT count(*) FROM {table} WHERE {col} IS NULL)")
        for col, limit in contract["max_length"].items():
            parts.append(
                f"SELECT '{table}', 'max_length:{col}', (SELECT count(*) FROM {table} WHERE length({col}) > {limit})"
            )
        for col, sql_type in contract["columns"]:
            if col in NUMERIC_BOUNDS:
                parts.append(
                    f"SELECT '{table}', 'fits_numeric:{col}', "
                    f"(SELECT count(*) FROM {table} WHERE abs({col}) >= {NUMERIC_BOUNDS[col]})"
                )
            elif sql_type == "int":
                parts.append(
                    f"SELECT '{table}', 'fits_int:{col}', "
                    f"(SELECT count(*) FROM {table} WHERE {col} < {INT_MIN} OR {col} > {INT_MAX})"
                )
    return "\nUNION ALL\n".join(parts)


GOLD_CTES = f"""
daily_store_sales AS ({DAILY_STORE_SALES_BODY}),
category_performance AS ({CATEGORY_PERFORMANCE_BODY}),
customer_summary AS ({CUSTOMER_SUMMARY_BODY}),
region_performance AS ({REGION_PERFORMANCE_BODY}),
checks AS ({_constraint_checks_sql()})
"""

CHECK_CONSTRAINTS_SQL = with_clean_ctes(
    GOLD_CTES, "SELECT table_name, check_name, violations, violations = 0 AS passed FROM checks"
)
