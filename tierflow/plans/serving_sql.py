"""Reference SQL (DuckDB dialect) for conforming and publishing the serving tables."""

from .gold_sql import GOLD_CTES
from .silver_sql import with_clean_ctes

CONFORM_SERVING_TYPES_SQL = with_clean_ctes(
    GOLD_CTES,
    """
SELECT customer_id, CAST(lifetime_orders AS INT) AS lifetime_orders,
       CAST(lifetime_value AS DECIMAL(14,2)) AS lifetime_value, first_purchase_date, last_purchase_date
FROM customer_summary
""",
)

PUBLISH_SERVING_SQL = with_clean_ctes(
    GOLD_CTES
    + """,
fresh AS (SELECT count(*) > 0 AS ok FROM daily_store_sales WHERE transaction_date = DATE '2025-12-31'),
table_ok AS (SELECT table_name, bool_and(violations = 0) AND (SELECT ok FROM fresh) AS published
             FROM checks GROUP BY table_name),
sizes AS (SELECT 'daily_store_sales' AS table_name, count(*) AS n FROM daily_store_sales
          UNION ALL SELECT 'category_performance', count(*) FROM category_performance
          UNION ALL SELECT 'customer_summary', count(*) FROM customer_summary
          UNION ALL SELECT 'region_performance', count(*) FROM region_performance)
""",
    """
SELECT t.table_name, t.published, CASE WHEN t.published THEN s.n ELSE 0 END AS rows
FROM table_ok AS t JOIN sizes AS s ON t.table_name = s.table_name
""",
)
