"""Reference SQL (DuckDB dialect) for the cleaning steps, over the landed feed tables.

These restate the cleaning rules in plain SQL so tests can compare the Spark
operators against an independent engine.  Names of the feed tables are the
table names of a landing root.
"""

LANDED_COLUMNS = (
    "transaction_id, store_id, product_id, quantity, unit_price, discount_pct, "
    "transaction_ts, payment_method, customer_id, source_file, ingestion_ts"
)

# Order of the versions of one sale line: latest landing first, then every other column.
SALE_VERSION_ORDER_SQL = (
    "ingestion_ts DESC NULLS LAST, store_id ASC NULLS LAST, product_id ASC NULLS LAST, "
    "quantity ASC NULLS LAST, unit_price ASC NULLS LAST, discount_pct ASC NULLS LAST, "
    "transaction_ts ASC NULLS LAST, payment_method ASC NULLS LAST, customer_id ASC NULLS LAST, "
    "source_file ASC NULLS LAST"
)

LATEST_PRODUCTS_SQL = """
SELECT product_id, category, unit_price, ingestion_ts FROM (
  SELECT product_id, category, unit_price, ingestion_ts,
         row_number() OVER (PARTITION BY product_id
           ORDER BY ingestion_ts DESC NULLS LAST, category ASC NULLS LAST, unit_price ASC NULLS LAST) AS rn
  FROM product_feed) AS v
WHERE rn = 1
"""

LATEST_STORES_SQL = """
SELECT store_id, store_name, region, opened_date, ingestion_ts FROM (
  SELECT store_id, store_name, region, opened_date, ingestion_ts,
         row_number() OVER (PARTITION BY store_id
           ORDER BY ingestion_ts DESC NULLS LAST, store_name ASC NULLS LAST,
                    region ASC NULLS LAST, opened_date ASC NULLS LAST) AS rn
  FROM store_feed) AS v
WHERE rn = 1
"""

DEDUP_LATEST_SQL = f"""
SELECT {LANDED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {SALE_VERSION_ORDER_SQL}) AS rn
  FROM pos_transactions WHERE transaction_id IS NOT NULL) AS v
WHERE rn = 1
UNION ALL
SELECT {LANDED_COLUMNS} FROM pos_transactions WHERE transaction_id IS NULL
"""

INVALID_PREDICATE_SQL = "(quantity IS NULL OR quantity <= 0 OR store_id IS NULL OR product_id IS NULL)"

FILTER_VALID_SQL = f"SELECT {LANDED_COLUMNS} FROM pos_transactions WHERE NOT {INVALID_PREDICATE_SQL}"

QUARANTINE_INVALID_SQL = f"""
SELECT {LANDED_COLUMNS}, 'invalid_quantity_or_null_key' AS rejection_reason,
       list_filter([CASE WHEN quantity IS NULL THEN 'quantity_null' END,
                    CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
                    CASE WHEN store_id IS NULL THEN 'store_id_null' END,
                    CASE WHEN product_id IS NULL THEN 'product_id_null' END], lambda x: x IS NOT NULL) AS failed_rules
FROM pos_transactions WHERE {INVALID_PREDICATE_SQL}
"""

KEEP_KNOWN_STORES_SQL = f"""
SELECT {LANDED_COLUMNS} FROM pos_transactions AS t
WHERE EXISTS (SELECT 1 FROM store_feed AS s WHERE s.store_id = t.store_id)
"""

QUARANTINE_ORPHANS_SQL = f"""
SELECT {LANDED_COLUMNS}, 'unknown_store' AS rejection_reason FROM pos_transactions AS t
WHERE t.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM store_feed AS s WHERE s.store_id = t.store_id)
"""

BACKFILL_PRICE_SQL = f"""
WITH lp AS ({LATEST_PRODUCTS_SQL})
SELECT t.transaction_id, t.store_id, t.product_id, t.quantity,
       coalesce(t.unit_price, lp.unit_price) AS unit_price, t.discount_pct, t.transaction_ts,
       t.payment_method, t.customer_id, t.source_file, t.ingestion_ts
FROM pos_transactions AS t LEFT JOIN lp ON t.product_id = lp.product_id
"""

DEFAULT_GUEST_SQL = """
SELECT transaction_id, store_id, product_id, quantity, unit_price, discount_pct, transaction_ts,
       payment_method, coalesce(customer_id, 'GUEST') AS customer_id, source_file, ingestion_ts
FROM pos_transactions
"""

PARSED_TS_SQL = (
    "coalesce(try_strptime(transaction_ts, '%Y-%m-%dT%H:%M:%S'), "
    "try_strptime(transaction_ts, '%Y-%m-%d %H:%M:%S'))"
)

PARSE_EVENT_TIME_SQL = f"""
SELECT transaction_id, store_id, product_id, quantity, unit_price, discount_pct,
       {PARSED_TS_SQL} AS transaction_ts, payment_method, customer_id, source_file, ingestion_ts,
       CAST({PARSED_TS_SQL} AS DATE) AS transaction_date
FROM pos_transactions
"""

GROSS_SQL = "CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(12,2))"
NET_SQL = f"round({GROSS_SQL} * CAST(100 - discount_pct AS DECIMAL(10,0)) * 0.01, 2)"

GROSS_AMOUNT_SQL = f"SELECT {LANDED_COLUMNS}, CAST({GROSS_SQL} AS DOUBLE) AS gross_amount FROM pos_transactions"
NET_AMOUNT_SQL = f"SELECT {LANDED_COLUMNS}, CAST({NET_SQL} AS DOUBLE) AS net_amount FROM pos_transactions"

ATTACH_CATEGORY_SQL = f"""
WITH lp AS ({LATEST_PRODUCTS_SQL})
SELECT t.*, lp.category FROM pos_transactions AS t LEFT JOIN lp ON t.product_id = lp.product_id
"""

ATTACH_REGION_SQL = f"""
WITH ls AS ({LATEST_STORES_SQL})
SELECT t.*, ls.region FROM pos_transactions AS t LEFT JOIN ls ON t.store_id = ls.store_id
"""

# The cleaning job as a chain of CTEs.  ``tagged`` holds the deduplicated lines
# with their rejection reason, ``clean`` the clean lines with exact decimal
# amounts, ``lp`` and ``ls`` the current dimension rows.  Reports append
# their own SELECT.  ``clean_ctes`` builds the same chain over another
# source of landed lines or stores, with every CTE name prefixed.  ``more`` is a
# column that only this source has; it comes last in the version order.
def clean_ctes(
    source: str = "pos_transactions", prefix: str = "", stores: str = "store_feed", more: str | None = None
) -> str:
    p = prefix
    column, order = (f", {more}", f", {more} ASC NULLS LAST") if more else ("", "")
    return f"""
{p}lp AS ({LATEST_PRODUCTS_SQL}),
{p}ls AS ({LATEST_STORES_SQL}),
{p}survivors AS (
  SELECT {LANDED_COLUMNS}{column} FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {SALE_VERSION_ORDER_SQL}{order}) AS rn
    FROM {source} WHERE transaction_id IS NOT NULL) AS v
  WHERE rn = 1),
{p}tagged AS (
  SELECT v.*,
         CASE WHEN {INVALID_PREDICATE_SQL} THEN 'invalid_quantity_or_null_key'
              WHEN NOT EXISTS (SELECT 1 FROM {stores} AS s WHERE s.store_id = v.store_id)
              THEN 'unknown_store' END AS rejection_reason
  FROM {p}survivors AS v),
{p}repaired AS (
  SELECT t.transaction_id, t.store_id, t.product_id, t.quantity,
         coalesce(t.unit_price, lp.unit_price) AS unit_price, t.unit_price AS landed_price,
         t.discount_pct, t.transaction_ts AS ts_text,
         t.payment_method, coalesce(t.customer_id, 'GUEST') AS customer_id, t.source_file, t.ingestion_ts{column}
  FROM {p}tagged AS t LEFT JOIN {p}lp AS lp ON t.product_id = lp.product_id
  WHERE t.rejection_reason IS NULL),
{p}clean AS (
  SELECT transaction_id, store_id, product_id, quantity, unit_price, landed_price, discount_pct,
         coalesce(try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S'),
                  try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) AS transaction_ts,
         payment_method, customer_id, source_file, ingestion_ts,
         CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(12,2)) AS gross_amount,
         round(CAST(quantity AS DECIMAL(10,0)) * TRY_CAST(unit_price AS DECIMAL(12,2))
               * CAST(100 - discount_pct AS DECIMAL(10,0)) * 0.01, 2) AS net_amount,
         CAST(coalesce(try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S'),
                       try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')) AS DATE) AS transaction_date{column}
  FROM {p}repaired),
{p}quarantine AS (
  SELECT {LANDED_COLUMNS}, 'null_transaction_id' AS rejection_reason
  FROM {source} WHERE transaction_id IS NULL
  UNION ALL
  SELECT {LANDED_COLUMNS}, rejection_reason FROM {p}tagged WHERE rejection_reason IS NOT NULL)
"""


CLEAN_CTES = clean_ctes()

SILVER_TRANSACTIONS_SQL = f"""
WITH {CLEAN_CTES}
SELECT transaction_id, store_id, product_id, quantity, unit_price, discount_pct, transaction_ts,
       payment_method, customer_id, source_file, ingestion_ts,
       CAST(gross_amount AS DOUBLE) AS gross_amount, CAST(net_amount AS DOUBLE) AS net_amount,
       transaction_date
FROM clean
"""

SILVER_QUARANTINE_SQL = f"""
WITH {CLEAN_CTES}
SELECT {LANDED_COLUMNS}, rejection_reason, 'batch-0001' AS batch_id FROM quarantine
"""

RECONCILE_COUNTS_SQL = f"""
WITH {CLEAN_CTES}
SELECT (SELECT count(*) FROM pos_transactions) AS raw_rows,
       (SELECT count(*) FROM pos_transactions WHERE transaction_id IS NULL) AS null_id_rows,
       (SELECT count(*) FROM pos_transactions WHERE transaction_id IS NOT NULL)
         - (SELECT count(*) FROM survivors) AS duplicate_rows,
       (SELECT count(*) FROM tagged WHERE rejection_reason = 'invalid_quantity_or_null_key') AS invalid_rows,
       (SELECT count(*) FROM tagged WHERE rejection_reason = 'unknown_store') AS unknown_store_rows,
       (SELECT count(*) FROM clean) AS clean_rows
"""


def with_clean(select_sql: str) -> str:
    """A report over the cleaning CTEs: ``select_sql`` may read clean, tagged, quarantine, lp, ls."""
    return f"WITH {CLEAN_CTES}\n{select_sql}"


def with_clean_ctes(ctes: str, select_sql: str) -> str:
    """Like :func:`with_clean`, with further CTEs ``ctes`` after the cleaning ones."""
    return f"WITH {CLEAN_CTES}, {ctes}\n{select_sql}"

SILVER_DIMENSIONS_SQL = f"""
SELECT 'products' AS table_name, (SELECT count(*) FROM ({LATEST_PRODUCTS_SQL}) AS p) AS row_count
UNION ALL
SELECT 'stores', (SELECT count(*) FROM ({LATEST_STORES_SQL}) AS s)
"""

STORE_REJECTION_RATE_SQL = with_clean(
    """
SELECT store_id, CAST(date_trunc('month', CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS landing_month,
       count(*) AS lines, count(rejection_reason) AS rejected,
       count(rejection_reason) / count(*) AS rejected_share
FROM tagged GROUP BY 1, 2
"""
)
