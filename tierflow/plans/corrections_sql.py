"""Reference SQL (DuckDB dialect) for the jobs that follow late and corrected data."""

from .silver_sql import CLEAN_CTES, clean_ctes

# Each sale date is cleaned on its own, from what had landed a day later: lines take
# part once per date, under an id that begins with it.
_DATES = """SELECT DISTINCT TRY_CAST(substr(transaction_ts, 1, 10) AS DATE) AS day FROM pos_transactions
        WHERE TRY_CAST(substr(transaction_ts, 1, 10) AS DATE) IS NOT NULL"""
_BY_DATE = f"""(
  SELECT t.* REPLACE (CAST(d.day AS VARCHAR) || t.transaction_id AS transaction_id)
  FROM ({_DATES}) AS d JOIN pos_transactions AS t ON CAST(t.ingestion_ts AS DATE) <= d.day + 1)"""
_STATE = "count(*) AS lines, sum(net_amount) AS revenue"

REVENUE_RESTATEMENTS_SQL = f"""
WITH {CLEAN_CTES}, {clean_ctes(_BY_DATE, "then_")},
now AS (SELECT transaction_date, store_id, {_STATE} FROM clean WHERE transaction_date IS NOT NULL GROUP BY ALL),
closed AS (SELECT transaction_date, store_id, {_STATE} FROM then_clean
           WHERE transaction_date = CAST(substr(transaction_id, 1, 10) AS DATE) GROUP BY ALL)
SELECT transaction_date, store_id, coalesce(c.lines, 0) AS closed_lines, coalesce(n.lines, 0) AS current_lines,
       CAST(c.revenue AS DOUBLE) AS closed_revenue, CAST(n.revenue AS DOUBLE) AS current_revenue,
       CAST(coalesce(n.revenue, 0) - coalesce(c.revenue, 0) AS DOUBLE) AS revenue_change
FROM now AS n FULL JOIN closed AS c USING (transaction_date, store_id)
"""

# The state of every landing date is cleaned in full, and compared with the one before it.
_LANDED = "SELECT DISTINCT CAST(ingestion_ts AS DATE) AS day FROM pos_transactions"
_BY_LANDING = f"""(
  SELECT t.* REPLACE (CAST(d.day AS VARCHAR) || t.transaction_id AS transaction_id)
  FROM ({_LANDED}) AS d JOIN pos_transactions AS t ON CAST(t.ingestion_ts AS DATE) <= d.day)"""
_FACTS = """store_id, product_id, quantity, unit_price, discount_pct, transaction_ts, payment_method, customer_id,
       CAST(gross_amount AS DOUBLE) AS gross_amount, CAST(net_amount AS DOUBLE) AS net_amount, transaction_date"""

SALES_CHANGE_LOG_SQL = f"""
WITH {clean_ctes(_BY_LANDING)},
days AS (SELECT day, lead(day) OVER (ORDER BY day) AS next FROM ({_LANDED}) AS d),
state AS (SELECT CAST(substr(transaction_id, 1, 10) AS DATE) AS day, substr(transaction_id, 11) AS transaction_id, {_FACTS}
          FROM clean),
old AS (SELECT s.* REPLACE (d.next AS day) FROM state AS s JOIN days AS d USING (day) WHERE d.next IS NOT NULL),
compared AS (SELECT coalesce(n.day, o.day) AS change_date, o, n, o.transaction_id IS NULL AS new, n.transaction_id IS NULL AS gone
         FROM old AS o FULL JOIN state AS n USING (day, transaction_id)
         WHERE o IS DISTINCT FROM n)
SELECT change_date, CASE WHEN new THEN 'insert' ELSE 'update_after' END AS change, n.* EXCLUDE (day)
FROM compared WHERE NOT gone
UNION ALL
SELECT change_date, CASE WHEN gone THEN 'delete' ELSE 'update_before' END, o.* EXCLUDE (day) FROM compared WHERE NOT new
"""

# The version in force is looked up by a subquery for each line.
_VERSIONS = """SELECT DISTINCT ON ({key}, ingestion_ts) * FROM {table}
  ORDER BY {key}, ingestion_ts, {order}"""
_IN_FORCE = """(SELECT v.{column} FROM {versions} AS v WHERE v.{key} = c.{key}
   ORDER BY CASE WHEN c.transaction_ts IS NULL OR v.ingestion_ts <= c.transaction_ts THEN 1 ELSE 0 END DESC,
            CASE WHEN c.transaction_ts IS NULL OR v.ingestion_ts <= c.transaction_ts THEN v.ingestion_ts END DESC,
            v.ingestion_ts ASC LIMIT 1)"""
_PRODUCT = {"key": "product_id", "versions": "products"}

SALES_AS_SOLD_SQL = f"""
WITH {CLEAN_CTES},
products AS ({_VERSIONS.format(key="product_id", table="product_feed", order="category NULLS LAST, unit_price NULLS LAST")}),
stores AS ({_VERSIONS.format(key="store_id", table="store_feed",
                             order="store_name NULLS LAST, region NULLS LAST, opened_date NULLS LAST")})
SELECT transaction_id, transaction_date, store_id, {_IN_FORCE.format(column="region", key="store_id", versions="stores")} AS region,
       product_id, {_IN_FORCE.format(column="category", **_PRODUCT)} AS category,
       {_IN_FORCE.format(column="unit_price", **_PRODUCT)} AS list_price, quantity, CAST(net_amount AS DOUBLE) AS net_amount
FROM clean AS c
"""

JOINT_STORES = "(SELECT * FROM store_feed UNION ALL SELECT * FROM store_updates)"

STORE_OPENING_CHECK_SQL = f"""
WITH {clean_ctes(stores=JOINT_STORES)},
current AS (SELECT DISTINCT ON (store_id) store_id, opened_date FROM {JOINT_STORES} AS s
            ORDER BY store_id, ingestion_ts DESC, store_name NULLS LAST, region NULLS LAST, opened_date NULLS LAST),
dated AS (SELECT store_id, CAST(coalesce(try_strptime(opened_date, '%Y-%m-%d'), try_strptime(opened_date, '%d/%m/%Y')) AS DATE) AS opened_date
          FROM current)
SELECT store_id, opened_date, min(transaction_date) AS first_sale_date, count(*) FILTER (transaction_date < opened_date) AS early_lines
FROM clean JOIN dated USING (store_id) WHERE transaction_date IS NOT NULL AND opened_date IS NOT NULL
GROUP BY ALL HAVING early_lines > 0
"""

# Clean over the longer store list, less what was clean before.
_SILVER = """transaction_id, store_id, product_id, quantity, unit_price, discount_pct, transaction_ts, payment_method,
       customer_id, source_file, ingestion_ts, CAST(gross_amount AS DOUBLE) AS gross_amount,
       CAST(net_amount AS DOUBLE) AS net_amount, transaction_date"""

QUARANTINE_REPLAY_SQL = f"""
WITH {CLEAN_CTES}, {clean_ctes(prefix="joint_", stores=JOINT_STORES)}
SELECT {_SILVER} FROM joint_clean AS j WHERE NOT EXISTS (SELECT 1 FROM clean AS c WHERE c.transaction_id = j.transaction_id)
"""
