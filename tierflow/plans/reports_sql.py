"""Reference SQL (DuckDB dialect) for the analytic reports.

Window-based Spark operators are restated here with brute-force range joins
or plain unions where that is clearer, so the two engines do not share a method.
"""

from .gold_sql import CUSTOMER_SUMMARY_BODY
from .silver_sql import PARSED_TS_SQL, with_clean, with_clean_ctes

DISCOUNT_IMPACT_SQL = with_clean(
    """
SELECT discount_pct, count(*) AS transaction_count,
       CAST(sum(gross_amount) AS DOUBLE) AS gross_revenue,
       CAST(sum(net_amount) AS DOUBLE) AS net_revenue,
       CAST(sum(CASE WHEN gross_amount IS NOT NULL AND net_amount IS NOT NULL
                     THEN gross_amount - net_amount END) AS DOUBLE) AS discount_given
FROM clean GROUP BY discount_pct
"""
)

PAYMENT_MIX_SQL = with_clean(
    r"""
SELECT store_id, CASE WHEN p IS NULL OR p = '' THEN 'UNKNOWN' ELSE p END AS payment,
       count(*) AS transaction_count, CAST(sum(net_amount) AS DOUBLE) AS net_revenue
FROM (SELECT *, upper(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) AS p FROM clean) AS x
GROUP BY 1, 2
"""
)

LATE_ARRIVALS_SQL = with_clean(
    """
SELECT transaction_date, store_id, count(*) AS late_rows, CAST(max(lag) AS INT) AS max_lag_days,
       CAST(sum(net_amount) AS DOUBLE) AS late_net_revenue
FROM (SELECT *, date_diff('day', transaction_date, CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE)) AS lag
      FROM clean WHERE transaction_date IS NOT NULL) AS x
WHERE lag >= 2 GROUP BY 1, 2
"""
)

NEW_VS_RETURNING_CUSTOMERS_SQL = with_clean_ctes(
    """
known AS (SELECT * FROM clean WHERE customer_id <> 'GUEST' AND transaction_date IS NOT NULL),
firsts AS (SELECT customer_id, min(transaction_date) AS first_date FROM known GROUP BY 1)
""",
    """
SELECT k.transaction_date,
       CASE WHEN k.transaction_date = f.first_date THEN 'new' ELSE 'returning' END AS buyer_type,
       count(DISTINCT k.customer_id) AS customers, count(*) AS transaction_count,
       CAST(sum(k.net_amount) AS DOUBLE) AS net_revenue
FROM known AS k JOIN firsts AS f ON k.customer_id = f.customer_id
GROUP BY 1, 2
""",
)

PRICE_DISCREPANCIES_SQL = with_clean(
    """
SELECT c.transaction_id, c.product_id, c.landed_price AS charged_price, lp.unit_price AS catalog_price,
       CAST(TRY_CAST(c.landed_price AS DECIMAL(12,2)) - TRY_CAST(lp.unit_price AS DECIMAL(12,2)) AS DOUBLE) AS diff
FROM clean AS c JOIN lp ON c.product_id = lp.product_id
WHERE c.landed_price IS NOT NULL AND lp.unit_price IS NOT NULL AND c.landed_price <> lp.unit_price
"""
)

UNKNOWN_PRODUCT_REPORT_SQL = with_clean(
    """
SELECT product_id, count(*) AS row_count, sum(quantity) AS units, count(unit_price) AS priced_rows,
       CAST(sum(net_amount) AS DOUBLE) AS net_revenue
FROM clean AS c
WHERE NOT EXISTS (SELECT 1 FROM product_feed AS p WHERE p.product_id = c.product_id)
GROUP BY 1
"""
)

ORPHAN_STORE_REPORT_SQL = with_clean(
    f"""
SELECT store_id, count(*) AS row_count, min(d) AS first_sale_date, max(d) AS last_sale_date,
       sum(quantity) AS units
FROM (SELECT *, CAST({PARSED_TS_SQL} AS DATE) AS d FROM quarantine
      WHERE rejection_reason = 'unknown_store') AS x
GROUP BY 1
"""
)

QUARANTINE_SUMMARY_SQL = with_clean(
    """
SELECT rejection_reason, CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date, count(*) AS row_count
FROM quarantine GROUP BY 1, 2
"""
)

STORE_DAY_GAPS_SQL = with_clean_ctes(
    """
days AS (SELECT DISTINCT store_id, transaction_date FROM clean WHERE transaction_date IS NOT NULL),
spans AS (SELECT store_id, min(transaction_date) AS lo, max(transaction_date) AS hi FROM days GROUP BY 1),
cal AS (SELECT s.store_id, CAST(unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS DATE) AS d FROM spans AS s),
missing AS (SELECT c.store_id, c.d FROM cal AS c
            WHERE NOT EXISTS (SELECT 1 FROM days AS x WHERE x.store_id = c.store_id AND x.transaction_date = c.d)),
isl AS (SELECT store_id, d, d - CAST(row_number() OVER (PARTITION BY store_id ORDER BY d) AS INTEGER) AS grp
        FROM missing)
""",
    """
SELECT store_id, d AS gap_date, CAST(count(*) OVER (PARTITION BY store_id, grp) AS INT) AS gap_days FROM isl
""",
)

_DAILY_CTE = """
daily AS (SELECT store_id, transaction_date, coalesce(sum(net_amount), 0) AS net_revenue
          FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
"""

STORE_REVENUE_ROLLING_7D_SQL = with_clean_ctes(
    _DAILY_CTE,
    """
SELECT a.store_id, a.transaction_date, CAST(a.net_revenue AS DOUBLE) AS net_revenue,
       CAST(sum(b.net_revenue) AS DOUBLE) AS rolling_7d_revenue
FROM daily AS a JOIN daily AS b
  ON a.store_id = b.store_id AND b.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date
GROUP BY a.store_id, a.transaction_date, a.net_revenue
""",
)

DAILY_REVENUE_ANOMALIES_SQL = with_clean_ctes(
    _DAILY_CTE
    + """,
stats AS (
  SELECT a.store_id, a.transaction_date, CAST(a.net_revenue AS DOUBLE) AS net_revenue,
         count(b.net_revenue) AS n, avg(CAST(b.net_revenue AS DOUBLE)) AS m,
         stddev_pop(CAST(b.net_revenue AS DOUBLE)) AS s
  FROM daily AS a LEFT JOIN daily AS b
    ON a.store_id = b.store_id AND b.transaction_date BETWEEN a.transaction_date - 28 AND a.transaction_date - 1
  GROUP BY 1, 2, 3)
""",
    """
SELECT store_id, transaction_date, net_revenue, m AS baseline_mean, s AS baseline_std,
       (net_revenue - m) / s AS z_score
FROM stats WHERE n >= 14 AND s > 0 AND abs((net_revenue - m) / s) > 3
""",
)

_CP_EXACT = """
cp AS (SELECT c.transaction_date, lp.category, sum(c.net_amount) AS net_revenue
       FROM clean AS c LEFT JOIN lp ON c.product_id = lp.product_id GROUP BY 1, 2)
"""

CATEGORY_SHARE_SQL = with_clean_ctes(
    _CP_EXACT,
    """
SELECT transaction_date, category, CAST(net_revenue AS DOUBLE) AS net_revenue,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY transaction_date) <> 0
            THEN CAST(net_revenue AS DOUBLE) / CAST(sum(net_revenue) OVER (PARTITION BY transaction_date) AS DOUBLE)
       END AS share
FROM cp WHERE transaction_date IS NOT NULL AND net_revenue IS NOT NULL
""",
)

_REGION_MONTH_ROWS = """
rrows AS (SELECT c.*, ls.region, CAST(date_trunc('month', c.transaction_date) AS DATE) AS month
          FROM clean AS c LEFT JOIN ls ON c.store_id = ls.store_id WHERE c.transaction_date IS NOT NULL)
"""

MONTHLY_SALES_ROLLUP_SQL = with_clean_ctes(
    _REGION_MONTH_ROWS,
    """
SELECT 'store' AS level, region, store_id, month, CAST(sum(net_amount) AS DOUBLE) AS net_revenue,
       count(*) AS transaction_count FROM rrows GROUP BY region, store_id, month
UNION ALL
SELECT 'region', region, NULL, month, CAST(sum(net_amount) AS DOUBLE), count(*) FROM rrows GROUP BY region, month
UNION ALL
SELECT 'month', NULL, NULL, month, CAST(sum(net_amount) AS DOUBLE), count(*) FROM rrows GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(sum(net_amount) AS DOUBLE), count(*) FROM rrows HAVING count(*) > 0
""",
)

REVENUE_CUBE_SQL = with_clean_ctes(
    _REGION_MONTH_ROWS
    + """,
crows AS (SELECT r.*, lp.category FROM rrows AS r LEFT JOIN lp ON r.product_id = lp.product_id)
""",
    """
SELECT CAST(GROUPING(region, category, month) AS INT) AS grouping_id, region, category, month,
       CAST(sum(net_amount) AS DOUBLE) AS net_revenue, sum(quantity) AS units
FROM crows GROUP BY CUBE (region, category, month)
""",
)

STORE_RANKINGS_SQL = with_clean_ctes(
    _REGION_MONTH_ROWS
    + """,
m AS (SELECT month, region, store_id, coalesce(sum(net_amount), 0) AS net FROM rrows GROUP BY 1, 2, 3)
""",
    """
SELECT month, region, store_id, CAST(net AS DOUBLE) AS net_revenue,
       CAST(dense_rank() OVER (PARTITION BY month, region ORDER BY net DESC) AS INT) AS revenue_rank
FROM m
""",
)

TOP_PRODUCTS_PER_CATEGORY_SQL = with_clean_ctes(
    """
p AS (SELECT lp.category, c.product_id, coalesce(sum(c.net_amount), 0) AS net, sum(c.quantity) AS units
      FROM clean AS c LEFT JOIN lp ON c.product_id = lp.product_id
      WHERE lp.category IS NOT NULL GROUP BY 1, 2)
""",
    """
SELECT * FROM (
  SELECT category, product_id, CAST(net AS DOUBLE) AS net_revenue, units,
         CAST(rank() OVER (PARTITION BY category ORDER BY net DESC) AS INT) AS revenue_rank
  FROM p) AS x
WHERE revenue_rank <= 10
""",
)

CUSTOMER_RFM_SQL = with_clean_ctes(
    f"""
cs AS ({CUSTOMER_SUMMARY_BODY}),
b AS (SELECT customer_id, CAST(date_diff('day', last_purchase_date, DATE '2026-01-01') AS INT) AS recency_days,
             lifetime_orders AS frequency, coalesce(lifetime_value, 0.0) AS monetary
      FROM cs WHERE last_purchase_date IS NOT NULL)
""",
    """
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INT) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INT) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / count(*) OVER ()) AS INT) AS m_score
FROM b
""",
)

CUSTOMER_COHORTS_SQL = with_clean_ctes(
    """
known AS (SELECT * FROM clean WHERE customer_id <> 'GUEST' AND transaction_date IS NOT NULL),
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(transaction_date)) AS DATE) AS cohort_month
           FROM known GROUP BY 1),
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM known),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
""",
    """
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INT) AS months_since,
       count(*) AS active_customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM act AS a JOIN firsts AS f ON a.customer_id = f.customer_id JOIN sizes AS s ON f.cohort_month = s.cohort_month
GROUP BY 1, 2, s.cohort_size
""",
)

WEEKDAY_HOUR_PROFILE_SQL = with_clean(
    """
SELECT CAST(isodow(transaction_ts) AS INT) AS weekday, CAST(hour(transaction_ts) AS INT) AS hour,
       count(*) AS transaction_count, CAST(sum(net_amount) AS DOUBLE) AS net_revenue
FROM clean WHERE transaction_ts IS NOT NULL GROUP BY 1, 2
"""
)

DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM pos_transactions WHERE transaction_id IS NOT NULL),
agg AS (SELECT transaction_id, count(*) AS copies, min(ingestion_ts) AS f, max(ingestion_ts) AS l
        FROM pos_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
v AS (SELECT transaction_id, count(*) AS versions FROM d GROUP BY 1),
t AS (SELECT d.transaction_id, count(*) AS at_latest FROM d JOIN agg AS a
        ON d.transaction_id = a.transaction_id AND d.ingestion_ts = a.l GROUP BY 1)
SELECT a.transaction_id, a.copies, v.versions, a.f AS first_ingestion_ts, a.l AS last_ingestion_ts,
       t.at_latest > 1 AS tied_latest
FROM agg AS a JOIN v ON a.transaction_id = v.transaction_id JOIN t ON a.transaction_id = t.transaction_id
"""

CATALOG_PRICE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT product_id, ingestion_ts, category, unit_price FROM product_feed),
p AS (SELECT product_id, ingestion_ts,
             lag(category) OVER w AS old_category, category AS new_category,
             lag(unit_price) OVER w AS old_price, unit_price AS new_price,
             lag(ingestion_ts) OVER w AS prev
      FROM v WINDOW w AS (PARTITION BY product_id ORDER BY ingestion_ts, category NULLS LAST, unit_price NULLS LAST))
SELECT product_id, ingestion_ts AS changed_at, old_category, new_category, old_price, new_price,
       CAST(TRY_CAST(new_price AS DECIMAL(12,2)) - TRY_CAST(old_price AS DECIMAL(12,2)) AS DOUBLE) AS price_change
FROM p
WHERE prev IS NOT NULL
  AND (old_category IS DISTINCT FROM new_category OR old_price IS DISTINCT FROM new_price)
"""

STORE_REGION_HISTORY_SQL = """
SELECT store_id, count(DISTINCT ingestion_ts) AS snapshots, count(DISTINCT region) AS regions,
       arg_min_null(region, (epoch_us(ingestion_ts), region IS NULL, region)) AS first_region,
       arg_min_null(region, (-epoch_us(ingestion_ts), region IS NULL, region)) AS latest_region
FROM store_feed GROUP BY store_id
"""

LANDING_DELAY_PROFILE_SQL = with_clean(
    """
SELECT CASE WHEN contains(source_file, '/backfill/') THEN 'backfill'
            WHEN contains(source_file, 'resend_') THEN 'resend' ELSE 'drop' END AS drop_kind,
       CAST(date_diff('day', transaction_date, CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE)) AS INT) AS lag_days,
       count(*) AS transaction_count, CAST(sum(net_amount) AS DOUBLE) AS net_revenue
FROM clean WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""
)
