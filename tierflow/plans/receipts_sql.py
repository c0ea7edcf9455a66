"""Reference SQL (DuckDB dialect) for the jobs over receipts."""

from .silver_sql import clean_ctes

_CLEAN = clean_ctes("receipt_lines", more="receipt_id")

BASKET_SIZE_REPORT_SQL = f"""
WITH {_CLEAN}
SELECT store_id, receipt_id, count(*) AS lines, sum(quantity) AS units, CAST(sum(net_amount) AS DOUBLE) AS net_revenue
FROM clean WHERE receipt_id IS NOT NULL GROUP BY store_id, receipt_id
"""

BOUGHT_TOGETHER_SQL = f"""
WITH {_CLEAN},
products AS (SELECT DISTINCT store_id, receipt_id, product_id FROM clean WHERE receipt_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM products GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts_both
          FROM products AS a JOIN products AS b USING (store_id, receipt_id) WHERE a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, receipts_both, a.n AS receipts_a, b.n AS receipts_b,
       receipts_both * (SELECT count(*) FROM (SELECT DISTINCT store_id, receipt_id FROM products) AS r) / (a.n * b.n) AS lift
FROM pairs JOIN alone AS a ON a.product_id = product_a JOIN alone AS b ON b.product_id = product_b
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {_CLEAN},
products AS (SELECT DISTINCT store_id, receipt_id, product_id FROM clean WHERE receipt_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM products GROUP BY product_id),
pairs AS (SELECT a.product_id AS own, b.product_id AS other, count(*) AS n
          FROM products AS a JOIN products AS b USING (store_id, receipt_id) WHERE a.product_id <> b.product_id GROUP BY ALL),
owned AS (SELECT DISTINCT customer_id, product_id FROM clean WHERE customer_id <> 'GUEST'),
scores AS (SELECT o.customer_id, p.other AS product_id, sum(p.n) / (any_value(a.n) + 10) AS score
           FROM owned AS o JOIN pairs AS p ON p.own = o.product_id JOIN alone AS a ON a.product_id = p.other
           GROUP BY ALL),
new AS (SELECT s.* FROM scores AS s ANTI JOIN owned AS o USING (customer_id, product_id))
SELECT customer_id, product_id, score,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS suggestion_rank
FROM new QUALIFY suggestion_rank <= 10
"""
