"""Reference SQL (DuckDB dialect) for the star schema."""

from .silver_sql import with_clean

# Surrogate keys are free to choose, so the joined facts are compared without them.
STAR_WITHOUT_KEYS_SQL = with_clean("""
SELECT transaction_id, transaction_date, c.store_id, region, c.product_id, category, customer_id, quantity,
       CAST(gross_amount AS DOUBLE) AS gross_amount, CAST(net_amount AS DOUBLE) AS net_amount
FROM clean AS c LEFT JOIN ls ON ls.store_id = c.store_id LEFT JOIN lp ON lp.product_id = c.product_id
""")
