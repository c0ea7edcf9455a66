"""Serving tables: conforming aggregates to serving types and loading them by column name.

Serving tables live in a Spark catalog schema (``gold`` by default) as
external Parquet tables under a serving root.  Spark does not enforce
primary keys or NOT NULL on such tables, so the serving contract is checked
before loading (see :func:`tierflow.operators.quality.check_constraints`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import SERVING_TABLES
from ..session import checkpoint_dir

SERVING_SCHEMA = "gold"


def _checked_cast(name: str, sql_type: str):
    """Cast that raises on a value the target type cannot hold, whatever the ANSI setting."""
    c = F.col(name)
    if sql_type == "string":
        return c.cast(sql_type)
    lost = c.isNotNull() & c.try_cast(sql_type).isNull()
    message = F.concat(F.lit(f"value of {name} does not fit {sql_type}: "), c.cast("string"))
    return F.when(lost, F.raise_error(message)).otherwise(c.try_cast(sql_type)).cast(sql_type)


def conform_serving_types(df: DataFrame, table: str) -> DataFrame:
    """Columns in serving order, cast to serving types.

    A value that does not fit its serving type raises an error instead of
    becoming NULL.  Run only after the table's constraint checks pass.
    """
    cols = SERVING_TABLES[table]["columns"]
    return df.select(*[_checked_cast(name, sql_type).alias(name) for name, sql_type in cols])


def _ddl(table: str) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in SERVING_TABLES[table]["columns"])


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next((r["data_type"] for r in rows if r["col_name"] == "Location"), None)


def _same_path(a: str | None, b: str) -> bool:
    def bare(p: str) -> str:
        return p.replace("file://", "").replace("file:", "").rstrip("/")

    return a is not None and bare(a) == bare(b)


def create_serving_tables(spark: SparkSession, serving_root: str | None = None, schema: str = SERVING_SCHEMA) -> None:
    """Create the serving schema and the four serving tables if they are absent.

    Without ``serving_root``, existing tables stay where they are and new ones go
    to the session's warehouse.  A named root is followed: a table that the
    session knows elsewhere is pointed at it.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    base = serving_root.rstrip("/") if serving_root else f"{warehouse}/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{base}'")
    for table in SERVING_TABLES:
        name, path = f"{schema}.{table}", f"{base}/{table}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(table)}) USING parquet LOCATION '{path}'")
        if serving_root and not _same_path(_location(spark, name), path):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)


def load_serving_table(spark: SparkSession, df: DataFrame, table: str, schema: str = SERVING_SCHEMA) -> int:
    """Replace a serving table's rows with ``df`` conformed, matching columns by name.

    The conformed rows are checkpointed first, so the load never reads the
    table it overwrites.  Returns the rows loaded.
    """
    checkpoint_dir(spark)
    conformed = conform_serving_types(df, table).checkpoint(eager=True)
    view = f"__tierflow_load_{table}"
    conformed.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {schema}.{table} BY NAME SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return conformed.count()


def read_serving_table(spark: SparkSession, table: str, schema: str = SERVING_SCHEMA) -> DataFrame:
    spark.catalog.refreshTable(f"{schema}.{table}")
    return spark.table(f"{schema}.{table}")


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates``, plus rows of ``current`` whose key ``updates`` does not have."""
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def merge_serving_table(spark: SparkSession, updates: DataFrame, table: str, schema: str = SERVING_SCHEMA) -> int:
    """Merge ``updates`` into a serving table by its primary key: matched keys take the new
    row, new keys are inserted and unmatched old keys are kept."""
    keys = SERVING_TABLES[table]["key"]
    current = read_serving_table(spark, table, schema)
    merged = upsert_by_key(current, conform_serving_types(updates, table), keys)
    return load_serving_table(spark, merged, table, schema)


# The analyst query of the serving layer: top categories by revenue over a trailing window.
TOP_CATEGORIES_SERVING_SQL = """
SELECT category, CAST(SUM(net_revenue) AS DOUBLE) AS revenue
FROM {schema}.category_performance
WHERE transaction_date >= DATE '{as_of}' - INTERVAL {days} DAYS
GROUP BY category
ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST
LIMIT {k}
"""


def scan_serving(spark: SparkSession, as_of, k: int = 5, days: int = 30, schema: str = SERVING_SCHEMA) -> DataFrame:
    """Run the analyst query against the published serving tables."""
    spark.catalog.refreshTable(f"{schema}.category_performance")
    return spark.sql(TOP_CATEGORIES_SERVING_SQL.format(schema=schema, as_of=str(as_of), days=days, k=k))
