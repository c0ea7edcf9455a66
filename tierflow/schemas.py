"""Feed schemas, layer column lists and the serving contracts."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a sale line in drop files, in the order every file declares them.
SALE_FIELDS = [
    "transaction_id",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "transaction_ts",
    "payment_method",
    "customer_id",
]

SALE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.IntegerType()),
        T.StructField("transaction_ts", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.StringType()),
    ]
)

SALE_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALE_SCHEMA.fields)

# A landed sale line: the nine feed fields plus where and when it landed.
LANDED_FIELDS = SALE_FIELDS + ["source_file", "ingestion_ts"]

BRONZE_SALE_FIELDS = LANDED_FIELDS + ["ingestion_date"]

PRODUCT_FIELDS = ["product_id", "category", "unit_price", "ingestion_ts"]
STORE_FIELDS = ["store_id", "store_name", "region", "opened_date", "ingestion_ts"]

# Marker that stands for a sale with no known customer.
GUEST = "GUEST"

# Columns of the cleaned sale table, in output order.
SILVER_FIELDS = [
    "transaction_id",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "transaction_ts",
    "payment_method",
    "customer_id",
    "source_file",
    "ingestion_ts",
    "gross_amount",
    "net_amount",
    "transaction_date",
]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.IntegerType()),
        T.StructField("transaction_ts", T.TimestampType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("gross_amount", T.DoubleType()),
        T.StructField("net_amount", T.DoubleType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)

# Rejection reasons of the cleaning job, in the order they are checked.
REASON_NULL_ID = "null_transaction_id"
REASON_INVALID = "invalid_quantity_or_null_key"
REASON_UNKNOWN_STORE = "unknown_store"
REJECTION_REASONS = [REASON_NULL_ID, REASON_INVALID, REASON_UNKNOWN_STORE]

# Serving contracts of the four aggregate tables: key columns, column order and
# SQL types of the serving database, text length limits and numeric bounds.
SERVING_TABLES = {
    "daily_store_sales": {
        "key": ["transaction_date", "store_id"],
        "columns": [
            ("transaction_date", "date"),
            ("store_id", "string"),
            ("transaction_count", "int"),
            ("units_sold", "int"),
            ("net_revenue", "decimal(14,2)"),
            ("avg_order_value", "decimal(10,2)"),
            ("unique_customers", "int"),
        ],
        "max_length": {"store_id": 10},
    },
    "category_performance": {
        "key": ["transaction_date", "category"],
        "columns": [
            ("transaction_date", "date"),
            ("category", "string"),
            ("net_revenue", "decimal(14,2)"),
            ("units_sold", "int"),
        ],
        "max_length": {"category": 50},
    },
    "customer_summary": {
        "key": ["customer_id"],
        "columns": [
            ("customer_id", "string"),
            ("lifetime_orders", "int"),
            ("lifetime_value", "decimal(14,2)"),
            ("first_purchase_date", "date"),
            ("last_purchase_date", "date"),
        ],
        "max_length": {"customer_id": 20},
    },
    "region_performance": {
        "key": ["transaction_date", "region"],
        "columns": [
            ("transaction_date", "date"),
            ("region", "string"),
            ("net_revenue", "decimal(14,2)"),
            ("transaction_count", "int"),
        ],
        "max_length": {"region": 20},
    },
}

GOLD_TABLES = list(SERVING_TABLES)
