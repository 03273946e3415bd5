"""Schemas of the unified feed, the cleaned batch and the warehouse table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 fields of the unified feed, in file order, with their types as producers write them.
FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("record_type", T.StringType()),
    ("ingest_ts", T.StringType()),
    ("customer_id", T.StringType()),
    ("name", T.StringType()),
    ("email", T.StringType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("created_at", T.StringType()),
    ("order_id", T.StringType()),
    ("order_date", T.StringType()),
    ("product_id", T.StringType()),
    ("product", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("quantity", T.LongType()),
    ("unit_price", T.DoubleType()),
    ("price", T.DoubleType()),
    ("discount_pct", T.LongType()),
    ("order_amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("payment_id", T.StringType()),
    ("payment_type", T.StringType()),
    ("amount", T.DoubleType()),
    ("status", T.StringType()),
    ("payment_date", T.StringType()),
]

FEED_COLUMNS: list[str] = [name for name, _ in FEED_FIELDS]

# Fields each record type fills besides record_type and ingest_ts.
CUSTOMER_FIELDS = ["customer_id", "name", "email", "country", "city", "created_at"]
ORDER_FIELDS = [
    "customer_id", "order_id", "order_date", "product_id", "product", "category", "brand",
    "quantity", "unit_price", "price", "discount_pct", "order_amount", "currency",
]
PAYMENT_FIELDS = [
    "order_id", "currency", "payment_id", "payment_type", "amount", "status", "payment_date",
]

RECORD_TYPES = ("customer", "order", "payment")

# Columns of a cleaned batch, in published order.
CLEAN_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_date", T.StringType()),
    ("product", T.StringType()),
    ("quantity", T.IntegerType()),
    ("order_amount", T.DoubleType()),
    ("payment_status", T.StringType()),
]
CLEAN_COLUMNS: list[str] = [n for n, _ in CLEAN_FIELDS]

# The typed warehouse orders table.
WAREHOUSE_FIELDS: list[tuple[str, T.DataType]] = [
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("product", T.StringType()),
    ("quantity", T.LongType()),
    ("order_amount", T.DecimalType(12, 2)),
    ("payment_status", T.StringType()),
]
WAREHOUSE_COLUMNS: list[str] = [n for n, _ in WAREHOUSE_FIELDS]
WAREHOUSE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in WAREHOUSE_FIELDS])

# Regular expression a staged file's full path must match to be loaded.
STAGED_FILE_PATTERN = r".*final_batch_.*/ecommerce_clean_.*\.csv"
