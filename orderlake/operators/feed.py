"""Building the unified feed from separate customer and order tables.

Each source row becomes a record of the 25-field feed: customers one customer
record each; orders one order record and one payment record each. Fields that
do not apply stay null, and every record of a run carries one ingest time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import FEED_FIELDS

PAYMENT_TYPES = ["card", "upi", "net_banking", "cod"]
PAYMENT_STATUSES = ["success", "failed", "pending", "cancelled"]
DISCOUNT_LEVELS = [0, 5, 10, 15, 20]


def conform_records(df: DataFrame, record_type: str, ingest_ts: str, values: dict[str, Column]) -> DataFrame:
    """Widen ``values`` (field -> Column) to the 25 feed fields, in order: the record type
    and ingest time are stamped, other fields are typed nulls."""
    fixed = {"record_type": F.lit(record_type), "ingest_ts": F.lit(ingest_ts), **values}
    return df.select(*[
        (fixed[name] if name in fixed else F.lit(None)).cast(dtype).alias(name) for name, dtype in FEED_FIELDS
    ])


def _pick(options: list, k: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (k % len(options) + 1).cast("int"))


def customer_feed(customers: DataFrame, ingest_ts: str) -> DataFrame:
    """Customer records from ``c_custkey, c_name, c_nationkey, c_mktsegment``."""
    return conform_records(customers, "customer", ingest_ts, {
        "customer_id": F.col("c_custkey").cast("string"),
        "name": F.col("c_name"),
        "email": F.concat(F.lit("c"), F.col("c_custkey").cast("string"), F.lit("@example.com")),
        "country": F.lpad(F.col("c_nationkey").cast("string"), 2, "0"),
        "city": F.col("c_mktsegment"),
        "created_at": F.lit(ingest_ts),
    })


def _order_values(orders: DataFrame) -> DataFrame:
    k = F.col("o_orderkey")
    quantity = (k % 5 + 1).cast("bigint")
    discount = _pick(DISCOUNT_LEVELS, F.floor(k / 5)).cast("bigint")
    # Unit price chosen so that quantity and discount reproduce the order's total.
    price = F.round(F.col("o_totalprice") / (quantity * (F.lit(1.0) - discount / 100.0)), 2)
    return orders.select(
        "*",
        F.concat(F.lit("ORD-"), (k + 100000).cast("string")).alias("_order_id"),
        F.date_format(F.col("o_orderdate").cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss").alias("_order_date"),
        quantity.alias("_quantity"), discount.alias("_discount"), price.alias("_price"),
    )


def order_feed(orders: DataFrame, ingest_ts: str) -> DataFrame:
    """Order records from ``o_orderkey, o_custkey, o_totalprice, o_orderdate, ...``."""
    o = _order_values(orders)
    k = F.col("o_orderkey")
    return conform_records(o, "order", ingest_ts, {
        "customer_id": F.col("o_custkey").cast("string"),
        "order_id": F.col("_order_id"),
        "order_date": F.col("_order_date"),
        "product_id": F.concat(F.lit("P-"), (k % 9000 + 1000).cast("string")),
        "product": F.col("o_orderpriority"),
        "category": F.col("o_orderpriority"),
        "brand": F.col("o_orderstatus"),
        "quantity": F.col("_quantity"),
        "unit_price": F.col("_price"),
        "price": F.col("_price"),
        "discount_pct": F.col("_discount"),
        "order_amount": F.col("o_totalprice"),
        "currency": F.lit("USD"),
    })


def payment_feed(orders: DataFrame, ingest_ts: str) -> DataFrame:
    """One payment record per order: its id, date and amount, in USD."""
    o = _order_values(orders)
    k = F.col("o_orderkey")
    return conform_records(o, "payment", ingest_ts, {
        "order_id": F.col("_order_id"),
        "currency": F.lit("USD"),
        "payment_id": F.concat(F.lit("PAY-"), (k + 100000).cast("string")),
        "payment_type": _pick(PAYMENT_TYPES, k),
        "amount": F.col("o_totalprice"),
        # Hashed, so that every payment type has payments of every status.
        "status": _pick(PAYMENT_STATUSES, F.pmod(F.xxhash64(F.lit("status"), k), F.lit(1000))),
        "payment_date": F.col("_order_date"),
    })


def unified_feed(customers: DataFrame, orders: DataFrame, ingest_ts: str | None = None) -> DataFrame:
    """Customers, then orders, then payments, concatenated with duplicates kept."""
    ts = ingest_ts or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return customer_feed(customers, ts).unionByName(order_feed(orders, ts)).unionByName(payment_feed(orders, ts))
