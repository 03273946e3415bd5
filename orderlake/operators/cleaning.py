"""The cleaning job: raw feed records to seven cleaned order columns.

Orders are records typed exactly ``order``; payments exactly ``payment``. An
order's id is trimmed of edge spaces, its numbers are converted leniently, its
amount repaired when missing or not positive, and it is kept when it has an id, a
quantity of at least one and a non-negative amount. Each kept order meets the
payments of its own batch file whose untrimmed order id equals its trimmed id:
one row per payment, or one row with status ``unknown`` when there is none.

All functions take and return DataFrames; ``by`` names the columns that identify
a batch (``file_id`` for tables of many files, nothing for one file).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import (
    PRODUCT_NAMES,
    amount_was_repaired,
    assign_product,
    format_order_date,
    normalize_status,
    parse_utc_ts,
    repair_amount,
    short_customer_id,
    to_double,
    to_quantity,
    trim_key,
)

ORDER = "order"
PAYMENT = "payment"


def _cents_sql(x: str) -> str:
    """DuckDB text of half-up rounding to cents on the shortest decimal form of a double;
    NaN, infinities and values too large for the decimal pass through unchanged."""
    return f"coalesce(CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE), {x})"


def utc_time_sql(c: str) -> str:
    """DuckDB text reading a strict ``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp (two-digit
    fields only), else null."""
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"CASE WHEN regexp_full_match({c}, '{shape}') THEN TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') END"


_NET_SQL = "price * quantity * (1.0::DOUBLE - discount / 100.0::DOUBLE)"

# Reference SQL (DuckDB, over the feed_records table) of every order record with its
# converted fields, repaired amount, UTC order time and first broken cleaning rule.
ORDER_RECORDS_SQL = f"""
SELECT *,
  CASE WHEN order_id IS NULL THEN 'null_id'
       WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
       WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' END AS drop_reason
FROM (
  SELECT *,
    CASE WHEN given_amount > 0 THEN {_cents_sql("given_amount")} ELSE {_cents_sql(_NET_SQL)} END AS amount,
    (given_amount IS NULL OR NOT (given_amount > 0)) AS repaired
  FROM (
    SELECT file_id, line_no, ingest_ts, order_id AS raw_order_id, trim(order_id, ' ') AS order_id,
      customer_id, order_date, product_id, category, brand, discount_pct,
      TRY_CAST(quantity AS INTEGER) AS quantity, CAST(price AS DOUBLE) AS price,
      coalesce(CAST(discount_pct AS DOUBLE), 0.0::DOUBLE) AS discount,
      CAST(order_amount AS DOUBLE) AS given_amount,
      {utc_time_sql('order_date')} AS order_time
    FROM feed_records WHERE record_type = 'order'
  ) converted
) repaired
"""

# Reference SQL of the order records the cleaning job keeps, one per record.
VALID_ORDERS_SQL = f"SELECT * FROM ({ORDER_RECORDS_SQL}) o WHERE drop_reason IS NULL"

_PRODUCT_LIST_SQL = "[" + ", ".join("'" + n + "'" for n in PRODUCT_NAMES) + "]"

# Reference SQL of the backfill cleaning job (seven columns after file_id). It calls
# ``xxhash64(text) -> BIGINT`` (Spark's XXH64 with seed 42, 42 for null), which DuckDB
# lacks; the caller registers it before running the text.
CLEAN_ALL_BATCHES_SQL = f"""
SELECT v.file_id, v.order_id,
  'CUST-' || lpad(CAST(abs(xxhash64(v.customer_id) % 1000000) AS VARCHAR), 6, '0') AS customer_id,
  CASE WHEN v.order_time IS NOT NULL THEN substr(v.order_date, 1, 10) END AS order_date,
  list_element({_PRODUCT_LIST_SQL}, CAST(abs(xxhash64(v.order_id) % 12) AS INTEGER) + 1) AS product,
  v.quantity, v.amount AS order_amount, lower(coalesce(p.status, 'unknown')) AS payment_status
FROM ({VALID_ORDERS_SQL}) v
LEFT JOIN (SELECT file_id, order_id, status FROM feed_records WHERE record_type = 'payment') p
  ON v.file_id = p.file_id AND v.order_id = p.order_id
"""


def _dtype(df: DataFrame, name: str):
    return df.schema[name].dataType


def order_records(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every order record with its converted fields.

    Adds ``raw_order_id`` (as written), ``order_id`` (edge spaces trimmed), ``quantity``
    (INT), ``price``, ``discount`` (null read as 0), ``given_amount`` (DOUBLE), ``amount``
    (repaired), ``repaired`` (whether it was recomputed), ``order_time`` (UTC instant),
    ``order_day`` (``yyyy-MM-dd`` text) and ``drop_reason`` (null for a valid order).
    ``keep`` lists further columns to carry through unchanged.
    """
    price = to_double("price", _dtype(feed, "price"))
    quantity = to_quantity("quantity", _dtype(feed, "quantity"))
    discount = to_double("discount_pct", _dtype(feed, "discount_pct"))
    given = to_double("order_amount", _dtype(feed, "order_amount"))
    orders = feed.filter(F.col("record_type") == ORDER).select(
        *keep,
        F.col("order_id").alias("raw_order_id"),
        trim_key("order_id").alias("order_id"),
        F.col("customer_id"),
        F.col("order_date"),
        quantity.alias("quantity"),
        price.alias("price"),
        discount.alias("discount_raw"),
        given.alias("given_amount"),
    )
    amount = repair_amount(F.col("given_amount"), F.col("price"), F.col("quantity"), F.col("discount_raw"))
    return orders.select(
        "*",
        F.coalesce(F.col("discount_raw"), F.lit(0.0)).alias("discount"),
        amount.alias("amount"),
        amount_was_repaired(F.col("given_amount")).alias("repaired"),
        parse_utc_ts("order_date").alias("order_time"),
        format_order_date("order_date").alias("order_day"),
    ).withColumn("drop_reason", drop_reason(F.col("order_id"), F.col("quantity"), F.col("amount")))


def drop_reason(order_id: Column, quantity: Column, amount: Column) -> Column:
    """First cleaning rule an order breaks, or null when it is kept."""
    return (
        F.when(order_id.isNull(), F.lit("null_id"))
        .when(quantity.isNull() | (quantity < 1), F.lit("bad_quantity"))
        .when(amount.isNull() | (amount < 0), F.lit("bad_amount"))
    )


def valid_orders(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order records the cleaning job keeps, one per record, before payments are attached."""
    return order_records(feed, keep).filter(F.col("drop_reason").isNull())


def payment_records(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Payment records that can pair with an order: untrimmed order id, raw status."""
    return feed.filter((F.col("record_type") == PAYMENT) & F.col("order_id").isNotNull()).select(
        *keep, F.col("order_id").alias("pay_order_id"), F.col("status")
    )


def attach_payments(orders: DataFrame, payments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join of orders to same-batch payments on the order id.

    Unpaid orders stay (status null), orphan payments vanish, n payments give n rows.
    Payments without an order id were removed beforehand, so no null key is shuffled.
    """
    p = payments.select(*[F.col(c).alias(f"_p_{c}") for c in by], "pay_order_id", "status")
    cond = [F.col(c) == F.col(f"_p_{c}") for c in by] + [F.col("order_id") == F.col("pay_order_id")]
    joined = orders.join(p, cond, "left")
    return joined.drop(*[f"_p_{c}" for c in by], "pay_order_id")


def project_clean(enriched: DataFrame, by: Sequence[str]) -> DataFrame:
    """The seven published columns (after the batch columns)."""
    return enriched.select(
        *by,
        F.col("order_id"),
        short_customer_id("customer_id").alias("customer_id"),
        F.col("order_day").alias("order_date"),
        assign_product("order_id").alias("product"),
        F.col("quantity"),
        F.col("amount").alias("order_amount"),
        normalize_status("status").alias("payment_status"),
    )


def clean_orders(feed: DataFrame, by: Sequence[str] = ("file_id",)) -> DataFrame:
    """Cleaned order rows of every batch in ``feed``; payments pair within a batch."""
    by = list(by)
    orders = valid_orders(feed, keep=by).select(
        *by, "order_id", "customer_id", "order_day", "quantity", "amount"
    )
    payments = payment_records(feed, keep=by)
    return project_clean(attach_payments(orders, payments, by), by)


__all__ = [
    "order_records",
    "valid_orders",
    "payment_records",
    "attach_payments",
    "project_clean",
    "clean_orders",
    "drop_reason",
]
