"""Column expressions of the cleaning rules.

Every function here maps Columns to a Column and stays inside Spark's built-in
expressions, so plans keep whole-stage code generation and need no Python
worker. Conversions use ``try_*`` forms so that dirty values give null instead
of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Product names assigned to cleaned orders, by zero-based position.
PRODUCT_NAMES = [
    "iPhone 14",
    "Galaxy S23",
    "Pixel 7 Pro",
    "MacBook Pro",
    "ThinkPad X1 Carbon",
    "AirPods Pro",
    "Sony WH-1000XM5",
    "Canon EOS R5",
    "Nikon Z6 II",
    "Kindle Paperwhite",
    "Echo Dot",
    "Apple Watch Series 8",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c: Column | str) -> Column:
    """Strip spaces (not tabs) from both ends of a key."""
    return F.trim(_col(c))


def hash_bucket(c: Column | str, n: int) -> Column:
    """|xxhash64(c) mod n| with Spark's seed 42: the remainder keeps the hash's sign, then
    the absolute value is taken. A null input hashes to the seed."""
    return F.abs(F.xxhash64(_col(c)) % F.lit(n))


def short_customer_id(c: Column | str, prefix: str = "CUST-", digits: int = 6) -> Column:
    """Lossy short customer id: prefix plus the zero-padded hash bucket of the raw id."""
    bucket = hash_bucket(c, 10**digits)
    return F.concat(F.lit(prefix), F.lpad(bucket.cast("string"), digits, "0"))


def assign_product(order_id: Column | str, names: list[str] | None = None) -> Column:
    """Product name chosen by the hash bucket of the (trimmed) order id."""
    names = names or PRODUCT_NAMES
    arr = F.array(*[F.lit(n) for n in names])
    return F.element_at(arr, (hash_bucket(order_id, len(names)) + 1).cast("int"))


def valid_ts_text(c: Column | str) -> Column:
    """The text itself when it is a valid ``yyyy-MM-dd HH:mm:ss`` time, else null."""
    c = _col(c)
    return F.when(F.try_to_timestamp(c, F.lit(TS_FORMAT)).isNotNull(), c)


def parse_utc_ts(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant, whatever the session time
    zone. Other text, bare dates and ISO forms included, gives null."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(TS_FORMAT + "X"))


def format_order_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` date text of a valid order time, else null."""
    return F.substring(valid_ts_text(c), 1, 10)


def utc_date(c: Column | str) -> Column:
    """DATE of a valid ``yyyy-MM-dd HH:mm:ss`` UTC time text."""
    return F.to_date(format_order_date(c))


def epoch_seconds(c: Column | str) -> Column:
    """Seconds since the epoch of a valid UTC time text, else null."""
    return F.unix_seconds(parse_utc_ts(c))


def to_double(c: Column | str, dtype: T.DataType) -> Column:
    """Read a number as DOUBLE. Text is converted leniently ('NaN' is NaN, junk is null)."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c.try_cast("double")
    return c.cast("double")


def to_quantity(c: Column | str, dtype: T.DataType) -> Column:
    """Read a quantity as INT: text is read as a decimal number and cut to its integer
    part ('2.7' gives 2); values outside INT give null."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c.try_cast("double").try_cast("int")
    return c.try_cast("int")


def net_amount(price: Column, quantity: Column, discount_pct: Column) -> Column:
    """(price x quantity) x (1 - discount/100), rounded half-up to cents."""
    return F.round(price * quantity * (F.lit(1.0) - discount_pct / F.lit(100.0)), 2)


def repair_amount(amount: Column, price: Column, quantity: Column, discount_pct: Column) -> Column:
    """Trust a positive (or NaN) amount, rounded to cents; recompute a null or
    non-positive one from price, quantity and discount (a null discount reads as 0)."""
    recomputed = net_amount(price, quantity, F.coalesce(discount_pct, F.lit(0.0)))
    return F.when(amount > 0, F.round(amount, 2)).otherwise(recomputed)


def amount_was_repaired(amount: Column) -> Column:
    """True when the given amount is null or not positive, so it gets recomputed."""
    return amount.isNull() | ~(amount > 0)


def normalize_status(c: Column | str) -> Column:
    """Lower-cased payment status; 'unknown' when there is none. No trimming."""
    return F.lower(F.coalesce(_col(c), F.lit("unknown")))
