"""Quality checks over archived feed records (``file_id, line_no`` + 25 fields).

They explain what the cleaning job does with dirty input: which orders it drops
and why, which amounts it recomputes, which payments it loses, where duplicate
ids fan out, and how each batch reconciles. Join keys never carry nulls into a
shuffle: rows with a null key are split off and handled on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import epoch_seconds, short_customer_id, trim_key
from orderlake.operators.cleaning import (
    ORDER,
    ORDER_RECORDS_SQL,
    PAYMENT,
    VALID_ORDERS_SQL,
    clean_orders,
    order_records,
    utc_time_sql,
    valid_orders,
)
from orderlake.schemas import CUSTOMER_FIELDS, FEED_COLUMNS, ORDER_FIELDS, PAYMENT_FIELDS, RECORD_TYPES
from orderlake.sources.landing import jsonl_objects

SEVEN_DAYS = 7 * 24 * 3600
LATE_ORDER_SECONDS = 31 * 24 * 3600

# Reference SQL (DuckDB, over the feed_records table) of the checks below; tests compare
# the Spark plans with them.
RECORD_COUNTS_SQL = """
SELECT file_id, record_type, false AS is_total, count(*) AS records FROM feed_records GROUP BY file_id, record_type
UNION ALL
SELECT file_id, NULL, true, count(*) FROM feed_records GROUP BY file_id
"""

RAW_STATUS_VALUES_SQL = """
SELECT status, count(*) AS payments, lower(coalesce(status, 'unknown')) AS normalized
FROM feed_records WHERE record_type = 'payment' GROUP BY status
"""

DROPPED_ORDERS_SQL = f"""
SELECT file_id, line_no, raw_order_id AS order_id, drop_reason AS reason
FROM ({ORDER_RECORDS_SQL}) o WHERE drop_reason IS NOT NULL
"""

AMOUNT_REPAIR_AUDIT_SQL = f"""
SELECT file_id, line_no, order_id, given_amount, amount AS repaired_amount, price, quantity, discount
FROM ({VALID_ORDERS_SQL}) v WHERE repaired
"""

ORPHAN_PAYMENTS_SQL = """
SELECT p.file_id, p.line_no, p.order_id, p.payment_id, p.status, p.amount
FROM feed_records p
WHERE p.record_type = 'payment' AND NOT EXISTS (
  SELECT 1 FROM feed_records o
  WHERE o.record_type = 'order' AND o.file_id = p.file_id AND trim(o.order_id, ' ') = p.order_id)
"""

UNPAID_ORDERS_SQL = """
SELECT o.file_id, o.line_no, trim(o.order_id, ' ') AS order_id, o.customer_id, o.order_amount
FROM feed_records o
WHERE o.record_type = 'order' AND o.order_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM feed_records p
  WHERE p.record_type = 'payment' AND p.file_id = o.file_id AND p.order_id = trim(o.order_id, ' '))
"""

DUPLICATE_ORDER_IDS_SQL = """
WITH records AS (
  SELECT file_id, trim(order_id, ' ') AS oid, customer_id, count(*) AS n
  FROM feed_records WHERE record_type = 'order' AND order_id IS NOT NULL
  GROUP BY file_id, trim(order_id, ' '), record_type, ingest_ts, customer_id, name, email, country, city, created_at, order_id, order_date, product_id, product, category, brand, quantity, unit_price, price, discount_pct, order_amount, currency, payment_id, payment_type, amount, status, payment_date
)
SELECT file_id, oid AS order_id, sum(n) AS orders, count(DISTINCT customer_id) AS customers,
  sum(n) - count(*) AS exact_copies
FROM records GROUP BY file_id, oid HAVING sum(n) > 1
"""

REPEATED_FEED_RECORDS_SQL = """
SELECT record_type, ingest_ts, customer_id, name, email, country, city, created_at, order_id, order_date, product_id, product, category, brand, quantity, unit_price, price, discount_pct, order_amount, currency, payment_id, payment_type, amount, status, payment_date, count(*) AS copies, count(DISTINCT file_id) AS files
FROM feed_records GROUP BY record_type, ingest_ts, customer_id, name, email, country, city, created_at, order_id, order_date, product_id, product, category, brand, quantity, unit_price, price, discount_pct, order_amount, currency, payment_id, payment_type, amount, status, payment_date HAVING count(*) > 1
"""

PAYMENT_AMOUNT_MISMATCH_SQL = """
SELECT o.file_id, o.line_no AS order_line_no, p.line_no AS payment_line_no, p.order_id,
  o.order_amount, p.amount, p.amount - o.order_amount AS difference
FROM feed_records o JOIN feed_records p
  ON o.file_id = p.file_id AND trim(o.order_id, ' ') = p.order_id
WHERE o.record_type = 'order' AND p.record_type = 'payment'
  AND (p.amount IS NULL OR o.order_amount IS NULL OR isnan(p.amount) OR isnan(o.order_amount)
       OR abs(p.amount - o.order_amount) > 0.005)
"""

ORDERS_UNKNOWN_CUSTOMER_SQL = """
SELECT file_id, line_no, order_id, customer_id FROM feed_records o
WHERE record_type = 'order' AND (customer_id IS NULL OR customer_id NOT IN (
  SELECT customer_id FROM feed_records WHERE record_type = 'customer' AND customer_id IS NOT NULL))
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM feed_records
WHERE record_type = 'customer' AND customer_id IS NOT NULL AND customer_id NOT IN (
  SELECT customer_id FROM feed_records WHERE record_type = 'order' AND customer_id IS NOT NULL)
GROUP BY customer_id
"""

INGEST_LAG_PROFILE_SQL = f"""
WITH dated AS (
  SELECT file_id, epoch({utc_time_sql('ingest_ts')}) - epoch({utc_time_sql('order_date')}) AS lag
  FROM feed_records
  WHERE record_type = 'order' AND {utc_time_sql('order_date')} IS NOT NULL
)
SELECT file_id, count(*) AS dated_orders, count(*) FILTER (WHERE lag > 2678400) AS late_orders,
  count(*) FILTER (WHERE lag < 0) AS future_orders, CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM dated GROUP BY file_id
"""

# Calls ``xxhash64(text) -> BIGINT`` (Spark's XXH64, seed 42), which the caller registers.
SHORT_ID_COLLISIONS_SQL = """
SELECT 'CUST-' || lpad(CAST(abs(xxhash64(customer_id) % 1000000) AS VARCHAR), 6, '0') AS short_id,
  count(*) AS customer_ids
FROM (SELECT DISTINCT customer_id FROM feed_records
      WHERE record_type IN ('customer', 'order') AND customer_id IS NOT NULL) ids
GROUP BY 1 HAVING count(*) > 1
"""

PRODUCT_PRICE_STATS_SQL = """
SELECT product_id, count(*) AS orders, min(price) AS min_price, max(price) AS max_price,
  avg(price) AS avg_price, max(price) / min(price) AS spread
FROM feed_records WHERE record_type = 'order' AND price > 0 AND NOT isnan(price)
GROUP BY product_id
"""


def _orders(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("record_type") == ORDER)


def _payments(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("record_type") == PAYMENT)


def record_counts(feed: DataFrame) -> DataFrame:
    """Records per file and exact record type, plus a total row per file
    (``record_type`` null, ``is_total`` true). One rollup aggregation."""
    agg = feed.rollup("file_id", "record_type").agg(
        F.count(F.lit(1)).alias("records"), F.grouping("record_type").alias("_g_t"), F.grouping("file_id").alias("_g_f")
    )
    return agg.filter(F.col("_g_f") == 0).select(
        "file_id", "record_type", (F.col("_g_t") == 1).alias("is_total"), F.col("records").cast("bigint")
    )


def dropped_orders(feed: DataFrame) -> DataFrame:
    """Order records the cleaning job drops, with the first rule each breaks."""
    return (
        order_records(feed, keep=["file_id", "line_no"])
        .filter(F.col("drop_reason").isNotNull())
        .select("file_id", "line_no", F.col("raw_order_id").alias("order_id"), F.col("drop_reason").alias("reason"))
    )


def amount_repair_audit(feed: DataFrame) -> DataFrame:
    """Valid orders whose amount was null or not positive and so was recomputed."""
    return (
        valid_orders(feed, keep=["file_id", "line_no"])
        .filter(F.col("repaired"))
        .select(
            "file_id", "line_no", "order_id", "given_amount",
            F.col("amount").alias("repaired_amount"), "price", "quantity", "discount",
        )
    )


def raw_status_values(feed: DataFrame) -> DataFrame:
    """Payments per exact raw status text, with what cleaning turns it into."""
    return _payments(feed).groupBy("status").agg(F.count(F.lit(1)).alias("payments")).select(
        "status", "payments", F.lower(F.coalesce(F.col("status"), F.lit("unknown"))).alias("normalized")
    )


def _order_keys(feed: DataFrame) -> DataFrame:
    """Distinct (file, trimmed order id) of order records, valid or not, non-null."""
    return _orders(feed).select("file_id", trim_key("order_id").alias("order_id")).filter(
        F.col("order_id").isNotNull()
    ).distinct()


def orphan_payments(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Payments whose (untrimmed) order id matches no order of their own file; a null id
    never matches. ``extra`` names further payment columns to keep."""
    pays = _payments(feed).select("file_id", "line_no", "order_id", "payment_id", "status", "amount", *extra)
    keyed = pays.filter(F.col("order_id").isNotNull()).join(_order_keys(feed), ["file_id", "order_id"], "left_anti")
    cols = ["file_id", "line_no", "order_id", "payment_id", "status", "amount", *extra]
    return keyed.select(*cols).unionByName(pays.filter(F.col("order_id").isNull()).select(*cols))


def unpaid_orders(feed: DataFrame) -> DataFrame:
    """Orders with an id whose trimmed id matches no payment of their own file."""
    pay_keys = _payments(feed).select("file_id", "order_id").filter(F.col("order_id").isNotNull()).distinct()
    return (
        _orders(feed)
        .filter(F.col("order_id").isNotNull())
        .select("file_id", "line_no", trim_key("order_id").alias("order_id"), "customer_id", "order_amount")
        .join(pay_keys, ["file_id", "order_id"], "left_anti")
        .select("file_id", "line_no", "order_id", "customer_id", "order_amount")
    )


def duplicate_order_ids(feed: DataFrame) -> DataFrame:
    """Trimmed order ids used by more than one order record of a file: records, distinct
    customers and exact copies. Two aggregations: identical records collapse first."""
    per_record = (
        _orders(feed)
        .filter(F.col("order_id").isNotNull())
        .groupBy("file_id", trim_key("order_id").alias("_id"), *FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_record.groupBy("file_id", "_id")
        .agg(
            F.sum("_n").alias("orders"),
            F.countDistinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .filter(F.col("orders") > 1)
        .select(
            "file_id", F.col("_id").alias("order_id"), F.col("orders").cast("bigint"),
            F.col("customers").cast("bigint"), (F.col("orders") - F.col("_distinct")).cast("bigint").alias("exact_copies"),
        )
    )


def repeated_feed_records(feed: DataFrame) -> DataFrame:
    """Groups of identical records (all 25 fields; nulls and NaN equal) seen more than
    once, with copies and distinct files. Grouping treats NaN as equal to NaN."""
    return (
        feed.groupBy(*FEED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_id").alias("files"))
        .filter(F.col("copies") > 1)
        .select(*FEED_COLUMNS, F.col("copies").cast("bigint"), F.col("files").cast("bigint"))
    )


def _row_digest(cols: list[Column], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *cols).cast("decimal(38,0)")


def duplicate_batch_files(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """Files that repeat an earlier file record for record.

    Each file gets an order-independent fingerprint (row count and two sums of 64-bit
    row hashes over line number and fields), so candidate groups form with one
    aggregation and no pairwise comparison. The original of a group is the earliest
    modified file (ties: smallest id); every other member is then verified against it
    row by row with a join on line number, so a hash collision cannot report a
    non-duplicate.
    """
    row_cols = [F.col("line_no")] + [F.col(c) for c in FEED_COLUMNS]
    prints = feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(_row_digest(row_cols, 1)).alias("_h1"),
        F.sum(_row_digest(row_cols, 2)).alias("_h2"),
    )
    mods = listing.select("file_id", "modified_at")
    prints = prints.join(mods, "file_id", "left")
    group = ["records", "_h1", "_h2"]
    first = F.min(F.struct(F.col("modified_at").isNull(), F.col("modified_at"), F.col("file_id")))
    originals = prints.groupBy(*group).agg(first.alias("_o"), F.count(F.lit(1)).alias("_members")).filter(
        F.col("_members") > 1
    )
    pairs = prints.join(originals, group).select(
        "file_id", F.col("_o.file_id").alias("original_file_id"), "records"
    ).filter(F.col("file_id") != F.col("original_file_id"))
    # Verify: every line of the member equals the original's line with the same number.
    a = feed.select("file_id", "line_no", *FEED_COLUMNS).join(pairs.select("file_id", "original_file_id"), "file_id")
    b = feed.select(F.col("file_id").alias("original_file_id"), "line_no",
                    *[F.col(c).alias(f"_o_{c}") for c in FEED_COLUMNS])
    same = F.lit(True)
    for c in FEED_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    matched = (
        a.join(b, ["original_file_id", "line_no"])
        .filter(same)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return pairs.join(matched, "file_id").filter(F.col("_matched") == F.col("records")).select(
        "file_id", "original_file_id", F.col("records").cast("bigint")
    )


def payment_amount_mismatch(feed: DataFrame) -> DataFrame:
    """Order/payment pairs of a file (payment id equals the trimmed order id) whose
    amounts are missing, NaN or more than half a cent apart."""
    orders = _orders(feed).select(
        "file_id", F.col("line_no").alias("order_line_no"), trim_key("order_id").alias("order_id"), "order_amount"
    ).filter(F.col("order_id").isNotNull())
    pays = _payments(feed).select(
        "file_id", F.col("line_no").alias("payment_line_no"), "order_id", "amount"
    ).filter(F.col("order_id").isNotNull())
    pairs = orders.join(pays, ["file_id", "order_id"])
    bad = (
        F.col("amount").isNull() | F.col("order_amount").isNull() | F.isnan("amount") | F.isnan("order_amount")
        | (F.abs(F.col("amount") - F.col("order_amount")) > 0.005)
    )
    return pairs.filter(bad).select(
        "file_id", "order_line_no", "payment_line_no", "order_id", "order_amount", "amount",
        (F.col("amount") - F.col("order_amount")).alias("difference"),
    )


def late_payments(feed: DataFrame, window_seconds: int = SEVEN_DAYS) -> DataFrame:
    """Orphan payments matched to an order of another file up to ``window_seconds``
    earlier by ingest time; the latest candidate wins (ties: smallest file, line).

    The join key is the trimmed id plus a time bucket of the window's width, so an id
    reused across months only pairs records that are close in time: each payment probes
    its own bucket and the previous one.
    """
    pays = orphan_payments(feed, extra=("ingest_ts",)).select(
        F.col("file_id").alias("payment_file_id"),
        F.col("line_no").alias("payment_line_no"),
        trim_key("order_id").alias("_id"),
        epoch_seconds("ingest_ts").alias("_pt"),
    ).filter(F.col("_id").isNotNull() & F.col("_pt").isNotNull())
    pays = pays.withColumn("_b", F.explode(F.array(
        F.floor(F.col("_pt") / window_seconds), F.floor(F.col("_pt") / window_seconds) - 1)))
    orders = _orders(feed).select(
        F.col("file_id").alias("order_file_id"), F.col("line_no").alias("order_line_no"),
        trim_key("order_id").alias("_id"), epoch_seconds("ingest_ts").alias("_ot"),
    ).filter(F.col("_id").isNotNull() & F.col("_ot").isNotNull()).withColumn(
        "_b", F.floor(F.col("_ot") / window_seconds)
    )
    cand = pays.join(orders, ["_id", "_b"]).filter(
        (F.col("order_file_id") != F.col("payment_file_id"))
        & (F.col("_ot") < F.col("_pt"))
        & (F.col("_pt") - F.col("_ot") <= window_seconds)
    )
    best = cand.groupBy("payment_file_id", "payment_line_no", "_id", "_pt").agg(
        F.min(F.struct((-F.col("_ot")).alias("k"), "order_file_id", "order_line_no", "_ot")).alias("_c")
    )
    return best.select(
        "payment_file_id", "payment_line_no",
        F.col("_c.order_file_id").alias("order_file_id"), F.col("_c.order_line_no").alias("order_line_no"),
        F.col("_id").alias("order_id"), (F.col("_pt") - F.col("_c._ot")).cast("bigint").alias("lag_seconds"),
    )


def batch_reconciliation(feed: DataFrame) -> DataFrame:
    """Per file: records by type, valid orders, cleaned rows, unknown-status rows and
    orphan payments. Each figure is one aggregation keyed by file; they are joined on
    the file id (one row per file each)."""
    types = feed.groupBy("file_id").agg(
        *[F.count(F.when(F.col("record_type") == t, 1)).alias(f"{t}_records") for t in RECORD_TYPES]
    )
    valid = valid_orders(feed, keep=["file_id"]).groupBy("file_id").agg(F.count(F.lit(1)).alias("valid_orders"))
    clean = clean_orders(feed, by=["file_id"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count(F.when(F.col("payment_status") == "unknown", 1)).alias("unknown_rows"),
    )
    orphans = orphan_payments(feed).groupBy("file_id").agg(F.count(F.lit(1)).alias("orphan_payments"))
    out = types
    for part in (valid, clean, orphans):
        out = out.join(part, "file_id", "left")
    cols = ["customer_records", "order_records", "payment_records", "valid_orders", "clean_rows",
            "unknown_rows", "orphan_payments"]
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# Fields a record type fills, in feed order; other record types are profiled on all 25.
APPLICABLE_FIELDS = {
    "customer": ["record_type", "ingest_ts"] + CUSTOMER_FIELDS,
    "order": ["record_type", "ingest_ts"] + ORDER_FIELDS,
    "payment": ["record_type", "ingest_ts"] + PAYMENT_FIELDS,
}


def feed_field_profile(feed: DataFrame) -> DataFrame:
    """Missing values per file, exact record type and applicable field.

    One aggregation counts nulls of all 25 fields per (file, type); ``stack`` turns the
    counts into rows, and fields that do not apply to the type are filtered out.
    """
    agg = feed.groupBy("file_id", "record_type").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n_{c}") for c in FEED_COLUMNS],
    )
    long = agg.unpivot(["file_id", "record_type", "records"], [f"_n_{c}" for c in FEED_COLUMNS], "field", "nulls")
    long = long.withColumn("field", F.regexp_replace("field", "^_n_", ""))
    applies = F.lit(False)
    for t, fields in APPLICABLE_FIELDS.items():
        applies = applies | ((F.col("record_type") == t) & F.col("field").isin(*fields))
    other = ~F.coalesce(F.col("record_type").isin(*APPLICABLE_FIELDS), F.lit(False))
    return long.filter(applies | other).select(
        "file_id", "record_type", "field", F.col("records").cast("bigint"), F.col("nulls").cast("bigint")
    )


def _customer_ids(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("record_type") == "customer").select("customer_id").filter(
        F.col("customer_id").isNotNull()
    ).distinct()


def orders_unknown_customer(feed: DataFrame) -> DataFrame:
    """Order records whose customer id is null or names no customer record anywhere.

    The shared guest account makes one customer id hot on the order side; the anti join
    relies on adaptive execution to split that partition (left side skew)."""
    orders = _orders(feed).select("file_id", "line_no", "order_id", "customer_id")
    known = orders.filter(F.col("customer_id").isNotNull()).join(_customer_ids(feed), "customer_id", "left_anti")
    return known.unionByName(orders.filter(F.col("customer_id").isNull())).select(
        "file_id", "line_no", "order_id", "customer_id"
    )


def inactive_customers(feed: DataFrame) -> DataFrame:
    """Customers with customer records but no order record in any file, with first and
    last ingest time. Both sides are reduced to distinct ids before the anti join."""
    cust = feed.filter(F.col("record_type") == "customer").filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    ).agg(F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"))
    ordering = _orders(feed).select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return cust.join(ordering, "customer_id", "left_anti")


def short_id_collisions(feed: DataFrame) -> DataFrame:
    """Short customer ids shared by two or more distinct raw ids (customer and order
    records; null ids not counted)."""
    ids = (
        feed.filter(F.col("record_type").isin("customer", ORDER) & F.col("customer_id").isNotNull())
        .select("customer_id").distinct()
    )
    return (
        ids.groupBy(short_customer_id("customer_id").alias("short_id"))
        .agg(F.count(F.lit(1)).alias("customer_ids"))
        .filter(F.col("customer_ids") > 1)
        .select("short_id", F.col("customer_ids").cast("bigint"))
    )


def ingest_lag_profile(feed: DataFrame, late_seconds: int = LATE_ORDER_SECONDS) -> DataFrame:
    """Per file, over order records with a valid order time: how many, how many lag the
    ingest time by more than ``late_seconds``, how many lie in the future, and the
    greatest lag in seconds."""
    lag = epoch_seconds("ingest_ts") - epoch_seconds("order_date")
    dated = _orders(feed).select("file_id", lag.alias("lag"), epoch_seconds("order_date").alias("_t")).filter(
        F.col("_t").isNotNull()
    )
    return dated.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("dated_orders"),
        F.count(F.when(F.col("lag") > late_seconds, 1)).cast("bigint").alias("late_orders"),
        F.count(F.when(F.col("lag") < 0, 1)).cast("bigint").alias("future_orders"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
    )


def skipped_raw_files(listing: DataFrame, run_times: DataFrame) -> DataFrame:
    """``.jsonl`` objects no cleaning run picked, among those modified at or before the
    last run.

    A run at time t picks the newest object modified at or before t (ties: smallest
    path). Files and runs are merged into one timeline ordered by time, files before
    runs at equal times, and among files of equal time the run's pick last; a file is
    picked exactly when the next event after it is a run. Each day is ordered on its own,
    and the event after a day's last one comes from a table with one row per day.
    """
    files = jsonl_objects(listing).filter(F.col("modified_at").isNotNull()).select(
        "file_id", "path", "modified_at", F.col("modified_at").alias("_t"), F.lit(0).alias("_kind")
    )
    runs = run_times.select(
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("timestamp").alias("modified_at"), F.col("run_time").alias("_t"), F.lit(1).alias("_kind"),
    ).distinct()
    timeline = files.unionByName(runs).withColumn("_day", F.to_date("_t"))
    first = timeline.groupBy("_day").agg(F.min(F.struct("_t", "_kind")).alias("_first"))
    after = first.select("_day", F.lead("_first._kind").over(Window.orderBy("_day")).alias("_next_day"))
    w = Window.partitionBy("_day").orderBy(F.col("_t"), F.col("_kind"), F.col("path").desc_nulls_last())
    marked = timeline.select("*", F.lead("_kind").over(w).alias("_next_here")).join(after, "_day")
    marked = marked.withColumn("_next", F.coalesce("_next_here", "_next_day"))
    last_run = run_times.agg(F.max("run_time").alias("_last"))
    return (
        marked.filter((F.col("_kind") == 0) & ~F.coalesce(F.col("_next") == 1, F.lit(False)))
        .crossJoin(F.broadcast(last_run))  # one row
        .filter(F.col("modified_at") <= F.col("_last"))
        .select("file_id", "path", "modified_at")
    )


def files_to_backfill(skipped: DataFrame, listing: DataFrame, run_times: DataFrame, repeats: DataFrame) -> DataFrame:
    """``file_id`` of the ``skipped`` files whose records reached no batch.

    ``repeats`` has the files that repeat an earlier one (see :func:`duplicate_batch_files`). Of files that repeat
    each other only the original counts, and none if a cleaning run picked one of them.
    """
    last_run = run_times.agg(F.max("run_time").alias("_last"))
    seen = jsonl_objects(listing).select("file_id", "modified_at").crossJoin(F.broadcast(last_run))  # one row
    picked = seen.filter(F.col("modified_at") <= F.col("_last")).join(skipped, "file_id", "left_anti").select("file_id")
    copies = repeats.select("file_id", "original_file_id")
    members = copies.unionByName(copies.select(F.col("original_file_id").alias("file_id"), "original_file_id"))
    published = members.join(picked, "file_id", "left_semi").select(F.col("original_file_id").alias("file_id"))
    return skipped.select("file_id").join(copies.select("file_id").unionByName(published), "file_id", "left_anti")


def staged_run_times(staged_paths: DataFrame) -> DataFrame:
    """Distinct UTC run times from published batch file names (``yyyyMMdd-HHmmss``)."""
    from orderlake.operators.warehouse import matching_files

    stamp = F.regexp_extract(F.col("path"), r"ecommerce_clean_(\d{8}-\d{6})", 1)
    ts = F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd-HHmmssX"))
    return matching_files(staged_paths).select(ts.alias("run_time")).filter(F.col("run_time").isNotNull()).distinct()


def product_median_prices(orders: DataFrame) -> DataFrame:
    """Exact median price per product from (product_id, price) rows.

    Prices are first counted per (product, price), which bounds the work per product by
    its number of distinct prices; cumulative counts over those then locate the middle
    value(s). No product's full list of prices is gathered in one task.
    """
    counts = orders.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("product_id").orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select(
        "*", F.sum("_n").over(w).alias("_cum"), F.sum("_n").over(Window.partitionBy("product_id")).alias("_total")
    )
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    start = F.col("_cum") - F.col("_n")
    covers_lo = (start < lo) & (lo <= F.col("_cum"))
    covers_hi = (start < hi) & (hi <= F.col("_cum"))
    return cum.groupBy("product_id").agg(
        ((F.max(F.when(covers_lo, F.col("price"))) + F.max(F.when(covers_hi, F.col("price")))) / 2).alias(
            "median_price"
        )
    )


def _priced_orders(feed: DataFrame) -> DataFrame:
    return _orders(feed).filter((F.col("price") > 0) & ~F.isnan("price"))


def amount_outliers(feed: DataFrame) -> DataFrame:
    """Order records priced below half or above twice their product's median price."""
    priced = _priced_orders(feed).filter(F.col("product_id").isNotNull()).select(
        "file_id", "line_no", "product_id", "price"
    )
    medians = product_median_prices(priced)
    return priced.join(medians, "product_id").filter(
        (F.col("price") < F.col("median_price") / 2) | (F.col("price") > F.col("median_price") * 2)
    ).select("file_id", "line_no", "product_id", "price", "median_price")


def product_price_stats(feed: DataFrame) -> DataFrame:
    """Per product id: orders, min, max and mean price, and max-to-min spread."""
    return _priced_orders(feed).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    ).withColumn("spread", F.col("max_price") / F.col("min_price"))
