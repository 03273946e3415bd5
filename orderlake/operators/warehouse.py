"""The warehouse side: scanning staged CSV batches, loading the typed orders table,
and the verification and revenue reports over it.

A staged file belongs to the load when its full path matches
``.*final_batch_.*/ecommerce_clean_.*\\.csv``. Its first line is a header; every
other line is a row of seven fields. A row is rejected, with the first reason,
when it has other than seven fields (``field_count``) or a non-empty field fails
its type: ``bad_date`` (not a ``yyyy-MM-dd`` date), ``bad_quantity`` (not an
integer), ``bad_amount`` (not a finite number below 10^10 in magnitude). Empty
fields load as null; accepted amounts are rounded half-up to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.csv_text import split_fields
from orderlake.schemas import STAGED_FILE_PATTERN, WAREHOUSE_COLUMNS, WAREHOUSE_FIELDS, WAREHOUSE_SCHEMA

STAGED_FIELDS = ["order_id", "customer_id", "order_date", "product", "quantity", "order_amount", "payment_status"]
AMOUNT_LIMIT = 10**10


def matching_files(lines: DataFrame, path_col: str = "path") -> DataFrame:
    """Lines of files whose full path matches the load pattern (case-sensitive)."""
    return lines.filter(F.col(path_col).rlike("^(?:" + STAGED_FILE_PATTERN + ")$"))


def scan_staged(lines: DataFrame) -> DataFrame:
    """Data rows of staged files (``path, line_no, line``) split into their raw text fields:
    ``n_fields`` and the seven named fields, null where missing or empty. The header
    (line 1) is skipped; nothing is converted or trimmed. ``line`` is kept."""
    fields = split_fields(F.col("line"))
    return (
        lines.filter(F.col("line_no") > 1)
        .select("path", "line_no", "line", fields.alias("_fields"))
        .select(
            "path",
            "line_no",
            F.size("_fields").cast("int").alias("n_fields"),
            *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(STAGED_FIELDS)],
            "line",
        )
    )


def _typed(scanned: DataFrame) -> DataFrame:
    """Converted values and the first reject reason of each scanned row."""
    date = F.try_to_date(F.col("order_date"), "yyyy-MM-dd")
    qty = F.col("quantity").try_cast("bigint")
    num = F.col("order_amount").try_cast("double")
    amount_ok = num.isNotNull() & ~F.isnan(num) & (F.abs(num) < F.lit(float(AMOUNT_LIMIT)))
    amount = F.when(amount_ok, F.col("order_amount").try_cast(T.DecimalType(38, 18)))
    amount = F.coalesce(amount, F.when(amount_ok, num.cast(T.DecimalType(38, 18))))
    reason = (
        F.when(F.col("n_fields") != 7, F.lit("field_count"))
        .when(F.col("order_date").isNotNull() & date.isNull(), F.lit("bad_date"))
        .when(F.col("quantity").isNotNull() & qty.isNull(), F.lit("bad_quantity"))
        .when(F.col("order_amount").isNotNull() & (amount.isNull() | ~amount_ok), F.lit("bad_amount"))
    )
    return scanned.select(
        "path",
        "line_no",
        "line",
        reason.alias("reason"),
        F.col("order_id"),
        F.col("customer_id"),
        date.alias("order_date"),
        F.col("product"),
        qty.alias("quantity"),
        F.round(amount, 2).try_cast(T.DecimalType(12, 2)).alias("order_amount"),
        F.col("payment_status"),
    )


def staged_rows(lines: DataFrame) -> DataFrame:
    """Every data row of the matching staged files with its converted values and its
    reject ``reason`` (null when it loads)."""
    return _typed(scan_staged(matching_files(lines)))


def accepted_rows(lines: DataFrame) -> DataFrame:
    """Rows the load appends, in the warehouse table's schema."""
    rows = staged_rows(lines)
    return rows.filter(F.col("reason").isNull()).select(
        *[F.col(n).cast(t).alias(n) for n, t in WAREHOUSE_FIELDS]
    )


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Rows the load skips, with the first failing reason and the original text."""
    return staged_rows(lines).filter(F.col("reason").isNotNull()).select("path", "line_no", "reason", "line")


def load_report(lines: DataFrame) -> DataFrame:
    """One row per matching staged file: rows parsed, loaded and rejected, the first
    error (by line number) and the load status. A header-only file reports LOADED."""
    files = matching_files(lines)
    rows = staged_rows(files)
    per_file = rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("rows_loaded"),
        F.count(F.col("reason")).alias("errors_seen"),
        F.min_by(F.col("reason"), F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_error"),
    )
    all_files = files.select("path").distinct()
    out = all_files.join(per_file, "path", "left").select(
        F.col("path").alias("file"),
        F.coalesce("rows_parsed", F.lit(0)).cast("bigint").alias("rows_parsed"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("errors_seen", F.lit(0)).cast("bigint").alias("errors_seen"),
        F.col("first_error"),
    )
    status = (
        F.when(F.col("errors_seen") == 0, F.lit("LOADED"))
        .when(F.col("rows_loaded") > 0, F.lit("PARTIALLY_LOADED"))
        .otherwise(F.lit("LOAD_FAILED"))
    )
    return out.select("file", status.alias("status"), "rows_parsed", "rows_loaded", "errors_seen", "first_error")


def schema_matches(table: DataFrame) -> bool:
    """True when the table has exactly the warehouse columns and types, in order."""
    got = [(f.name, f.dataType) for f in table.schema.fields]
    return got == [(n, t) for n, t in WAREHOUSE_FIELDS]


def validate_load(lines: DataFrame, table: DataFrame) -> DataFrame:
    """staged_rows, loaded_rows, rejected_rows and schema_ok after a load, one row.

    Staged and rejected rows come from one aggregation over the staged lines; the
    loaded count is a second global count over the table.
    """
    ok = schema_matches(table)
    staged = staged_rows(lines).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count(F.col("reason")).alias("rejected_rows")
    )
    loaded = table.agg(F.count(F.lit(1)).alias("loaded_rows"))
    return staged.crossJoin(loaded).select(
        F.col("staged_rows").cast("bigint"),
        F.col("loaded_rows").cast("bigint"),
        F.col("rejected_rows").cast("bigint"),
        F.lit(ok).alias("schema_ok"),
    )


# ---- table management --------------------------------------------------------------

def create_orders_table(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create or replace the empty typed orders table (Parquet)."""
    empty = spark.createDataFrame([], WAREHOUSE_SCHEMA)
    writer = empty.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return spark.table(name)


def append_orders(rows: DataFrame, name: str) -> None:
    """Append accepted rows to the orders table."""
    rows.select(*WAREHOUSE_COLUMNS).write.mode("append").format("parquet").insertInto(name)


# ---- verification queries ------------------------------------------------------------

# Reference SQL (DuckDB, over the loaded_orders table) of the verification queries and
# warehouse reports below; tests compare the Spark plans with them.
ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM loaded_orders"

LATEST_ORDERS_TOP20_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY order_date DESC NULLS FIRST, order_id DESC NULLS FIRST,
      customer_id ASC NULLS FIRST, product ASC NULLS FIRST, quantity ASC NULLS FIRST,
      order_amount ASC NULLS FIRST, payment_status ASC NULLS FIRST) AS INTEGER) AS rank,
    order_id, customer_id, order_date, product, quantity, order_amount, payment_status
  FROM loaded_orders
) ranked WHERE rank <= 20
"""

DUPLICATE_ROWS_SQL = """
SELECT order_id, customer_id, order_date, product, quantity, order_amount, payment_status,
  count(*) AS copies
FROM loaded_orders
GROUP BY order_id, customer_id, order_date, product, quantity, order_amount, payment_status
HAVING count(*) > 1
"""

DAILY_REVENUE_SQL = """
SELECT order_date, count(*) AS row_count, coalesce(sum(quantity), 0) AS units,
  coalesce(sum(order_amount), 0) AS revenue,
  coalesce(sum(order_amount) FILTER (WHERE payment_status = 'success'), 0) AS paid_revenue
FROM loaded_orders GROUP BY order_date
"""

REVENUE_MOVING_AVERAGE_7D_SQL = """
WITH daily AS (
  SELECT order_date AS day, coalesce(sum(order_amount), 0) AS revenue
  FROM loaded_orders WHERE order_date IS NOT NULL GROUP BY order_date
), bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM daily),
calendar AS (
  SELECT CAST(t.d AS DATE) AS day
  FROM bounds, generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
), filled AS (
  SELECT calendar.day, coalesce(daily.revenue, 0) AS revenue FROM calendar LEFT JOIN daily USING (day)
)
SELECT day, revenue,
  sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d,
  CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM filled
"""

REVENUE_BY_PRODUCT_SQL = """
WITH per AS (
  SELECT product, count(*) AS row_count, coalesce(sum(quantity), 0) AS units,
    coalesce(sum(order_amount), 0) AS revenue
  FROM loaded_orders GROUP BY product
), total AS (SELECT CAST(sum(order_amount) AS DOUBLE) AS total FROM loaded_orders)
SELECT product, row_count, units, revenue,
  CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / total END AS share
FROM per, total
"""

PAYMENT_STATUS_DAILY_SQL = """
SELECT order_date, payment_status, count(*) AS row_count, coalesce(sum(order_amount), 0) AS revenue,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY order_date) AS day_share
FROM loaded_orders GROUP BY order_date, payment_status
"""


def row_count(table: DataFrame) -> DataFrame:
    """Total rows of the table, duplicates and nulls included."""
    return table.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def latest_orders(table: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` latest orders by order date, then order id, both descending with nulls
    first; ties follow the other columns ascending, nulls first. Ranked 1..n.

    Planned as a top-k (``TakeOrderedAndProject``); the rank is numbered over at most
    ``n`` rows.
    """
    order = [
        F.col("order_date").desc_nulls_first(),
        F.col("order_id").desc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ("customer_id", "product", "quantity", "order_amount",
                                                "payment_status")],
    ]
    top = table.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *WAREHOUSE_COLUMNS)


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Rows equal in all seven columns (nulls equal) occurring more than once, with copies."""
    return (
        table.groupBy(*WAREHOUSE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def _sum_dec(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(T.DecimalType(22, 2))


def daily_revenue(table: DataFrame) -> DataFrame:
    """Rows, units, revenue and paid revenue per order date (null dates one group)."""
    return table.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        _sum_dec(F.col("order_amount")).alias("revenue"),
        _sum_dec(F.when(F.col("payment_status") == "success", F.col("order_amount"))).alias("paid_revenue"),
    )


def revenue_moving_average(table: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day revenue for every calendar day from the first to the last
    order date, days without rows filled with zero.

    The calendar is generated with ``sequence`` between the two bounds, so it grows with
    the date range, not with the data; the trailing sum is a range window over day
    numbers. The window has no partition key, which is fine for one row per day.
    """
    daily = daily_revenue(table).filter(F.col("order_date").isNotNull()).select(
        F.col("order_date").alias("day"), "revenue"
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce("revenue", F.lit(0)).cast(T.DecimalType(22, 2)).alias("revenue")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rev7 = F.sum("revenue").over(w).cast(T.DecimalType(22, 2))
    return filled.select("day", "revenue", rev7.alias("revenue_7d")).select(
        "day", "revenue", "revenue_7d", (F.col("revenue_7d").cast("double") / days).alias("avg_7d")
    )


def revenue_by_product(table: DataFrame) -> DataFrame:
    """Rows, units, revenue and share of all revenue per product name."""
    per = table.groupBy("product").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        _sum_dec(F.col("order_amount")).alias("revenue"),
    )
    total = table.agg(F.sum("order_amount").cast("double").alias("_total"))  # one row
    return per.crossJoin(F.broadcast(total)).select(
        "product", "row_count", "units", "revenue",
        F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total")).alias("share"),
    )


def payment_status_daily(table: DataFrame) -> DataFrame:
    """Rows, revenue and share of the day's rows per order date and payment status."""
    per = table.groupBy("order_date", "payment_status").agg(
        F.count(F.lit(1)).alias("row_count"), _sum_dec(F.col("order_amount")).alias("revenue")
    )
    day_rows = F.sum("row_count").over(Window.partitionBy("order_date"))
    return per.select(
        "order_date", "payment_status", "row_count", "revenue",
        (F.col("row_count") / day_rows).cast("double").alias("day_share"),
    )
