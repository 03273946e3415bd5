"""Revenue and behaviour reports over the valid orders of the raw feed, and the
approximate (sketch-based) variants for very large inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cleaning import ORDER, PAYMENT, VALID_ORDERS_SQL
from orderlake.operators.customers import revenue as _revenue
from orderlake.operators.customers import valid_order_facts

QUANTILES = (0.25, 0.5, 0.75, 0.99)

# Reference SQL (DuckDB, over the feed_records table) of the exact reports below; tests
# compare the Spark plans with them. Revenue leaves NaN amounts out.
_REVENUE_SQL = "coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0::DOUBLE)"

CATEGORY_BRAND_REVENUE_SQL = f"""
SELECT category, brand, count(*) AS orders, sum(quantity) AS units, {_REVENUE_SQL} AS revenue
FROM ({VALID_ORDERS_SQL}) v GROUP BY category, brand
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT * FROM (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id ASC NULLS LAST)
      AS INTEGER) AS rank, product_id, revenue, orders
  FROM (SELECT category, product_id, {_REVENUE_SQL} AS revenue, count(*) AS orders
        FROM ({VALID_ORDERS_SQL}) v GROUP BY category, product_id) per
) ranked WHERE rank <= 5
"""

PAYMENT_TYPE_OUTCOMES_SQL = """
SELECT payment_type, status, count(*) AS payments,
  coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0::DOUBLE) AS amount,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY payment_type) AS share
FROM (SELECT payment_type, coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')), 'unknown') AS status, amount
      FROM feed_records WHERE record_type = 'payment') p
GROUP BY payment_type, status
"""

DISCOUNT_EFFECT_SQL = f"""
SELECT coalesce(discount_pct, 0) AS discount_pct, count(*) AS orders, avg(quantity) AS avg_quantity,
  {_REVENUE_SQL} AS revenue, avg(amount) FILTER (WHERE NOT isnan(amount)) AS avg_amount
FROM ({VALID_ORDERS_SQL}) v GROUP BY coalesce(discount_pct, 0)
"""

HOURLY_ORDER_PROFILE_SQL = f"""
SELECT CAST(isodow(order_time) AS INTEGER) AS weekday, CAST(hour(order_time) AS INTEGER) AS hour,
  count(*) AS orders, {_REVENUE_SQL} AS revenue
FROM ({VALID_ORDERS_SQL}) v WHERE order_time IS NOT NULL GROUP BY ALL
"""


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def category_brand_revenue(feed: DataFrame) -> DataFrame:
    """Valid orders, units and revenue per raw category and brand."""
    return valid_order_facts(feed).groupBy("category", "brand").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        _revenue().alias("revenue"),
    )


def top_products_per_category(feed: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product ids with the greatest revenue in each raw category. The window
    runs over one row per (category, product) after aggregation."""
    per = valid_order_facts(feed).groupBy("category", "product_id").agg(
        _revenue().alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("orders")
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc_nulls_last())
    return per.select("category", F.row_number().over(w).cast("int").alias("rank"), "product_id", "revenue",
                      "orders").filter(F.col("rank") <= n)


def country_revenue(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Revenue per customer country, joining valid orders to the current customer
    dimension by raw customer id; unknown customers and null countries form one group.

    Orders are summed per customer before the join, so a busy customer id is one row there."""
    dim = current.select("customer_id", F.upper(_strip(F.col("country"))).alias("country"))
    orders = valid_order_facts(feed).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue"))
    joined = orders.join(dim, "customer_id", "left")
    return joined.groupBy("country").agg(
        F.count("customer_id").cast("bigint").alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def payment_type_outcomes(feed: DataFrame) -> DataFrame:
    """Payments per payment type and normalized status, summed amounts and the share of
    the type's payments."""
    status = F.coalesce(F.lower(_strip(F.col("status"))), F.lit("unknown"))
    per = feed.filter(F.col("record_type") == PAYMENT).groupBy("payment_type", status.alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum(F.when(~F.isnan("amount"), F.col("amount"))), F.lit(0.0)).alias("amount"),
    )
    total = F.sum("payments").over(Window.partitionBy("payment_type"))
    return per.select("payment_type", "status", "payments", "amount", (F.col("payments") / total).alias("share"))


def discount_effect(feed: DataFrame) -> DataFrame:
    """Orders, mean quantity and revenue per discount percentage (null read as 0)."""
    facts = valid_order_facts(feed)
    pct = F.coalesce(F.col("discount_pct").cast("bigint"), F.lit(0).cast("bigint"))
    return facts.groupBy(pct.alias("discount_pct")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("quantity").alias("avg_quantity"),
        _revenue().alias("revenue"),
        F.avg(F.when(~F.isnan("amount"), F.col("amount"))).alias("avg_amount"),
    )


def hourly_order_profile(feed: DataFrame) -> DataFrame:
    """Valid orders and revenue per ISO weekday (1 Monday) and hour of the UTC order time."""
    facts = valid_order_facts(feed).filter(F.col("order_day").isNotNull())
    weekday = (F.weekday(F.to_date("order_day")) + 1).cast("int")
    hour = F.substring("order_date", 12, 2).cast("int")
    return facts.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), _revenue().alias("revenue")
    )


def approx_daily_distinct_customers(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per UTC order day (HyperLogLog++, relative
    standard deviation ``rsd``); one mergeable sketch per day."""
    facts = valid_order_facts(feed).filter(F.col("customer_id").isNotNull() & F.col("order_day").isNotNull())
    return facts.groupBy(F.to_date("order_day").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est")
    )


def approx_amount_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of repaired amounts per raw category
    (Greenwald-Khanna summaries, rank error about 1/``accuracy``)."""
    facts = valid_order_facts(feed).filter(~F.isnan("amount"))
    q = F.percentile_approx("amount", list(QUANTILES), accuracy)
    agg = facts.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    names = ["p25", "p50", "p75", "p99"]
    return agg.select("category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_top_products(feed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most ordered product ids with their order counts.

    Counting is an aggregation combined map-side, so each partition ships one partial
    count per product it saw; the counts are exact, which meets any error bound."""
    counts = feed.filter((F.col("record_type") == ORDER) & F.col("product_id").isNotNull()).groupBy(
        "product_id").agg(F.count(F.lit(1)).cast("bigint").alias("orders_est"))
    order = [F.col("orders_est").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id",
                      "orders_est")
