"""Customer views of the feed: the current dimension, its history, identity
clusters, and per-customer order behaviour (summary, RFM, cohorts, sequences).

Per-customer aggregates use ``groupBy`` with map-side partial aggregation, so the
shared guest account (a hot customer id) is combined before the shuffle. Ranks
over all customers are computed per distinct value with bucketed prefix sums
(:func:`count_below`) instead of one global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cleaning import VALID_ORDERS_SQL, valid_orders

CUSTOMER = "customer"
ATTRIBUTES = ["name", "email", "country", "city", "created_at"]
VERSIONED = ["name", "email", "country", "city"]

# Reference SQL (DuckDB, over the feed_records table) of the exact customer reports
# below; tests compare the Spark plans with them. Revenue leaves NaN amounts out.
_REVENUE_SQL = "coalesce(sum(amount) FILTER (WHERE NOT isnan(amount)), 0.0::DOUBLE)"

_CUSTOMER_RECORDS_SQL = """
SELECT r.customer_id, r.ingest_ts, f.modified_at, r.line_no, r.name, r.email, r.country, r.city, r.created_at
FROM feed_records r LEFT JOIN feed_files f USING (file_id) WHERE r.record_type = 'customer'
"""

_NEWEST_ORDER_SQL = "ingest_ts NULLS FIRST, modified_at NULLS FIRST, line_no NULLS FIRST"

CUSTOMER_CURRENT_SQL = f"""
SELECT customer_id,
  arg_max(struct_pack(name, email, country, city, created_at), struct_pack(ingest_ts, modified_at, line_no)).name AS name,
  arg_max(struct_pack(name, email, country, city, created_at), struct_pack(ingest_ts, modified_at, line_no)).email AS email,
  arg_max(struct_pack(name, email, country, city, created_at), struct_pack(ingest_ts, modified_at, line_no)).country AS country,
  arg_max(struct_pack(name, email, country, city, created_at), struct_pack(ingest_ts, modified_at, line_no)).city AS city,
  arg_max(struct_pack(name, email, country, city, created_at), struct_pack(ingest_ts, modified_at, line_no)).created_at
    AS created_at,
  min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen, count(*) AS records
FROM ({_CUSTOMER_RECORDS_SQL}) c GROUP BY customer_id
"""

CUSTOMER_HISTORY_SQL = f"""
WITH marked AS (
  SELECT *, row_number() OVER w AS rn, lag(struct_pack(name, email, country, city)) OVER w AS prev
  FROM ({_CUSTOMER_RECORDS_SQL}) c
  WINDOW w AS (PARTITION BY customer_id ORDER BY {_NEWEST_ORDER_SQL})
), starts AS (
  SELECT * FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(name, email, country, city)
)
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, ingest_ts AS valid_from,
  lead(ingest_ts) OVER v AS valid_to, name, email, country, city,
  row_number() OVER v = count(*) OVER (PARTITION BY customer_id) AS is_current
FROM starts
WINDOW v AS (PARTITION BY customer_id ORDER BY {_NEWEST_ORDER_SQL})
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS orders, sum(quantity) AS units, {_REVENUE_SQL} AS revenue,
  min(order_time) AS first_order, max(order_time) AS last_order, count(DISTINCT file_id) AS files
FROM ({VALID_ORDERS_SQL}) v GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS INTEGER) AS rank,
    customer_id, revenue, orders
  FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) s WHERE customer_id IS NOT NULL
) ranked WHERE rank <= 100
"""

_SEQUENCED_SQL = f"""
SELECT file_id, line_no, customer_id, order_time, amount,
  row_number() OVER w AS seq,
  sum(CASE WHEN isnan(amount) THEN 0.0 ELSE amount END) OVER w AS running_revenue,
  epoch(order_time) - epoch(lag(order_time) OVER w) AS gap
FROM ({VALID_ORDERS_SQL}) v
WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_time, file_id, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT file_id, line_no, customer_id, order_time, amount, seq, running_revenue FROM ({_SEQUENCED_SQL}) s
"""

CUSTOMER_ORDER_GAPS_SQL = f"""
SELECT file_id, line_no, customer_id, seq, CAST(gap AS BIGINT) AS gap_seconds FROM ({_SEQUENCED_SQL}) s
"""

RFM_SCORES_SQL = f"""
WITH base AS (
  SELECT customer_id, CAST(date_diff('day', CAST(last_order AS DATE), DATE '2026-09-01') AS INTEGER) AS recency_days,
    orders AS frequency, revenue AS monetary
  FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) s WHERE customer_id IS NOT NULL
), n AS (SELECT count(recency_days) AS n_r, count(frequency) AS n_f, count(monetary) AS n_m FROM base)
SELECT customer_id, recency_days, frequency, monetary,
  CASE WHEN recency_days IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1)
    / n_r) AS INTEGER) END AS r_score,
  CASE WHEN frequency IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC NULLS LAST) - 1)
    / n_f) AS INTEGER) END AS f_score,
  CASE WHEN monetary IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC NULLS LAST) - 1)
    / n_m) AS INTEGER) END AS m_score
FROM base, n
"""

NEW_CUSTOMERS_DAILY_SQL = """
SELECT day, new_customers, sum(new_customers) OVER (ORDER BY day) AS cumulative
FROM (
  SELECT CAST(substr(first_ts, 1, 10) AS DATE) AS day, count(*) AS new_customers
  FROM (SELECT customer_id, min(ingest_ts) AS first_ts FROM feed_records
        WHERE record_type = 'customer' AND customer_id IS NOT NULL GROUP BY customer_id) f
  GROUP BY 1
) d
"""

_MONTHS_SQL = f"""
SELECT DISTINCT customer_id, strftime(order_time, '%Y-%m') AS month,
  year(order_time) * 12 + month(order_time) AS month_index
FROM ({VALID_ORDERS_SQL}) v WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
"""

COHORT_RETENTION_SQL = f"""
WITH months AS ({_MONTHS_SQL}),
firsts AS (SELECT customer_id, min(month) AS cohort_month, min(month_index) AS cohort_index
           FROM months GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT f.cohort_month, CAST(m.month_index - f.cohort_index AS INTEGER) AS month_offset, s.cohort_size,
  count(*) AS active, count(*) / s.cohort_size AS retention
FROM months m JOIN firsts f USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, m.month_index - f.cohort_index, s.cohort_size
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH months AS ({_MONTHS_SQL}),
firsts AS (SELECT customer_id, min(month) AS first_month FROM months GROUP BY customer_id)
SELECT month, count(*) AS buyers, count(*) FILTER (WHERE month > first_month) AS repeat_buyers,
  count(*) FILTER (WHERE month > first_month) / count(*) AS repeat_share
FROM months JOIN firsts USING (customer_id) GROUP BY month
"""


def customer_records(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """Customer records with their file's modification time (for arrival order)."""
    mods = listing.select("file_id", "modified_at")
    return feed.filter(F.col("record_type") == CUSTOMER).join(mods, "file_id", "left")


def _newest_key() -> Column:
    return F.struct(F.col("ingest_ts"), F.col("modified_at"), F.col("line_no"))


def customer_current(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per exact customer id with the attributes of its newest record (greatest
    ingest time, then file modification time, then line number); nulls overwrite.

    A single aggregation: ``max_by`` over the newest-record key is combined map-side, so a
    hot customer id costs one partial row per partition.
    """
    recs = customer_records(feed, listing)
    latest = F.max_by(F.struct(*[F.col(c) for c in ATTRIBUTES]), _newest_key())
    return (
        recs.groupBy("customer_id")
        .agg(
            latest.alias("_a"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
            F.count(F.lit(1)).cast("bigint").alias("records"),
        )
        .select("customer_id", *[F.col(f"_a.{c}").alias(c) for c in ATTRIBUTES], "first_seen", "last_seen", "records")
    )


def _join_on_bucket(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join per-bucket rows back on (customer_id, _b); a null customer id is a group of
    its own, so the match is null-safe."""
    r = right.withColumnRenamed("customer_id", "_r_customer").withColumnRenamed("_b", "_r_b")
    cond = left["customer_id"].eqNullSafe(r["_r_customer"]) & (left["_b"] == r["_r_b"])
    return left.join(r, cond).drop("_r_customer", "_r_b")


def customer_history(feed: DataFrame, listing: DataFrame) -> DataFrame:
    """Slowly changing history of every customer id's records (see
    :func:`customer_versions`)."""
    records = customer_records(feed, listing).select(
        "customer_id", "ingest_ts", "modified_at", "line_no", *VERSIONED
    )
    return customer_versions(records)


def customer_versions(records: DataFrame, bucket_chars: int = 13) -> DataFrame:
    """Versions of customer attributes: a new version at the first record of a customer
    and at every record whose name, email, country or city differ from the previous
    record's (nulls equal). Records are ordered by ingest time text, file modification time
    and line. Validity runs from the version's first ingest time to the next version's.

    A customer with very many records must not land in one task, so records are cut into
    buckets by the first ``bucket_chars`` characters of their ingest time (the hour).
    Comparisons and numbering run inside each (customer, bucket); the last record, the
    number of versions and the first version start of neighbouring buckets come from one
    small row per (customer, bucket).
    """
    order = [F.col("ingest_ts"), F.col("modified_at"), F.col("line_no")]
    key = F.struct(*order)
    attrs = F.struct(*[F.col(c) for c in VERSIONED])
    hour = F.coalesce(F.substring("ingest_ts", 1, bucket_chars), F.lit(""))
    recs = records.select(
        "customer_id", "ingest_ts", "modified_at", "line_no", *VERSIONED,
        # null and empty ingest times share the first bucket; the order inside keeps null first
        hour.alias("_b"),
    )
    w = Window.partitionBy("customer_id", "_b").orderBy(*order)
    wb = Window.partitionBy("customer_id").orderBy("_b")
    last_of_bucket = recs.groupBy("customer_id", "_b").agg(F.max_by(attrs, key).alias("_last"))
    last_before = last_of_bucket.select("customer_id", "_b", F.lag("_last").over(wb).alias("_last_before"))
    compared = _join_on_bucket(recs.select("*", F.lag(attrs).over(w).alias("_prev")), last_before)
    prev = F.coalesce(F.col("_prev"), F.col("_last_before"))
    starts = compared.filter(prev.isNull() | ~prev.eqNullSafe(attrs)).select(
        "customer_id", "_b", "ingest_ts", "modified_at", "line_no", *VERSIONED
    )
    per_bucket = starts.groupBy("customer_id", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(F.struct("ingest_ts"), key).alias("_first")
    )
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "customer_id", "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.lead("_first").over(wb).alias("_next_bucket_start"),
    )
    numbered = _join_on_bucket(
        starts.select("*", F.row_number().over(w).alias("_v"), F.lead(F.struct("ingest_ts")).over(w).alias("_next")),
        offsets,
    )
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket_start"))
    return numbered.select(
        "customer_id",
        (F.col("_v") + F.col("_n_before")).cast("int").alias("version"),
        F.col("ingest_ts").alias("valid_from"),
        nxt["ingest_ts"].alias("valid_to"),
        *VERSIONED,
        nxt.isNull().alias("is_current"),
    )


def _normalized_email(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def identity_clusters(feed: DataFrame) -> DataFrame:
    """Connected components of customer ids linked by a shared (trimmed, lower-cased)
    email. Each id's cluster is named by its smallest id.

    Label propagation over the id-email bipartite graph: each round takes the least label
    per email, then per id, with two aggregations and a join. Labels are checkpointed to
    the session's checkpoint folder every round so the plan does not grow. Labels only
    decrease, so the loop always ends; it ends when no label changes, after at most as
    many rounds as the longest chain of shared emails.
    """
    cust = feed.filter(F.col("record_type") == CUSTOMER).filter(F.col("customer_id").isNotNull())
    ids = cust.select("customer_id").distinct()
    edges = (
        cust.select("customer_id", _normalized_email(F.col("email")).alias("email"))
        .filter(F.col("email").isNotNull())
        .distinct()
    )
    labels = edges.select("customer_id").distinct().withColumn("label", F.col("customer_id"))
    while True:
        per_email = edges.join(labels, "customer_id").groupBy("email").agg(F.min("label").alias("label"))
        new = edges.join(per_email, "email").groupBy("customer_id").agg(F.min("label").alias("label"))
        new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "customer_id").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            break
    named = ids.join(labels, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("label"), F.col("customer_id")).alias("cluster_id")
    )
    sizes = named.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return named.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


# ---- order behaviour -----------------------------------------------------------------

def valid_order_facts(feed: DataFrame) -> DataFrame:
    """Valid orders, one per order record, with raw fields, repaired amount and order time."""
    return valid_orders(feed, keep=["file_id", "line_no", "category", "brand", "product_id", "discount_pct"])


def revenue(c: str = "amount") -> Column:
    """Sum leaving NaN out; 0 when nothing is left."""
    return F.coalesce(F.sum(F.when(~F.isnan(c), F.col(c))), F.lit(0.0))


def customer_order_summary(feed: DataFrame) -> DataFrame:
    """Per raw customer id (null one group): valid orders, units, revenue, first and last
    order time and distinct files."""
    return valid_order_facts(feed).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue().alias("revenue"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"),
        F.countDistinct("file_id").cast("bigint").alias("files"),
    )


def top_customers(summary: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the greatest revenue (ties: smallest id), ranked."""
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    top = summary.filter(F.col("customer_id").isNotNull()).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "revenue", "orders")


def count_below(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """Add ``out`` = number of rows of ``df`` whose ``value`` is strictly smaller (null
    values get null).

    Rows are first counted per distinct value. Distinct values are cut into ranges at
    approximate quantiles, per-range totals are prefix-summed over the few ranges, and
    within a range a window adds the counts of smaller values. Equal values always share a
    range, so the result is exact; no window spans all values.
    """
    vals = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(x for x in vals.approxQuantile(value, probs, 0.001) if x is not None))
    bucket = F.lit(0)
    for cut in cuts:
        bucket = bucket + F.when(F.col(value) > F.lit(cut), 1).otherwise(0)
    vals = vals.withColumn("_b", bucket)
    totals = vals.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    wb = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # at most ``buckets`` rows
    offsets = totals.select("_b", F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_off"))
    wi = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = vals.join(F.broadcast(offsets), "_b").select(
        value, (F.col("_off") + F.coalesce(F.sum("_n").over(wi), F.lit(0))).alias(out)
    )
    return df.join(ranked, value, "left")


def rfm_scores(summary: DataFrame, as_of: str = "2026-09-01") -> DataFrame:
    """Recency, frequency and monetary scores 1..5 for customers with valid orders.

    score = 1 + floor(5b/n), n = customers with the measure, b = those strictly worse
    (more days; fewer orders; less revenue). Equal values share a score. Needs the
    session's checkpoint folder.
    """
    base = summary.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(as_of).cast("date"), F.date_from_unix_date(F.floor(F.unix_seconds("last_order") / 86400).cast("int"))).cast(
            "int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    ).withColumn("_neg_recency", -F.col("recency_days"))
    # one row per customer, read by three quantile passes and three joins: computed once
    # into the shared checkpoint folder instead of re-aggregating the feed each time
    base = base.checkpoint()
    scored = count_below(base, "_neg_recency", "_b_r")
    scored = count_below(scored, "frequency", "_b_f")
    scored = count_below(scored, "monetary", "_b_m")
    counts = base.agg(
        F.count("recency_days").alias("_n_r"), F.count("frequency").alias("_n_f"), F.count("monetary").alias("_n_m")
    )

    def score(b: str, n: str) -> Column:
        return (F.lit(1) + F.floor(F.col(b) * 5 / F.col(n))).cast("int")

    return scored.crossJoin(F.broadcast(counts)).select(  # one row of totals
        "customer_id", "recency_days", "frequency", "monetary",
        score("_b_r", "_n_r").alias("r_score"), score("_b_f", "_n_f").alias("f_score"),
        score("_b_m", "_n_m").alias("m_score"),
    )


def _dated(feed: DataFrame) -> DataFrame:
    return valid_order_facts(feed).filter(F.col("customer_id").isNotNull() & F.col("order_time").isNotNull())


def _month_index(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def cohort_retention(feed: DataFrame) -> DataFrame:
    """Of each first-order month's customers, how many ordered k months later."""
    months = _dated(feed).select("customer_id", F.substring("order_day", 1, 7).alias("month")).distinct()
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(firsts, "customer_id")
        .select("cohort_month", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).alias("month_offset"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", F.col("month_offset").cast("int"), F.col("cohort_size").cast("bigint"),
        F.col("active").cast("bigint"), (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_rate(feed: DataFrame) -> DataFrame:
    """Per month: buying customers and those who had bought in an earlier month."""
    months = _dated(feed).select("customer_id", F.substring("order_day", 1, 7).alias("month")).distinct()
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("_first"))
    return (
        months.join(firsts, "customer_id")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("buyers"),
            F.count(F.when(F.col("month") > F.col("_first"), 1)).cast("bigint").alias("repeat_buyers"),
        )
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
    )


def sequenced_orders(feed: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Valid orders with a customer and an order time, numbered per customer in time order
    (then file, then line): ``seq``, ``running_revenue`` (NaN counted as 0) and
    ``prev_time`` (the customer's previous order time, null for the first).

    A window partitioned by customer alone would send a customer holding a large share
    of all orders to one task. Instead each customer's orders are cut into time buckets
    of ``bucket_seconds``: numbering, running sums and previous times are computed inside
    each (customer, bucket), and every bucket is shifted by the counts and sums of the
    customer's earlier buckets. Those come from one small row per (customer, bucket), so
    the only per-customer window runs over at most one row per bucket.
    """
    t = F.unix_seconds("order_time")
    orders = _dated(feed).select(
        "file_id", "line_no", "customer_id", "order_time", "amount",
        F.when(F.isnan("amount"), F.lit(0.0)).otherwise(F.col("amount")).alias("_amount0"),
        F.floor(t / bucket_seconds).alias("_b"),
    )
    order = [F.col("order_time"), F.col("file_id"), F.col("line_no")]
    w = Window.partitionBy("customer_id", "_b").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = orders.select(
        "file_id", "line_no", "customer_id", "order_time", "amount", "_b",
        F.row_number().over(w).alias("_seq"),
        F.sum("_amount0").over(upto).alias("_run"),
        F.lag("order_time").over(w).alias("_prev"),
    )
    per_bucket = orders.groupBy("customer_id", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_amount0").alias("_s"), F.max("order_time").alias("_last")
    )
    wb = Window.partitionBy("customer_id").orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "customer_id", "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s_before"),
        F.lag("_last").over(wb).alias("_last_before"),
    )
    return local.join(offsets, ["customer_id", "_b"]).select(
        "file_id", "line_no", "customer_id", "order_time", "amount",
        (F.col("_seq") + F.col("_n_before")).cast("bigint").alias("seq"),
        (F.col("_s_before") + F.col("_run")).alias("running_revenue"),
        F.coalesce(F.col("_prev"), F.col("_last_before")).alias("prev_time"),
    )


def customer_running_spend(feed: DataFrame) -> DataFrame:
    """Each customer's orders in time order with a sequence number and cumulative
    revenue (NaN amounts count as 0)."""
    return sequenced_orders(feed).select(
        "file_id", "line_no", "customer_id", "order_time", "amount", "seq", "running_revenue"
    )


def customer_order_gaps(feed: DataFrame) -> DataFrame:
    """Seconds since the same customer's previous order (null for the first)."""
    return sequenced_orders(feed).select(
        "file_id", "line_no", "customer_id", "seq",
        (F.unix_seconds("order_time") - F.unix_seconds("prev_time")).cast("bigint").alias("gap_seconds"),
    )


def new_customers_daily(feed: DataFrame) -> DataFrame:
    """Customers seen for the first time per day of ingest, with a running total. The
    running total is a window over days (one row per day)."""
    firsts = feed.filter(F.col("record_type") == CUSTOMER).filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id").agg(F.min("ingest_ts").alias("_first"))
    per_day = firsts.groupBy(F.to_date(F.substring("_first", 1, 10)).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_customers"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.filter(F.col("day").isNotNull()).select(
        "day", "new_customers", F.sum("new_customers").over(w).cast("bigint").alias("cumulative"))
