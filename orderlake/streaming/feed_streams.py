"""Structured Streaming jobs over arriving feed files.

Sources are folders that producers keep adding files to:

* archived record files (Parquet with ``file_id, line_no`` and the 25 fields),
* raw JSON Lines batch files of the landing prefix,
* staged CSV batch files.

Arrival order is the file listing's modification time. No job uses a watermark, so a
record counts however late its file lands. What a job has to remember it keeps as tables
beside its output: partial figures that readers add up, or earlier arrivals, of which a
batch reads only the range of times that it can match. Handlers rewrite the output of
their own batch, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.columns import parse_utc_ts, trim_key
from orderlake.operators import cleaning, warehouse
from orderlake.operators.customers import ATTRIBUTES, CUSTOMER
from orderlake.schemas import FEED_COLUMNS, FEED_FIELDS
from orderlake.sources import landing, sinks as file_sinks, versioned
from orderlake.streaming import sinks

MATCH_SECONDS = 3 * 24 * 3600
LATE_ORDER_SECONDS = 32 * 24 * 3600

RECORD_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in FEED_FIELDS]
)


def read_record_stream(spark: SparkSession, folder: str, max_files: int | None = 1) -> DataFrame:
    """Archived record files arriving in ``folder`` (Parquet), oldest first."""
    reader = spark.readStream.schema(RECORD_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_text_stream(spark: SparkSession, folder: str, whole_files: bool = False,
                     max_files: int | None = 1, glob: str | None = None) -> DataFrame:
    """Text files arriving anywhere below ``folder``: ``file_path`` and ``value`` (a line,
    or the whole file with ``whole_files``)."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if whole_files:
        reader = reader.option("wholetext", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_path"), "value")


# ---- monitors ------------------------------------------------------------------------

def record_counts_per_minute(records: DataFrame) -> DataFrame:
    """Records per one-minute window of ingest time and exact record type. Counts of separate
    micro-batches add up (:func:`orderlake.streaming.sinks.read_sums`)."""
    return (
        records.select(parse_utc_ts("ingest_ts").alias("ingest_time"), "record_type")
        .filter(F.col("ingest_time").isNotNull())
        .groupBy(F.window("ingest_time", "1 minute"), "record_type")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.col("window.start").alias("window_start"), "record_type", "records")
    )


def hourly_revenue(records: DataFrame, late_after_seconds: int = LATE_ORDER_SECONDS) -> DataFrame:
    """Valid orders and revenue per UTC hour of order time. An order whose time is more
    than ``late_after_seconds`` before its record's ingest time is late and left out. Figures of
    separate micro-batches add up (:func:`orderlake.streaming.sinks.read_sums`)."""
    orders = cleaning.valid_orders(records, keep=["ingest_ts"])
    lag = F.unix_seconds(parse_utc_ts("ingest_ts")) - F.unix_seconds("order_time")
    return (
        orders.filter(F.col("order_time").isNotNull())
        .filter(~F.coalesce(lag > late_after_seconds, F.lit(False)))
        .groupBy(F.window("order_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(F.when(~F.isnan("amount"), F.col("amount"))), F.lit(0.0)).alias("revenue"),
        )
        .select(F.col("window.start").alias("window_start"), "orders", "revenue")
    )


# ---- jobs that compare arrivals with earlier ones ----------------------------------------

def keep_first_arrivals(listing: DataFrame, sink: str):
    """A foreachBatch handler that writes every distinct record (25 fields; nulls and NaN equal)
    once to ``sink``, with the place where it arrived first: earliest file modification time, then
    smallest file id, then line number. Files have to arrive in that order.

    What is written is also the state: a batch is compared with the records kept before. Equal
    records share their ingest time, so only the batch's own range of it is read.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        placed = batch.join(listing.select("file_id", "modified_at"), "file_id", "left")
        firsts = placed.groupBy(*FEED_COLUMNS).agg(F.min(F.struct("modified_at", "file_id", "line_no")).alias("_first")).select(
            "_first.file_id", "_first.line_no", *FEED_COLUMNS)
        low, high = batch.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
        near = F.col("ingest_ts").isNull() if low is None else F.col("ingest_ts").isNull() | F.col("ingest_ts").between(low, high)
        kept = sinks.read_earlier(batch.sparkSession, sink, batch_id, firsts.schema).filter(near).alias("kept")
        equal = [F.col(f"new.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in FEED_COLUMNS]
        sinks.write_batch(firsts.alias("new").join(kept, equal, "left_anti"), batch_id, sink)

    return each


def upsert_arriving_customers(listing: DataFrame, dimension_root: str):
    """A foreachBatch handler that merges each batch into the stored customer dimension: per exact
    customer id the attributes of the last-arriving record (file modification time, then path,
    then line number). Merging a batch again changes nothing, so a restart is safe."""
    arrival = ["modified_at", "path", "line_no"]
    files = listing.select("file_id", "modified_at", "path")

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("record_type") == CUSTOMER).join(files, "file_id", "left").select(
            "customer_id", *ATTRIBUTES, "file_id", *arrival)
        stored = versioned.read_latest(batch.sparkSession, dimension_root)
        rows = rows if stored is None else stored.unionByName(rows)
        newest = F.max_by(F.struct(*ATTRIBUTES, "file_id", *arrival), F.struct(*arrival))
        versioned.write_next(rows.groupBy("customer_id").agg(newest.alias("_v")).select("customer_id", "_v.*"), dimension_root)

    return each


def _keyed_arrivals(records: DataFrame, record_type: str, side: str) -> DataFrame:
    return records.filter((F.col("record_type") == record_type) & F.col("order_id").isNotNull()).select(
        F.col("file_id").alias(f"{side}_file_id"), F.col("line_no").alias(f"{side}_line_no"),
        trim_key("order_id").alias("order_id"), F.unix_seconds(parse_utc_ts("ingest_ts")).alias(f"{side}_time"),
    ).filter(F.col(f"{side}_time").isNotNull())


def match_arriving_payments(sink: str, arrivals: str, window_seconds: int = MATCH_SECONDS):
    """A foreachBatch handler that pairs orders and payments with the same edge-trimmed order id,
    where the payment's ingest time lies from the order's to ``window_seconds`` after it, whichever
    file or batch either is in.

    Both sides are kept below ``arrivals``. A batch's payments meet all orders so far and its
    orders meet the earlier payments; of those, only the times that can match are read.
    """

    def pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
        lag = F.col("payment_time") - F.col("order_time")
        return orders.join(payments, "order_id").filter(lag.between(0, window_seconds)).select(
            "order_file_id", "order_line_no", "payment_file_id", "payment_line_no", "order_id",
            lag.cast("bigint").alias("lag_seconds"))

    def each(batch: DataFrame, batch_id: int) -> None:
        spark, new, old = batch.sparkSession, {}, {}
        for side, record_type in (("order", cleaning.ORDER), ("payment", cleaning.PAYMENT)):
            folder = f"{arrivals.rstrip('/')}/{side}"
            rows = _keyed_arrivals(batch, record_type, side)
            sinks.write_batch(rows, batch_id, folder)
            new[side] = spark.read.schema(rows.schema).parquet(f"{folder}/batch_id={batch_id}")
            old[side] = sinks.read_earlier(spark, folder, batch_id, rows.schema)
        first_pay, last_pay = new["payment"].agg(F.min("payment_time"), F.max("payment_time")).first()
        first_order, last_order = new["order"].agg(F.min("order_time"), F.max("order_time")).first()
        found = pairs(new["order"], new["payment"])
        if first_pay is not None:
            near = old["order"].filter(F.col("order_time").between(first_pay - window_seconds, last_pay))
            found = found.unionByName(pairs(near, new["payment"]))
        if first_order is not None:
            near = old["payment"].filter(F.col("payment_time").between(first_order, last_order + window_seconds))
            found = found.unionByName(pairs(new["order"], near))
        sinks.write_batch(found, batch_id, sink)

    return each


# ---- file-at-a-time jobs -----------------------------------------------------------

def clean_arriving_files(stage_root: str, rows_sink: str, run_key: str):
    """A foreachBatch handler for raw JSON Lines arriving in the landing prefix: each
    file of the batch is cleaned on its own and published as one CSV batch folder, and
    the cleaned rows (with ``file_path``) are written to ``rows_sink``.

    Batch folder names derive from ``run_key``, the batch id and the file path, so a
    micro-batch replayed after a restart finds what it published before instead of
    adding new folders.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.readable_records(landing.parse_lines(batch, line_col="value", keep=["file_path"]))
        clean = cleaning.clean_orders(parsed, by=["file_path"]).persist()
        try:
            # Files of one micro-batch are numbered by path; a handful per batch.
            ids = batch.select("file_path").distinct().select(
                "file_path", F.dense_rank().over(Window.orderBy("file_path")).cast("bigint").alias("file_id"))
            text = file_sinks.csv_text_lines(clean.join(ids, "file_path").drop("file_path"),
                                             files=ids.select("file_id"))
            run_id = hashlib.md5(f"{run_key}:{batch_id}".encode()).hexdigest()
            file_sinks.publish_batches(text, stage_root, run_id)
            sinks.write_batch(clean, batch_id, rows_sink)
        finally:
            clean.unpersist()

    return each


def load_arriving_files(batch: DataFrame) -> DataFrame:
    """Accepted warehouse rows of staged CSV files arriving whole (``file_path, value``):
    only files matching the load pattern are loaded, each once."""
    lines = batch.select(
        F.col("file_path").alias("path"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("_pos", "line"),
    ).select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line"))
    return warehouse.accepted_rows(lines)
