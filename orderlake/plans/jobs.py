"""Jobs over a folder of the project's tables.

Each job takes ``(spark, folder)``: the folder holds one Parquet file per table
(``feed_files``, ``feed_records``, ``feed_lines``, ``staged_lines``,
``loaded_orders``, ``registered_columns``, ``customer``, ``orders``). A job
reads what it needs, builds a DataFrame plan with the operators of this package and
returns it. Jobs that load, publish, merge or quarantine write their table or files below
the shared checkpoint folder first and return what they wrote.
"""

from __future__ import annotations

import hashlib
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json_text import render_json_line
from orderlake.operators import archive, cleaning, customers, feed, models, privacy, quality, reports, warehouse
from orderlake.plans import maintenance
from orderlake.plans.tables import checkpoint_root, feed_as_text, kept_folder, read_table, work_folder
from orderlake.schemas import FEED_COLUMNS
from orderlake.sources import landing, sinks, versioned


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_records")


def _parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.parse_feed_lines(read_table(spark, folder, "feed_lines"))


def _all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the landing lines and of the archived files, with every field as text."""
    lines = landing.readable_records(_parsed_lines(spark, folder))
    return lines.unionByName(feed_as_text(_feed(spark, folder), ["file_id", "line_no"]))


def _quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """What one run wrote to a quarantine table."""
    return spark.read.parquet(folder).drop("written_at")


# ---- landing and cleaning -------------------------------------------------------------

def latest_raw_file(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ``.jsonl`` object of the landing listing (zero or one row)."""
    return landing.latest_raw_file(read_table(spark, folder, "feed_files"))


def parse_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landing lines parsed into the 25 feed fields as text, malformed lines flagged."""
    return _parsed_lines(spark, folder)


def quarantine_bad_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the landing lines that are not JSON objects or carry an unknown record type to
    their quarantine table; returns them."""
    lines = read_table(spark, folder, "feed_lines")
    return _quarantined(spark, maintenance.quarantine_feed_lines(lines, kept_folder(spark, "quarantine/feed_lines")))


def clean_all_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: cleaned order rows of every archived batch file, per file."""
    return cleaning.clean_orders(_feed(spark, folder), by=["file_id"])


def clean_landing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order rows of every recent landing file, each file on its own."""
    records = landing.readable_records(_parsed_lines(spark, folder))
    return cleaning.clean_orders(records, by=["file_id"])


def clean_newest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job: clean the newest raw batch file, from its landing lines or its archived
    records, publish the rows as one CSV batch and return them. Without a ``.jsonl`` object
    nothing is published and there are no rows."""
    newest = latest_raw_file(spark, folder).first()
    # A literal file id lets the Parquet statistics skip all other files' rows.
    of_file = F.lit(False) if newest is None else F.col("file_id") == newest["file_id"]
    clean = cleaning.clean_orders(_all_records(spark, folder).filter(of_file), by=["file_id"])
    if newest is not None:
        key = spark.range(1).select(F.lit(newest["file_id"]).alias("file_id"))
        sinks.publish_batches(sinks.csv_text_lines(clean, files=key), work_folder(spark, "stage"))
    return clean.drop("file_id")


def archive_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Add the landing files that the record archive lacks to it, set their bad lines aside
    and return the archive."""
    records, lines = _feed(spark, folder), read_table(spark, folder, "feed_lines")
    root = work_folder(spark, "record_archive")
    versioned.write_next(archive.widened(records), root)
    maintenance.archive_files(lines, root, kept_folder(spark, "quarantine/feed_lines"))
    return versioned.read_latest(spark, root)


def order_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write every real order of the whole feed once, with its final payment status; returns
    the ledger."""
    records = archive.add_files(archive.widened(_feed(spark, folder)), read_table(spark, folder, "feed_lines"))
    return spark.read.parquet(versioned.write_next(archive.order_ledger(records), work_folder(spark, "order_ledger")))


def pseudonymize_feed(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """The archived feed without personal data. Tokens depend on ``secret``, or else on the
    setting ``spark.orderlake.tokenSecret``; without either, a new secret is drawn."""
    secret = secret or spark.conf.get("spark.orderlake.tokenSecret", None) or secrets.token_hex(32)
    return privacy.pseudonymize(_feed(spark, folder), secret)


# ---- warehouse ------------------------------------------------------------------------

#: Catalog name of the table that the load recreates.
ORDERS_TABLE = "warehouse_orders"


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_lines")


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_orders")


def scan_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every published batch CSV split into raw text fields."""
    return warehouse.scan_staged(warehouse.matching_files(_staged(spark, folder))).drop("line")


def load_staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate the typed orders table, load every staged batch into it and return it."""
    warehouse.create_orders_table(spark, ORDERS_TABLE, work_folder(spark, ORDERS_TABLE))
    warehouse.append_orders(warehouse.accepted_rows(_staged(spark, folder)), ORDERS_TABLE)
    return spark.table(ORDERS_TABLE)


def reject_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged rows that the load skips to their quarantine table, with the first
    reason; returns them."""
    return _quarantined(spark, maintenance.quarantine_rejected_rows(
        _staged(spark, folder), kept_folder(spark, "quarantine/staged_rows")))


def validate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every staged batch, then compare the loaded table with the staged files."""
    return warehouse.validate_load(_staged(spark, folder), load_staged_orders(spark, folder))


def load_file_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file: rows parsed, loaded, rejected, first error and status."""
    return warehouse.load_report(_staged(spark, folder))


def verify_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total rows of the warehouse orders table."""
    return warehouse.row_count(_loaded(spark, folder))


def latest_orders_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 latest orders of the warehouse table."""
    return warehouse.latest_orders(_loaded(spark, folder), 20)


def loaded_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows stored more than once."""
    return warehouse.duplicate_rows(_loaded(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, units, revenue and paid revenue per order date."""
    return warehouse.daily_revenue(_loaded(spark, folder))


def revenue_moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day revenue per calendar day."""
    return warehouse.revenue_moving_average(_loaded(spark, folder), 7)


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, units, revenue and revenue share per product."""
    return warehouse.revenue_by_product(_loaded(spark, folder))


def payment_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, revenue and day share per order date and payment status."""
    return warehouse.payment_status_daily(_loaded(spark, folder))


# ---- feed quality -----------------------------------------------------------------------

def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per batch file and record type, with a total per file."""
    return quality.record_counts(_feed(spark, folder))


def dropped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order records that the cleaning job drops to their quarantine table, with the
    first broken rule; returns them."""
    return _quarantined(spark, maintenance.quarantine_dropped_orders(
        _feed(spark, folder), kept_folder(spark, "quarantine/dropped_orders")))


def quarantine_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write all three quarantine tables in one run and return what it wrote."""
    return maintenance.quarantine_all(
        _feed(spark, folder), _staged(spark, folder), read_table(spark, folder, "feed_lines"),
        kept_folder(spark, "quarantine"), uuid.uuid4().hex)


def amount_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders whose amount was recomputed."""
    return quality.amount_repair_audit(_feed(spark, folder))


def raw_status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payment status spellings and their cleaned value."""
    return quality.raw_status_values(_feed(spark, folder))


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that match no order of their own file."""
    return quality.orphan_payments(_feed(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with no payment in their own file."""
    return quality.unpaid_orders(_feed(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids used more than once within a file."""
    return quality.duplicate_order_ids(_feed(spark, folder))


def repeated_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Identical records delivered more than once."""
    return quality.repeated_feed_records(_feed(spark, folder))


def duplicate_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch files that repeat an earlier file record for record."""
    return quality.duplicate_batch_files(_feed(spark, folder), _listing(spark, folder))


def payment_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Paired orders and payments whose amounts disagree or are missing."""
    return quality.payment_amount_mismatch(_feed(spark, folder))


def late_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan payments whose order arrived in an earlier file within a week."""
    return quality.late_payments(_feed(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch file: records in, cleaned rows out, unknown statuses and orphans."""
    return quality.batch_reconciliation(_feed(spark, folder))


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per file, record type and applicable field."""
    return quality.feed_field_profile(_feed(spark, folder))


def orders_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer id is missing or unknown to the feed."""
    return quality.orders_unknown_customer(_feed(spark, folder))


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who never placed an order."""
    return quality.inactive_customers(_feed(spark, folder))


def short_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Short customer ids shared by several raw ids."""
    return quality.short_id_collisions(_feed(spark, folder))


def ingest_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch file: late, future-dated and maximum order lag."""
    return quality.ingest_lag_profile(_feed(spark, folder))


def skipped_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw batch files no cleaning run ever picked."""
    runs = quality.staged_run_times(_staged(spark, folder).select("path"))
    return quality.skipped_raw_files(_listing(spark, folder), runs)


def backfill_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and publish the raw files that every cleaning run passed over, each once; returns the cleaned rows of all
    files published so. Every input folder has a record of its own, so running the job again publishes nothing anew."""
    listing, runs = _listing(spark, folder), quality.staged_run_times(_staged(spark, folder).select("path"))
    files = quality.files_to_backfill(quality.skipped_raw_files(listing, runs), listing, runs, duplicate_batch_files(spark, folder))
    source = hashlib.md5(folder.rstrip("/").encode()).hexdigest()
    return maintenance.backfill_files(files, _all_records(spark, folder), kept_folder(spark, f"backfill/{source}"))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Order records priced far from their product's median price."""
    return quality.amount_outliers(_feed(spark, folder))


def product_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Price spread per product id."""
    return quality.product_price_stats(_feed(spark, folder))


# ---- customers and reports ----------------------------------------------------------

def customer_current(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all customer records into a new customer dimension, where the newest record of each
    customer id wins; returns the dimension."""
    root = work_folder(spark, "customer_dimension")
    maintenance.merge_customer_dimension(_feed(spark, folder), _listing(spark, folder), root)
    return maintenance.read_customer_dimension(spark, root)


def merge_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a customer dimension in several runs, as its files landed; returns the
    dimension after the last run."""
    feed_records, listing, root = _feed(spark, folder), _listing(spark, folder), work_folder(spark, "customer_dimension")
    for arrived in maintenance.arrival_runs(feed_records, listing):
        maintenance.merge_customer_dimension(arrived, listing, root)
    return maintenance.read_customer_dimension(spark, root)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer attribute versions with validity intervals."""
    return customers.customer_history(_feed(spark, folder), _listing(spark, folder))


def merge_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a customer history in several runs, as its files landed; returns the
    history after the last run."""
    feed_records, listing, root = _feed(spark, folder), _listing(spark, folder), work_folder(spark, "customer_history")
    for arrived in maintenance.arrival_runs(feed_records, listing):
        maintenance.merge_customer_history(arrived, listing, root)
    return maintenance.read_customer_history(spark, root)


def build_order_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write order facts with their customer and product dimensions; returns the facts."""
    return maintenance.write_order_star(_feed(spark, folder), _listing(spark, folder), work_folder(spark, "order_star"))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked through shared email addresses."""
    checkpoint_root(spark)
    return customers.identity_clusters(_feed(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw customer id: valid orders, units, revenue, first and last order."""
    return customers.customer_order_summary(_feed(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 customers with the highest revenue."""
    return customers.top_customers(customers.customer_order_summary(_feed(spark, folder)), 100)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    checkpoint_root(spark)
    return customers.rfm_scores(customers.customer_order_summary(_feed(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention of ordering customers."""
    return customers.cohort_retention(_feed(spark, folder))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the share of buyers who bought in an earlier month."""
    return customers.repeat_purchase_rate(_feed(spark, folder))


def customer_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders with sequence number and running revenue."""
    return customers.customer_running_spend(_feed(spark, folder))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between consecutive orders of a customer."""
    return customers.customer_order_gaps(_feed(spark, folder))


def new_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen customers per day with a running total."""
    return customers.new_customers_daily(_feed(spark, folder))


def category_brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and units per category and brand."""
    return reports.category_brand_revenue(_feed(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Five best-selling products by revenue per category."""
    return reports.top_products_per_category(_feed(spark, folder), 5)


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer country via the current customer dimension."""
    feed = _feed(spark, folder)
    return reports.country_revenue(feed, customers.customer_current(feed, _listing(spark, folder)))


def payment_type_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Payment outcomes per payment type."""
    return reports.payment_type_outcomes(_feed(spark, folder))


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Order size and revenue per discount level."""
    return reports.discount_effect(_feed(spark, folder))


def hourly_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders and revenue per weekday and hour."""
    return reports.hourly_order_profile(_feed(spark, folder))


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ordering customers per day."""
    return reports.approx_daily_distinct_customers(_feed(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount quantiles per category."""
    return reports.approx_amount_quantiles(_feed(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most ordered product ids."""
    return reports.approx_top_products(_feed(spark, folder), 20)


# ---- files and feed ---------------------------------------------------------

def conform_unified_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the unified 25-field feed from the customer and orders tables, write it as JSON
    Lines and return its records."""
    records = feed.unified_feed(read_table(spark, folder, "customer"), read_table(spark, folder, "orders"))
    records.select(render_json_line(FEED_COLUMNS)).write.text(work_folder(spark, "unified_feed"))
    return records


def export_feed_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archived records back as unified JSON Lines, one file for each source file at its
    path below a new folder; returns the lines."""
    lines = sinks.feed_json_lines(_feed(spark, folder))
    sinks.write_feed_files(lines, _listing(spark, folder), work_folder(spark, "feed_export"))
    return lines


def quoted_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived file, the published CSV text of its cleaned rows."""
    records = _feed(spark, folder)
    clean = cleaning.clean_orders(records, by=["file_id"])
    return sinks.csv_text_lines(clean, files=records.select("file_id").distinct())


def publish_clean_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each archived file's cleaned rows as a new CSV batch under a stage folder
    below the session's checkpoint root; returns what was written."""
    return sinks.publish_batches(quoted_csv_text(spark, folder), work_folder(spark, "stage"))


# ---- models --------------------------------------------------------------------------

def scored_payments_table(spark: SparkSession, folder: str) -> DataFrame:
    """Train a payment failure model on archived payments, save it under a new version, score the
    labelled payments of the recent landing files and add the scores to a score table; returns
    the table, with the version of the model that gave each score."""
    version, root = uuid.uuid4().hex, work_folder(spark, "scored_payments")
    model = models.train_failure_model(models.labelled_payments(_feed(spark, folder)))
    model.save(f"{root}/models/{version}")
    landing_records = landing.readable_records(_parsed_lines(spark, folder))
    scored = models.score_payments(model, models.labelled_payments(landing_records))
    versioned.append_rows(scored.select(F.lit(version).alias("model_version"), "*"), f"{root}/scores", version)
    return spark.read.parquet(f"{root}/scores").drop("run_id", "written_at")


def payment_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probabilities of the recent landing payments, by a model trained on archived ones."""
    return scored_payments_table(spark, folder).drop("model_version")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """K-means behaviour segments from recency, frequency and monetary value."""
    return models.segment_customers(customers.customer_order_summary(_feed(spark, folder)))


def daily_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders per category forecast for the week after the data ends."""
    return models.forecast_daily_orders(_feed(spark, folder))
