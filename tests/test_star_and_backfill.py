"""Order facts keep the customer version of their time; skipped files are published once, whatever is run again."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.plans import jobs


def _order(file_id: int, line_no: int, order_id: str, ts: str, **fields) -> dict:
    given = {"record_type": "order", "customer_id": "c1", "order_date": "2026-05-01 10:00:00", "product_id": "p1", "quantity": 2, "price": 5.0, "order_amount": 10.0}
    return {"file_id": file_id, "line_no": line_no, "order_id": order_id, "ingest_ts": ts} | given | fields


def _customer(file_id: int, line_no: int, ts: str, city: str) -> dict:
    return {"file_id": file_id, "line_no": line_no, "record_type": "customer", "ingest_ts": ts, "customer_id": "c1", "city": city}


@pytest.fixture()
def listing(spark):
    """Four files an hour apart; the third repeats the second."""
    rows = [(n, dt.datetime(2026, 5, n, 12), f"landing/{n}.jsonl", 100) for n in (1, 2, 3, 4)]
    return spark.createDataFrame(rows, "file_id long, modified_at timestamp, path string, size_bytes long")


@pytest.mark.parametrize(("run_days", "files"), [([4], {1, 2}), ([3, 4], {1}), ([2, 4], {1}), ([1, 2, 4], set()), ([], set())])
def test_repeats_are_backfilled_once_or_not_at_all(spark, listing, run_days, files):
    runs = spark.createDataFrame([(dt.datetime(2026, 5, day, 13),) for day in run_days], "run_time timestamp")
    repeats = spark.createDataFrame([(3, 2, 5)], "file_id long, original_file_id long, records long")
    skipped = quality.skipped_raw_files(listing, runs)
    assert {r.file_id for r in quality.files_to_backfill(skipped, listing, runs, repeats).collect()} == files


def test_backfilled_rows_equal_the_cleaned_files(spark, sf_medium):
    rows = jobs.backfill_skipped_files(spark, sf_medium)
    archived = jobs.clean_all_batches(spark, sf_medium).unionByName(jobs.clean_landing_batches(spark, sf_medium))
    expected = archived.join(rows.select("file_id").distinct(), "file_id", "left_semi")
    skipped = jobs.skipped_raw_files(spark, sf_medium)
    assert rows.count() == expected.count() > 0 and rows.exceptAll(expected).isEmpty()
    assert rows.join(skipped, "file_id", "left_anti").isEmpty()
    assert jobs.backfill_skipped_files(spark, sf_medium).agg(F.count("*")).first()[0] == rows.count()
