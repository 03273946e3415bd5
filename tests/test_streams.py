"""Streams over record files that arrive in two runs with a restart between them, the second file 60 days late."""

from __future__ import annotations

import os

import pytest
from orderlake.streaming import feed_streams, sinks

CUSTOMER = {"record_type": "customer", "ingest_ts": "2026-01-01 10:00:30", "customer_id": "C1", "name": "Ann"}
ORDER = {"record_type": "order", "ingest_ts": "2026-01-01 10:00:00", "order_id": "O1", "order_date": "2026-01-01 09:10:00",
         "customer_id": "C1", "quantity": 1, "order_amount": 10.0}
PAYMENT = {"record_type": "payment", "ingest_ts": "2026-01-02 10:00:00", "order_id": " O1", "amount": 10.0}
NEWER = {**ORDER, "ingest_ts": "2026-03-01 10:00:00", "order_id": "O2", "order_date": "2026-03-01 09:00:00"}


@pytest.fixture()
def run_twice(spark, make_feed, scratch_dir):
    """Run a stream over the first file, stop it, then go on with the same checkpoint after a second file came."""
    files = [[CUSTOMER, ORDER, ORDER, NEWER], [ORDER, PAYMENT, {**CUSTOMER, "name": None}]]
    listing = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "file_id bigint, path string, modified_at bigint")
    sink, drop = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "drop")

    def run(**how):
        for file_id, rows in enumerate(files, 1):
            make_feed([{"file_id": file_id, "line_no": i, **r} for i, r in enumerate(rows, 1)]).coalesce(1).write.mode("append").parquet(drop)
            sinks.run(sinks.start(feed_streams.read_record_stream(spark, drop), sink, os.path.join(scratch_dir, "ckpt"), **how))

    return run, listing, sink


def test_counts_and_revenue_add_up(spark, run_twice):
    run, _, sink = run_twice
    run(transform=lambda batch, _: feed_streams.record_counts_per_minute(batch))
    got = {(str(r["window_start"]), r["record_type"]): r["records"] for r in sinks.read_sums(spark, sink, ["window_start", "record_type"]).collect()}
    assert sorted(got.values()) == [1, 1, 2, 3] and sum(n for (_, kind), n in got.items() if kind == "order") == 4


def test_revenue_counts_late_files(spark, run_twice):
    run, _, sink = run_twice
    run(transform=lambda batch, _: feed_streams.hourly_revenue(batch))
    assert sorted((r["orders"], r["revenue"]) for r in sinks.read_sums(spark, sink, ["window_start"]).collect()) == [(1, 10.0), (3, 30.0)]


def test_records_are_kept_at_their_first_arrival(spark, run_twice):
    run, listing, sink = run_twice
    run(handler=feed_streams.keep_first_arrivals(listing, sink))
    got = sorted((r["file_id"], r["line_no"]) for r in sinks.read_batches(spark, sink).collect())
    assert got == [(1, 1), (1, 2), (1, 4), (2, 2), (2, 3)]


def test_payments_meet_orders_of_earlier_batches(spark, run_twice, scratch_dir):
    run, _, sink = run_twice
    run(handler=feed_streams.match_arriving_payments(sink, os.path.join(scratch_dir, "arrivals")))
    got = sorted((r["order_file_id"], r["order_line_no"], r["payment_file_id"], r["payment_line_no"], r["lag_seconds"])
                 for r in sinks.read_batches(spark, sink).collect())
    assert got == [(1, 2, 2, 2, 86400), (1, 3, 2, 2, 86400), (2, 1, 2, 2, 86400)]
