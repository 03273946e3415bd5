"""Customer sequencing and dimensions on small hand-built feeds, checked against a plain
Python computation."""

from __future__ import annotations

import datetime as dt
import math

from orderlake.operators.customers import customer_current, sequenced_orders


def _orders(n_hot: int = 40):
    rows = []
    base = dt.datetime(2026, 3, 1, 10, 0, 0)
    for i in range(n_hot):
        # one busy customer, several orders per minute and some equal times
        t = base + dt.timedelta(seconds=20 * (i // 2))
        rows.append({"file_id": 1 + i % 3, "line_no": i, "record_type": "order", "order_id": f"H{i}",
                     "customer_id": "HOT", "order_date": t.strftime("%Y-%m-%d %H:%M:%S"), "quantity": 1,
                     "price": 1.0, "order_amount": float("nan") if i == 7 else float(i + 1)})
    rows.append({"file_id": 2, "line_no": 500, "record_type": "order", "order_id": "Q1", "customer_id": "Q",
                 "order_date": "2026-03-02 00:00:00", "quantity": 2, "price": 1.0, "order_amount": 5.0})
    rows.append({"file_id": 2, "line_no": 501, "record_type": "order", "order_id": "Q2", "customer_id": "Q",
                 "order_date": "bad", "quantity": 2, "price": 1.0, "order_amount": 5.0})
    return rows


def test_bucketed_sequence_matches_plain_running_sum(make_feed):
    rows = _orders()
    got = {(r["file_id"], r["line_no"]): r for r in sequenced_orders(make_feed(rows), bucket_seconds=60).collect()}
    dated = [r for r in rows if r["order_date"] != "bad"]
    by_customer: dict[str, list[dict]] = {}
    for r in sorted(dated, key=lambda r: (r["order_date"], r["file_id"], r["line_no"])):
        by_customer.setdefault(r["customer_id"], []).append(r)
    assert len(got) == len(dated)
    for orders in by_customer.values():
        running, prev = 0.0, None
        for seq, r in enumerate(orders, start=1):
            a = r["order_amount"]
            running += 0.0 if math.isnan(a) else a
            g = got[(r["file_id"], r["line_no"])]
            assert g["seq"] == seq
            assert math.isclose(g["running_revenue"], running, rel_tol=1e-12)
            t = dt.datetime.strptime(r["order_date"], "%Y-%m-%d %H:%M:%S")
            assert g["prev_time"] == prev
            prev = t


def test_customer_current_newest_record_wins(spark, make_feed):
    feed = make_feed([
        {"file_id": 1, "line_no": 1, "record_type": "customer", "customer_id": "C", "name": "old",
         "ingest_ts": "2026-03-01 00:00:00"},
        {"file_id": 2, "line_no": 1, "record_type": "customer", "customer_id": "C", "name": None,
         "ingest_ts": "2026-03-02 00:00:00"},
        {"file_id": 1, "line_no": 2, "record_type": "customer", "customer_id": "D", "name": "d",
         "ingest_ts": "2026-03-01 00:00:00"},
    ])
    listing = spark.createDataFrame(
        [(1, "a.jsonl", dt.datetime(2026, 3, 1), 1), (2, "b.jsonl", dt.datetime(2026, 3, 2), 1)],
        "file_id long, path string, modified_at timestamp, size_bytes long")
    got = {r["customer_id"]: r for r in customer_current(feed, listing).collect()}
    assert got["C"]["name"] is None and got["C"]["records"] == 2  # a newer null overwrites
    assert got["D"]["name"] == "d"
