"""Files that jobs write: batches, feed exports, the warehouse table and the end-to-end run. All records are made up."""

from __future__ import annotations

import json
import os

import pytest

from orderlake.operators import feed as unified
from orderlake.operators import warehouse
from orderlake.plans import jobs

ORDER = {"record_type": "order", "ingest_ts": "2026-01-01 10:00:00", "order_id": " O1", "order_date": "2026-01-01 09:10:00",
         "customer_id": "C1", "quantity": 2, "unit_price": 5.0, "order_amount": 10.0}
PAYMENT = {"record_type": "payment", "order_id": "O1", "status": "SUCCESS", "amount": 10.0}


def files_below(root: str) -> dict[str, list[str]]:
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if not name.endswith(".crc"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    found[os.path.relpath(os.path.join(folder, name), root)] = f.read().splitlines()
    return found


def test_loading_twice_leaves_one_load(spark, odd_dir):
    first = sorted(map(str, jobs.load_staged_orders(spark, odd_dir).collect()))
    assert first and sorted(map(str, jobs.load_staged_orders(spark, odd_dir).collect())) == first


def test_a_lost_row_shows_in_the_validation(spark, odd_dir):
    staged, table = spark.read.parquet(f"{odd_dir}/staged_lines.parquet"), jobs.load_staged_orders(spark, odd_dir)
    right = warehouse.validate_load(staged, table).first()
    assert right.schema_ok and right.staged_rows == right.loaded_rows + right.rejected_rows
    assert warehouse.validate_load(staged, table.limit(right.loaded_rows - 1)).first().loaded_rows == right.loaded_rows - 1


def test_unified_feed_of_one_order(spark):
    customers = spark.createDataFrame([(1, "Ann", 3, "BUILDING")], "c_custkey long, c_name string, c_nationkey int, c_mktsegment string")
    orders = spark.sql("SELECT 7L o_orderkey, 1L o_custkey, 28.5D o_totalprice, DATE '2026-01-02' o_orderdate, '1-URGENT' o_orderpriority, 'O' o_orderstatus")
    customer, order, payment = (r.asDict() for r in unified.unified_feed(customers, orders, "2026-03-01 00:00:00").collect())
    kept = lambda row: {k: v for k, v in row.items() if v is not None and k not in ("record_type", "ingest_ts")}
    assert kept(customer) == {"customer_id": "1", "name": "Ann", "email": "c1@example.com", "country": "03", "city": "BUILDING", "created_at": "2026-03-01 00:00:00"}
    assert kept(order) == {
        "customer_id": "1", "order_id": "ORD-100007", "order_date": "2026-01-02 00:00:00", "product_id": "P-1007", "product": "1-URGENT", "category": "1-URGENT",
        "brand": "O", "quantity": 3, "unit_price": 10.0, "price": 10.0, "discount_pct": 5, "order_amount": 28.5, "currency": "USD",
    }
    status = payment.pop("status")
    assert status in unified.PAYMENT_STATUSES
    assert kept(payment) == {"order_id": "ORD-100007", "currency": "USD", "payment_id": "PAY-100007", "payment_type": "cod", "amount": 28.5, "payment_date": "2026-01-02 00:00:00"}
    assert [r["record_type"] for r in (customer, order, payment)] == ["customer", "order", "payment"]
