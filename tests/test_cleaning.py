"""The cleaning rules on small hand-built feeds, odd values included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlake.functions.columns import PRODUCT_NAMES, assign_product, repair_amount, short_customer_id
from orderlake.operators.cleaning import clean_orders, order_records


def _order(line, **kw):
    base = {"file_id": 1, "line_no": line, "record_type": "order", "order_id": f"O{line}",
            "customer_id": "C1", "order_date": "2026-03-05 10:00:00", "quantity": 1,
            "price": 10.0, "discount_pct": 0, "order_amount": 10.0}
    base.update(kw)
    return base


def _payment(line, order_id, status="SUCCESS", file_id=1):
    return {"file_id": file_id, "line_no": line, "record_type": "payment", "order_id": order_id,
            "payment_id": f"P{line}", "status": status, "amount": 10.0}


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_valid_orders_and_drop_reasons(make_feed):
    feed = make_feed([
        _order(1),
        _order(2, order_id=None),
        _order(3, quantity=0),
        _order(4, order_amount=None, price=None),
        _order(5, order_amount=-3.0, price=2.0, quantity=2, discount_pct=None),
        _order(6, order_amount=float("nan")),
        _order(7, order_amount=0.0, price=-1.0),
        _order(8, record_type="Order"),
    ])
    recs = order_records(feed, keep=["line_no"])
    got = {r["line_no"]: (r["drop_reason"], r["amount"]) for r in recs.collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}  # 'Order' is not an order record
    assert got[1] == (None, 10.0)
    assert got[2][0] == "null_id"
    assert got[3][0] == "bad_quantity"
    assert got[4][0] == "bad_amount"  # nothing to recompute from
    assert got[5] == (None, 4.0)  # recomputed, null discount read as 0
    assert got[6][0] is None and math.isnan(got[6][1])  # NaN is kept
    assert got[7] == ("bad_amount", -1.0)


def test_payments_pair_on_untrimmed_id_within_file(make_feed):
    feed = make_feed([
        _order(1, order_id="  A1 "),
        _payment(2, "A1", "Success"),
        _payment(3, "A1", None),
        _order(4, order_id="B1"),
        _payment(5, " B1", "failed"),  # padded payment id never matches
        _order(6, order_id="C1\t"),
        _payment(7, "C1\t", "FAILED"),  # tabs are not trimmed, so this pairs
        _payment(8, "A1", "success", file_id=2),  # another file: no pairing
    ])
    out = clean_orders(feed, by=["file_id"])
    assert _rows(out, "order_id", "payment_status") == [
        ("A1", "success"), ("A1", "unknown"), ("B1", "unknown"), ("C1\t", "failed")
    ]


def test_duplicate_ids_fan_out(make_feed):
    feed = make_feed([_order(1, order_id="D"), _order(2, order_id="D"),
                      _payment(3, "D", "a"), _payment(4, "D", "b")])
    assert clean_orders(feed).count() == 4


def test_short_id_and_product_are_hash_buckets(spark):
    df = spark.createDataFrame([("abc",), (None,)], "c string")
    got = df.select(
        short_customer_id("c").alias("s"), assign_product("c").alias("p"),
        F.abs(F.xxhash64("c") % 1000000).alias("b"), F.abs(F.xxhash64("c") % 12).alias("k"),
    ).collect()
    for r in got:
        assert r["s"] == "CUST-" + str(r["b"]).zfill(6)
        assert r["p"] == PRODUCT_NAMES[r["k"]]
    assert got[1]["s"] == "CUST-000042"  # a null id hashes to the seed


def test_rounding_is_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(2.675, None, None, None), (None, 1.005, 1, 0.0), (-1.0, 0.125, 2, None)],
                               "a double, p double, q int, d double")
    got = [r[0] for r in df.select(repair_amount(F.col("a"), F.col("p"), F.col("q"), F.col("d"))).collect()]
    assert got == [2.68, 1.01, 0.25]


def test_order_date_text_and_bad_dates(make_feed):
    feed = make_feed([_order(1), _order(2, order_date="2026-03-05"), _order(3, order_date="junk")])
    out = clean_orders(feed)
    assert _rows(out, "order_id", "order_date") == [("O1", "2026-03-05"), ("O2", None), ("O3", None)]
