"""The record archive, the order ledger and tokens, on small rows with worked answers."""

from __future__ import annotations

import hashlib
import hmac

from orderlake.operators import privacy

ORDER = {"record_type": "order", "ingest_ts": "2026-01-01 10:00:00", "order_id": " O1 ", "order_date": "2026-01-01 09:00:00",
         "customer_id": "C1", "product_id": "P1", "quantity": 2, "price": 5.0, "order_amount": 10.0}
PAYMENT = {"record_type": "payment", "ingest_ts": "2026-01-01 10:00:00", "order_id": "O1",
           "payment_date": "2026-01-01 09:00:00", "payment_id": "A", "status": " Failed", "amount": 10.0}


def test_tokens_are_keyed_digests_that_still_join(make_feed):
    feed = make_feed([
        {"file_id": 1, "line_no": 1, "customer_id": "C1", "email": " Ann@Example.com", "name": "Ann", "city": "Ulm"},
        {"file_id": 1, "line_no": 2, "customer_id": "C1", "email": "ann@example.com"},
        {"file_id": 1, "line_no": 3},
    ])
    out = privacy.pseudonymize(feed, "s1")
    assert not {"name", "city", "email", "customer_id"} & set(out.columns)
    a, b, c = out.orderBy("line_no").collect()
    assert a["customer_token"] == b["customer_token"] and a["email_token"] == b["email_token"]
    assert c["customer_token"] is None and c["email_token"] is None
    assert a["customer_token"] == hmac.new(hashlib.sha256(b"customer:s1").digest(), b"C1", "sha256").hexdigest()
    assert a["customer_token"] != privacy.pseudonymize(feed, "s2").orderBy("line_no").first()["customer_token"]
