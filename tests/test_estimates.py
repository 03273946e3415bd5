"""Sketch-based reports and the payment failure model meet their stated accuracy on the
sf0.01 tables, against exact answers computed with DuckDB from the same files."""

from __future__ import annotations

import math

from orderlake.operators.cleaning import VALID_ORDERS_SQL
from orderlake.plans import jobs
from sql_compare import run_sql


def test_daily_distinct_customers_within_five_percent(spark, sf_medium):
    est = {r["day"]: r["customers_est"] for r in jobs.approx_daily_distinct_customers(spark, sf_medium).collect()}
    _, exact = run_sql(sf_medium, f"""
        SELECT CAST(order_time AS DATE), count(DISTINCT customer_id) FROM ({VALID_ORDERS_SQL}) v
        WHERE customer_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1""")
    assert set(est) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n, (day, est[day], n)


def test_amount_quantiles_within_rank_window(spark, sf_medium):
    got = {r["category"]: r for r in jobs.approx_amount_quantiles(spark, sf_medium).collect()}
    _, rows = run_sql(sf_medium, f"""
        SELECT category, list(amount ORDER BY amount) FROM ({VALID_ORDERS_SQL}) v
        WHERE NOT isnan(amount) GROUP BY category""")
    assert set(got) == {c for c, _ in rows}
    for category, amounts in rows:
        n = len(amounts)
        assert got[category]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[category][col]
            target = math.ceil(q * n)
            lowest = sum(a < v for a in amounts) + 1
            highest = sum(a <= v for a in amounts)
            assert highest >= lowest, (category, col, v)  # v is one of the amounts
            assert lowest <= target + 0.01 * n and highest >= target - 0.01 * n, (category, col, v)


def test_failure_model_ranks_failures_higher(spark, sf_medium):
    scored = jobs.payment_failure_model(spark, sf_medium)
    assert scored.columns == ["file_id", "line_no", "label", "p_failed"]
    rows = [(r["label"], r["p_failed"]) for r in scored.collect()]
    assert rows and all(0.0 <= p <= 1.0 for _, p in rows)
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) >= 0.55
