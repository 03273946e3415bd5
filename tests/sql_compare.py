"""Run a reference SQL text with DuckDB over a folder of Parquet tables and compare its
rows with a Spark DataFrame's, as unordered multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import xxhash
from duckdb.sqltypes import BIGINT, VARCHAR

TABLES = ("feed_records", "feed_files", "feed_lines", "staged_lines", "loaded_orders", "registered_columns",
          "customer", "orders")


def spark_xxhash64(s: str | None) -> int:
    """Spark's ``xxhash64`` of one text value: XXH64 of its UTF-8 bytes with seed 42, as a
    signed 64-bit number; null hashes to the seed."""
    if s is None:
        return 42
    h = xxhash.xxh64_intdigest(s.encode("utf-8"), seed=42)
    return h - 2**64 if h >= 2**63 else h


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.create_function("xxhash64", spark_xxhash64, [VARCHAR], BIGINT, null_handling="special")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((1, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((2, f"{round(v, 4):+030.4f}"))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff_rows(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the multisets agree."""
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in sql_rows), key=_sort_key)
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)} vs sql {len(right)}"]
    out = []
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            out.append(f"spark {a} != sql {b}")
            if len(out) >= limit:
                break
    return out
