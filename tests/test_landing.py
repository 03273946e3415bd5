"""Choosing the newest raw file, parsing JSON Lines text and the quoted CSV rendering, on
small hand-written inputs with malformed lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from orderlake.sources import landing


def test_latest_raw_file_picks_newest_jsonl(spark):
    t = dt.datetime(2026, 3, 1)
    listing = spark.createDataFrame([
        (1, "raw/a.jsonl", t, 10),
        (2, "raw/deep/b.jsonl", t + dt.timedelta(hours=1), 10),
        (3, "raw/c.json", t + dt.timedelta(hours=2), 10),  # not a .jsonl object
        (4, "raw/_d.jsonl", t + dt.timedelta(hours=1), 0),  # same time, smaller path wins
    ], "file_id long, path string, modified_at timestamp, size_bytes long")
    got = [r["path"] for r in landing.latest_raw_file(listing).collect()]
    assert got == ["raw/_d.jsonl"]
    assert landing.latest_raw_file(listing.filter(F.col("file_id") == 3)).count() == 0


def test_parse_and_quarantine_lines(spark):
    lines = spark.createDataFrame([
        (1, '{"record_type":"order","order_id":"O1","quantity":2,"price":1.5,"order_amount":NaN}'),
        (2, "not json"),
        (3, '{"record_type":"refund","order_id":"R1"}'),
        (4, "   "),
        (5, '﻿{"record_type":"customer","customer_id":"C1","name":"A \\"B\\""}'),
        (6, '[1, 2]'),
    ], "line_no long, line string")
    parsed = {r["line_no"]: r for r in landing.parse_lines(lines).collect()}
    assert set(parsed) == {1, 2, 3, 5, 6}  # blank lines give no row
    assert parsed[1]["malformed"] is False and parsed[1]["quantity"] == "2"
    assert parsed[1]["order_amount"].lower() == "nan"
    assert parsed[2]["malformed"] is True and parsed[2]["record_type"] is None
    assert parsed[5]["name"] == 'A "B"'
    assert parsed[6]["malformed"] is True
    reasons = {r["line_no"]: r["reason"] for r in landing.quarantine_lines(lines).collect()}
    assert reasons == {2: "malformed", 3: "unknown_record_type", 6: "malformed"}
    assert sorted(r["line_no"] for r in landing.passed_lines(lines).collect()) == [1, 5]


def test_paths_of_all_files_below_a_folder(spark, tmp_path):
    names = {"a.txt", "_hidden", "b c/d,e.txt", "b c/back\\slash", "${user.name}/deep/er/%20.txt"}
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    start, found = landing.file_paths(spark, str(tmp_path))
    assert start == f"file:{tmp_path}" and sorted(found) == sorted(names)
    assert landing.file_paths(spark, str(tmp_path / "none"))[1] == []
