"""Edge cases of JSON Lines and CSV text. All lines are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F
from orderlake.functions.json_text import parse_json_fields
from orderlake.sources.landing import original_path, reveal_hidden_files


def test_only_one_json_object_is_accepted(spark):
    lines = {
        '{"quantity": 1.50}': (False, "1.50"),
        '{"quantity": NaN}  ': (False, "NaN"),
        '{"a": 1}{"quantity": 2}': (True, None),
        '{"quantity": 2} junk}': (True, None),
        '{"quantity": 2}, {"quantity": 3}': (True, None),
        "{'quantity': 2}": (True, None),
        '{"quantity": 2': (True, None),
        "[1]": (True, None),
        "17": (True, None),
        '{"meta": {"quantity": 3}, "quantity": "5"}': (False, "5"),
        '{"meta": [{"quantity": 3}], "quantity": 1.50}': (False, "1.50"),
        '{"note": "a { b", "quantity": 7}': (False, "7"),
        '{"meta": {"quantity": 3}}': (False, None),
        '{"a":{"quantity":8,"b":[[[[[[[[1]]]]]]]]},"quantity":"6"}': (False, "6"),
        '{"note": ": 5, x", "other": "\\": 7", "quantity": 1e5}': (False, "1e5"),
        '{"quantity": tRue}': (True, None),
        '{"quantity": 007}': (True, None),
        '{"quantity": true, "x": "' + "long \\u00e9 value " * 20000 + '"}': (False, "true"),
        '{"quantity": null}': (False, None),
        "{}": (False, None),
    }
    fields = parse_json_fields(F.col("line"), ["quantity"])
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", fields.isNull(), fields["quantity"]).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == lines


def test_hidden_files_are_copied_once_and_traced_back(spark, tmp_path):
    root, folder = tmp_path / "raw", tmp_path / "seen"
    (root / "day").mkdir(parents=True)
    for name in ("_a.jsonl", "b.jsonl", "_SUCCESS"):
        (root / "day" / name).write_text("{}\n")
    assert [reveal_hidden_files(spark, str(root), str(folder)) for _ in range(2)] == [1, 1]
    files = spark.read.option("recursiveFileLookup", "true").text(str(folder)).select(F.col("_metadata.file_path").alias("p"))
    paths = files.select(original_path(F.col("p"), str(root), str(folder))).collect()
    assert [r[0] for r in paths] == [f"file:{root}/day/_a.jsonl"]
