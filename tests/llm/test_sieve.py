"""The filter in front of large exchanges."""

from pyspark.sql import functions as F

from orderlake.llm import near_duplicates
from orderlake.llm.sieve import sift


def test_all_wanted_rows_pass_and_few_others(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    passed = {r.id for r in sift(rows, "key", rows.where("id % 20 = 0").select("key")).collect()}
    assert passed >= set(range(0, 20_000, 20))
    assert len(passed) < 1_100


def test_only_texts_of_candidates_are_exchanged_for_comparison(spark):
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.hash("id", F.lit(i)) for i in range(9))).alias("text"))
    nodes = near_duplicates.sketch_documents(docs).where("doc_id < 3")
    sets = near_duplicates.full_sets(docs, nodes)
    assert {r.set_id: len(r.runs) for r in sets.collect()} == {r.set_id: 5 for r in nodes.collect()}
    assert "getbit" in sets._jdf.queryExecution().optimizedPlan().toString()
