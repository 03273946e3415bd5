"""Groups of nodes that share bands."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.llm.components import label_by_bands


def test_few_turns_when_members_of_a_large_group_seldom_link(spark):
    """Each of the last 100 nodes is linked with one in 40 others, so every turn finds a few links more."""
    members = spark.range(1, 401).select(F.col("id").alias("node"), F.lit(1).cast("long").alias("band"))
    turns = []

    def prepare(near):
        def confirm(pairs):
            turns.append(pairs)
            return pairs.where((F.col("b") <= 300) | (F.pmod(F.xxhash64("a", "b"), F.lit(40)) == 0))

        return confirm

    found = label_by_bands(members, prepare).collect()
    assert sorted(map(tuple, found)) == [(node, 1) for node in range(1, 401)]
    assert len(turns) <= 3
