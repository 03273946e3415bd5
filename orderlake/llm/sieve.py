"""A filter that keeps large rows out of an exchange when few of them will find a partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has PAGES * WORDS * 64 bits, about 4 MB, however many keys there are.
PAGES, WORDS = 1 << 14, 32


def sift(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """All ``rows`` whose ``key`` is in the one column of ``wanted``, and maybe some others.

    Every wanted key sets one bit, which its hash chooses. The bits are broadcast, so rows are tested where they are.
    The more keys there are, the more other rows pass; a join has to follow. Make it an inner join: Spark
    moves a semi-join in front of the filter. Null keys may pass or not.
    """
    page, word, bit = (F.pmod(F.shiftright(F.xxhash64(F.col(c)), n), F.lit(size)).cast("int") for c, n, size in ((key, 0, PAGES), (key, 14, WORDS), (key, 19, 64)))
    found = wanted.toDF(key).select(page.alias("_page"), word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    one: Column = F.lit(0).cast("long")
    words = [F.coalesce(F.bit_or(F.when(F.col("_word") == i, F.col("_bit"))), one) for i in range(WORDS)]
    bits = found.groupBy("_page").agg(F.array(*words).alias("_bits"))
    tested = rows.withColumn("_place", page).join(F.broadcast(bits), F.col("_place") == F.col("_page"))
    return tested.where(F.getbit(F.get("_bits", word), bit) == 1).select(*rows.columns)
