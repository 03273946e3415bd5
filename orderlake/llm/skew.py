"""A lookup join that stays balanced when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if more than one in this many rows has it, so there are fewer frequent keys than this.
FREQUENT = 1000


def look_up(rows: DataFrame, facts: DataFrame, key: str, count: str, spread: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row for each ``key`` and its number of rows in ``count``.

    Facts of frequent keys are broadcast: there are fewer than ``FREQUENT`` of them, however many rows there
    are. All others are exchanged by key. Rows with a frequent key take part in that exchange under a key made
    of the column ``spread``, so that no task gets them all. Rows without facts keep nulls.
    """
    facts = facts.checkpoint()
    total = facts.agg(F.sum(count)).first()[0] or 0
    names = [c for c in facts.columns if c != key]
    is_frequent = F.col(count) * FREQUENT > total
    frequent = facts.where(is_frequent).select(F.col(key).alias("_key"), F.struct(*names).alias("_frequent"))
    others = facts.where(~is_frequent).select(F.xxhash64(key).alias("_of"), F.col(key).alias("_key"), F.struct(*names).alias("_other"))
    known = rows.join(F.broadcast(frequent), F.col(key) == F.col("_key"), "left").drop("_key")
    place = F.when(F.col("_frequent").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.lit("spread"), spread))
    found = known.withColumn("_place", place).join(others, (F.col("_place") == F.col("_of")) & (F.col(key) == F.col("_key")), "left")
    fact = F.coalesce("_frequent", "_other")
    return found.select(*rows.columns, *(fact[c].alias(c) for c in names))
