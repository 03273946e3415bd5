"""Near-duplicate lines across documents, by MinHash.

1. Every line is cut into runs of characters. For each of several hash functions the smallest value over
   a line's runs is its signature. Of long lines, one run in ``SAMPLED`` takes part, chosen by its own hash, so
   that similar lines choose alike.
2. Signature values are joined into bands. Lines that share a band are candidates.
3. Candidates are confirmed by the exact share of common runs.
4. Confirmed lines form groups, over chains of any length. The first line of each group stays.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import label_by_bands
from orderlake.llm.sieve import sift
from orderlake.llm.skew import look_up
from orderlake.llm.texts import constants, free_name
from orderlake.plans.tables import checkpoint_root

#: Characters in a run.
RUN = 5
#: Two lines are linked if 100 * shared runs >= LIMIT * runs of both.
LIMIT = 80
#: Unrelated lines share some short runs, so a band needs several values to tell them apart. Bands share values.
VALUES, BANDS, ROWS = 40, 20, 6
SAMPLED = 4
#: Lines with fewer runs than the second number are signed by all of them, those with more than the first by a sample.
#: Linked lines differ in length by a fifth at most, so they always have one kind of signature in common.
SHORT, LONG = 64, 82


def runs(line: Column) -> Column:
    """The runs of characters that start at each place of a line. A shorter line is one run."""
    return F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{RUN}}}|^.{{1,{RUN - 1}}}\z))."), F.lit(1))


def document_lines(docs: DataFrame) -> DataFrame:
    """row, doc_id, line_no, line_id and line of every line that isn't blank. ``row`` stands for doc_id and text."""
    lines = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))


def line_bands(lines: DataFrame) -> DataFrame:
    """node (line_id) and band of every distinct line."""
    # Lines of middle length have all their runs listed twice: once for each kind of signature.
    count = F.greatest(F.octet_length("units") / 2 - RUN + 1, F.lit(1)).cast("int")
    twice = F.when((count > SHORT) & (count < LONG), count * 2).otherwise(count)
    units = lines.select("line_id", F.encode("line", "UTF-16BE").alias("units"))
    placed = units.select("line_id", "units", F.explode(F.sequence(F.lit(0), twice - 1)).alias("place"))
    sampled = (count >= LONG) | (F.col("place") >= count)
    hashed = placed.select("line_id", sampled.alias("sampled"), F.hash(F.substring("units", F.col("place") % count * 2 + 1, F.lit(2 * RUN))).alias("h"))
    hashed = hashed.where(~F.col("sampled") | (F.pmod("h", F.lit(SAMPLED)) == 0))
    masks = (constants(VALUES, 5) >> 33).astype(int).tolist()
    least = [F.min(F.col("h").bitwiseXOR(F.lit(m))).alias(f"m{i}") for i, m in enumerate(masks)]
    signatures = hashed.groupBy("line_id", "sampled").agg(*least)
    chosen = np.random.default_rng(5)
    bands = [F.xxhash64(F.lit(k), "sampled", *(f"m{i}" for i in chosen.choice(VALUES, ROWS, replace=False))) for k in range(BANDS)]
    return signatures.select(F.col("line_id").alias("node"), F.explode(F.array(*bands)).alias("band"))


def measured_lines(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """line_id, line and its number of different runs (n), once for each line that is among the nodes."""
    # Most lines resemble no other one, so they aren't exchanged.
    near = sift(lines.select("line_id", "line"), "line_id", nodes)
    known = near.join(nodes, F.col("line_id") == F.col("node")).dropDuplicates(["line_id"])
    return known.select("line_id", "line", F.size(F.array_distinct(runs(F.col("line")))).alias("n"))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of line_ids whose exact share of common runs is large enough.

    The lines themselves travel, and their runs are formed pair by pair: runs take many times a line's space.
    Pairs whose numbers of runs differ too much are never cut into runs.
    """
    both = pairs.join(texts.toDF("a", "line_a", "n_a"), "a").join(texts.toDF("b", "line_b", "n_b"), "b")
    possible = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * LIMIT
    shared = F.size(F.array_intersect(runs(F.col("line_a")), runs(F.col("line_b"))))
    return both.where(possible & ((100 + LIMIT) * shared >= LIMIT * (F.col("n_a") + F.col("n_b")))).select("a", "b")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """row and removed (line numbers from 0) of every document with lines that equal or resemble an earlier one.

    Earlier means a smaller doc_id, then a smaller line number. Null ids come last.
    """
    checkpoint_root(docs.sparkSession)
    lines = document_lines(docs)
    found = lines.select("row", "doc_id", "line_no", "line_id").checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("doc"), F.col("row").alias("row"), F.col("line_no").alias("line_no"))
    distinct = found.groupBy("line_id").agg(F.min(place).alias("first"), F.count("*").alias("n")).checkpoint()

    def prepare(near: DataFrame) -> Callable[[DataFrame], DataFrame]:
        texts = measured_lines(lines, near).checkpoint()
        return lambda pairs: confirmed(pairs, texts)

    groups = label_by_bands(line_bands(lines), prepare)
    labelled = distinct.join(groups, F.col("line_id") == F.col("node"), "left").withColumn("label", F.coalesce("component", "line_id"))
    kept = labelled.groupBy("label").agg(F.min("first").alias("kept"), F.sum("n").alias("total"))
    repeated = labelled.join(kept.where("total > 1"), "label").select("line_id", "n", "kept")
    known = look_up(found, repeated, "line_id", "n", "row")
    removed = known.where((F.col("row") != F.col("kept.row")) | (F.col("line_no") != F.col("kept.line_no")))
    return removed.groupBy("row").agg(F.collect_set("line_no").alias("removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their columns, each text without the lines that equal or resemble an earlier line.

    Blank lines stay. Null and empty texts stay as they are; a document of repeated lines alone becomes
    empty. Rows with the same doc_id and text are one document and stay alike. n_removed_lines is added, or
    takes the place of a column of that name.
    """
    row, removed_row, removed = (free_name(docs, n) for n in ("row", "removed_row", "removed"))
    kept = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.when(~F.array_contains(removed, i), x)), lambda x: x.isNotNull())
    found = repeated_lines(docs.select("doc_id", "text")).toDF(removed_row, removed)
    joined = docs.withColumn(row, F.xxhash64("doc_id", "text")).join(found, F.col(row) == F.col(removed_row), "left")
    text = F.when(F.col(removed).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({"text": text, "n_removed_lines": F.coalesce(F.size(removed), F.lit(0))}).select(*(c for c in docs.columns if c != "n_removed_lines"), "n_removed_lines")
