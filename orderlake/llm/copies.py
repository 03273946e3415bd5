"""Exact copies of documents, by a 128-bit hash of their content.

1. Texts are grouped by hash and content. So the bytes of texts with equal hashes are compared, and
   different texts never share a group. Copies merge within each task first, so a text that a third
   of all documents have travels once for each task.
2. Every document finds its group by the hash alone. If different texts do share a hash, the first step
   is done anew with another hash, until none do.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.skew import look_up
from orderlake.llm.texts import BLANKS, free_name, map_rows
from orderlake.plans.tables import checkpoint_root


def content_hash(content: bytes, attempt: int) -> bytes:
    """128 bits that stand for a content; each attempt has a hash of its own."""
    return md5(content + b"%d" % attempt if attempt else content).digest()


def normal_text(text: str | None) -> bytes:
    """The text in UTF-8, with each run of white space as one space; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return b" " if data else b""
    return b" " * (data[0] in BLANKS) + b" ".join(words) + b" " * (data[-1] in BLANKS)


def with_copies(
    docs: DataFrame,
    contents: Callable[[pa.RecordBatch], list[bytes]],
    facts: Callable[[pa.RecordBatch], dict[str, list]] = lambda _: {},
    schema: str = "",
    hashed: Callable[[bytes, int], bytes] = content_hash,
) -> DataFrame:
    """doc_id and ``facts`` of every row of ``docs``, with what its group of equal contents has in common.

    That is keep_id (the smallest doc_id, null if all are), group_size and text_sha256 (lowercase hex). ``contents`` and
    ``facts`` read Arrow batches of ``docs``; ``schema`` names and types the facts.
    """
    checkpoint_root(docs.sparkSession)
    attempt = 0
    while True:

        def hashes(batch: pa.RecordBatch, attempt: int = attempt) -> dict:
            found = contents(batch)
            return {"doc_id": batch["doc_id"], "hash": [hashed(c, attempt) for c in found], "content": found}

        texts = map_rows(docs, hashes, "doc_id long, hash binary, content binary")
        groups = texts.groupBy("hash", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        groups = groups.select("hash", "keep_id", "group_size", F.sha2("content", 256).alias("text_sha256")).checkpoint()
        if groups.groupBy("hash").count().where("count > 1").isEmpty():
            break
        attempt += 1
    rows = map_rows(docs, lambda batch: hashes(batch) | facts(batch), ", ".join(filter(None, ["doc_id long, hash binary", schema])))
    return look_up(rows, groups, "hash", "group_size", "doc_id").drop("hash")


def group_copies(docs: DataFrame, hashed: Callable[[bytes, int], bytes] = content_hash) -> DataFrame:
    """The group of equal texts of every document; texts that differ in white space alone are equal.

    Returns for each row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256 of the normal text. The
    smallest doc_id of a group stays. Null texts count as empty. Null ids stay only in groups without another
    id. Rows with the same id and text count one by one in group_size, and all say the same.
    """
    found = with_copies(docs.select("doc_id", "text"), lambda batch: [normal_text(t) for t in batch["text"].to_pylist()], hashed=hashed)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, of equal texts the row with the smallest doc_id alone. Repeated rows count once."""
    row, of = free_name(docs, "row"), free_name(docs, "of_row")
    kept = group_copies(docs).where("kept").select(F.xxhash64("doc_id", "text_sha256").alias(of)).distinct()
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", F.sha2(normal.cast("binary"), 256)))
    return keyed.join(kept, F.col(row) == F.col(of), "left_semi").dropDuplicates([row]).drop(row)
