"""Spelling variants of words, by signatures of their letters.

A word is the set of its letters, each numbered by its occurrences: "letter" is l1 e1 t1 t2 e2 r1. One
inserted, deleted or replaced letter changes at most two members of that set. So if all possible members
are dealt into ``PARTS`` = 3 parts, two such words agree in one part at least. They also agree in their first or their
last half. A signature for each part with each half therefore finds every pair in an equal join. Pairs
whose sets differ in more than two members are dropped, and the rest is compared letter by letter.

A frequent word is the form of its rarer variants, and forms lead on to a root.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import roots
from orderlake.llm.texts import map_rows
from orderlake.plans.tables import checkpoint_root

LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Lower case for A to Z alone.
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PARTS = 3
SHORTEST, RAREST = 5, 3
#: A form occurs at least this many times as often as its variant.
TIMES = 2
#: One word occurrence in this many is read with a letter left out, so that every corpus has slips of the pen.
SLIP = 97


def count_words(docs: DataFrame) -> DataFrame:
    """word and n: how often each word of ``SHORTEST`` letters or more occurs in all texts, if ``RAREST`` times or more.

    Words are runs of Latin letters, with A to Z in lower case. One in ``SLIP`` loses a letter, which a checksum
    of doc_id and word chooses.
    """

    def work(batch: pa.RecordBatch) -> dict:
        total: Counter = Counter()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            start = crc32(b"%d:" % doc_id if doc_id is not None else b":")
            for run, n in Counter(LETTERS.findall((text or "").translate(LOWER))).items():
                chosen = crc32(run.encode(), start)
                if not chosen % SLIP:
                    gone = chosen % len(run)
                    run = run[:gone] + run[gone + 1 :]
                total[run] += n
        words = [w for w in total if len(w) >= SHORTEST]
        return {"word": words, "n": [total[w] for w in words]}

    counted = map_rows(docs.select("doc_id", "text"), work, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST)


@cache
def member(letter: str, occurrence: int) -> int:
    """32 bits for a member of a letter set."""
    return crc32(f"{letter}{occurrence}".encode())


def letter_sets(words: DataFrame) -> DataFrame:
    """``words`` with ``letters``, 64 bits of which a changed member turns one, and ``parts``, a hash for each part of the members."""

    def work(batch: pa.RecordBatch) -> dict:
        letters, parts = [], []
        for word in batch["word"].to_pylist():
            bits, hashes, seen = 0, [0] * PARTS, Counter()
            for x in word:
                seen[x] += 1
                m = member(x, seen[x])
                bits ^= 1 << (m >> 16) % 63
                hashes[m % PARTS] ^= m
            letters.append(bits)
            parts.append(hashes)
        return {"word": batch["word"], "n": batch["n"], "letters": letters, "parts": parts}

    return map_rows(words, work, "word string, n long, letters long, parts array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of words that differ by one inserted, deleted or replaced letter, with n_a and n_b."""
    size, keys = F.length("word"), []
    for longer in (size, size + 1):
        half = F.floor(longer / 2).cast("int")
        ends = F.substring("word", F.lit(1), half), F.substring("word", size - (longer - half) + 1, longer - half)
        keys += [F.xxhash64(F.lit(which), longer, end, F.lit(k), F.get("parts", F.lit(k))) for which, end in enumerate(ends) for k in range(PARTS)]
    signed = letter_sets(words).select("word", "n", "letters", F.explode(F.array(*keys)).alias("signature"))
    side = lambda name: signed.select("signature", F.col("word").alias(name), F.col("n").alias(f"n_{name}"), F.col("letters").alias(f"letters_{name}"))
    met = side("a").join(side("b"), "signature").where("a < b").where(F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2)
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def group_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word of all texts with its usual form.

    Returns word, form (its near word of largest n, if that is ``TIMES`` as large as its own or more; of equals the
    first in code-point order; else null), root (the last of a chain of forms; the word itself without one), n,
    n_near (number of near words) and form_n. Null and empty texts have no words, repeated rows count one by
    one, and a null doc_id counts as empty.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs).checkpoint()
    pairs = near_words(words).checkpoint()
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n"))
    both = both.union(pairs.select("b", "a", "n_a"))
    best = both.groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= TIMES * F.col("n")
    known = words.join(best, F.col("word") == F.col("of"), "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n")
    ).checkpoint()
    last = roots(known.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("parent"))).toDF("of", "root")
    return known.join(last, F.col("word") == F.col("of"), "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
