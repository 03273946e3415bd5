"""Quality rules from tokeniser fertility.

A public vocabulary splits ordinary prose into few tokens of several characters. Encoded data,
random keys and broken text need many short tokens, fall back to single bytes, or repeat a few
tokens. Three measures say so for each text:

* characters per token,
* the share of tokens that are single-byte fallbacks,
* token entropy, in bits, over the highest entropy that so many tokens can have.

What is ordinary differs by language, and entropy falls with a text's length, so entropy is taken as
the distance from its language's trend. For each measure, quartiles span a language's rejection band.

A source may be junk as a whole and hold a large part of a language. So trends and quartiles are taken for
each source alone, and a language gets their median over its sources.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.texts import PieceIds, map_rows
from orderlake.plans.tables import checkpoint_root

SIGNS = re.compile(r"[#*$%&|<>]")
LEAST_WORDS = 50
#: Sources with fewer documents of a language are taken together.
LEAST_DOCUMENTS = 30


@dataclass(frozen=True)
class Bands:
    """How far outside its language's quartiles a text may lie before it is rejected."""

    #: In widths of the range between the quartiles.
    widths: float = 3.0
    #: Means over fewer words than this vary more; their band is wider by the root of the ratio.
    steady_words: int = 300
    #: Byte fallbacks are rare in most languages; up to this share is always accepted.
    least_byte_share: float = 0.05


class Fertility:
    """Measures of one sentencepiece vocabulary."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.known = PieceIds(lambda words: self.model.encode(words, num_threads=1))

    def __call__(self, words: list[str], chars: int) -> tuple[float | None, float | None, float | None]:
        ids = self.known(words)
        if not len(ids):
            return None, None, None
        counts = np.bincount(ids)
        counts = counts[counts > 0]
        entropy = np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids)
        most = np.log2(min(len(ids), len(self.is_byte)))
        return chars / len(ids), float(self.is_byte[ids].mean()), float(entropy / most) if most else 1.0


@lru_cache(maxsize=2)
def fertility(model: bytes) -> Fertility:
    """The measures of a vocabulary, built once in each worker."""
    return Fertility(model)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.encode().split()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= again
    return int(covered.sum())


def measure_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Word counts, repetition and fertility of every whole text.

    Returns a row for each row of ``docs``: doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, chars_per_token, byte_share and entropy. Without a column source, it is null. Words are separated by ASCII
    white space. A null text has no words; texts without a word have null fertility.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    numbers = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ratios = ("chars_per_token", "byte_share", "entropy")

    def one(text: str) -> tuple:
        words = text.encode().split()
        plain = b" ".join(words).decode()
        chars = len(plain) - max(len(words) - 1, 0)
        return (len(words), chars, len(SIGNS.findall(text)), repeated_lines(text), repeated_words(words), *fertility(shared.value)(plain.split(" ") if words else [], chars))

    def work(batch):
        found = [one(t or "") for t in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "lang": batch["lang"], "source": batch["source"]} | {n: [x[i] for x in found] for i, n in enumerate(numbers + ratios)}

    schema = ", ".join(["doc_id long", "lang string", "source string", *(f"{n} long" for n in numbers), *(f"{n} double" for n in ratios)])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    source = F.col("source") if "source" in docs.columns else F.lit(None).cast("string")
    return map_rows(docs.select("doc_id", "text", "lang", source.alias("source")), work, schema).withColumn("base_failed", failed)


def with_large_source(measured: DataFrame) -> DataFrame:
    """The rows that pass the base rules, with ``large``: their source, or null if it has few documents of the language."""
    passing = measured.where(~F.col("base_failed"))
    large = passing.groupBy(F.col("lang").alias("l"), F.col("source").alias("large")).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS).drop("n")
    return passing.join(large, F.col("lang").eqNullSafe(F.col("l")) & (F.col("source") == F.col("large")), "left").drop("l")


def median_over_sources(sources: DataFrame, names: list[str]) -> DataFrame:
    """of_lang, and the median of each named column over the sources of a language.

    ``sources`` has lang, n (documents) and the columns. A source counts by the root of its documents, so neither
    one large source nor a few small ones set the median.
    """
    weight = F.ceil(16 * F.sqrt("n"))
    return sources.groupBy(F.col("lang").alias("of_lang")).agg(*(F.percentile(n, 0.5, weight).alias(n) for n in names))


def judge_texts(docs: DataFrame, model: bytes, bands: Bands = Bands()) -> DataFrame:
    """``measure_texts`` with ``kept``: whether a text passes the base rules and its language's bands.

    Trends and quartiles come from all documents that pass the base rules, by language and source; documents
    without a language form a group of their own. The measures are written to the checkpoint folder
    once and read again for each step.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure_texts(docs, model).withColumn("log_words", F.log(F.greatest("n_words", F.lit(1)))).checkpoint()
    passing, size = with_large_source(measured), F.count("*").alias("n")
    slopes = passing.groupBy("lang", "large").agg(F.coalesce(F.regr_slope("entropy", "log_words"), F.lit(0.0)).alias("slope"), size)
    trend = median_over_sources(slopes, ["slope"]).checkpoint()

    def with_excess(rows: DataFrame) -> DataFrame:
        excess = F.col("entropy") - F.col("slope") * F.col("log_words")
        return rows.join(trend, F.col("lang").eqNullSafe(F.col("of_lang")), "left").withColumn("entropy_excess", excess).drop(*trend.columns)

    judged = ("chars_per_token", "byte_share", "entropy_excess")
    edges = [f"{n}_{q}" for n in judged for q in ("low", "high")]
    both = [F.percentile_approx(n, [0.25, 0.75], 10_000).alias(n) for n in judged]
    of_sources = with_excess(passing).groupBy("lang", "large").agg(*both, size)
    of_sources = of_sources.select("lang", "n", *(F.col(n)[i].alias(f"{n}_{q}") for n in judged for i, q in enumerate(("low", "high"))))
    quartiles = median_over_sources(of_sources, edges)

    def edge(name: str, upper: bool) -> Column:
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        room = bands.widths * (high - low) * F.sqrt(F.greatest(F.lit(1.0), bands.steady_words / F.greatest("n_words", F.lit(1))))
        return high + room if upper else low - room

    inside = (
        F.col("chars_per_token").between(edge("chars_per_token", False), edge("chars_per_token", True))
        & (F.col("byte_share") <= F.greatest(edge("byte_share", True), F.lit(bands.least_byte_share)))
        & (F.col("entropy_excess") >= edge("entropy_excess", False))
    )
    joined = with_excess(measured).join(quartiles, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return joined.withColumn("kept", kept).drop("of_lang", "log_words", *edges)
